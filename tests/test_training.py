import numpy as np
import pytest

from flowsieve.jobs.detection import retrain_on_drift
from flowsieve.model.store import ModelStore
from flowsieve.schemas import FEATURE_HISTORY_SCHEMA
from flowsieve.sources.dataset import read_table
from tests import plain
from tests.builders import make_feature_row, make_df, make_untrained_model
from tests.comparing import collect_tuples


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return read_table(spark, sample_dir, "feature_history")


@pytest.fixture(scope="module")
def complete(sample_dir) -> tuple[list[dict], np.ndarray]:
    return plain.get_complete_inputs(plain.table(sample_dir, "feature_history"))


@pytest.fixture(scope="module")
def verdicts(sample_dir, complete) -> np.ndarray:
    labels = {
        row["feature_id"]: row["traffic_type"]
        for row in plain.table(sample_dir, "feature_labels")
    }
    return np.array(
        [labels.get(row["feature_id"], "unlabelled") for row in complete[0]]
    )


def collect_in_input_order(df, input_rows: list[dict]) -> np.ndarray:
    values_by_id = {row[0]: row[1:] for row in collect_tuples(df)}
    assert len(values_by_id) == len(input_rows)
    return np.array([values_by_id[row["feature_id"]] for row in input_rows]).T


def get_last_three_days_mask(rows: list[dict]) -> np.ndarray:
    dates = np.array([row["window_start"].date() for row in rows])
    return dates >= sorted(set(dates))[-3]


@pytest.mark.parametrize(
    "days, recent_level, retrained",
    [(5, 110, False), (5, 300, True), (5, 9_000, False), (3, 300, False)],
)
def test_retraining_requires_drift_above_threshold_and_unflagged_rows(
    spark, folder, days, recent_level, retrained
):
    rows = [
        make_feature_row(
            day, -86_400 * day, level=recent_level + day if day < 3 else 100
        )
        for day in range(days)
    ]
    store = ModelStore(spark, folder)
    report = retrain_on_drift(
        make_df(spark, rows, FEATURE_HISTORY_SCHEMA),
        make_untrained_model(),
        store,
        "next",
    )
    assert report.retrained == retrained and store.names() == ["next"] * retrained
    if retrained:
        scores = plain.compute_scores(
            store.load("next").tensors, plain.get_complete_inputs(rows[:3])[1]
        )
        assert (
            report.new_mean_score == pytest.approx(scores.mean())
            and scores.mean() < report.old_mean_score
        )
        assert (
            store.load("next").threshold
            == report.new_threshold
            == pytest.approx(scores.mean() + 3 * scores.std(ddof=1))
        )
