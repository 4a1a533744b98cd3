from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from flowsieve.model.autoencoder import Sizes
from flowsieve.model.scaling import InputRanges
from flowsieve.model.scoring import flag_anomalies, score, score_with_models
from flowsieve.model.store import ModelStore
from flowsieve.plans.evaluation import threshold_alert_budget
from flowsieve.plans.inputs import load_saved_models
from flowsieve.plans.scoring import vae_sample_latent
from flowsieve.schemas import FEATURE_HISTORY_SCHEMA
from flowsieve.sources.dataset import read_table
from tests import plain
from tests.builders import make_feature_row, make_df, make_untrained_model
from tests.comparing import collect_dicts, collect_tuples

FEATURE_ROWS = [
    make_feature_row(n, level=level)
    for n, level in enumerate([0, 3, 100, 5_000, -40, 2**40])
]


@pytest.mark.parametrize("sizes", [Sizes(), Sizes(40, 2)])
@pytest.mark.parametrize("scaled", [False, True])
def test_scores_match_reference_network(spark, sizes, scaled):
    features_df, model = make_df(
        spark, FEATURE_ROWS, FEATURE_HISTORY_SCHEMA
    ), make_untrained_model(sizes=sizes)
    _, inputs = plain.get_complete_inputs(FEATURE_ROWS)
    if scaled:
        model = model.updated(
            InputRanges.fit(features_df.filter("feature_id < 3")).to_tensors()
        )
        input_min = inputs[:3].min(axis=0)
        input_range = np.ptp(inputs[:3], axis=0)
        inputs = np.divide(
            inputs - input_min,
            input_range,
            out=np.zeros_like(inputs),
            where=input_range > 0,
        )
    scores = [row["score"] for row in collect_dicts(score(features_df, model))]
    assert scores == pytest.approx(
        plain.compute_scores(model.tensors, inputs), rel=1e-9
    )


def test_only_complete_rows_strictly_above_threshold_are_flagged(spark):
    invalid_overrides = [
        {"min_tx_bytes": None},
        {"avg_duration": float("nan")},
        {"avg_rx_bytes": float("-inf")},
    ]
    features_df = make_df(
        spark,
        [
            FEATURE_ROWS[2],
            FEATURE_ROWS[3],
            *[
                make_feature_row(9, level=9_000, **override)
                for override in invalid_overrides
            ],
        ],
        FEATURE_HISTORY_SCHEMA,
    )
    model = make_untrained_model().with_threshold(
        score(features_df, make_untrained_model()).first().score
    )
    results = collect_tuples(
        flag_anomalies(features_df, model), "is_anomaly", "mse", "kl", "score"
    )
    assert [row[0] for row in results[:2]] == [0, 1] and results[2:] == [
        (None,) * 4
    ] * 3


def test_sampled_scores_use_standard_normal_latent_noise(spark, data_dir):
    rows, inputs = plain.get_complete_inputs(plain.table(data_dir, "feature_history"))
    samples_by_id = {
        row[0]: row[1:] for row in collect_tuples(vae_sample_latent(spark, data_dir))
    }
    mu, log_var, eps, z, sampled_scores = np.array(
        [samples_by_id.pop(row["feature_id"]) for row in rows]
    ).T
    tensors = plain.load_tensors(plain.table(data_dir, "model_weights"), "serving")
    standard_error = 1 / np.sqrt(len(rows))
    assert not samples_by_id
    assert z == pytest.approx(mu + np.exp(log_var / 2) * eps)
    assert sampled_scores == pytest.approx(
        np.add(*plain.compute_losses(tensors, inputs, eps[:, None]))
    )
    assert (
        abs(eps.mean()) < 5 * standard_error
        and abs(np.corrcoef(eps, mu)[0, 1]) < 5 * standard_error
    )
    assert abs(eps.var() - 1) < 8 * standard_error


def test_alert_budget_thresholds_are_observed_scores_within_rank_tolerance(
    spark, data_dir
):
    scored_rows = collect_dicts(
        score_with_models(
            read_table(spark, data_dir, "feature_history"),
            load_saved_models(spark, data_dir),
        )
    )
    results = collect_tuples(threshold_alert_budget(spark, data_dir))
    assert [row[:2] for row in results] == [
        (model_name, budget)
        for model_name in ("candidate", "serving")
        for budget in (1, 10, 50)
    ]
    for model_name, budget, count, threshold, flagged_count in results:
        scores = sorted(row[model_name] for row in scored_rows)
        rank = (1 - budget / 1000) * count
        tolerance = 0.0002 * count + 1
        assert (
            count == len(scores)
            and threshold in scores
            and flagged_count == count - bisect_right(scores, threshold)
        )
        assert (
            bisect_left(scores, threshold) + 1 - tolerance
            <= rank
            <= bisect_right(scores, threshold) + tolerance
        )


def test_model_store_round_trips_and_rejects_overwrites(spark, folder):
    store = ModelStore(spark, folder)
    model = make_untrained_model(sizes=Sizes(5, 2))
    store.save("007", model)
    with pytest.raises(FileExistsError):
        store.save("007", make_untrained_model())
    np.testing.assert_equal(store.load("007").tensors, model.tensors)
    assert store.names() == ["007"]
    for method in (store.load, store.deploy):
        with pytest.raises(KeyError):
            method("unknown")
    with pytest.raises(ValueError):
        store.save("../outside", model)
