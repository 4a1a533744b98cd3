"""Input and score drift metrics, measured against a baseline of earlier days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.values import has_complete_inputs
from flowsieve.model.autoencoder import Autoencoder
from flowsieve.model.scaling import input_values
from flowsieve.model.scoring import exceeds_threshold, score
from flowsieve.operators.feature_store import complete_by_day, in_baseline
from flowsieve.operators.ordering import (
    MEDIAN_POSITIONS,
    SLICE_COLUMN,
    compute_order_statistics,
    assign_range_slices,
    add_running_sums,
)
from flowsieve.schemas import INPUT_FIELDS
from flowsieve.session import materialize

PSI_BINS = 10


def median_score(features: DataFrame, model: Autoencoder) -> float | None:
    """Return the exact median score of complete rows (lower median for an even count), or None if there are none."""
    scored_df = score(features.filter(has_complete_inputs()), model)
    median_row = compute_order_statistics(
        scored_df, [], "score", {"median": MEDIAN_POSITIONS["lower_middle"]}
    ).first()
    return median_row.median if median_row else None


def input_drift(features: DataFrame, psi_threshold: float = 0.2) -> DataFrame:
    """Compute the population stability index (PSI) per day and input, binned by the baseline's exact deciles.

    Bin counts use add-one smoothing so that an empty bin does not make the PSI infinite.
    """
    complete_df = complete_by_day(features)
    is_baseline = in_baseline(complete_df)
    unpivot_sql = (
        f"posexplode(array({', '.join(input_values(None).values())})) AS (input, value)"
    )
    values_df = complete_df.selectExpr("window_date", unpivot_sql)
    decile_ranks = {
        f"edge{k}": f"({k} * n + {PSI_BINS - 1}) DIV {PSI_BINS}"
        for k in range(1, PSI_BINS)
    }
    decile_rows = sorted(
        compute_order_statistics(
            values_df.filter(is_baseline), ["input"], "value", decile_ranks
        ).collect()
    )
    bin_edges = [
        F.get(F.lit([row[name] for row in decile_rows]), "input")
        for name in decile_ranks
    ]
    histograms_df = (
        values_df.withColumn(
            "bin", sum((F.col("value") > edge).cast("int") for edge in bin_edges)
        )
        .groupBy("window_date", "input")
        .agg(
            F.count("*").alias("row_count"),
            *[F.expr(f"count_if(bin = {k}) AS rows{k}") for k in range(PSI_BINS)],
        )
        .withColumn("in_baseline", is_baseline)
    )
    proportions_df = histograms_df.selectExpr(
        "*",
        *[
            f"(rows{k} + 1) / (row_count + {PSI_BINS}) AS seen{k}"
            for k in range(PSI_BINS)
        ],
        *[
            f"({_baseline_sum_sql(f'rows{k}')} + 1) / ({_baseline_sum_sql('row_count')} + {PSI_BINS}) AS expected{k}"
            for k in range(PSI_BINS)
        ],
    )
    return proportions_df.select(
        "window_date",
        F.lit(list(INPUT_FIELDS))[F.col("input")].alias("input_name"),
        "row_count",
        F.expr(
            " + ".join(
                f"(seen{k} - expected{k}) * ln(seen{k} / expected{k})"
                for k in range(PSI_BINS)
            )
        ).alias("psi"),
    ).withColumn("drifted", F.col("psi") > psi_threshold)


def _baseline_sum_sql(count_col: str) -> str:
    """Build SQL that sums a daily count column over the baseline days for each input."""
    return f"sum(if(in_baseline, {count_col}, 0)) OVER (PARTITION BY input)"


def score_drift(features: DataFrame, model: Autoencoder) -> DataFrame:
    """Compute each day's anomaly rate and exact Kolmogorov-Smirnov distance from the baseline scores.

    A day's empirical CDF only steps at its own scores, so the maximum distance occurs at or just below one of
    them. Each score is therefore compared once, not once per day.
    """
    complete_df = complete_by_day(features)
    counts_df = (
        score(complete_df, model)
        .groupBy("score", "window_date")
        .agg(F.count("*").alias("here"))
    )
    sliced_df = assign_range_slices(
        counts_df.withColumn(
            "base_here", F.col("here") * in_baseline(complete_df).cast("int")
        ),
        "score",
    )
    cumulative_df = add_running_sums(
        sliced_df, [], ["score", "window_date"], {"base": "base_here"}
    )
    ties_window = f"OVER (PARTITION BY {SLICE_COLUMN}, score)"
    cumulative_df = cumulative_df.selectExpr(
        "*",
        f"max(base) {ties_window} AS base_at",
        f"min(base - base_here) {ties_window} AS base_below",
    )
    cdf_diff_at = "abs(own / own_total - base_at / base_total)"
    cdf_diff_below = "abs((own - here) / own_total - base_below / base_total)"
    return (
        add_running_sums(
            materialize(cumulative_df), ["window_date"], ["score"], {"own": "here"}
        )
        .groupBy("window_date")
        .agg(
            F.sum("here").alias("scored_rows"),
            (
                F.sum(F.col("here") * exceeds_threshold(model).cast("int"))
                / F.sum("here")
            ).alias("flagged_share"),
            F.expr(f"max(greatest({cdf_diff_at}, {cdf_diff_below})) AS ks_distance"),
        )
    )
