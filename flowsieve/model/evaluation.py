"""Model evaluation: metrics against labels, model comparison and recall on injected attacks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.times import MINUTE
from flowsieve.functions.values import double_literal
from flowsieve.model.autoencoder import Autoencoder
from flowsieve.model.scoring import exceeds_threshold, score, score_with_models
from flowsieve.model.store import CANDIDATE, SERVING
from flowsieve.operators.feature_store import complete_by_day
from flowsieve.operators.features import window_statistics
from flowsieve.operators.joins import disable_broadcast
from flowsieve.operators.ordering import (
    compute_medians,
    assign_range_slices,
    add_running_sums,
)
from flowsieve.schemas import INPUT_FIELDS
from flowsieve.session import materialize, create_small_df

# Byte volume of anomalous traffic, as a multiple of its normal volume.
ANOMALY_FACTOR = 20


def with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_normal``: true for the label ``normal``, false for any other label, and null for unlabelled rows."""
    binary_labels_df = labels.selectExpr(
        "feature_id", "traffic_type = 'normal' AS is_normal"
    )
    return features.join(disable_broadcast(binary_labels_df), "feature_id", "left")


def _label_curves(
    features: DataFrame, labels: DataFrame, models: Mapping[str, Autoencoder]
) -> DataFrame:
    """Count positive and negative labels per model and distinct score, with cumulative and total counts."""
    labelled_df = score_with_models(
        with_labels(features, labels).filter("is_normal IS NOT NULL"), models
    )
    counts_df = (
        labelled_df.unpivot("is_normal", list(models), "model_name", "score")
        .groupBy("model_name", "score")
        .agg(
            F.expr("count_if(NOT is_normal) AS positives_here"),
            F.expr("count_if(is_normal) AS negatives_here"),
        )
    )
    sum_cols = {"positives": "positives_here", "negatives": "negatives_here"}
    return add_running_sums(
        assign_range_slices(counts_df, "model_name", "score"),
        ["model_name"],
        ["score"],
        sum_cols,
    )


def quality_against_labels(
    features: DataFrame, labels: DataFrame, models: Mapping[str, Autoencoder]
) -> DataFrame:
    """Compute each model's confusion matrix, precision and recall at its threshold, and its exact ROC AUC."""
    thresholds = F.create_map(
        *[
            F.lit(value)
            for name, model in models.items()
            for value in (name, model.threshold)
        ]
    )
    confusion_exprs = {
        "true_positives": "if(flagged, positives_here, 0)",
        "false_positives": "if(flagged, negatives_here, 0)",
        "false_negatives": "if(flagged, 0, positives_here)",
        "true_negatives": "if(flagged, 0, negatives_here)",
    }
    metrics_df = (
        _label_curves(features, labels, models)
        .withColumn("flagged", F.col("score") > thresholds[F.col("model_name")])
        .groupBy("model_name")
        .agg(
            *[
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in confusion_exprs.items()
            ],
            F.expr(
                "sum(positives_here * (negatives - negatives_here / 2)) AS pairs_won"
            ),
            F.expr("double(sum(positives_here)) * sum(negatives_here) AS pairs"),
        )
    )
    model_names_df = create_small_df(
        features.sparkSession, [(name,) for name in models], "model_name string"
    )
    return model_names_df.join(metrics_df, "model_name", "left").selectExpr(
        "model_name",
        *[f"coalesce({name}, 0) AS {name}" for name in confusion_exprs],
        "try_divide(true_positives, true_positives + false_positives) AS flag_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS flag_recall",
        "try_divide(pairs_won, pairs) AS roc_auc",
    )


def best_f1_thresholds(
    features: DataFrame, labels: DataFrame, models: Mapping[str, Autoencoder]
) -> DataFrame:
    """Find the score threshold that maximizes F1 for each model, breaking ties by the highest threshold."""
    candidates_df = _label_curves(features, labels, models).selectExpr(
        "model_name",
        "score AS threshold",
        "positives_total - positives AS true_positives",
        "negatives_total - negatives AS false_positives",
        "positives AS false_negatives",
    )
    result_fields = "threshold, f1, true_positives, false_positives, false_negatives"
    return (
        candidates_df.filter("true_positives + false_negatives > 0")
        .selectExpr(
            "*",
            "2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1",
        )
        .groupBy("model_name")
        .agg(F.expr(f"max_by(struct({result_fields}), struct(f1, threshold)) AS best"))
        .select("model_name", "best.*")
    )


def compare_models(
    features: DataFrame, serving: Autoencoder, candidate: Autoencoder
) -> DataFrame:
    """Return daily counts of rows flagged by both, one or neither model, and each model's exact median score."""
    models = {SERVING: serving, CANDIDATE: candidate}
    scored_df = materialize(
        score_with_models(complete_by_day(features), models).select(
            "window_date", *models
        )
    )
    serving_flag = exceeds_threshold(serving, SERVING)
    candidate_flag = exceeds_threshold(candidate, CANDIDATE)
    agreement_df = scored_df.groupBy("window_date").agg(
        F.count_if(serving_flag & candidate_flag).alias("both_flag"),
        F.count_if(serving_flag & ~candidate_flag).alias("serving_only"),
        F.count_if(~serving_flag & candidate_flag).alias("candidate_only"),
        F.count_if(~serving_flag & ~candidate_flag).alias("neither_flag"),
    )
    medians_df = compute_medians(
        scored_df.unpivot("window_date", list(models), "model", "score"),
        ["window_date", "model"],
        "score",
    )
    median_exprs = [
        F.expr(f"max(if(model = '{name}', median, NULL)) AS {name}_median")
        for name in models
    ]
    return agreement_df.join(
        medians_df.groupBy("window_date").agg(*median_exprs), "window_date"
    )


def recall_on_injected(
    flows: DataFrame, model: Autoencoder, factor: int = ANOMALY_FACTOR
) -> DataFrame:
    """Compute daily recall on originally unflagged one-minute windows after scaling their bytes by ``factor``.

    Scaling every flow's bytes scales their minimum, maximum and mean by the same factor, so the flows are
    aggregated once and the attack is applied to the aggregates.
    """
    original_df = score(
        complete_by_day(window_statistics(flows, "end_time", MINUTE)), model
    )
    injected_df = original_df.selectExpr(
        "window_date",
        f"score > {double_literal(model.threshold)} AS was_flagged",
        *[
            f"double({name}) * {factor} AS {name}" if name.endswith("bytes") else name
            for name in INPUT_FIELDS
        ],
    )
    return (
        score(injected_df, model)
        .withColumn("is_flagged", exceeds_threshold(model))
        .groupBy("window_date")
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_if("was_flagged").alias("flagged_original"),
            F.count_if("is_flagged").alias("flagged_injected"),
            F.expr(
                "try_divide(count_if(is_flagged AND NOT was_flagged), count_if(NOT was_flagged)) AS recall"
            ),
        )
    )
