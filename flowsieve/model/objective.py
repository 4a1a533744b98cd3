"""The training loss, computed with each full day as one batch."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.model.autoencoder import DECODER, ENCODER, Autoencoder
from flowsieve.model.scaling import input_values
from flowsieve.model.scoring import (
    SqlLayer,
    apply_layer,
    decoded_sql,
    encode,
    kl_sql,
    latent_columns,
    literal_layer,
    mse_sql,
)
from flowsieve.operators.feature_store import complete_by_day
from flowsieve.schemas import INPUT_FIELDS
from flowsieve.session import create_small_df


def daily_batch_loss(features: DataFrame, model: Autoencoder) -> DataFrame:
    """Compute mean MSE plus summed KL for each day with two or more complete rows, using per-day batch norm.

    The decoder's statistics depend on the encoder's, so this takes three scans. Feature rows are never shuffled.
    """
    df = complete_by_day(features).select("window_date", *INPUT_FIELDS)
    df, encoder = _with_batch_norm_layer(
        df, model, ENCODER, list(input_values(model.ranges).values())
    )
    df, decoder = _with_batch_norm_layer(
        encode(df, model, encoder), model, DECODER, latent_columns("mu", model)
    )
    return (
        df.selectExpr(
            "window_date",
            f"{mse_sql(decoded_sql(model, 'mu', decoder))} AS mse",
            f"{kl_sql(model)} AS kl",
        )
        .groupBy("window_date")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("mse").alias("mse"),
            F.sum("kl").alias("kl"),
        )
        .withColumn("loss", F.expr("mse + kl"))
    )


def _with_batch_norm_layer(
    df: DataFrame, model: Autoencoder, layers: Sequence[str], input_exprs: Sequence[str]
) -> tuple[DataFrame, SqlLayer]:
    """Fuse linear, batch norm and linear layers using each day's statistics, and join the weights to its rows."""
    linear, norm, _ = layers
    unit_exprs = apply_layer(literal_layer(model, linear), input_exprs)
    unit_cols = [f"unit{i}" for i in range(len(unit_exprs))]
    moments = [
        F.expr(f"array({', '.join(f'{moment}({name})' for name in unit_cols)})")
        for moment in ("sum", "var_pop")
    ]
    batch_stats_df = (
        df.selectExpr(
            "window_date",
            *[
                f"{expr} AS {name}"
                for expr, name in zip(unit_exprs, unit_cols, strict=True)
            ],
        )
        .groupBy("window_date")
        .agg(F.count("*").alias("row_count"), *moments)
        .filter("row_count >= 2")
    )
    fused_weights = []
    for day, count, sums, variances in batch_stats_df.collect():
        statistics = {
            f"{norm}.running_mean": np.array(sums) / count,
            f"{norm}.running_var": np.array(variances),
        }
        fused_weights.append(
            (day, model.updated(statistics).fold(*layers).ravel().tolist())
        )
    daily_weights_df = create_small_df(
        df.sparkSession, fused_weights, f"window_date date, {norm} array<double>"
    )
    num_outputs, width = model.fold(*layers).shape
    layer = [
        [f"get({norm}, {output_index * width + i})" for i in range(width)]
        for output_index in range(num_outputs)
    ]
    return df.join(daily_weights_df, "window_date"), layer
