"""Batch and streaming inference using column expressions, with no shuffles or Python UDFs.

With running statistics, the layers between two ReLUs fuse into one affine transform, whose weights become
literals in the query plan. All outputs are null for rows with incomplete inputs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.draws import SeededRandom
from flowsieve.functions.values import (
    with_pushdown_barrier,
    double_literal,
    has_complete_inputs,
)
from flowsieve.model.autoencoder import DECODER, ENCODER, LOG_VAR_LIMIT, Autoencoder
from flowsieve.model.scaling import input_values
from flowsieve.schemas import INPUT_FIELDS

# An affine transform as SQL expressions: one row per output, holding a weight per input followed by the bias.
SqlLayer = Sequence[Sequence[str]]

_INPUTS = [f"_input{i}" for i in range(len(INPUT_FIELDS))]


def literal_layer(model: Autoencoder, *layers: str) -> SqlLayer:
    return [list(map(double_literal, row)) for row in model.fold(*layers)]


def apply_layer(layer: SqlLayer, input_exprs: Sequence[str]) -> list[str]:
    """Build a SQL expression for each output of the layer."""
    return [
        " + ".join(
            [
                *(
                    f"{expr} * {weight}"
                    for expr, weight in zip(input_exprs, weights, strict=True)
                ),
                bias,
            ]
        )
        for *weights, bias in layer
    ]


def latent_columns(name: str, model: Autoencoder) -> list[str]:
    """Return the latent column names: ``name`` for one dimension, otherwise ``name0``, ``name1`` and so on."""
    return (
        [name]
        if model.sizes.latent == 1
        else [f"{name}{i}" for i in range(model.sizes.latent)]
    )


def encode(
    features: DataFrame, model: Autoencoder, encoder: SqlLayer | None = None
) -> DataFrame:
    """Add ``mu``, ``log_var`` and the intermediate columns required by ``mse_sql``."""
    # Non-nullable inputs avoid a null check per multiplication in the generated code.
    nullable_exprs = input_values(model.ranges).values()
    input_exprs = [
        f"coalesce({expr}, 0D) AS {name}"
        for name, expr in zip(_INPUTS, nullable_exprs, strict=True)
    ]
    # Inline each hidden unit in both heads so that subexpression elimination compiles it once, into its
    # own method. As columns, the units would all be generated in one method, too large for the JIT compiler.
    hidden = [
        f"greatest({unit}, 0D)"
        for unit in apply_layer(encoder or literal_layer(model, *ENCODER), _INPUTS)
    ]
    mu_exprs = apply_layer(literal_layer(model, "mu"), hidden)
    log_var_exprs = [
        f"least(greatest({expr}, -{LOG_VAR_LIMIT}D), {LOG_VAR_LIMIT}D)"
        for expr in apply_layer(literal_layer(model, "log_var"), hidden)
    ]
    heads = dict(
        zip(
            latent_columns("mu", model) + latent_columns("log_var", model),
            mu_exprs + log_var_exprs,
            strict=True,
        )
    )
    return (
        features.select(
            "*", has_complete_inputs().alias("_complete"), *map(F.expr, input_exprs)
        )
        .selectExpr("*", *[f"{expr} AS _{name}" for name, expr in heads.items()])
        .select(
            "*",
            with_pushdown_barrier(
                **{name: f"if(_complete, _{name}, NULL)" for name in heads}
            ),
        )
    )


def decoded_sql(
    model: Autoencoder, latent_prefix: str = "mu", decoder: SqlLayer | None = None
) -> list[str]:
    """Build SQL expressions for the nine decoder outputs from the given latent columns."""
    output_exprs = apply_layer(
        decoder or literal_layer(model, *DECODER), latent_columns(latent_prefix, model)
    )
    return [f"greatest({expr}, 0D)" for expr in output_exprs]


def mse_sql(decoded_exprs: Sequence[str]) -> str:
    squared_errors = [
        f"pow({input_col} - {expr}, 2)"
        for input_col, expr in zip(_INPUTS, decoded_exprs, strict=True)
    ]
    return (
        f"if(_complete, ({' + '.join(squared_errors)}) / {len(squared_errors)}, NULL)"
    )


def kl_sql(model: Autoencoder) -> str:
    dimensions = zip(
        latent_columns("mu", model), latent_columns("log_var", model), strict=True
    )
    terms = [
        f"{mu} * {mu} + (expm1({log_var}) - {log_var})" for mu, log_var in dimensions
    ]
    return f"0.5D * ({' + '.join(terms)})"


def reconstruct(features: DataFrame, model: Autoencoder) -> DataFrame:
    """Add ``mu``, ``log_var``, the ``inputs`` and ``reconstruction`` arrays, and ``score``."""
    decoded_exprs = decoded_sql(model)
    return encode(features, model).selectExpr(
        *features.columns,
        *latent_columns("mu", model),
        *latent_columns("log_var", model),
        f"if(_complete, array({', '.join(_INPUTS)}), NULL) AS inputs",
        f"if(_complete, array({', '.join(decoded_exprs)}), NULL) AS reconstruction",
        f"{mse_sql(decoded_exprs)} + {kl_sql(model)} AS score",
    )


def score(features: DataFrame, model: Autoencoder) -> DataFrame:
    """Add or replace ``mse``, ``kl`` and their sum, ``score``."""
    loss_exprs = [f"{mse_sql(decoded_sql(model))} AS mse", f"{kl_sql(model)} AS kl"]
    passthrough_cols = [
        f"`{name}`" for name in features.columns if name not in ("mse", "kl", "score")
    ]
    return (
        encode(features, model)
        .selectExpr(*passthrough_cols, *loss_exprs)
        .selectExpr("*", "mse + kl AS score")
    )


def exceeds_threshold(model: Autoencoder, score_col: str = "score") -> Column:
    """Return a predicate that is true when the score is strictly above the model's threshold."""
    return F.expr(f"`{score_col}` > {double_literal(model.threshold)}")


def flag_anomalies(features: DataFrame, model: Autoencoder) -> DataFrame:
    """Score the rows and add ``is_anomaly``: 1 if ``score`` exceeds the model's threshold, else 0."""
    return score(features, model).withColumn(
        "is_anomaly", exceeds_threshold(model).cast("int")
    )


def filter_anomalies(features: DataFrame, model: Autoencoder) -> DataFrame:
    """Return the rows that the model flags as anomalous, with their scores."""
    return score(features, model).filter(exceeds_threshold(model))


def score_sampled(
    features: DataFrame, model: Autoencoder, rng: SeededRandom
) -> DataFrame:
    """Add ``mu``, ``log_var``, Gaussian noise ``eps``, the reparameterized latent ``z`` and its ``sampled_score``."""
    mu_cols, log_var_cols, eps_cols, z_cols = (
        latent_columns(name, model) for name in ("mu", "log_var", "eps", "z")
    )
    z_exprs = [
        f"{mu} + exp(0.5D * {log_var}) * {eps} AS {z}"
        for mu, log_var, eps, z in zip(
            mu_cols, log_var_cols, eps_cols, z_cols, strict=True
        )
    ]
    sampled_score_sql = (
        f"{mse_sql(decoded_sql(model, 'z'))} + {kl_sql(model)} AS sampled_score"
    )
    return (
        encode(features, model)
        .withColumns({eps: rng.normal(eps) for eps in eps_cols})
        .selectExpr("*", *z_exprs)
        .selectExpr(
            *features.columns,
            *mu_cols,
            *log_var_cols,
            *eps_cols,
            *z_cols,
            sampled_score_sql,
        )
    )


def score_with_models(
    features: DataFrame, models: Mapping[str, Autoencoder]
) -> DataFrame:
    """Score the complete rows in a single pass, adding one score column named after each model."""
    scored_df = features.filter(has_complete_inputs())
    for name, model in models.items():
        scored_df = (
            score(scored_df, model).drop("mse", "kl").withColumnRenamed("score", name)
        )
    return scored_df
