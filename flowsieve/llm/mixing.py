"""Mix sources to target weights: full epochs first, then a quality-weighted sample for the rest of each budget.

Based on Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.draws import SeededRandom
from flowsieve.operators.joins import Lookup, join_on, disable_broadcast
from flowsieve.operators.ordering import assign_range_slices, add_running_sums
from flowsieve.session import materialize

MIN_QUALITY_WEIGHT = 1e-6


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def prose_ratio(text: Column | str = "text") -> Column:
    """Return the fraction of characters that are letters or whitespace, as a model-free quality weight."""
    return 1 - F.try_divide(
        F.length(F.regexp_replace(text, r"[\s\p{L}]+", "")), F.length(text)
    )


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name. The ``None`` key matches documents with a null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    index = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return F.lit([float(weight) for weight in weights])[index]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    quality: Column | None = None,
    size: Column | None = None,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document (``doc_id``, ``source``, ``text``) to include in the mix.

    The ``budget``, by default the total ``size``, is allocated to sources by ``weight``, an expression over ``source``
    and ``source_size``. Each ``target`` is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. A source is repeated for as many full epochs as fit its target. The remainder
    is sampled without replacement: each document gets an exponential random key divided by its ``quality``, and
    documents are selected in ascending key order until the target is met to within half a document. Running sums are
    computed per range slice, so no task has to process an entire source.

    ``size`` defaults to ``word_count`` and ``quality`` to ``prose_ratio``. Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies``, ``text_hash`` and ``rows``, the number of duplicate input rows, which are
    sampled as one unit.

    A null source is treated as its own source, and a null size as 0. A null, NaN or non-positive quality is replaced
    with ``MIN_QUALITY_WEIGHT``. Sources without a positive weight get no budget. The result is deterministic for the
    same rows and seed.
    """
    quality = F.nanvl(
        (prose_ratio() if quality is None else quality).cast("double"), F.lit(0.0)
    )
    size = (word_count() if size is None else size).cast("long")
    doc_metrics = docs.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_hash"),
        F.greatest(size, F.lit(0)).alias("size"),
        F.greatest(quality, F.lit(MIN_QUALITY_WEIGHT)).alias("quality"),
    )
    unique_docs = materialize(
        doc_metrics.groupBy("doc_id", "source", "text_hash").agg(
            F.max("size").alias("size"),
            F.max("quality").alias("quality"),
            F.count("*").alias("rows"),
        )
    )
    sources = unique_docs.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    targets = Lookup(
        _allocate_budget(sources.withColumn("weight", weight), budget, max_epochs)
    )

    key = -F.log(SeededRandom(seed, "doc_id", "text_hash").uniform("mix")) / F.col(
        "quality"
    )
    sort_cols = ["key", "doc_id", "text_hash"]
    keyed = assign_range_slices(
        targets.attach(unique_docs, ["source"]).withColumn("key", key),
        "source_no",
        *sort_cols
    )
    with_sums = add_running_sums(
        keyed, ["source_no"], sort_cols, {"reached": "size * rows"}
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = F.col("reached") - F.col("size") * F.col("rows") / 2 < F.col(
        "target"
    ) - epochs * F.col("source_size")
    copies = (epochs + is_sampled.cast("long")).alias("copies")
    return with_sums.select(
        "doc_id", "source", "size", "source_size", "target", copies, "text_hash", "rows"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` in the ``plan_mix`` output, preserving all columns."""
    join_keys = ["doc_id", "source", "text_hash"]
    packed = docs.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    selected = join_on(
        packed,
        disable_broadcast(plan.filter("copies > 0").select(*join_keys, "copies")),
        join_keys,
    )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _allocate_budget(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source (one row each) gets ``min(level * weight, cap)``.

    Sources reach their caps in order of ``cap / weight``. Each source gives a candidate level by assuming that all
    preceding sources are capped. No candidate exceeds the true level, and the candidate of the first uncapped source
    equals it, so the true level is their maximum.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    with_caps = sources.withColumns(
        {"weight": weight, "cap": F.col("source_size") * float(max_epochs)}
    )
    window = Window.orderBy(F.try_divide("cap", "weight").asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def sum_preceding(col_name: str) -> Column:
        return F.sum(col_name).over(running_window) - F.col(col_name)

    total = (
        F.sum("source_size").over(full_window)
        if budget is None
        else F.lit(float(budget))
    )
    level = F.try_divide(
        total - sum_preceding("cap"),
        F.sum("weight").over(full_window) - sum_preceding("weight"),
    )
    with_levels = with_caps.withColumns(
        {
            "level": F.when(F.col("weight") > 0, level),
            "source_no": F.row_number().over(window),
        }
    )
    target = F.least(
        "cap",
        F.coalesce(F.max("level").over(full_window), F.lit(0.0)) * F.col("weight"),
    )
    return with_levels.select(
        "source", "source_no", "source_size", target.alias("target")
    )
