"""IP geolocation of flows and detection of anomalous subscriber locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.addresses import haversine_km, ipv4_to_long, ipv4_octets
from flowsieve.functions.times import HOUR, period_number, seconds_between, utc_date
from flowsieve.functions.values import are_finite, with_pushdown_barrier
from flowsieve.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    Lookup,
    disable_broadcast,
)

GEO_COLUMNS = ("block_id", "geo_country", "geo_city", "latitude", "longitude")

ADDRESS_BITS = 32
# The range join is binned into cells of 4,096 addresses. This bounds both the number of cells in any table,
# at about a million, and the number of ranges each address is compared with.
CELL_BITS = 12


def _prefixes_by_cell(blocks: DataFrame) -> DataFrame:
    """Split blocks into CIDR prefixes of ``2 ** bits`` addresses that each lie within one ``cell``.

    A block is the union of at most two maximal prefixes per size. Prefixes wider than a cell are deduplicated to
    their highest-priority block before being split into cells, so many wide blocks cost no more than one.
    """
    prefixes = (
        blocks.selectExpr(
            "greatest(first_ip, 0) AS low",
            f"least(last_ip, {2**ADDRESS_BITS - 1}) + 1 AS past",
            f"struct(cast(last_ip AS DECIMAL(20)) - first_ip AS width, {', '.join(GEO_COLUMNS)}) AS block",
            f"explode(sequence(0, {ADDRESS_BITS})) AS bits",
        )
        .selectExpr(
            "block",
            "bits",
            "shiftright(low - 1, bits) + 1 AS first",
            "shiftright(past, bits) - 1 AS last",
        )
        .filter("first <= last")
        .selectExpr(
            "block",
            "bits",
            "stack(2, first, 1, last, 0) AS (prefix, parity_without_sibling)",
        )
        .filter("prefix % 2 = parity_without_sibling")
        .groupBy("bits", "prefix")
        .agg(F.min("block").alias("block"))
    )
    excess_bits = f"greatest(bits - {CELL_BITS}, 0)"
    split_expr = f"explode(sequence(shiftleft(prefix, {excess_bits}), shiftleft(prefix + 1, {excess_bits}) - 1)) AS prefix"
    split_prefixes = prefixes.selectExpr(
        "block", f"least(bits, {CELL_BITS}) AS bits", split_expr
    )
    return split_prefixes.selectExpr(
        "*", f"shiftright(prefix, {CELL_BITS} - bits) AS cell"
    )


def disjoint_ranges(blocks: DataFrame) -> DataFrame:
    """Flatten overlapping blocks into disjoint ranges, each within one cell and mapped to its best-matching block.

    The narrowest block takes priority, with ties broken by lowest ID. The best match can only change at a prefix
    boundary, and each boundary looks up the thirteen prefixes that could contain it, avoiding pairwise block comparison.
    """
    prefixes = _prefixes_by_cell(blocks)
    best_matches = (
        prefixes.selectExpr(
            "cell",
            "explode(array(shiftleft(prefix, bits), shiftleft(prefix + 1, bits))) AS point",
        )
        .repartition("cell")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {CELL_BITS})) AS bits")
        .selectExpr("*", "shiftright(point, bits) AS prefix")
        .join(disable_broadcast(prefixes), ["cell", "bits", "prefix"], "left")
        .filter("block IS NOT NULL OR bits = 0")
        .groupBy("cell", "point")
        .agg(F.min("block").alias("block"))
    )
    return (
        best_matches.selectExpr(
            "*", "lead(point) OVER (PARTITION BY cell ORDER BY point) AS range_end"
        )
        .filter("block IS NOT NULL")
        .selectExpr(
            "cell",
            "point AS range_start",
            "range_end",
            *[f"block.{name}" for name in GEO_COLUMNS],
        )
    )


def geolocate_flows(
    flows: DataFrame,
    blocks: DataFrame,
    broadcast_threshold: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add ``GEO_COLUMNS`` for each flow's source address, or nulls if unmatched. No rows are dropped or duplicated.

    ``flows`` may be a streaming DataFrame.
    """
    with_octets = flows.withColumn("_octets", ipv4_octets("src_ip"))
    with_numeric_ip = with_octets.select(
        "*", with_pushdown_barrier(_ip=ipv4_to_long("_octets"))
    )
    geolocated = Lookup(disjoint_ranges(blocks), broadcast_threshold).attach(
        with_numeric_ip.withColumn("cell", F.shiftright("_ip", CELL_BITS)),
        ["cell"],
        "left",
        F.expr("_ip >= range_start AND _ip < range_end"),
    )
    return geolocated.drop("_octets", "_ip", "cell", "range_start", "range_end")


def find_unexpected_countries(geolocated: DataFrame) -> DataFrame:
    """Summarize each subscriber's traffic from outside its home country, the country with the most flows."""
    country_stats = (
        geolocated.filter("geo_country IS NOT NULL")
        .groupBy("subscriber_id", "geo_country")
        .agg(
            F.count("*").alias("flows"),
            F.min("end_time").alias("first_seen"),
            F.max("end_time").alias("last_seen"),
        )
    )
    subscriber_window = (
        Window.partitionBy("subscriber_id")
        .orderBy(F.desc("flows"), "geo_country")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return country_stats.select(
        "subscriber_id",
        "geo_country",
        F.first("geo_country").over(subscriber_window).alias("home_country"),
        "flows",
        (F.col("flows") / F.sum("flows").over(subscriber_window)).alias("flow_share"),
        "first_seen",
        "last_seen",
    ).filter("geo_country <> home_country")


def detect_impossible_travel(
    geolocated: DataFrame, min_km: float = 500, max_km_per_hour: float = 1_000
) -> DataFrame:
    """Summarize location changes that exceed both the distance and speed thresholds, per subscriber and day."""
    observations = geolocated.filter(are_finite("latitude", "longitude")).filter(
        "start_time IS NOT NULL"
    )
    transitions = _pair_consecutive_locations(observations).select(
        "subscriber_id",
        F.col("here.start_time").alias("arrival"),
        haversine_km("before", "here").alias("km"),
        (seconds_between("before.start_time", "here.start_time") / HOUR).alias("hours"),
    )
    return (
        transitions.filter(
            (F.col("km") > min_km) & (F.col("km") > F.col("hours") * max_km_per_hour)
        )
        .groupBy("subscriber_id", utc_date("arrival").alias("flow_date"))
        .agg(
            F.count("*").alias("jumps"),
            F.max("km").alias("max_km"),
            F.min("arrival").alias("first_jump"),
        )
    )


def _pair_consecutive_locations(observations: DataFrame) -> DataFrame:
    """Pair each subscriber's consecutive observations as ``before`` and ``here`` where their blocks differ.

    A gateway has too many observations for one task, so they are first sorted within each second. Only the first
    and last of each second are then compared within the hour, and only those of each hour are compared across hours.
    """
    df = (
        observations.select(
            "subscriber_id", "start_time", "block_id", "latitude", "longitude"
        )
        .distinct()
        .withColumn("here", F.struct("start_time", "block_id", "latitude", "longitude"))
        .withColumns({"before": F.lit(None), "is_edge": F.lit(True)})
    )
    for period in (
        period_number("start_time", 1),
        period_number("start_time", HOUR),
        F.lit(0),
    ):
        # Boundary rows share a partition per period. Interior rows already have a predecessor and are partitioned separately.
        period_window = Window.partitionBy(
            "subscriber_id", period, F.expr("if(is_edge, NULL, start_time)")
        ).orderBy("here")
        prev_location = F.lag("here").over(period_window)
        next_location = F.lead("here").over(period_window)
        is_edge = F.col("is_edge") & (prev_location.isNull() | next_location.isNull())
        paired = df.withColumns(
            {"before": F.coalesce("before", prev_location), "is_edge": is_edge}
        )
        df = paired.filter("is_edge OR before.block_id <> block_id")
    return df.filter("before.block_id <> block_id").select(
        "subscriber_id", "before", "here"
    )
