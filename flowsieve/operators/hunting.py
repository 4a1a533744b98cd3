"""Search the flow archive for contacts with destinations around times of confirmed anomalous traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.times import DAY, MINUTE, period_number, add_seconds
from flowsieve.functions.values import widen_to_decimal
from flowsieve.operators.joins import Lookup, disable_broadcast
from flowsieve.schemas import PAIR_KEY
from flowsieve.session import materialize


def retro_hunt(
    flows: DataFrame,
    reviewed: DataFrame,
    margin_seconds: int = DAY,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Summarize flows that ended within the margin of an indicator's window, per destination and subscriber.

    An indicator is a feature row in ``reviewed`` with a non-null destination and ``is_normal`` set to false.
    ``already_known`` is true if the pair has an indicator of its own, at any time.

    Time is bucketed into slots as long as one search interval (the window plus both margins). Intervals that start in
    a slot extend to its end, and those that end in it extend back to its start, so two timestamps per destination and
    slot describe any number of intervals. Each flow therefore matches at most one row in an equi-join.
    """
    slot_seconds = 2 * margin_seconds + window_seconds
    indicators = materialize(
        reviewed.filter("NOT is_normal AND dst_ip IS NOT NULL").select(
            "window_start", *PAIR_KEY
        )
    )
    intervals = indicators.withColumn(
        "opens", add_seconds("window_start", -margin_seconds)
    ).select(
        "dst_ip",
        "opens",
        add_seconds("opens", slot_seconds).alias("closes"),
        period_number("opens", slot_seconds).alias("first"),
    )
    slots = (
        intervals.selectExpr(
            "dst_ip",
            "stack(2, first, opens, NULL, first + 1, NULL, closes) AS (slot, opens, closes)",
        )
        .groupBy("dst_ip", "slot")
        .agg(F.min("opens").alias("opens"), F.max("closes").alias("closes"))
    )
    bucketed = flows.select(
        *PAIR_KEY,
        "end_time",
        "tx_bytes",
        "rx_bytes",
        period_number("end_time", slot_seconds).alias("slot"),
    )
    matched = Lookup(slots).attach(
        bucketed,
        ["dst_ip", "slot"],
        "semi",
        F.expr("end_time >= opens OR end_time < closes"),
    )
    contacts = matched.groupBy("dst_ip", "subscriber_id").agg(
        F.count("*").alias("flows"),
        F.min("end_time").alias("first_seen"),
        F.max("end_time").alias("last_seen"),
        *[
            F.expr(f"double(sum({widen_to_decimal(name)})) AS {name}")
            for name in ("tx_bytes", "rx_bytes")
        ],
    )
    known_pairs = (
        indicators.select(*PAIR_KEY).distinct().withColumn("already_known", F.lit(True))
    )
    return contacts.join(
        disable_broadcast(known_pairs), ["dst_ip", "subscriber_id"], "left"
    ).fillna(False, ["already_known"])
