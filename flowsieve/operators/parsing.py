"""Strict validation of wire-format flows for batch and streaming input. Malformed payloads never raise errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions import wire
from flowsieve.functions.times import parse_wire_time, normalize_wire_time
from flowsieve.functions.values import with_pushdown_barrier
from flowsieve.schemas import FLOW_FIELDS, REJECT_STAGES

TIME_COLUMNS = ("start_time", "end_time")


def decode_flows(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Decode each payload into columns without validating its keys or values.

    Adds the twelve flow fields with timestamps still as strings, ``syntax_fault`` (``bad_utf8``,
    ``bad_json`` or null), and the arrays ``missing_keys`` and ``extra_keys``.
    """
    raw = f"coalesce(string({payload}), '')"
    expected_keys = (
        "array(" + ", ".join(f"'{key}'" for key in wire.WIRE_KEYS.values()) + ")"
    )
    parsed_cols = with_pushdown_barrier(
        _pieces=f"""CASE WHEN _usual THEN split({raw}, '"') END""",
        _object="_other",
        syntax_fault="CASE WHEN NOT _usual AND _other IS NULL THEN if(_text IS NULL, 'bad_utf8', 'bad_json') END",
    )
    canonical_values = wire.canonical_json_values("_pieces")
    return (
        records.withColumn("_usual", wire.is_canonical_json(raw))
        .withColumn("_text", F.when(F.expr("NOT _usual"), wire.decode_utf8(raw)))
        .withColumn(
            "_other", F.when(F.expr("_text IS NOT NULL"), wire.parse_flow_json("_text"))
        )
        .select("*", parsed_cols)
        .selectExpr(
            *records.columns,
            *[
                f"if(_pieces IS NULL, _object.{name}, {canonical_values[name]}) AS {name}"
                for name in FLOW_FIELDS
            ],
            "syntax_fault",
            f"coalesce(array_except({expected_keys}, _object.keys), array()) AS missing_keys",
            f"coalesce(array_except(_object.keys, {expected_keys}), array()) AS extra_keys",
        )
    )


def parse_flows(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the twelve typed flow columns and ``reject_reason`` (the first validation error, or null) to every record.

    ``payload`` names a binary or string column. The flow columns of a rejected record are undefined.
    """
    return _validate(
        decode_flows(records, payload), records.columns, "size(extra_keys) > 0"
    )


def parse_archived_flows(messages: DataFrame) -> DataFrame:
    """Parse archived messages like ``parse_flows``, but allow and ignore a ``publishTime`` key."""
    return _validate(
        decode_flows(messages),
        messages.columns,
        "size(array_remove(extra_keys, 'publishTime')) > 0",
    )


def repair_flows(records: DataFrame) -> DataFrame:
    """Parse like ``parse_flows``, but drop extra keys and normalize timestamps. Missing values are not imputed."""
    normalized = decode_flows(records).withColumns(
        {name: normalize_wire_time(name) for name in TIME_COLUMNS}
    )
    return _validate(normalized, records.columns, "false")


def _validate(
    decoded: DataFrame, passthrough_cols: Sequence[str], has_forbidden_keys: str
) -> DataFrame:
    with_timestamps = decoded.select(
        "*",
        with_pushdown_barrier(
            **{f"_{name}": parse_wire_time(name) for name in TIME_COLUMNS}
        ),
    )
    return with_timestamps.selectExpr(
        *passthrough_cols,
        *[
            f"_{name} AS {name}" if name in TIME_COLUMNS else name
            for name in FLOW_FIELDS
        ],
        f"""CASE WHEN syntax_fault IS NOT NULL THEN syntax_fault
                 WHEN size(missing_keys) > 0 OR {has_forbidden_keys} THEN 'bad_keys'
                 WHEN subscriber_id IS NULL THEN 'null_required'
                 WHEN _start_time IS NULL OR _end_time IS NULL THEN 'bad_time'
            END AS reject_reason""",
    )


def filter_valid_flows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reject_reason IS NULL").drop("reject_reason")


def filter_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records that ``filter_valid_flows`` excludes, with their reject reason and stage."""
    return (
        parsed.filter("reject_reason IS NOT NULL")
        .drop(*FLOW_FIELDS)
        .withColumn("stage", reject_stage())
    )


def reject_stage() -> Column:
    """Map ``reject_reason`` to its stage: ``json`` for wire-format errors, ``row`` for invalid values."""
    branches = " ".join(
        f"WHEN '{reason}' THEN '{stage}'" for reason, stage in REJECT_STAGES.items()
    )
    return F.expr(f"CASE reject_reason {branches} END")


def drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Keep the payload only for rejected records, which makes a parsed batch far cheaper to cache."""
    return parsed.withColumn(
        "payload", F.expr("CASE WHEN reject_reason IS NOT NULL THEN payload END")
    )
