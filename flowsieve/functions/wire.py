"""The wire format of a flow: one UTF-8 JSON object with twelve keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions import strict_json
from flowsieve.schemas import FLOW_FIELDS, LONG

# Maps column names to JSON keys, in the canonical order that producers usually write them.
WIRE_KEYS = {
    "subscriber_id": "subscriberId",
    "src_ip": "srcIP",
    "src_port": "srcPort",
    "dst_ip": "dstIP",
    "dst_port": "dstPort",
    "tx_bytes": "txBytes",
    "rx_bytes": "rxBytes",
    "start_time": "startTime",
    "end_time": "endTime",
    "tcp_flag": "tcpFlag",
    "protocol_name": "protocolName",
    "protocol_number": "protocolNumber",
}
INTEGER_KEYS = tuple(
    key for name, key in WIRE_KEYS.items() if FLOW_FIELDS[name] == LONG
)

_PLAIN_TEXT = r'"[#-~]*+"'
_BACKSLASH = r"'\\'"
_SHORT_INTEGER = r"-?(?:0|[1-9][0-9]{0,17})"


def encode_flow(fraction: bool = True) -> Column:
    """Serialize the twelve flow columns to a binary JSON payload, with explicit nulls and UTC timestamps."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss" + (".SSSSSS" if fraction else ""),
    }
    fields = ", ".join(f"{name} AS {key}" for name, key in WIRE_KEYS.items())
    return F.to_json(F.expr(f"struct({fields})"), options).cast("binary")


def decode_utf8(payload: str) -> Column:
    """Decode the payload to a string, or return null if it is not valid UTF-8."""
    return F.expr(f"try_validate_utf8(string({payload}))")


def is_canonical_json(text: str) -> Column:
    """Check that the text has its keys in canonical order, with unescaped ASCII strings and short integers.

    Nearly all traffic matches this fast path, which guarantees well-formed JSON and needs no JSON parser.
    """
    fields = [
        f'"{key}": ?{_SHORT_INTEGER if key in INTEGER_KEYS else _PLAIN_TEXT}'
        for key in WIRE_KEYS.values()
    ]
    pattern = r"^\{" + ", ?".join(fields) + r"\}\z"
    return F.expr(
        f"coalesce({text} RLIKE r'{pattern}' AND NOT contains({text}, {_BACKSLASH}), false)"
    )


def canonical_json_values(tokens: str) -> dict[str, str]:
    """Build SQL that extracts each column's value from canonical JSON that has been split on double quotes."""
    values, key_index = {}, 1
    for name, key in WIRE_KEYS.items():
        if key in INTEGER_KEYS:
            delimiter = "}" if len(values) == len(WIRE_KEYS) - 1 else ","
            digits = f"substr(substring_index(get({tokens}, {key_index + 1}), '{delimiter}', 1), 2)"
            values[name] = f"bigint({digits})"
            key_index += 2
        else:
            values[name] = f"get({tokens}, {key_index + 2})"
            key_index += 4
    return values


def parse_flow_json(text: str) -> Column:
    """Parse JSON into a struct of the twelve flow fields and the ``keys`` present, leaving timestamps as strings.

    Returns null unless the text is exactly one standard JSON object whose integer fields are 64-bit integers or null.
    """
    values = ", ".join(
        f"{strict_json.as_number(key, 'BIGINT') if key in INTEGER_KEYS else strict_json.as_text(key)} AS {name}"
        for name, key in WIRE_KEYS.items()
    )
    has_valid_types = " AND ".join(
        strict_json.is_number_or_null(key, "BIGINT") for key in INTEGER_KEYS
    )
    flow_sql = f"CASE WHEN {has_valid_types} THEN struct({values}, {strict_json.OBJECT_KEYS_SQL} AS keys) END"
    return strict_json.parse_json_object(text, list(WIRE_KEYS.values()), flow_sql)
