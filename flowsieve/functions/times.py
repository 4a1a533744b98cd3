"""UTC timestamp arithmetic with microsecond precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

DURATION_MICROS = "(unix_micros(end_time) - unix_micros(start_time))"

# Wire timestamp format: no time zone, optional leading zeros after the year, up to six fractional digits.
WIRE_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?\z"


def _floored_micros(timestamp: str, seconds: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {seconds * MICROS_PER_SECOND}L))"


def floor_time(timestamp: str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned, half-open window of length ``seconds``."""
    return F.expr(f"timestamp_micros({_floored_micros(timestamp, seconds)})")


def period_number(timestamp: str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing ``timestamp``; negative before the epoch."""
    return F.expr(
        f"{_floored_micros(timestamp, seconds)} DIV {seconds * MICROS_PER_SECOND}L"
    )


def utc_date(timestamp: str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def add_seconds(timestamp: str, seconds: int | str) -> Column:
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * {MICROS_PER_SECOND}L)"
    )


def seconds_between(start: str, end: str) -> Column:
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}D")


def flow_duration() -> Column:
    """Return ``end_time - start_time`` in seconds, possibly fractional or negative, or null if either is null."""
    return seconds_between("start_time", "end_time")


def epoch_seconds(timestamp: str) -> Column:
    return F.expr(f"unix_micros({timestamp}) / {MICROS_PER_SECOND}D")


def from_epoch_seconds(seconds: str) -> Column:
    """Convert fractional epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return F.expr(f"timestamp_micros(bigint(rint(({seconds}) * {MICROS_PER_SECOND}D)))")


def parse_wire_time(text: str) -> Column:
    """Parse a wire timestamp as UTC, returning null for any other format or an invalid date."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{WIRE_TIME_PATTERN}' THEN try_cast(concat({text}, 'Z') AS TIMESTAMP_LTZ) END"
    )


def normalize_wire_time(text: str) -> Column:
    """Fix common wire timestamp format errors: a space instead of ``T``, a trailing ``Z``, excess fractional digits."""
    with_separator = F.regexp_replace(F.expr(text), r"^(\d{4}-\d\d?-\d\d?) ", "$1T")
    without_zone = F.regexp_replace(with_separator, r"Z\z", "")
    return F.regexp_replace(without_zone, r"(\.\d{6})\d+\z", "$1")


def format_wire_time(timestamp: str, fraction: bool = True) -> Column:
    """Format a timestamp as ``2024-03-03T23:41:07.000000`` in UTC, truncated to seconds if ``fraction`` is false."""
    utc_ntz = (
        f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )
    whole_seconds = f"replace(string({utc_ntz}), ' ', 'T')"
    micros = (
        f"lpad(string(pmod(unix_micros({timestamp}), {MICROS_PER_SECOND})), 6, '0')"
    )
    return F.expr(
        f"concat({whole_seconds}, '.', {micros})" if fraction else whole_seconds
    )
