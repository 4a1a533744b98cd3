"""Column expressions for IPv4 addresses and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_ipv4(address: str) -> Column:
    """Check for a valid dotted-decimal IPv4 address without leading zeros or spaces. Null input returns null."""
    return F.expr(f"{address} RLIKE r'{_IPV4}'")


def ipv4_octets(address: str) -> Column:
    """Split an address into four octet strings, or return null if it is not valid IPv4."""
    return F.when(is_ipv4(address), F.split(F.expr(address), r"\."))


def ipv4_to_long(octets: str) -> Column:
    """Convert the output of ``ipv4_octets`` to the address's 32-bit numeric value."""
    terms = [
        f"shiftleft(bigint(get({octets}, {position})), {shift})"
        for position, shift in enumerate(_OCTET_SHIFTS)
    ]
    return F.expr(" + ".join(terms))


def long_to_ipv4(ip_long: str) -> Column:
    return F.concat_ws(
        ".",
        *[
            F.expr(f"string(shiftright({ip_long}, {shift}) & 255)")
            for shift in _OCTET_SHIFTS
        ],
    )


def haversine_km(src: str, dst: str) -> Column:
    """Compute the haversine distance between two non-null structs with ``latitude`` and ``longitude`` in degrees."""
    lat_term, lon_term = (
        f"pow(sin(radians({dst}.{axis} - {src}.{axis}) / 2), 2)"
        for axis in ("latitude", "longitude")
    )
    haversine = f"{lat_term} + cos(radians({src}.latitude)) * cos(radians({dst}.latitude)) * {lon_term}"
    return F.expr(
        f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(greatest({haversine}, 0D), 1D)))"
    )
