"""Point geometry: GeoJSON extraction, coordinate keys, great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

EARTH_RADIUS_KM = 6371.0

_POINT_SCHEMA = "struct<coordinates: array<double>>"
# Strict JSON: single quotes are not JSON.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The canonical point layout, which is certainly valid JSON, is read with
# cheap string functions; anything else goes through the full JSON parser.
_POINT_PREFIX = '{"type":"Point","coordinates":['
_POINT_SUFFIX = "]}"
_NUM = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_TWO_NUMBERS = "^" + _NUM + "," + _NUM + "$"


def geojson_coordinates(text: Column | str) -> Column:
    """The ``coordinates`` array of a GeoJSON text as array<double>, or NULL."""
    c = _col(text)
    start = len(_POINT_PREFIX) + 1
    inner = F.substring(c, F.lit(start), F.length(c) - F.lit(len(_POINT_PREFIX) + len(_POINT_SUFFIX)))
    canonical = c.startswith(_POINT_PREFIX) & c.endswith(_POINT_SUFFIX) & inner.rlike(_TWO_NUMBERS)
    fast = F.transform(F.split(inner, ","), lambda x: x.try_cast("double"))
    slow = F.from_json(c, _POINT_SCHEMA, _JSON_OPTIONS).getField("coordinates")
    return F.when(canonical, fast).otherwise(slow)



def round_half_even(c: Column | str, digits: int = 3) -> Column:
    """Round to ``digits`` decimals, exact halves to even (as NumPy does)."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points in degrees.

    The ``asin`` argument is clamped to 1 so that rounding cannot give NaN; a
    missing coordinate still gives NULL.
    """
    la1, lo1, la2, lo2 = (_col(x) for x in (lat1, lon1, lat2, lon2))
    s_lat = F.sin(F.radians(la2 - la1) / 2)
    s_lon = F.sin(F.radians(lo2 - lo1) / 2)
    a = s_lat * s_lat + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * s_lon * s_lon
    root = F.sqrt(a)
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(radius_km) * (F.lit(2.0) * F.asin(root))
