"""Weather conversions, congestion labels and display text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Congestion classes in the alphabetical order that gives their codes.
CONGESTION_LEVELS = ("High", "Low", "Medium")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)


def kelvin_to_celsius(k: Column | str) -> Column:
    """Kelvin to degrees Celsius; NaN and NULL give NULL."""
    return nan_to_null(k) - 273.15


def wind_speed(u: Column | str, v: Column | str) -> Column:
    """Magnitude of the two wind components; NULL if either is NULL."""
    uu, vv = _col(u), _col(v)
    return F.sqrt(uu * uu + vv * vv)


def congestion_level(volume: Column | str, include_lowest: bool = False) -> Column:
    """(0, 50] Low, (50, 100] Medium, above 100 High; zero, negative or NULL
    gives NULL (``include_lowest`` also labels 0 as Low)."""
    v = nan_to_null(_col(volume).cast("double"))
    low_edge = (v >= 0) if include_lowest else (v > 0)
    return (
        F.when(v > 100, F.lit("High"))
        .when(v > 50, F.lit("Medium"))
        .when(low_edge, F.lit("Low"))
    )


def fixed_decimals(x: Column | str, decimals: int) -> Column:
    """``x`` written with a fixed number of decimals, halves to even on the
    binary value, no grouping, ``-0.0`` kept; NaN and infinities as ``nan``,
    ``inf`` and ``-inf``."""
    c = _col(x)
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    formatted = F.call_function("format_number", c, F.lit(pattern))
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .otherwise(formatted)
    )


def weather_summary(temp_c: Column | str) -> Column:
    """``Unknown`` for a missing temperature; otherwise Snowy (<= 0), Sunny
    (>= 20) or Rainy, then the temperature to one decimal: ``Rainy, 9.5°C``."""
    t = nan_to_null(temp_c)
    band = F.when(t <= 0, F.lit("Snowy")).when(t >= 20, F.lit("Sunny")).otherwise(F.lit("Rainy"))
    return F.when(t.isNull(), F.lit("Unknown")).otherwise(
        F.concat(band, F.lit(", "), fixed_decimals(t, 1), F.lit("°C"))
    )


def weather_band(summary: Column | str) -> Column:
    """The text of a weather summary before its first comma."""
    return F.substring_index(_col(summary), ",", 1)


def level_from_code(code: Column | str) -> Column:
    """0 High, 1 Low, 2 Medium, anything else ``Unknown``."""
    c = _col(code)
    decoded = F.when(c == 0, F.lit("High")).when(c == 1, F.lit("Low")).when(c == 2, F.lit("Medium"))
    return F.coalesce(decoded, F.lit("Unknown"))


def marker_colour(level: Column | str) -> Column:
    """Map colour of a congestion level: Low green, Medium orange, High red,
    anything else blue."""
    lv = _col(level)
    return (
        F.when(lv == "Low", F.lit("green"))
        .when(lv == "Medium", F.lit("orange"))
        .when(lv == "High", F.lit("red"))
        .otherwise(F.lit("blue"))
    )


def prediction_text(volume: Column | str, level: Column | str) -> Column:
    """``Traffic Volume: 123.46, Congestion: High``."""
    return F.concat(
        F.lit("Traffic Volume: "), fixed_decimals(volume, 2), F.lit(", Congestion: "), F.coalesce(_col(level), F.lit("None"))
    )
