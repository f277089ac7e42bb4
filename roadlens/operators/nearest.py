"""Pairs within a radius and the nearest point, without an all-pairs join.

Joining counts to weather on the hour alone builds every same-hour pair.  Here
both sides also carry a grid cell of the sphere: the probe side (counts) gets
the one cell it lies in, the point side (weather) is copied into every cell
that could hold a probe within ``max_km``.  An equi-join on (hour, cell) then
yields each candidate pair exactly once, and the exact haversine filter keeps
the true pairs.  The cell bound is exact on the sphere (it uses the spherical
cap's longitude half-width at the cap's highest latitude), wraps at 180
degrees and degrades to "every longitude cell" next to a pole.

Probe rows of one time and place have the same nearest point, so it is looked
up once for each time and place and joined back to the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from roadlens.functions.spatial import EARTH_RADIUS_KM, haversine_km

_CELL_LAT = "_cell_lat"
_CELL_LON = "_cell_lon"
_MARGIN_DEG = 1e-9


class CellGrid:
    """Square cells in degrees, ``cells_per_radius`` radii on a side."""

    def __init__(self, max_km: float, radius_km: float = EARTH_RADIUS_KM, radii_per_cell: float = 2.0):
        self.max_km = float(max_km)
        self.radius_km = float(radius_km)
        self.reach_deg = math.degrees(self.max_km / self.radius_km)
        self.n_lon = max(1, math.ceil(360.0 / (radii_per_cell * self.reach_deg)))
        self.width = 360.0 / self.n_lon
        self.sin_reach = math.sin(self.max_km / self.radius_km)

    def lat_cell(self, lat: Column) -> Column:
        return F.floor((lat + 90.0) / self.width)

    def lon_cell(self, lon: Column) -> Column:
        return F.pmod(F.floor((lon + 180.0) / self.width), F.lit(self.n_lon))

    def home(self, df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
        """Add the single cell each row lies in."""
        return df.withColumns({
            _CELL_LAT: self.lat_cell(F.col(lat)),
            _CELL_LON: self.lon_cell(F.col(lon)),
        })

    def reach(self, df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
        """Copy each row into every cell that may hold a point within reach."""
        la, lo = F.col(lat), F.col(lon)
        pad = self.reach_deg + _MARGIN_DEG
        lat_cells = F.sequence(self.lat_cell(la - pad), self.lat_cell(la + pad))
        top = F.least(F.abs(la) + pad, F.lit(90.0))
        cos_top = F.cos(F.radians(top))
        polar = cos_top <= self.sin_reach
        half_width = F.degrees(F.asin(F.lit(self.sin_reach) / cos_top)) + _MARGIN_DEG
        first = F.floor((lo + 180.0 - half_width) / self.width)
        last = F.floor((lo + 180.0 + half_width) / self.width)
        near_cells = F.transform(F.sequence(first, last), lambda c: F.pmod(c, F.lit(self.n_lon)))
        all_cells = F.sequence(F.lit(0).cast("bigint"), F.lit(self.n_lon - 1).cast("bigint"))
        lon_cells = F.array_distinct(F.when(polar, all_cells).otherwise(near_cells))
        return (
            df.withColumn(_CELL_LAT, F.explode(lat_cells))
            .withColumn(_CELL_LON, F.explode(lon_cells))
        )


def reckoned_once(df: DataFrame) -> DataFrame:
    """The same rows, whose columns later filters take as they are.

    Otherwise a filter on parsed text moves below the parsing and does it
    again, once for each mention.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _prefixed(df: DataFrame, cols: list[str], prefix: str) -> list[Column]:
    return [F.col(c).alias(prefix + c) for c in cols]


def candidate_pairs(
    probes: DataFrame,
    points: DataFrame,
    max_km: float = 2.0,
    time_col: str = "timestamp",
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Every (probe row, point row) of the same ``time_col`` within ``max_km``.

    Both inputs need ``time_col``, ``lat`` and ``lon``; rows where any is NULL
    take no part.  Probe columns come out prefixed ``p_``, point columns
    ``q_``, plus ``distance_km``.  Probe duplicates are kept.  The result also
    carries the probe's cell columns, which the caller may group on.
    """
    grid = CellGrid(max_km, radius_km)
    keep = F.col(time_col).isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    p_cols, q_cols = probes.columns, points.columns
    left = grid.home(reckoned_once(probes).filter(keep)).select(
        *_prefixed(probes, p_cols, "p_"), F.col(_CELL_LAT), F.col(_CELL_LON)
    )
    right = grid.reach(points.filter(keep)).select(
        *_prefixed(points, q_cols, "q_"), F.col(_CELL_LAT), F.col(_CELL_LON)
    )
    joined = left.join(
        right,
        (left["p_" + time_col] == right["q_" + time_col])
        & (left[_CELL_LAT] == right[_CELL_LAT])
        & (left[_CELL_LON] == right[_CELL_LON]),
        "inner",
    ).select(left["*"], *[right["q_" + c] for c in q_cols])
    dist = haversine_km("p_lat", "p_lon", "q_lat", "q_lon", radius_km)
    return joined.withColumn("distance_km", dist).filter(F.col("distance_km") <= max_km)


def nearest_point(
    probes: DataFrame,
    points: DataFrame,
    point_key: str,
    point_payload: list[str],
    max_km: float = 2.0,
    time_col: str = "timestamp",
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """For each probe row, the nearest same-time point within ``max_km``.

    ``points`` should hold distinct rows, one per (``point_key``, time).  Ties
    in distance go to the lower ``point_key``.  Probe rows without a candidate
    are dropped; exact duplicate probe rows give duplicate output rows.
    Output: the probe's columns, ``point_key``, ``distance_km``,
    ``candidates`` (distinct points within reach) and ``point_payload``.
    """
    probes = reckoned_once(probes)
    place = [time_col, "lat", "lon"]
    pairs = candidate_pairs(probes.select(*place).distinct(), points, max_km, time_col, radius_km)
    best = F.min(F.struct(
        F.col("distance_km").alias("d"),
        F.col("q_" + point_key).alias("k"),
        *[F.col("q_" + c).alias(c) for c in point_payload],
    ))
    # With the join's keys among its own, the aggregate needs no further shuffle.
    found = pairs.groupBy(_CELL_LAT, _CELL_LON, *["p_" + c for c in place]).agg(
        best.alias("_best"),
        F.size(F.collect_set("q_" + point_key)).alias("_candidates"),
    ).select(*[F.col("p_" + c).alias(c) for c in place], "_best", "_candidates")
    return probes.join(found, place).select(
        *probes.columns,
        F.col("_best.k").alias(point_key),
        F.col("_best.d").alias("distance_km"),
        F.col("_candidates").cast("bigint").alias("candidates"),
        *[F.col("_best." + c).alias(c) for c in point_payload],
    )
