"""Quality profiles of the five raw sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.operators import profile as P
from roadlens.operators import standardise as ST
from roadlens.sources import SOURCE_TABLES, read_table
from roadlens.plans.standard_sql import geo_sql
from roadlens.sources.schemas import SCHEMAS


def _sources(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored columns of each raw source."""
    return P.union_all([P.shape(df, n) for n, df in _sources(spark, data_dir).items()])


def _column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.union_all([P.column_stats(df, n) for n, df in _sources(spark, data_dir).items()])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position, type and non-null count of every source column."""
    return _column_stats(spark, data_dir).select(
        "table_name", "column_name", F.col("position").cast("int"), "column_type", "non_null")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per source column (NaN counts as missing)."""
    return _column_stats(spark, data_dir).select("table_name", "column_name", "missing")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with gaps: missing count and percentage of the table's rows."""
    return _column_stats(spark, data_dir).filter(F.col("missing") > 0).select(
        "table_name", "column_name", "missing", (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("pct"))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows and first-column values
    that occur more than once."""
    names = (*SOURCE_TABLES, "score_requests", "gazetteer")
    frames = []
    for name, df in _sources(spark, data_dir, names).items():
        first = df.columns[0]
        # Distinct rows with their copies, then per first-column value, then
        # one total: three aggregations in a chain, no join.
        copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        per_key = copies.groupBy(F.col(f"`{first}`")).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_d"))
        frames.append(per_key.agg(
            F.sum("_rows").alias("rows"), F.sum("_d").alias("distinct_rows"),
            F.count_if(F.col("_rows") > 1).alias("first_key_repeats"),
        ).select(
            F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("repeated"),
            F.col("first_key_repeats").cast("bigint").alias("first_key_repeats")))
    return P.union_all(frames)


def source_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, lon, lat) of every source row, as each standardise
    query reads the position."""
    src = _sources(spark, data_dir)
    parts = [
        src["tmc_counts"].select(F.lit("tmc_counts").alias("table_name"),
                                 F.col("longitude").alias("lon"), F.col("latitude").alias("lat")),
        ST.with_geojson_point(src["era5_hourly"].select("geo"), "geo").select(
            F.lit("era5_hourly").alias("table_name"), "lon", "lat"),
        src["station_hourly"].select(F.lit("station_hourly").alias("table_name"),
                                     F.col("x").alias("lon"), F.col("y").alias("lat")),
        ST.with_geojson_point(src["ksi_persons"].select("geometry"), "geometry").select(
            F.lit("ksi_persons").alias("table_name"), "lon", "lat"),
        src["police_collisions"].select(F.lit("police_collisions").alias("table_name"),
                                        F.col("x").alias("lon"), F.col("y").alias("lat")),
    ]
    return P.union_all(parts)


def distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (lon, lat) per source with their row counts; NULL is a value."""
    return source_positions(spark, data_dir).groupBy("table_name", "lon", "lat").agg(
        F.count(F.lit(1)).alias("rows"))


def position_sample(spark: SparkSession, data_dir: str, size: int = 25, seed: int = 42) -> DataFrame:
    """A repeatable sample of up to ``size`` distinct positions per source."""
    pos = distinct_positions(spark, data_dir).select("table_name", "lon", "lat")
    return P.seeded_sample(pos, "table_name", ["lon", "lat"], size, seed)


def record_preview(spark: SparkSession, data_dir: str, max_rows: int = 10, max_cols: int = 10) -> DataFrame:
    """First non-empty rows of each source as (row_no, column, value) text,
    the first ``max_cols`` columns only, with the count of hidden columns."""
    frames = []
    for name, df in _sources(spark, data_dir).items():
        cols = df.columns
        shown = cols[:max_cols]
        text = [F.col(f"`{c}`").cast("string") for c in cols]
        non_empty = df.filter(reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNotNull() for c in cols]))
        order = [F.asc_nulls_first(F.col(f"`{cols[0]}`"))] + [F.asc_nulls_first(t) for t in text]
        top = P.first_rows(non_empty, max_rows, order)
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in shown])
        frames.append(top.select(
            F.lit(name).alias("table_name"), F.col("row_no").cast("int").alias("row_no"),
            F.explode(entries).alias("e"), F.lit(max(0, len(cols) - max_cols)).alias("hidden"),
        ).select("table_name", "row_no", "e.column_name", "e.value", "hidden"))
    return P.union_all(frames)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile of all five sources: per column type, rows, non-null,
    missing and distinct values, and each table's distinct positions."""
    distinct = P.union_all([P.distinct_values(df, n) for n, df in _sources(spark, data_dir).items()])
    stats = _column_stats(spark, data_dir).join(distinct, ["table_name", "column_name"])
    positions = distinct_positions(spark, data_dir).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("distinct_positions"))
    return stats.join(positions, "table_name", "left").select(
        "table_name", "column_name", "column_type", "rows", "non_null", "missing", "distinct_values",
        F.coalesce("distinct_positions", F.lit(0)).cast("bigint").alias("distinct_positions"))



# The same rules in DuckDB SQL (raw tables as views), which the tests run, generated from the declared
# schemas: one UNION ALL branch per (table, column).

_DUCK_FLOAT = ("double", "float")


def _column_branches(value_sql) -> str:
    parts = []
    for table in SOURCE_TABLES:
        for i, field in enumerate(SCHEMAS[table].fields):
            parts.append(value_sql(table, i, field.name, field.dataType.simpleString()))
    return "\nUNION ALL\n".join(parts)


def _missing_sql(c: str, t: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if t in _DUCK_FLOAT else f"{c} IS NULL"


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, {len(SCHEMAS[t].fields)} AS columns FROM {t}"
    for t in SOURCE_TABLES
)

COLUMN_PROFILE_SQL = _column_branches(
    lambda t, i, c, ty: f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
                        f"'{ty}' AS column_type, CAST(count(\"{c}\") AS BIGINT) AS non_null FROM {t}")

NULL_COUNTS_SQL = _column_branches(
    lambda t, i, c, ty: f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                        f"CAST(count(*) FILTER (WHERE {_missing_sql(chr(34) + c + chr(34), ty)}) AS BIGINT) AS missing "
                        f"FROM {t}")

MISSING_VALUE_REPORT_SQL = "SELECT * FROM (" + _column_branches(
    lambda t, i, c, ty: f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                        f"CAST(count(*) FILTER (WHERE {_missing_sql(chr(34) + c + chr(34), ty)}) AS BIGINT) AS missing, "
                        f"100.0 * count(*) FILTER (WHERE {_missing_sql(chr(34) + c + chr(34), ty)}) / count(*) AS pct "
                        f"FROM {t}") + ") WHERE missing > 0"

_DUP_TABLES = (*SOURCE_TABLES, "score_requests", "gazetteer")
EXACT_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated,
       CAST((SELECT count(*) FROM (SELECT {SCHEMAS[t].fields[0].name} FROM {t} GROUP BY 1 HAVING count(*) > 1))
            AS BIGINT) AS first_key_repeats"""
    for t in _DUP_TABLES
)

_POSITIONS = f"""pos AS (
  SELECT 'tmc_counts' AS table_name, longitude AS lon, latitude AS lat FROM tmc_counts
  UNION ALL SELECT 'era5_hourly', {geo_sql('geo', 0)}, {geo_sql('geo', 1)} FROM era5_hourly
  UNION ALL SELECT 'station_hourly', x, y FROM station_hourly
  UNION ALL SELECT 'ksi_persons', {geo_sql('geometry', 0)}, {geo_sql('geometry', 1)} FROM ksi_persons
  UNION ALL SELECT 'police_collisions', x, y FROM police_collisions)"""

DISTINCT_POSITIONS_SQL = f"WITH {_POSITIONS}\nSELECT table_name, lon, lat, CAST(count(*) AS BIGINT) AS rows FROM pos GROUP BY ALL"

SOURCE_PROFILE_SQL = f"WITH {_POSITIONS},\ndp AS (SELECT table_name, count(*) AS n FROM (SELECT DISTINCT * FROM pos) GROUP BY 1)\n" + \
    "SELECT s.*, CAST(COALESCE(dp.n, 0) AS BIGINT) AS distinct_positions FROM (" + _column_branches(
        lambda t, i, c, ty: f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS column_type, "
                            f"CAST(count(*) AS BIGINT) AS rows, CAST(count(\"{c}\") AS BIGINT) AS non_null, "
                            f"CAST(count(*) FILTER (WHERE {_missing_sql(chr(34) + c + chr(34), ty)}) AS BIGINT) AS missing, "
                            f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_values FROM {t}"
    ) + ") s LEFT JOIN dp USING (table_name)"
