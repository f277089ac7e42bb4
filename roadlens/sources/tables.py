"""Readers for the source tables.

Tables are Parquet files or folders named ``<name>.parquet`` under a data
folder.  CSV extracts with a header are read the same way with
:func:`read_csv_table`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens.sources.schemas import SCHEMAS

#: CSV as other tools write it: quotes inside a value are doubled, and backslashes are ordinary characters.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_source(data_dir: str, name: str) -> str:
    """A pattern that only this table's path matches.

    A stream takes a folder by its path but a single file only by a pattern,
    so this reads a table stored either way.
    """
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: int = 0) -> DataFrame:
    """Read one source table with its declared schema.

    Parquet splits at row-group boundaries, so a table stored as a few large
    row groups scans in a few tasks, and the text parsing every query starts
    with would run there.  ``spread`` redistributes the rows over so many
    partitions first; a table stored as many files (the usual layout at scale)
    doesn't need it.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return df.repartition(spread) if spread else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def read_csv_table(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read headed CSV, one file or a folder of them, without changing a value.

    ``schema`` is a declared schema or the name of a source table, whose
    columns must then stand in the header in this order; a value that doesn't
    fit its type is an error.  Without it types are inferred, which costs an
    extra pass over the files.
    """
    # Empty fields without quotes are read as ``nullValue``, which no quoted text may equal.
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, mode="FAILFAST", enforceSchema=False, nullValue="\0null\0")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(SCHEMAS[schema] if isinstance(schema, str) else schema).csv(path)
