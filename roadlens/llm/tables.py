"""Reading the text tables, and keeping intermediate results on shared storage."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from roadlens.session import checkpoint_root
from roadlens.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A text table with the columns that its files hold."""
    return spark.read.parquet(table_path(data_dir, name))


def working_columns(*names: str) -> Callable:
    """Lets an operator use ``names`` for columns of its own.

    Columns of its first argument that bear such a name get another one while
    the operator works, and their own again in its result.
    """
    taken = {name.lower() for name in names}

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(df: DataFrame, *args, **kwargs) -> DataFrame:
            aside = {c: f"set aside {i}" for i, c in enumerate(df.columns) if c.lower() in taken}
            if not aside:
                return operator(df, *args, **kwargs)

            def renamed(value):
                return aside.get(value, value) if isinstance(value, str) else value

            result = operator(df.withColumnsRenamed(aside), *map(renamed, args), **{k: renamed(v) for k, v in kwargs.items()})
            return result.withColumnsRenamed({new: old for old, new in aside.items()})

        return run

    return decorate


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    What is built on the result starts from these files, so a lost executor
    costs one read and not the work that made them.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
