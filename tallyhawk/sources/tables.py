"""Read the raw tables of a data folder with their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhawk import schemas
from tallyhawk.session import path_exists


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``base_dir``; known tables use their explicit schema.

    A known table that doesn't exist (yet) has no rows.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        if not path_exists(spark, table_path(base_dir, name)):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
