"""Readers for the raw tables.

A table named ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a
folder of part files).  Reads are lazy; Catalyst prunes columns and pushes
filters into the scan of whatever the job finally uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Attribute access to the raw tables under one folder: ``Tables(spark, d).purchases``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)
