"""Writing job outputs as Parquet tables.

Tables are written under a target folder, one sub-folder per table.  With
``replace_partitions`` only the partitions present in the new data are
overwritten (dynamic partition overwrite), which is how marts refresh just
the dates that changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import output_root


def table_location(spark: SparkSession, name: str, target_dir: str | None = None) -> str:
    root = (target_dir or output_root(spark)).rstrip("/")
    return f"{root}/{name}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                replace_partitions: bool = False) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Stated either way, so that a session's default can't leave old partitions in a full rewrite.
    writer.option("partitionOverwriteMode", "dynamic" if replace_partitions else "static").parquet(path)


def read_back(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a written table with its columns in the declared order."""
    return spark.read.parquet(path).select(*columns)
