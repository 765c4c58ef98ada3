"""Picking one row per key from feeds with revisions and resent copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence, ) -> DataFrame:
    """Keep, per key, the row that sorts first under ``order_by`` (pass descending columns for latest).

    Planned as a window with ``row_number() = 1``; Spark turns this into a
    group limit that keeps only the top row per key on the map side before the
    shuffle, so resent copies and superseded revisions are dropped early.
    Rows tied on the whole order must be exact copies (the feeds promise it).
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                  value_cols: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the smallest ``order_cols`` tuple.

    Planned as a hash aggregation of ``min(struct(order..., values...))``, so a
    key holding a large share of the rows is combined map-side in every task
    instead of landing whole in one task.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in order_cols],
                      *[F.col(c).alias(c) for c in value_cols if c not in order_cols])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return agg.select(*keys, *[F.col("_first").getField(c).alias(c)
                               for c in list(order_cols) + [v for v in value_cols if v not in order_cols]])


def last_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                 value_cols: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the largest ``order_cols`` tuple (map-side combined)."""
    packed = F.struct(*[F.col(c).alias(c) for c in order_cols],
                      *[F.col(c).alias(c) for c in value_cols if c not in order_cols])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return agg.select(*keys, *[F.col("_last").getField(c).alias(c)
                               for c in list(order_cols) + [v for v in value_cols if v not in order_cols]])
