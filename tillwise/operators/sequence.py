"""Ordered scans per key (previous row, running count) that survive hot keys.

A window ``partitionBy(key).orderBy(time)`` puts every row of a key in one
task; a crawler or a heavy shopper holding a large share of the rows would
then stall or spill one task.  Here the window runs per (key, time bucket)
instead -- a bucket is a day or an hour, so a hot key spreads over as many
tasks as it has buckets -- and the scan is stitched across bucket borders
with a small per-bucket table:

* previous row: inside a bucket it is the window ``lag``; for a bucket's first
  row it is the last row of the key's previous non-empty bucket, taken from
  the per-bucket maxima (one row per key and bucket).
* running count of flagged rows: count inside the bucket plus the counts of
  all earlier buckets of the key (a running sum over the per-bucket table).

The per-bucket table has one row per key and bucket, so its window per key
holds at most the number of buckets in the time span.  The full rows are
shuffled once, by (key, bucket); the joins back to the per-bucket table keep
that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in cols]


def previous_in_order(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                      carry_cols: Sequence[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry_cols``: its value on the previous row of the key.

    Rows are ordered ascending by ``order_cols`` (a total order per key);
    ``bucket`` must be non-decreasing in that order (e.g. the day of the time).
    """
    keys, order_cols, carry_cols = list(keys), list(order_cols), list(carry_cols)
    b = df.withColumn("_bkt", bucket)
    w_local = Window.partitionBy(*keys, "_bkt").orderBy(*_asc(order_cols))
    local = b.select("*", F.row_number().over(w_local).alias("_rn_b"),
                     *[F.lag(c).over(w_local).alias(f"_lp_{c}") for c in carry_cols])
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c).alias(f"_c_{c}") for c in carry_cols])
    last = b.groupBy(*keys, "_bkt").agg(F.max(packed).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bkt")
    prev_bucket = last.select(*keys, "_bkt", F.lag("_last").over(w_b).alias("_pb"))
    joined = local.join(prev_bucket, keys + ["_bkt"], "left")
    out = joined
    for c in carry_cols:
        out = out.withColumn(prefix + c, F.when(F.col("_rn_b") == 1, F.col("_pb").getField(f"_c_{c}"))
                             .otherwise(F.col(f"_lp_{c}")))
    return out.drop("_bkt", "_rn_b", "_pb", *[f"_lp_{c}" for c in carry_cols])


def running_count(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], flag: Column,
                  bucket: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: number of rows with ``flag`` true among the key's rows up to this one."""
    keys, order_cols = list(keys), list(order_cols)
    b = df.withColumn("_bkt", bucket).withColumn("_flag", F.when(flag, 1).otherwise(0))
    w_local = (Window.partitionBy(*keys, "_bkt").orderBy(*_asc(order_cols))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumn("_local", F.sum("_flag").over(w_local))
    per_bucket = b.groupBy(*keys, "_bkt").agg(F.sum("_flag").alias("_nb"))
    w_b = (Window.partitionBy(*keys).orderBy("_bkt")
           .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select(*keys, "_bkt", F.coalesce(F.sum("_nb").over(w_b), F.lit(0)).alias("_off"))
    out = local.join(offsets, keys + ["_bkt"], "left")
    return (out.withColumn(out_col, (F.col("_off") + F.col("_local")).cast("int"))
               .drop("_bkt", "_flag", "_local", "_off"))


def last_flagged_so_far(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], flag: Column,
                        carry: Column, bucket: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: ``carry`` of the latest row with ``flag`` at or before this row, per key.

    ``carry`` is usually a struct (time, value).  Rows are ordered ascending
    by ``order_cols``; ``bucket`` must be non-decreasing in that order.
    """
    keys, order_cols = list(keys), list(order_cols)
    b = df.withColumn("_bkt", bucket).withColumn("_cv", F.when(flag, carry))
    w_local = (Window.partitionBy(*keys, "_bkt").orderBy(*_asc(order_cols))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumn("_lv", F.last("_cv", ignorenulls=True).over(w_local))
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], F.col("_cv").alias("_v"))
    per_bucket = b.groupBy(*keys, "_bkt").agg(F.max(F.when(F.col("_cv").isNotNull(), packed)).alias("_m"))
    w_b = (Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(*keys, "_bkt",
                                F.last(F.col("_m").getField("_v"), ignorenulls=True).over(w_b).alias("_pv"))
    out = local.join(carried, keys + ["_bkt"], "left")
    return out.withColumn(out_col, F.coalesce("_lv", "_pv")).drop("_bkt", "_cv", "_lv", "_pv")
