"""Positions and ranks in a total order without funnelling a group into one task.

``Window.orderBy`` without a partition (a global rank) or a window partitioned
by a huge group (a percentile over a third of the rows) sends the whole group
to a single task.  Here the rows are instead sorted by a range-partitioned
sort, which splits even one group over many tasks, and the position of a row
is its partition's offset plus its place inside the partition:

1. ``orderBy(group, order)`` -> range shuffle; rows tagged with
   ``monotonically_increasing_id`` (partition index in the high bits, row in
   partition in the low bits);
2. the tagged rows are checkpointed so both uses below see the same ids;
3. rows per partition (one row per partition) -> running offsets, broadcast;
4. per group, its first global index (grouped aggregate) is subtracted.

Ties ranked ``min`` share the position of their first row, found by a grouped
``min`` over (group, order values), which combines map-side even for a value
held by a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _sort_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_positions(df: DataFrame, order: Sequence, group_cols: Sequence[str] = (),
                      tie_cols: Sequence[str] | None = None, out_col: str = "position") -> DataFrame:
    """Add ``out_col``: 1-based position of each row in ``order`` within its group.

    ``order`` holds column names or sort expressions (``F.col(x).desc()``).
    With ``tie_cols`` given, rows equal on those columns (within the group)
    share the smallest position among them (``rank()`` semantics); otherwise
    the order must be total and positions are unique (``row_number()``).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    group_cols = list(group_cols)
    sort_exprs = [F.col(g) for g in group_cols] + [_sort_col(o) for o in order]
    tagged = (df.orderBy(*sort_exprs)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sort: bounded by the partition count.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    idx = tagged.join(F.broadcast(offsets), part == F.col("_part")).select(
        *df.columns,
        (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).alias("_gidx"))
    # Structs with null fields are equal to each other, so rows with null keys survive the joins.
    if group_cols:
        idx = idx.withColumn("_g", F.struct(*group_cols))
        idx = idx.join(idx.groupBy("_g").agg(F.min("_gidx").alias("_gstart")), "_g").drop("_g")
    else:
        idx = idx.withColumn("_gstart", F.lit(0).cast("long"))
    if tie_cols is not None:
        idx = idx.withColumn("_t", F.struct(*group_cols, *tie_cols))
        firsts = idx.groupBy("_t").agg(F.min("_gidx").alias("_tfirst"))
        idx = idx.join(firsts, "_t").withColumn("_gidx", F.col("_tfirst")).drop("_t", "_tfirst")
    return (idx.withColumn(out_col, F.col("_gidx") - F.col("_gstart") + 1)
               .drop("_gidx", "_gstart"))


def values_at_ranks(df: DataFrame, value_col: str, group_cols: Sequence[str],
                    ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Exact values at given ranks (1-based, ascending) per group, without sorting whole groups.

    ``ranks`` maps an output name to the rank as a function of the group's row count.
    Null values are left out; a null group key is a group.

    Rows are first counted per distinct value, combined map-side, so a value on a
    third of the rows is a single row from there on.  The distinct values are range-partitioned, which
    splits a large group over many tasks.  Sums per partition tell which
    partition holds each rank, and only that one is searched.
    Returns group columns, ``n`` and one column per name.
    """
    checkpoint_dir(df.sparkSession)
    # Structs with null fields are equal to each other, so null group keys survive the joins.
    group = F.struct(*group_cols, F.lit(0).alias("_all"))
    values = (df.select(group.alias("_g"), F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull())
              .groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
              .repartitionByRange("_g", "_v").withColumn("_part", F.spark_partition_id()).checkpoint())
    # One row per group and partition that holds some of it.
    parts = values.groupBy("_g", "_part").agg(F.sum("_c").alias("_here"))
    before = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_here").over(before), F.lit(0)))
    parts = parts.withColumn("n", F.sum("_here").over(Window.partitionBy("_g")))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("_name"), rank(F.col("n")).cast("long").alias("_k"))
                                 for name, rank in ranks.items()]))
    targets = parts.select("*", wanted.alias("_t")).select("_g", "_part", "_before", "n", "_t.*")
    targets = targets.filter((F.col("_k") > F.col("_before")) & (F.col("_k") <= F.col("_before") + F.col("_here")))
    so_far = Window.partitionBy("_g", "_name").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = values.join(targets, ["_g", "_part"]).withColumn("_upto", F.col("_before") + F.sum("_c").over(so_far))
    found = found.filter((F.col("_k") <= F.col("_upto")) & (F.col("_k") > F.col("_upto") - F.col("_c")))
    wide = found.groupBy("_g").agg(F.first("n").alias("n"), *[
        F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in ranks])
    return wide.select(*[F.col("_g").getField(c).alias(c) for c in group_cols], "n", *ranks)


def nearest_rank_percentiles(df: DataFrame, value_col: str, group_cols: Sequence[str],
                             fractions: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the value at position ceil(p * n).

    Returns group columns, ``n`` and one column per entry of ``fractions``.
    """
    ranks = {name: (lambda n, p=p: F.ceil(F.lit(p) * n)) for name, p in fractions.items()}
    return values_at_ranks(df, value_col, group_cols, ranks)


def exact_medians(df: DataFrame, value_col: str, group_cols: Sequence[str],
                  out_col: str = "median") -> DataFrame:
    """Exact median per group: the middle value, mean of the two middle ones for even counts."""
    ranks = {"_lo_mid": lambda n: F.floor((n + 1) / 2), "_hi_mid": lambda n: F.ceil((n + 1) / 2)}
    out = values_at_ranks(df, value_col, group_cols, ranks)
    return out.select(*group_cols, "n", ((F.col("_lo_mid").cast("double") + F.col("_hi_mid").cast("double")) / 2)
                      .alias(out_col))
