"""As-of lookups: the value in force at a point in time.

Spark has no as-of join, so two shapes are used depending on the grain:

* day grain (exchange rates): the small reference table is expanded to one row
  per key and calendar day with the last value carried forward, and facts
  equi-join on (key, day) -- an O(1) hash probe per fact row.
* timestamp grain (price history): the reference table becomes validity
  intervals ``[valid_from, next valid_from)`` and facts join on the key with a
  range condition; every fact row matches at most one interval.

Both reference tables have a fixed size that does not grow with the facts, so
they are broadcast behind a row-count check and the large side never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.sizing import bounded_broadcast

MAX_BROADCAST_ROWS = 2_000_000


def carry_forward_daily(ref: DataFrame, by: Sequence[str], date_col: str, value_col: str,
                        start=None, end=None) -> DataFrame:
    """One row per ``by`` key and calendar day with the latest value on or before that day.

    The calendar of each key runs from ``start`` (default: its first date) to
    ``end`` (default: its last date).  Adds ``is_filled``: no row on that exact day.
    Rows of the result: keys times days, independent of any fact table.
    """
    bounds = ref.groupBy(*by).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    lo = F.lit(start).cast("date") if start is not None else F.col("_lo")
    hi = F.lit(end).cast("date") if end is not None else F.col("_hi")
    days = bounds.select(*by, F.explode(F.sequence(lo, hi)).alias(date_col))
    exact = ref.select(*by, date_col, F.col(value_col).alias("_v"))
    w = (Window.partitionBy(*by).orderBy(date_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Keys before the calendar start still seed the carried value.
    if start is not None:
        seed = (ref.filter(F.col(date_col) < lo)
                   .groupBy(*by).agg(F.max_by(value_col, date_col).alias("_v"))
                   .withColumn(date_col, F.date_sub(lo, 1)))
        exact = exact.unionByName(seed.select(*by, date_col, "_v"))
        days = days.unionByName(seed.select(*by, date_col))
    joined = days.join(exact, list(by) + [date_col], "left")
    filled = joined.select(
        *by, date_col,
        F.last("_v", ignorenulls=True).over(w).alias(value_col),
        F.col("_v").isNull().alias("is_filled"))
    if start is not None:
        filled = filled.filter(F.col(date_col) >= lo)
    return filled


def validity_intervals(ref: DataFrame, by: Sequence[str], start_col: str,
                       end_col: str = "valid_to") -> DataFrame:
    """Add ``end_col`` = the next ``start_col`` of the same key (null for the open last interval)."""
    w = Window.partitionBy(*by).orderBy(start_col)
    return ref.withColumn(end_col, F.lead(start_col).over(w))


def asof_interval_join(facts: DataFrame, intervals: DataFrame, by: Sequence[str],
                       fact_time: str, start_col: str, end_col: str = "valid_to",
                       max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join each fact row to the interval of its key that contains ``fact_time``."""
    right = intervals.select(*[F.col(k).alias(f"_r_{k}") for k in by],
                             *[F.col(c) for c in intervals.columns if c not in by])
    right = bounded_broadcast(right, max_rows)
    cond = [facts[k] == right[f"_r_{k}"] for k in by]
    cond.append(right[start_col] <= facts[fact_time])
    cond.append(right[end_col].isNull() | (facts[fact_time] < right[end_col]))
    out = facts.join(right, cond, "left")
    return out.drop(*[f"_r_{k}" for k in by])
