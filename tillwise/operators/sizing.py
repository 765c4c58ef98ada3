"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows, else leave it to the planner.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a big
    input.  Beyond the bound the join falls back to a shuffle join (and AQE may
    still broadcast it from runtime statistics).  Use it only for inputs that
    are cheap to evaluate, such as reference tables or aggregates of them.
    """
    return F.broadcast(df) if fits(df, max_rows) else df
