"""Lasting changes in the revenue of stores."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import as_double
from tillwise.plans.common import sales_lines
from tillwise.sources.tables import Tables

FIRST_WEEK, WEEKS = datetime.date(2023, 1, 2), 156


def level_runs(values: np.ndarray, penalty: float) -> list[int]:
    """Starts of the runs whose squared distances from their means, with ``penalty`` for each cut, sum to the least.

    Among equal sums the one with the fewest cuts wins, then the one with the earliest.  Exact: every start of the last
    run is weighed for every end, from back to front.
    """
    n = len(values)
    centred = values - values.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    tolerance = 1e-9 * max(squares[-1], 1e-300)
    best, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - 1, -1, -1):
        end = np.arange(start + 1, n + 1)
        spread = np.maximum(squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start), 0)
        cut = end < n
        cost, count = spread + best[end] + penalty * cut, cuts[end] + cut
        least = np.flatnonzero(cost <= cost.min() + tolerance)
        choice = least[np.argmin(count[least])]  # the first of these is the earliest
        best[start], cuts[start], following[start] = cost[choice], count[choice], end[choice]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def change_points(weekly: DataFrame, first_week: datetime.date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """Runs of weeks with one level of revenue for each store; in: ``store_id``, ``week`` (its Monday) and ``usd``.

    A cut costs 3 ln(weeks) times half the mean squared difference of neighbouring weeks, which is the noise of
    a series that changes level rarely.  Weeks without a row count as 0.  A store's series has ``weeks`` values, so each is
    segmented in one piece, many stores at a time.
    """
    place = F.date_diff("week", F.lit(first_week)) / 7
    points = F.collect_list(F.struct(place.cast("int").alias("place"), "usd"))
    series = weekly.groupBy("store_id").agg(points.alias("points"))

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for store, points in zip(batch["store_id"], batch["points"]):
                values = np.zeros(weeks)
                for point in points:
                    values[point["place"]] = point["usd"]
                penalty = 3 * math.log(weeks) * float((np.diff(values) ** 2).mean()) / 2
                starts = level_runs(values, penalty)
                means = [float(values[a:b].mean()) for a, b in zip(starts, [*starts[1:], weeks])]
                for i, (a, b) in enumerate(zip(starts, [*starts[1:], weeks])):
                    rows.append((store, first_week + datetime.timedelta(weeks=a), b - a, means[i], means[i] - means[i - 1] if i else None))
            yield pd.DataFrame(rows, columns=["store_id", "first_week", "weeks", "avg_usd", "change_usd"])

    return series.mapInPandas(segment, "store_id bigint, first_week date, weeks int, avg_usd double, change_usd double")


def revenue_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks in which a store's revenue moved to a new lasting level, with both levels."""
    sold = sales_lines(Tables(spark, base_dir)).filter("store_id IS NOT NULL")
    last_day = FIRST_WEEK + datetime.timedelta(weeks=WEEKS, days=-1)
    sold = sold.filter(F.col("purchase_date").between(F.lit(FIRST_WEEK), F.lit(last_day)))
    week = F.date_sub("purchase_date", F.weekday("purchase_date"))
    return change_points(sold.groupBy("store_id", week.alias("week")).agg(F.coalesce(as_double(F.sum("net_usd")), F.lit(0.0)).alias("usd")))
