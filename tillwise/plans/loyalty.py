"""How shoppers come back: the time to the next purchase and their way through the categories."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tillwise.functions.text import empty_to_null, lower_trim
from tillwise.operators.sequence import previous_in_order
from tillwise.operators.sizing import bounded_broadcast
from tillwise.plans.common import CURRENT_PURCHASES_SQL, kept_purchases
from tillwise.session import checkpoint_dir
from tillwise.sources.tables import Tables


def survival_curve(waits: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate of the share still waiting after each number of days on which a wait ended.

    ``waits`` has ``group``, ``days`` and ``ended`` (false while the wait lasts).  They are counted by
    day first, so a group's window has one row for each length of a wait.
    """
    per_day = waits.groupBy(group, "days").agg(F.count(F.lit(1)).alias("all"), F.count(F.when(F.col("ended"), 1)).alias("returned"))
    longer = Window.partitionBy(group).orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = per_day.withColumn("at_risk", F.sum("all").over(longer)).filter("returned > 0")
    stays = F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter)
    return per_day.select(group, "days", "at_risk", "returned", stays.alias("still_waiting"))


def next_purchase_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of a tier's shoppers who haven't bought again after each number of days; open waits count while they last."""
    t = Tables(spark, base_dir)
    kept = kept_purchases(t.purchases).filter("shopper_id IS NOT NULL").select("shopper_id", "purchase_id", "purchased_at")
    ordered = previous_in_order(kept, ["shopper_id"], ["purchased_at", "purchase_id"], ["purchased_at"], F.to_date("purchased_at"))
    ended = ordered.filter("prev_purchased_at IS NOT NULL").select(
        "shopper_id", F.date_diff(F.to_date("purchased_at"), F.to_date("prev_purchased_at")).alias("days"), F.lit(True).alias("ended"))
    last = kept.groupBy("shopper_id").agg(F.to_date(F.max("purchased_at")).alias("last_day"))
    until = kept.agg(F.to_date(F.max("purchased_at")).alias("until"))  # one row
    running = last.crossJoin(F.broadcast(until)).select("shopper_id", F.date_diff("until", "last_day").alias("days"), F.lit(False).alias("ended"))
    tiers = t.shoppers.select("shopper_id", empty_to_null(lower_trim("tier")).alias("tier"))
    waits = ended.unionByName(running).join(tiers, "shopper_id", "left").withColumn("tier", F.coalesce("tier", F.lit("unknown")))
    return survival_curve(waits, "tier")


NEXT_PURCHASE_SURVIVAL_SQL = "WITH " + CURRENT_PURCHASES_SQL + """,
k AS (SELECT shopper_id, CAST(purchased_at AS DATE) AS day,
             lead(CAST(purchased_at AS DATE)) OVER (PARTITION BY shopper_id ORDER BY purchased_at, purchase_id) AS next_day
      FROM current_purchases WHERE status <> 'cancelled' AND shopper_id IS NOT NULL),
w AS (SELECT coalesce(nullif(lower(trim(s.tier)), ''), 'unknown') AS tier,
             coalesce(next_day, (SELECT max(day) FROM k)) - day AS days, next_day IS NOT NULL AS ended
      FROM k LEFT JOIN shoppers s USING (shopper_id)),
d AS (SELECT tier, days, count(*) AS n, count(*) FILTER (WHERE ended) AS returned FROM w GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY tier ORDER BY days DESC) AS BIGINT) AS at_risk FROM d)
SELECT tier, CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY tier ORDER BY days) AS still_waiting
FROM r WHERE returned > 0
"""

PAIRS = 1_000_000  # owners times sequences that are looked at together


def followers(owner: np.ndarray, place: np.ndarray, item: np.ndarray, rounds: list[np.ndarray]) -> np.ndarray:
    """How many owners follow each sequence of the last of ``rounds``.

    A round's sequences are rows of a number in the round before and the item that comes next; in the first round, numbers are items.
    For each owner only the earliest place at which a sequence can be completed is kept, which leaves the most room for the next item.
    """
    items, places = int(item.max()) + 1, int(place.max()) + 2
    steps = np.sort((owner * items + item) * places + place)
    series = steps // places
    first = np.flatnonzero(np.diff(series, prepend=-1))
    who, number, reached = series[first] // items, series[first] % items, steps[first] % places
    for sequences in rounds:
        # The sequences are sorted by the number that they continue.
        start, stop = (np.searchsorted(sequences[:, 0], number, side) for side in ("left", "right"))
        size = stop - start
        longer = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        who, wanted = np.repeat(who, size), sequences[longer, 1]
        wanted = np.where(wanted < items, who * items + wanted, -1)
        at = np.minimum(np.searchsorted(steps, wanted * places + np.repeat(reached, size) + 1), len(steps) - 1)
        found = (series[at] == wanted) & (steps[at] % places > np.repeat(reached, size))
        who, number, reached = who[found], longer[found], steps[at[found]] % places
    return np.bincount(number, minlength=len(rounds[-1]))


def count_followers(steps: DataFrame, rounds: list[np.ndarray]) -> np.ndarray:
    """``followers`` over all ``steps`` (``owner``, ``place``, ``number`` of the item), which have an owner's rows together."""
    most = max(1, PAIRS // max(map(len, rounds)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rest = np.zeros(len(rounds[-1]), np.int64), []

        def add(table: pa.Table, starts: np.ndarray) -> None:
            for i in range(0, len(starts) - 1, most):
                own = starts[i:i + most + 1]
                part = table.slice(own[0], own[-1] - own[0])
                total[:] += followers(np.repeat(np.arange(len(own) - 1), np.diff(own)), *(part[c].to_numpy().astype(np.int64) for c in ("place", "number")), rounds)

        for batch in batches:
            rest.append(batch)
            if batch.num_rows and batch["owner"][-1] != rest[0]["owner"][0]:
                table = pa.Table.from_batches(rest).combine_chunks()
                owners = table["owner"]
                starts = np.append(0, np.flatnonzero(pc.not_equal(owners[1:], owners[:-1]).to_numpy()) + 1)
                add(table, starts)
                rest = table.slice(starts[-1]).to_batches()  # the last owner may go on
        if rest:
            table = pa.Table.from_batches(rest)
            add(table, np.array([0, table.num_rows]))
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["sequence", "owners"])

    found = steps.mapInArrow(count, "sequence bigint, owners bigint").groupBy("sequence").agg(F.sum("owners").alias("owners")).collect()
    total = np.zeros(len(rounds[-1]), np.int64)
    for r in found:
        total[r["sequence"]] = r["owners"]
    return total


def frequent_sequences(steps: DataFrame, min_support: float) -> DataFrame:
    """Sequences of items that at least ``min_support`` of the owners follow, of any length.

    ``steps`` has ``owner``, ``at`` and ``item``; items at one time are in no order.  Returned are ``items`` (an array),
    ``owners`` who follow it, ``support`` and ``confidence``, the share of those who follow all but the last item.

    Sequences grow by one item a round.  The steps are dealt out by owner once; each round passes over them and returns
    counts only.  The frequent sequences, whose number doesn't grow with the owners, are kept by the driver.
    """
    spark = steps.sparkSession
    checkpoint_dir(spark)
    kind = steps.schema["item"].dataType
    steps = steps.select("owner", "at", "item").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "owner").distinct().checkpoint()
    owners = steps.select("owner").distinct().count()
    single = steps.groupBy("item").agg(F.count_distinct("owner").alias("owners")).filter(F.col("owners") >= min_support * owners).collect()
    numbers = spark.createDataFrame([(r["item"], i) for i, r in enumerate(single)], StructType([StructField("item", kind), StructField("number", LongType())]))
    place = F.dense_rank().over(Window.partitionBy("owner").orderBy("at")).alias("place")
    steps = steps.join(F.broadcast(numbers), "item").select("owner", place, "number").checkpoint()

    known, rounds, found = {(i,): (i, r["owners"]) for i, r in enumerate(single)}, [], []
    while known:
        # Only what ends in a frequent sequence too can be frequent.
        following = defaultdict(list)
        for sequence in known:
            following[sequence[:-1]].append(sequence[-1])
        longer = [(number, sequence, item) for sequence, (number, _) in known.items() for item in sorted(following[sequence[1:]])]
        if not longer:
            break
        longer.sort()
        counts = count_followers(steps, [*rounds, np.array([(number, item) for number, _, item in longer])])
        kept = [(*x, int(n)) for x, n in zip(longer, counts) if n >= max(min_support * owners, 1)]
        found += [([single[i]["item"] for i in (*sequence, item)], n, n / owners, n / known[sequence][1]) for _, sequence, item, n in kept]
        rounds.append(np.array([(number, item) for number, _, item, _ in kept]))
        known = {(*sequence, item): (i, n) for i, (_, sequence, item, n) in enumerate(kept)}
    return spark.createDataFrame(found, StructType([StructField("items", ArrayType(kind)), StructField("owners", LongType()),
                                                    StructField("support", DoubleType()), StructField("confidence", DoubleType())]))


def category_sequences(spark: SparkSession, base_dir: str, min_support: float = 0.1) -> DataFrame:
    """Orders in which at least a tenth of the buyers move between product categories from purchase to purchase."""
    t = Tables(spark, base_dir)
    kept = kept_purchases(t.purchases).filter("shopper_id IS NOT NULL").select("purchase_id", F.col("shopper_id").alias("owner"), F.col("purchased_at").alias("at"))
    products = bounded_broadcast(t.products.select("product_id", F.col("category").alias("item")), 1_000_000)
    bought = t.purchase_lines.select("purchase_id", "product_id").join(products, "product_id").select("purchase_id", "item").filter("item IS NOT NULL").distinct()
    found = frequent_sequences(bought.join(kept, "purchase_id"), min_support)
    return found.select(F.array_join("items", " > ").alias("sequence"), F.size("items").alias("length"), F.col("owners").alias("shoppers"), "support", "confidence")
