"""Stored visitor sketches: distinct visitors over any span of days without reading hits again.

A day's visitors are kept as one HyperLogLog sketch of fixed size.  Sketches
merge, and merging the same visitor or the same day twice changes nothing.  So late
hits are simply merged into their day, and a span is covered by overlapping pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import checkpoint_dir
from tillwise.sources.sinks import table_location, write_table
from tillwise.sources.tables import Tables

# 2^14 registers: 16 KB a day, and a standard error of 0.8%
LG_REGISTERS = 14
SPANS = [1, 7, 28, 365]


def day_sketches(hits: DataFrame) -> DataFrame:
    """``day``, ``month`` and ``visitors`` (the sketch) for each date of the hits."""
    day = F.to_date("event_time")
    return hits.groupBy(day.alias("day")).agg(F.hll_sketch_agg("visitor_id", LG_REGISTERS).alias("visitors")).withColumn("month", F.trunc("day", "month"))


def add_hits(hits: DataFrame, path: str) -> None:
    """Merge hits into the summaries of their dates; only the months that they fall in are written anew."""
    spark = hits.sparkSession
    checkpoint_dir(spark)
    new = day_sketches(hits).checkpoint()
    months = [r["month"] for r in new.select("month").distinct().collect()]
    stored = spark.read.parquet(path).filter(F.col("month").isin(months)).select(*new.columns)
    merged = stored.unionByName(new).groupBy("day", "month").agg(F.hll_union_agg("visitors").alias("visitors"))
    write_table(merged.checkpoint().coalesce(1), path, ["month"], replace_partitions=True)


def _merge(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))


def visitors_over_spans(summaries: DataFrame, spans: list[int]) -> DataFrame:
    """``last_day``, ``span_days`` and ``visitors_est`` for each stored date and span.

    For each day the sketches of the last 1, 2, 4, 8, ... days are merged, each from two of half the length.
    A span is the merger of two such pieces that overlap.  The work is one row for each
    day of the calendar, whatever the number of hits.
    """
    first, last = summaries.agg(F.min("day"), F.max("day")).first()
    calendar = summaries.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    days = calendar.join(summaries.select("day", "visitors"), "day", "left")
    order, length, wanted = Window.orderBy("day"), 1, []
    piece = F.col("visitors")
    days = days.withColumn("_piece", piece)
    while length <= max(spans):
        here = [s for s in spans if length <= s < 2 * length]
        for span in here:
            other = F.lag("_piece", span - length).over(order) if span > length else F.lit(None).cast("binary")
            days = days.withColumn(f"_other{span}", other).withColumn(f"_span{span}", F.hll_sketch_estimate(_merge(F.col("_piece"), F.col(f"_other{span}"))))
            days = days.drop(f"_other{span}")
            wanted.append(span)
        days = days.withColumn("_older", F.lag("_piece", length).over(order)).withColumn("_piece", _merge(F.col("_piece"), F.col("_older"))).drop("_older")
        length *= 2
    rows = F.array(*[F.struct(F.lit(s).alias("span_days"), F.col(f"_span{s}").cast("double").alias("visitors_est")) for s in wanted])
    return days.filter("visitors IS NOT NULL").select(F.col("day").alias("last_day"), F.explode(rows).alias("r")).select("last_day", "r.*")


def visitor_sketch_store(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Estimated visitors of the last 1, 7, 28 and 365 days for every date, from the stored summaries.

    Hits that arrive on their own date make the first summaries, late ones are merged into them.
    """
    hits = Tables(spark, base_dir).web_hits.select("visitor_id", "event_time", "received_at")
    late = F.to_date("received_at") > F.to_date("event_time")
    path = table_location(spark, "visitor_sketches", target_dir)
    write_table(day_sketches(hits.filter(~late)).repartition("month"), path, ["month"])
    add_hits(hits.filter(late), path)
    return visitors_over_spans(spark.read.parquet(path), SPANS)
