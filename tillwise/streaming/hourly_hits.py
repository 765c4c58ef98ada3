"""Hits per hour and event type from the hit stream, with late hits set aside.

A retried delivery is an exact copy of its hit, arrival time included.  Each
micro-batch therefore looks for copies only among the stored hits that arrived in its
own span of time, however old that is: no watermark drops a hit, and
files may come in any order.  A hit is late when it arrives more than two hours after
its event time; it counts in ``late_hits`` alone and is kept in a side table.
Every batch adds its own rows to each table, and a replayed batch replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.time import hour_start, micros
from tillwise.streaming.common import feed_path, job_dir, read_before, read_feed, run_available, write_epoch

LATE_AFTER_SECONDS = 2 * 3600
COLUMNS = ["window_start", "event_type", "hits", "late_hits"]


def _late() -> F.Column:
    return (micros("received_at") - micros("event_time")) > LATE_AFTER_SECONDS * 1_000_000


def _not_stored(hits: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``hits`` without those in ``stored``, of which only the arrival span of ``hits`` is read."""
    if stored is None:
        return hits
    first, last = hits.agg(F.min("received_at"), F.max("received_at")).first()
    stored = stored.filter(F.col("received_at").between(F.lit(first), F.lit(last)) | F.col("received_at").isNull())
    return hits.join(stored.select("hit_id"), "hit_id", "left_anti")


def run_hourly_hits(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    def add(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        new = _not_stored(batch, read_before(spark, f"{out_dir}/seen_hits", epoch_id)).dropDuplicates(["hit_id"]).persist()
        late = _late()
        counts = new.groupBy(hour_start("event_time").alias("window_start"), "event_type").agg(
            F.count(F.when(~late, 1)).alias("hits"), F.count(F.when(late, 1)).alias("late_hits"))
        write_epoch(counts, f"{out_dir}/hourly_counts", epoch_id)
        write_epoch(new.filter(late), f"{out_dir}/late_hits", epoch_id)
        # In order of arrival, so that later batches skip most files by their statistics.
        write_epoch(new.select("hit_id", "received_at").repartitionByRange("received_at"), f"{out_dir}/seen_hits", epoch_id)
        new.unpersist()
        batch.unpersist()

    run_available(read_feed(spark, source, "web_hits", max_files_per_trigger).writeStream.foreachBatch(add)
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/hits"))


def read_hourly_hits(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{out_dir}/hourly_counts")
    return counts.groupBy("window_start", "event_type").agg(F.sum("hits").alias("hits"), F.sum("late_hits").alias("late_hits"))


def stream_hourly_hits(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Hits per hour and event type over the whole hit stream; late hits go to a side table."""
    source = feed_path(base_dir, "web_hits")
    out = job_dir(spark, "stream_hourly_hits", source, target_dir)
    run_hourly_hits(spark, source, out)
    return read_hourly_hits(spark, out)


STREAM_HOURLY_HITS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM web_hits),
l AS (SELECT *, epoch_us(received_at) - epoch_us(event_time) > 7200000000 AS late FROM h)
SELECT date_trunc('hour', event_time) AS window_start, event_type,
       count(*) FILTER (WHERE NOT late) AS hits, count(*) FILTER (WHERE late) AS late_hits
FROM l GROUP BY 1, 2
"""
