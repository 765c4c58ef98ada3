"""Add-to-cart hits with no checkout or purchase by the same visitor within the next hour.

The state of a visitor is the visitor's carts and conversions (checkouts and purchases),
kept in two tables that grow by the hits of each micro-batch.  A batch loads
only the part of them that lies within an hour of its own hits: new carts are compared with all
conversions there, and the new conversions with the stored carts.  Carts that converted are
noted by id, so a conversion that arrives months late still counts, and no order of
arrival changes the result.  A replayed batch replaces its own rows.

Visitors and hours are joined together, so a crawler is spread over as many tasks
as it has active hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.time import hour_start
from tillwise.streaming.common import feed_path, job_dir, read_before, read_feed, run_available, write_epoch

CONVERSIONS = ["checkout", "purchase"]


def _hour_after(time: F.Column) -> F.Column:
    return time + F.expr("interval 1 hour")


def _hour_before(time: F.Column) -> F.Column:
    return time - F.expr("interval 1 hour")


def _converted(carts: DataFrame, conversions: DataFrame) -> DataFrame:
    """Ids of the carts that one of the conversions follows within an hour."""
    # A conversion can follow carts of its own hour and of the hour before.
    hours = F.explode(F.array(hour_start("event_time"), hour_start(_hour_before(F.col("event_time")))))
    after = conversions.select(F.col("visitor_id").alias("_visitor"), F.col("event_time").alias("_time"), hours.alias("_hour"))
    follows = ((F.col("visitor_id") == F.col("_visitor")) & (hour_start("event_time") == F.col("_hour"))
               & (F.col("_time") > F.col("event_time")) & (F.col("_time") <= _hour_after(F.col("event_time"))))
    return carts.join(after, follows, "left_semi").select("hit_id")


def run_cart_abandonment(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    hits = read_feed(spark, source, "web_hits", max_files_per_trigger)
    hits = (hits.filter(F.col("event_type").isin("add_to_cart", *CONVERSIONS))
            .select("hit_id", "visitor_id", "shopper_id", "event_type", "event_time"))

    def add(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        carts = batch.filter("event_type = 'add_to_cart'").drop("event_type")
        conversions = batch.filter(F.col("event_type").isin(*CONVERSIONS)).select("visitor_id", "event_time").distinct()
        first, last = batch.agg(_hour_before(F.min("event_time")), _hour_after(F.max("event_time"))).first()

        def stored(name: str) -> DataFrame | None:
            table = read_before(spark, f"{out_dir}/{name}", epoch_id)
            return None if table is None else table.filter(F.col("event_time").between(F.lit(first), F.lit(last)))

        old_carts, old_conversions = stored("carts"), stored("conversions")
        converted = _converted(carts, conversions if old_conversions is None else conversions.unionByName(old_conversions))
        if old_carts is not None:
            converted = converted.unionByName(_converted(old_carts, conversions))
        write_epoch(converted.distinct(), f"{out_dir}/converted", epoch_id)
        # In order of time, so that later batches skip most files by their statistics.
        write_epoch(carts.repartitionByRange("event_time"), f"{out_dir}/carts", epoch_id)
        write_epoch(conversions.repartitionByRange("event_time"), f"{out_dir}/conversions", epoch_id)
        batch.unpersist()

    run_available(hits.writeStream.foreachBatch(add).option("checkpointLocation", f"{out_dir}/_checkpoints/cart_hits"))


def read_abandoned(spark: SparkSession, out_dir: str) -> DataFrame:
    """The carts without a conversion so far; retried deliveries of a cart count once."""
    carts = spark.read.parquet(f"{out_dir}/carts").drop("epoch").dropDuplicates(["hit_id"])
    return carts.join(spark.read.parquet(f"{out_dir}/converted").select("hit_id"), "hit_id", "left_anti")


def stream_cart_abandonment(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Add-to-cart hits not followed within an hour by the visitor's checkout or purchase."""
    source = feed_path(base_dir, "web_hits")
    out = job_dir(spark, "stream_cart_abandonment", source, target_dir)
    run_cart_abandonment(spark, source, out)
    return read_abandoned(spark, out)


STREAM_CART_ABANDONMENT_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM web_hits),
c AS (SELECT * FROM h WHERE event_type = 'add_to_cart'),
v AS (SELECT visitor_id, event_time FROM h WHERE event_type IN ('checkout', 'purchase'))
SELECT c.hit_id, c.visitor_id, c.shopper_id, c.event_time FROM c
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.visitor_id = c.visitor_id AND v.event_time > c.event_time
                  AND v.event_time <= c.event_time + INTERVAL 1 HOUR)
"""
