"""Alerts for purchases over 1000 USD as their rows arrive.

Each micro-batch converts amounts with the static rate table, keeps per
purchase its earliest qualifying row, drops purchases alerted by earlier
batches and appends the new alerts -- enriched from the static shopper and
store tables -- into a partition named after the batch.  A replayed batch
overwrites its own partition and ignores only earlier ones, so no alert is
repeated or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import as_double, to_usd
from tillwise.operators.dedupe import first_per_key
from tillwise.operators.sizing import bounded_broadcast
from tillwise.plans.common import with_usd_rate
from tillwise.sources.tables import Tables
from tillwise.streaming.common import feed_path, job_dir, read_feed, read_optional, run_available

THRESHOLD_USD = 1000
COLUMNS = ["purchase_id", "purchased_at", "amount_usd", "tier", "country"]


def run_large_purchase_alerts(spark: SparkSession, source: str, base_dir: str, out_dir: str,
                              threshold: float = THRESHOLD_USD, max_files_per_trigger: int | None = None) -> None:
    t = Tables(spark, base_dir)
    feed = read_feed(spark, source, "purchases", max_files_per_trigger)
    feed = with_usd_rate(feed, t.fx_rates, "currency", F.to_date("purchased_at"))
    large = feed.withColumn("amount", to_usd("total_amount", "usd_per_unit")).filter(F.col("amount") > threshold)
    shoppers = t.shoppers.select("shopper_id", F.lower("tier").alias("tier"))
    stores = bounded_broadcast(t.stores.select("store_id", "country"), 1_000_000)
    alerts_path = f"{out_dir}/alerts"

    def raise_alerts(batch: DataFrame, epoch_id: int) -> None:
        first = first_per_key(batch, ["purchase_id"], ["updated_at"],
                              ["purchased_at", "amount", "shopper_id", "store_id"])
        earlier = read_optional(spark, alerts_path)
        if earlier is not None:
            first = first.join(earlier.filter(F.col("epoch") < epoch_id).select("purchase_id"),
                               "purchase_id", "left_anti")
        out = (first.join(shoppers, "shopper_id", "left").join(stores, "store_id", "left")
               .select("purchase_id", "purchased_at", as_double("amount").alias("amount_usd"), "tier", "country"))
        out.write.mode("overwrite").parquet(f"{alerts_path}/epoch={epoch_id}")

    run_available(large.writeStream.foreachBatch(raise_alerts)
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/alerts"))


def stream_large_purchase_alerts(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """One alert per purchase whose arriving row exceeds 1000 USD, with shopper tier and store country."""
    source = feed_path(base_dir, "purchases")
    out = job_dir(spark, "stream_large_purchase_alerts", source, target_dir)
    run_large_purchase_alerts(spark, source, base_dir, out)
    return spark.read.parquet(f"{out}/alerts").select(*COLUMNS)


STREAM_LARGE_PURCHASE_ALERTS_SQL = """
WITH r AS (SELECT p.*, CAST(p.total_amount AS DECIMAL(18,2)) *
                  CASE WHEN p.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE f.usd_per_unit END AS amount
           FROM (SELECT DISTINCT * FROM purchases) p
           ASOF LEFT JOIN fx_rates f ON p.currency = f.currency AND CAST(p.purchased_at AS DATE) >= f.rate_date),
q AS (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at) AS rn FROM r WHERE amount > 1000)
SELECT q.purchase_id, q.purchased_at, CAST(q.amount AS DOUBLE) AS amount_usd, lower(s.tier) AS tier, st.country
FROM q LEFT JOIN shoppers s USING (shopper_id) LEFT JOIN stores st USING (store_id) WHERE rn = 1
"""
