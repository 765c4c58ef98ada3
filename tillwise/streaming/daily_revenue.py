"""Daily revenue per channel maintained from the purchase revision stream.

The latest revision of each purchase is kept in a table that grows by what each
micro-batch changes.  A revision later than the stored one takes the old contribution off its day
and adds the new one.  The summed differences are folded into the result table, of which only
the months they touch are rewritten.  Every result row records the batch that last wrote
it; a replayed batch skips the months it already wrote, so each difference counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import to_usd
from tillwise.functions.text import lower_trim
from tillwise.operators.dedupe import last_per_key
from tillwise.plans.common import with_usd_rate
from tillwise.sources.sinks import write_table
from tillwise.sources.tables import Tables
from tillwise.streaming.common import feed_path, job_dir, read_before, read_feed, read_optional, run_available, write_epoch

USD_TYPE = "decimal(38,10)"
STATE = ["sales_date", "channel", "kept", "usd"]
SUMS = ["purchases", "usd", "usd_n"]


def _latest(revisions: DataFrame) -> DataFrame:
    return last_per_key(revisions, ["purchase_id"], ["updated_at"], STATE)


def _contributions(revisions: DataFrame, sign: int) -> DataFrame:
    """What each revision adds to its day (``sign`` 1) or takes off it (-1)."""
    usd = F.coalesce("usd", F.lit(0).cast(USD_TYPE))
    return revisions.filter("kept").select(
        "sales_date", "channel", F.lit(sign).cast("bigint").alias("purchases"), (usd if sign > 0 else -usd).alias("usd"),
        F.when(F.col("usd").isNull(), 0).otherwise(sign).cast("bigint").alias("usd_n"))


def _sum_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sales_date", "channel").agg(*[F.sum(c).cast(USD_TYPE if c == "usd" else "bigint").alias(c) for c in SUMS])


def run_daily_revenue(spark: SparkSession, source: str, base_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    fx = Tables(spark, base_dir).fx_rates
    feed = read_feed(spark, source, "purchases", max_files_per_trigger)
    result_path, revisions_path = f"{out_dir}/daily_revenue", f"{out_dir}/revisions"

    def fold(batch: DataFrame, epoch_id: int) -> None:
        rated = with_usd_rate(batch, fx, "currency", F.to_date("purchased_at"))
        new = _latest(rated.select(
            "purchase_id", "updated_at", F.to_date("purchased_at").alias("sales_date"), lower_trim("channel").alias("channel"),
            ((F.col("status") != "cancelled") & F.col("total_amount").isNotNull()).alias("kept"),
            to_usd("total_amount", "usd_per_unit").cast(USD_TYPE).alias("usd")))
        stored = read_before(spark, revisions_path, epoch_id)
        if stored is not None:
            new = new.persist()
            first, last = new.agg(F.min("purchase_id"), F.max("purchase_id")).first()
            stored = stored.filter(F.col("purchase_id").between(F.lit(first), F.lit(last)))
            old = _latest(stored.join(new.select("purchase_id"), "purchase_id", "left_semi")).persist()
            known = old.select("purchase_id", F.col("updated_at").alias("_known_at"))
            later = new.join(known, "purchase_id", "left").filter("_known_at IS NULL OR updated_at > _known_at").drop("_known_at")
        else:
            later = new
        # In order of id, so that later batches skip most files by their statistics.
        write_epoch(later.repartitionByRange("purchase_id"), revisions_path, epoch_id)
        later = spark.read.parquet(f"{revisions_path}/epoch={epoch_id}")
        changes = _contributions(later, 1)
        if stored is not None:
            changes = changes.unionByName(_contributions(old.join(later.select("purchase_id"), "purchase_id", "left_semi"), -1))
        changes = _sum_days(changes).withColumn("sales_month", F.trunc("sales_date", "month"))

        result = read_optional(spark, result_path)
        if result is not None:
            done = result.filter(F.col("epoch") >= epoch_id).select("sales_month").distinct()
            changes = changes.join(done, "sales_month", "left_anti").persist()
            touched = result.join(changes.select("sales_month").distinct(), "sales_month", "left_semi")
            changes = _sum_days(touched.select("sales_date", "channel", *SUMS).unionByName(changes.drop("sales_month")))
            changes = changes.withColumn("sales_month", F.trunc("sales_date", "month"))
        # The checkpoint cuts the read of the result table from the write over it.
        changes = changes.withColumn("epoch", F.lit(epoch_id).cast("long")).checkpoint()
        write_table(changes.repartition("sales_month"), result_path, partition_by=["sales_month"], replace_partitions=True)
        if stored is not None:
            new.unpersist()
            old.unpersist()

    run_available(feed.writeStream.foreachBatch(fold).option("checkpointLocation", f"{out_dir}/_checkpoints/revisions"))


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    r = spark.read.parquet(f"{out_dir}/daily_revenue").filter(F.col("purchases") > 0)
    return r.select("sales_date", "channel", F.col("purchases").cast("bigint"),
                    F.when(F.col("usd_n") > 0, F.col("usd").cast("double")).alias("revenue_usd"))


def stream_daily_revenue(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Daily revenue per channel kept current as purchase revisions stream in."""
    source = feed_path(base_dir, "purchases")
    out = job_dir(spark, "stream_daily_revenue", source, target_dir)
    run_daily_revenue(spark, source, base_dir, out)
    return read_daily_revenue(spark, out)


STREAM_DAILY_REVENUE_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) AS rn
                          FROM purchases) WHERE rn = 1 AND status <> 'cancelled' AND total_amount IS NOT NULL),
r AS (SELECT c.*, CASE WHEN c.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE f.usd_per_unit END AS rate
      FROM c ASOF LEFT JOIN fx_rates f ON c.currency = f.currency AND CAST(c.purchased_at AS DATE) >= f.rate_date)
SELECT CAST(purchased_at AS DATE) AS sales_date, lower(trim(channel)) AS channel, count(*) AS purchases,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2)) * rate) AS DOUBLE) AS revenue_usd
FROM r GROUP BY 1, 2
"""
