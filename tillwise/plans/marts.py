"""Published marts: the line-level sales fact and daily store sales.

Both are partitioned by time so that a refresh rewrites only the partitions
whose data changed (dynamic partition overwrite): a revision to a purchase
re-derives only the dates (or months) it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import as_double, line_net, to_usd
from tillwise.functions.text import lower_trim
from tillwise.operators.sizing import bounded_broadcast
from tillwise.plans.common import CURRENT_PURCHASES_SQL, current_purchases, distinct_lines, with_usd_rate
from tillwise.sources.sinks import read_back, table_location, write_table
from tillwise.sources.tables import Tables

FACT_COLUMNS = ["purchase_id", "line_no", "purchase_date", "channel", "store_id", "shopper_id", "product_id",
                "category", "quantity", "currency", "net_local", "net_usd", "cost_usd"]
MART_COLUMNS = ["store_id", "sales_date", "purchases", "units", "revenue_local", "revenue_usd"]


def build_sales_fact(t: Tables) -> DataFrame:
    kept = current_purchases(t.purchases).filter(F.col("status") != "cancelled").select(
        "purchase_id", "purchased_at", "channel", "store_id", "shopper_id", "currency")
    lines = distinct_lines(t.purchase_lines).join(kept, "purchase_id")
    products = bounded_broadcast(t.products.select("product_id", "category", "unit_cost"), 1_000_000)
    lines = lines.join(products, "product_id", "left").withColumn("purchase_date", F.to_date("purchased_at"))
    lines = with_usd_rate(lines, t.fx_rates, "currency", F.col("purchase_date"))
    net = line_net()
    return lines.select(
        "purchase_id", "line_no", "purchase_date", lower_trim("channel").alias("channel"), "store_id", "shopper_id",
        "product_id", "category", "quantity", "currency", net.alias("net_local"),
        as_double(to_usd(net, "usd_per_unit")).alias("net_usd"),
        (F.col("quantity") * F.col("unit_cost")).cast("decimal(18,2)").alias("cost_usd"))


def sales_fact_build(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Build the line-level sales fact of non-cancelled current purchases; write it by purchase month."""
    fact = build_sales_fact(Tables(spark, base_dir)).withColumn("purchase_month", F.trunc("purchase_date", "month"))
    path = table_location(spark, "sales_fact", target_dir)
    write_table(fact.repartitionByRange("purchase_month", "purchase_id"), path, partition_by=["purchase_month"])
    return read_back(spark, path, FACT_COLUMNS)


SALES_FACT_BUILD_SQL = "WITH " + CURRENT_PURCHASES_SQL + """,
k AS (SELECT * FROM current_purchases WHERE status <> 'cancelled'),
l AS (SELECT l.*, k.purchased_at, k.channel, k.store_id, k.shopper_id, k.currency, CAST(k.purchased_at AS DATE) AS d
      FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN k USING (purchase_id)),
r AS (SELECT l.*, CASE WHEN l.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE f.usd_per_unit END AS rate
      FROM l ASOF LEFT JOIN fx_rates f ON l.currency = f.currency AND l.d >= f.rate_date)
SELECT r.purchase_id, r.line_no, r.d AS purchase_date, lower(trim(r.channel)) AS channel, r.store_id, r.shopper_id,
       r.product_id, p.category, r.quantity, r.currency,
       CAST(r.quantity * r.unit_price - coalesce(r.discount, 0) AS DECIMAL(18,2)) AS net_local,
       CAST(CAST(r.quantity * r.unit_price - coalesce(r.discount, 0) AS DECIMAL(18,2)) * r.rate AS DOUBLE) AS net_usd,
       CAST(r.quantity * p.unit_cost AS DECIMAL(18,2)) AS cost_usd
FROM r LEFT JOIN products p USING (product_id)
"""


def build_daily_store_sales(t: Tables, dates: DataFrame | None = None) -> DataFrame:
    """Daily in-store sales per store; restricted to ``dates`` (one column ``sales_date``) when given."""
    kept = (current_purchases(t.purchases)
            .filter((F.col("status") != "cancelled") & (lower_trim("channel") == "store"))
            .select("purchase_id", "store_id", "currency", F.to_date("purchased_at").alias("sales_date")))
    if dates is not None:
        kept = kept.join(F.broadcast(dates), "sales_date", "left_semi")
    lines = distinct_lines(t.purchase_lines).select("purchase_id", "quantity", line_net().alias("net"))
    per_purchase = lines.groupBy("purchase_id").agg(F.sum("quantity").alias("units"), F.sum("net").alias("net"))
    joined = kept.join(per_purchase, "purchase_id", "left")
    joined = with_usd_rate(joined, t.fx_rates, "currency", F.col("sales_date"))
    per = joined.groupBy("store_id", "sales_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("net").cast("decimal(18,2)").alias("revenue_local"),
        as_double(F.sum(to_usd("net", "usd_per_unit"))).alias("revenue_usd"))
    return per.select(*MART_COLUMNS)


def changed_sales_dates(purchases: DataFrame, since) -> DataFrame:
    """Purchase dates touched by revisions that arrived after ``since`` (updated_at)."""
    return (purchases.filter(F.col("updated_at") > F.lit(since).cast("timestamp_ntz"))
            .select(F.to_date("purchased_at").alias("sales_date")).distinct())


def refresh_daily_store_sales(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                              since=None) -> DataFrame:
    """Recompute the mart for the dates changed after ``since`` (all dates when None) and overwrite only those.

    The folder of a changed date that has no sales left gets a file without rows.
    """
    t = Tables(spark, base_dir)
    dates = None if since is None else changed_sales_dates(t.purchases, since)
    mart = build_daily_store_sales(t, dates)
    path = table_location(spark, "daily_store_sales", target_dir)
    if dates is not None:
        # At most one for each day of the calendar
        for row in dates.join(mart.select("sales_date").distinct(), "sales_date", "left_anti").collect():
            write_table(mart.drop("sales_date").limit(0), f"{path}/sales_date={row['sales_date']}")
    write_table(mart.repartition("sales_date"), path, partition_by=["sales_date"], replace_partitions=dates is not None)
    return read_back(spark, path, MART_COLUMNS)


def daily_store_sales_mart(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Daily sales per store for in-store purchases; writes the mart partitioned by date."""
    return refresh_daily_store_sales(spark, base_dir, target_dir, since=None)


DAILY_STORE_SALES_MART_SQL = "WITH " + CURRENT_PURCHASES_SQL + """,
k AS (SELECT purchase_id, store_id, currency, CAST(purchased_at AS DATE) AS sales_date FROM current_purchases
      WHERE status <> 'cancelled' AND lower(trim(channel)) = 'store'),
l AS (SELECT purchase_id, sum(quantity) AS units,
             sum(CAST(quantity * unit_price - coalesce(discount, 0) AS DECIMAL(18,2))) AS net
      FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY 1),
j AS (SELECT k.*, l.units, l.net, CASE WHEN k.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE f.usd_per_unit END AS rate
      FROM k LEFT JOIN l USING (purchase_id)
      ASOF LEFT JOIN fx_rates f ON k.currency = f.currency AND k.sales_date >= f.rate_date)
SELECT store_id, sales_date, count(*) AS purchases, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CAST(sum(net) AS DECIMAL(18,2)) AS revenue_local, CAST(sum(CAST(net AS DECIMAL(18,2)) * rate) AS DOUBLE) AS revenue_usd
FROM j GROUP BY 1, 2
"""
