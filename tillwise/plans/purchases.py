"""Reports on how purchases are made up and how their revisions change them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.money import as_double, to_usd
from tillwise.functions.text import lower_trim
from tillwise.functions.time import micros
from tillwise.operators.ranking import exact_medians
from tillwise.plans.common import SALES_LINES_SQL, kept_lines, with_usd_rate
from tillwise.sources.tables import Tables


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baskets by their number of lines and of units, per month and channel."""
    lines = kept_lines(Tables(spark, base_dir))
    baskets = lines.groupBy("purchase_id", F.trunc("purchased_at", "month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    sizes = F.explode(F.array(F.struct(F.lit("lines").alias("measure"), F.col("lines").alias("size")),
                              F.struct(F.lit("units").alias("measure"), F.coalesce("units", F.lit(0)).alias("size"))))
    counts = baskets.select("month", "channel", sizes.alias("s")).groupBy(
        "month", "channel", F.col("s.measure").alias("measure"), F.col("s.size").alias("size")).agg(F.count(F.lit(1)).alias("baskets"))
    return counts.withColumn("share", F.col("baskets") / F.sum("baskets").over(Window.partitionBy("month", "channel", "measure")))


BASKET_SIZE_DISTRIBUTION_SQL = "WITH " + SALES_LINES_SQL + """,
b AS (SELECT purchase_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month, channel, count(*) AS lines,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM kept_lines GROUP BY ALL),
s AS (SELECT month, channel, 'lines' AS measure, lines AS size FROM b UNION ALL SELECT month, channel, 'units', units FROM b)
SELECT month, channel, measure, size, count(*) AS baskets,
       count(*) / sum(count(*)) OVER (PARTITION BY month, channel, measure) AS share
FROM s GROUP BY 1, 2, 3, 4
"""


def purchase_status_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps between the statuses of purchases and how long they take, per channel."""
    rows = Tables(spark, base_dir).purchases.select("purchase_id", "channel", "status", "updated_at").distinct()
    w = Window.partitionBy("purchase_id").orderBy("updated_at")
    took = micros("updated_at") - F.lag(micros("updated_at")).over(w)
    steps = rows.select("purchase_id", lower_trim("channel").alias("channel"), F.lag("status").over(w).alias("from_status"),
                        F.col("status").alias("to_status"), took.alias("took")).filter("took IS NOT NULL")
    keys = ["channel", "from_status", "to_status"]
    per = steps.groupBy(*keys).agg(F.count(F.lit(1)).alias("steps"), F.count_distinct("purchase_id").alias("purchases"),
                                   F.max("took").alias("longest"))
    medians = exact_medians(steps, "took", keys)
    hour = 3600 * 1_000_000
    return per.join(medians, keys).select(*keys, "steps", "purchases", (F.col("median") / hour).alias("median_hours"),
                                          (F.col("longest") / hour).alias("max_hours"))


PURCHASE_STATUS_FLOW_SQL = """
WITH r AS (SELECT DISTINCT * FROM purchases),
s AS (SELECT purchase_id, lower(trim(channel)) AS channel, lag(status) OVER w AS from_status, status AS to_status,
             (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER w)) / 3600000000 AS hours
      FROM r WINDOW w AS (PARTITION BY purchase_id ORDER BY updated_at))
SELECT channel, from_status, to_status, count(*) AS steps, count(DISTINCT purchase_id) AS purchases,
       median(hours) AS median_hours, max(hours) AS max_hours
FROM s WHERE hours IS NOT NULL GROUP BY 1, 2, 3
"""


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's revenue as it was known when the month ended against what is known now."""
    t = Tables(spark, base_dir)
    rows = t.purchases.select("purchase_id", "status", "purchased_at", "updated_at", "currency", "total_amount").distinct()
    w = Window.partitionBy("purchase_id").orderBy("updated_at")
    rows = rows.withColumn("next_at", F.lead("updated_at").over(w)).withColumn("month", F.trunc("purchased_at", "month"))
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    now = F.col("next_at").isNull()
    closed = (F.col("updated_at") < month_end) & (now | (F.col("next_at") >= month_end))
    rows = rows.filter(F.col("status") != "cancelled").withColumn("now", now).withColumn("closed", closed).filter("now OR closed")
    rows = with_usd_rate(rows, t.fx_rates, "currency", F.to_date("purchased_at"))
    rows = rows.withColumn("usd", F.coalesce(to_usd("total_amount", "usd_per_unit"), F.lit(0).cast("decimal(37,10)")))
    # Both states of a purchase can be the same row or two rows of one month.
    per = rows.groupBy("purchase_id", "month").agg(
        F.max("closed").alias("closed"), F.max("now").alias("now"),
        F.max(F.when(F.col("closed"), F.col("usd"))).alias("closed_usd"), F.max(F.when(F.col("now"), F.col("usd"))).alias("now_usd"))

    def total(c: str) -> Column:
        return as_double(F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,10)")))

    return per.groupBy("month").agg(
        F.count(F.when(F.col("closed"), 1)).alias("closed_purchases"), total("closed_usd").alias("closed_usd"),
        F.count(F.when(F.col("now"), 1)).alias("current_purchases"), total("now_usd").alias("current_usd"),
        F.count(F.when(F.col("closed") & ~F.col("now"), 1)).alias("removed"),
        F.count(F.when(F.col("now") & ~F.col("closed"), 1)).alias("added"),
        as_double(F.sum(F.coalesce("now_usd", F.lit(0).cast("decimal(37,10)")) - F.coalesce("closed_usd", F.lit(0).cast("decimal(37,10)"))))
        .alias("restated_usd"))


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2027-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
r AS (SELECT p.*, CAST(coalesce(total_amount, 0) AS DECIMAL(18,2))
                  * coalesce(CASE WHEN p.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE f.usd_per_unit END, 0) AS usd
      FROM (SELECT DISTINCT * FROM purchases) p
      ASOF LEFT JOIN fx_rates f ON p.currency = f.currency AND CAST(p.purchased_at AS DATE) >= f.rate_date),
c AS (SELECT m.month, purchase_id, arg_max(status, updated_at) AS status, arg_max(purchased_at, updated_at) AS purchased_at,
             arg_max(usd, updated_at) AS usd
      FROM m JOIN r ON r.updated_at < m.month + INTERVAL 1 MONTH GROUP BY 1, 2),
closed AS (SELECT month, purchase_id, usd FROM c WHERE status <> 'cancelled' AND date_trunc('month', purchased_at) = month),
n AS (SELECT purchase_id, arg_max(status, updated_at) AS status, arg_max(purchased_at, updated_at) AS purchased_at,
             arg_max(usd, updated_at) AS usd FROM r GROUP BY 1),
now AS (SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, purchase_id, usd FROM n WHERE status <> 'cancelled')
SELECT month, count(closed.usd) AS closed_purchases, CAST(coalesce(sum(closed.usd), 0) AS DOUBLE) AS closed_usd,
       count(now.usd) AS current_purchases, CAST(coalesce(sum(now.usd), 0) AS DOUBLE) AS current_usd,
       count(*) FILTER (WHERE now.usd IS NULL) AS removed, count(*) FILTER (WHERE closed.usd IS NULL) AS added,
       CAST(coalesce(sum(now.usd), 0) - coalesce(sum(closed.usd), 0) AS DOUBLE) AS restated_usd
FROM closed FULL JOIN now USING (month, purchase_id) GROUP BY 1
"""
