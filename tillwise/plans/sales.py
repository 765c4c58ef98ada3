"""Revenue reports over the line-level sales of current, non-cancelled purchases.

All reports start from :func:`tillwise.plans.common.sales_lines`; money is
summed as exact decimals and cast to double at the end.  Small reference
tables (stores, products) are broadcast behind a row-count check; the facts
never shuffle for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.money import as_double, to_usd
from tillwise.functions.text import upper_trim
from tillwise.operators.ranking import nearest_rank_percentiles, ordered_positions
from tillwise.operators.sizing import bounded_broadcast
from tillwise.plans.common import SALES_LINES_SQL, purchase_baskets, sales_lines, with_usd_rate
from tillwise.sources.tables import Tables

# Catalogue and store tables have a fixed size; broadcast them only below this.
MAX_DIMENSION_ROWS = 1_000_000


def _dim(df: DataFrame) -> DataFrame:
    return bounded_broadcast(df, MAX_DIMENSION_ROWS)


def revenue_by_month_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue, purchases and units by sales channel."""
    baskets = purchase_baskets(sales_lines(Tables(spark, base_dir)))
    out = (baskets.groupBy(F.trunc("purchased_at", "month").alias("month"), "channel")
                  .agg(F.count(F.lit(1)).alias("purchases"),
                       F.sum("units").cast("bigint").alias("units"),
                       as_double(F.sum("net_usd")).alias("revenue_usd")))
    return out.withColumn("avg_basket_usd", F.col("revenue_usd") / F.col("purchases"))


REVENUE_BY_MONTH_CHANNEL_SQL = "WITH " + SALES_LINES_SQL + """
SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, channel,
       count(*) AS purchases, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(net_usd) AS DOUBLE) AS revenue_usd,
       CAST(sum(net_usd) AS DOUBLE) / count(*) AS avg_basket_usd
FROM baskets GROUP BY 1, 2
"""


def revenue_rollup_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by category and subcategory with category subtotals and a grand total."""
    t = Tables(spark, base_dir)
    products = _dim(t.products.select("product_id", "category", "subcategory"))
    lines = sales_lines(t).join(products, "product_id")
    out = (lines.rollup("category", "subcategory")
                .agg((F.grouping("category") + F.grouping("subcategory")).cast("int").alias("level"),
                     F.sum("quantity").cast("bigint").alias("units"),
                     as_double(F.sum("net_usd")).alias("revenue_usd")))
    return out.select("category", "subcategory", "level", "units", "revenue_usd")


REVENUE_ROLLUP_CATEGORY_SQL = "WITH " + SALES_LINES_SQL + """
SELECT p.category, p.subcategory,
       CAST(grouping(p.category) + grouping(p.subcategory) AS INTEGER) AS level,
       CAST(sum(s.quantity) AS BIGINT) AS units, CAST(sum(s.net_usd) AS DOUBLE) AS revenue_usd
FROM sales_lines s JOIN products p USING (product_id)
GROUP BY ROLLUP (p.category, p.subcategory)
"""


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best-selling products by USD revenue in each category."""
    t = Tables(spark, base_dir)
    revenue = sales_lines(t).groupBy("product_id").agg(F.sum("net_usd").alias("rev"))
    products = _dim(t.products.select("product_id", "product_name", "category"))
    ranked = revenue.join(products, "product_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("category")
                                    .orderBy(F.col("rev").desc(), "product_id")))
    return ranked.filter(F.col("rank") <= 5).select(
        "category", F.col("rank").cast("int"), "product_id", "product_name",
        as_double("rev").alias("revenue_usd"))


TOP_PRODUCTS_PER_CATEGORY_SQL = "WITH " + SALES_LINES_SQL + """,
rev AS (SELECT product_id, sum(net_usd) AS rev FROM sales_lines GROUP BY 1),
ranked AS (
  SELECT p.category, CAST(row_number() OVER (PARTITION BY p.category ORDER BY r.rev DESC, r.product_id) AS INTEGER) AS rank,
         r.product_id, p.product_name, CAST(r.rev AS DOUBLE) AS revenue_usd
  FROM rev r JOIN products p USING (product_id))
SELECT * FROM ranked WHERE rank <= 5
"""


def _shopper_spend(lines: DataFrame) -> DataFrame:
    baskets = purchase_baskets(lines.filter(F.col("shopper_id").isNotNull()))
    return baskets.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("net_usd").alias("spend"))


def top_shoppers_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 shoppers who spent the most in USD (ties to the lower id)."""
    spend = _shopper_spend(sales_lines(Tables(spark, base_dir)))
    # Top-k: each task keeps its own best 100, the final merge sees few rows.
    top = spend.orderBy(F.col("spend").desc(), "shopper_id").limit(100)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("spend").desc(), "shopper_id")).cast("int"))
    return ranked.select("rank", "shopper_id", "purchases", as_double("spend").alias("spend_usd"))


TOP_SHOPPERS_BY_SPEND_SQL = "WITH " + SALES_LINES_SQL + """,
spend AS (SELECT shopper_id, count(*) AS purchases, sum(net_usd) AS spend
          FROM baskets WHERE shopper_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY spend DESC, shopper_id) AS INTEGER) AS rank,
                  shopper_id, purchases, CAST(spend AS DOUBLE) AS spend_usd FROM spend)
SELECT * FROM ranked WHERE rank <= 100
"""


def store_running_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's daily revenue with its running total within the calendar year."""
    lines = sales_lines(Tables(spark, base_dir)).filter(F.col("store_id").isNotNull())
    daily = lines.groupBy("store_id", F.col("purchase_date").alias("sales_date")).agg(
        F.sum("net_usd").alias("rev"))
    w = (Window.partitionBy("store_id", F.year("sales_date")).orderBy("sales_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("store_id", "sales_date", as_double("rev").alias("revenue_usd"),
                        as_double(F.sum("rev").over(w)).alias("ytd_revenue_usd"))


STORE_RUNNING_REVENUE_SQL = "WITH " + SALES_LINES_SQL + """,
daily AS (SELECT store_id, purchase_date AS sales_date, sum(net_usd) AS rev
          FROM sales_lines WHERE store_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, sales_date, CAST(rev AS DOUBLE) AS revenue_usd,
       CAST(sum(rev) OVER (PARTITION BY store_id, year(sales_date) ORDER BY sales_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd_revenue_usd
FROM daily
"""


def monthly_growth_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month in-store revenue change per store region, gapless months."""
    t = Tables(spark, base_dir)
    stores = _dim(t.stores.select("store_id", "region"))
    lines = sales_lines(t).join(stores, "store_id")
    monthly = lines.groupBy("region", F.trunc("purchased_at", "month").alias("month")).agg(
        F.sum("net_usd").alias("rev"))
    span = monthly.groupBy("region").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select("region", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = months.join(monthly, ["region", "month"], "left").withColumn(
        "revenue_usd", F.coalesce(as_double("rev"), F.lit(0.0)))
    prev = F.lag("revenue_usd").over(Window.partitionBy("region").orderBy("month"))
    full = full.withColumn("prev_revenue_usd", prev)
    growth = F.when(F.col("prev_revenue_usd").isNull() | (F.col("prev_revenue_usd") == 0), F.lit(None)) \
              .otherwise(F.col("revenue_usd") / F.col("prev_revenue_usd") - 1)
    return full.select("region", "month", "revenue_usd", "prev_revenue_usd", growth.alias("growth"))


MONTHLY_GROWTH_BY_REGION_SQL = "WITH " + SALES_LINES_SQL + """,
monthly AS (SELECT st.region, CAST(date_trunc('month', s.purchased_at) AS DATE) AS month, sum(s.net_usd) AS rev
            FROM sales_lines s JOIN stores st USING (store_id) GROUP BY 1, 2),
span AS (SELECT region, min(month) lo, max(month) hi FROM monthly GROUP BY 1),
months AS (SELECT region, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
full_ AS (SELECT m.region, m.month, coalesce(CAST(mo.rev AS DOUBLE), 0.0) AS revenue_usd
          FROM months m LEFT JOIN monthly mo USING (region, month)),
lagged AS (SELECT *, lag(revenue_usd) OVER (PARTITION BY region ORDER BY month) AS prev_revenue_usd FROM full_)
SELECT region, month, revenue_usd, prev_revenue_usd,
       CASE WHEN prev_revenue_usd IS NULL OR prev_revenue_usd = 0 THEN NULL
            ELSE revenue_usd / prev_revenue_usd - 1 END AS growth
FROM lagged
"""


def revenue_moving_average_7d(spark: SparkSession, base_dir: str,
                              start: str = "2023-01-01", end: str = "2025-12-31") -> DataFrame:
    """Daily revenue over a gapless calendar with its trailing seven-day average."""
    lines = sales_lines(Tables(spark, base_dir))
    daily = lines.groupBy(F.col("purchase_date").alias("sales_date")).agg(F.sum("net_usd").alias("rev"))
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                      F.lit(end).cast("date"))).alias("sales_date"))
    full = cal.join(daily, "sales_date", "left").withColumn(
        "rev", F.coalesce("rev", F.lit(0).cast("decimal(38,10)")))
    # The calendar is one row per day (about a thousand rows): one window task is fine.
    w = Window.orderBy("sales_date").rowsBetween(-6, 0)
    return full.select("sales_date", as_double("rev").alias("revenue_usd"),
                       (as_double(F.sum("rev").over(w)) / F.count(F.lit(1)).over(w)).alias("avg_7d_usd"))


REVENUE_MOVING_AVERAGE_7D_SQL = "WITH " + SALES_LINES_SQL + """,
daily AS (SELECT purchase_date AS sales_date, sum(net_usd) AS rev FROM sales_lines GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS sales_date),
full_ AS (SELECT c.sales_date, coalesce(d.rev, 0) AS rev FROM cal c LEFT JOIN daily d USING (sales_date))
SELECT sales_date, CAST(rev AS DOUBLE) AS revenue_usd,
       CAST(sum(rev) OVER w AS DOUBLE) / count(*) OVER w AS avg_7d_usd
FROM full_ WINDOW w AS (ORDER BY sales_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def year_over_year_store(spark: SparkSession, base_dir: str, years=(2023, 2024, 2025)) -> DataFrame:
    """Each store's yearly revenue against its previous year, for every store and year."""
    t = Tables(spark, base_dir)
    lines = sales_lines(t).filter(F.col("store_id").isNotNull())
    yearly = lines.groupBy("store_id", F.year("purchase_date").alias("year")).agg(F.sum("net_usd").alias("rev"))
    year_df = spark.createDataFrame([(y,) for y in years], "year int")
    grid = _dim(t.stores.select("store_id", "opened_on", "closed_on")).crossJoin(F.broadcast(year_df))
    cur = grid.join(yearly, ["store_id", "year"], "left")
    prev = yearly.select("store_id", (F.col("year") + 1).alias("year"), F.col("rev").alias("prev_rev"))
    out = cur.join(prev, ["store_id", "year"], "left")
    first_year = min(years)
    rev = F.coalesce(F.col("rev"), F.lit(0).cast("decimal(38,10)"))
    prev_rev = F.when(F.col("year") == first_year, F.lit(None)).otherwise(
        F.coalesce(F.col("prev_rev"), F.lit(0).cast("decimal(38,10)")))
    jan1 = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    dec31 = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    open_all = (F.col("opened_on") <= jan1) & (F.col("closed_on").isNull() | (F.col("closed_on") > dec31))
    return out.select("store_id", "year", as_double(rev).alias("revenue_usd"),
                      as_double(prev_rev).alias("prev_year_usd"),
                      as_double(rev - prev_rev).alias("change"), open_all.alias("open_all_year"))


YEAR_OVER_YEAR_STORE_SQL = "WITH " + SALES_LINES_SQL + """,
yearly AS (SELECT store_id, year(purchase_date) AS year, sum(net_usd) AS rev FROM sales_lines
           WHERE store_id IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT s.store_id, s.opened_on, s.closed_on, y.year FROM stores s,
         (SELECT unnest([2023, 2024, 2025]) AS year) y),
j AS (SELECT g.*, coalesce(c.rev, 0) AS rev,
             CASE WHEN g.year = 2023 THEN NULL ELSE coalesce(p.rev, 0) END AS prev_rev
      FROM grid g LEFT JOIN yearly c ON c.store_id = g.store_id AND c.year = g.year
      LEFT JOIN yearly p ON p.store_id = g.store_id AND p.year = g.year - 1)
SELECT store_id, CAST(year AS INTEGER) AS year, CAST(rev AS DOUBLE) AS revenue_usd,
       CAST(prev_rev AS DOUBLE) AS prev_year_usd, CAST(rev - prev_rev AS DOUBLE) AS change,
       opened_on <= make_date(year, 1, 1) AND (closed_on IS NULL OR closed_on > make_date(year, 12, 31)) AS open_all_year
FROM j
"""


def store_vs_country_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's revenue per square metre against the mean of its country's stores."""
    t = Tables(spark, base_dir)
    rev = (sales_lines(t).filter(F.col("store_id").isNotNull())
           .groupBy("store_id").agg(F.sum("net_usd").alias("rev")))
    stores = _dim(t.stores.select("store_id", "country", "floor_sqm"))
    out = stores.join(rev, "store_id", "left").withColumn(
        "revenue_usd", F.coalesce(as_double("rev"), F.lit(0.0)))
    per_sqm = F.when(F.col("floor_sqm").isNull() | (F.col("floor_sqm") == 0), F.lit(None)) \
               .otherwise(F.col("revenue_usd") / F.col("floor_sqm"))
    out = out.withColumn("per_sqm", per_sqm)
    out = out.withColumn("country_avg_per_sqm", F.avg("per_sqm").over(Window.partitionBy("country")))
    return out.select("store_id", "country", "revenue_usd", "per_sqm", "country_avg_per_sqm",
                      (F.col("per_sqm") > F.col("country_avg_per_sqm")).alias("above_average"))


STORE_VS_COUNTRY_AVERAGE_SQL = "WITH " + SALES_LINES_SQL + """,
rev AS (SELECT store_id, sum(net_usd) AS rev FROM sales_lines WHERE store_id IS NOT NULL GROUP BY 1),
s AS (SELECT st.store_id, st.country, coalesce(CAST(r.rev AS DOUBLE), 0.0) AS revenue_usd,
             CASE WHEN st.floor_sqm IS NULL OR st.floor_sqm = 0 THEN NULL
                  ELSE coalesce(CAST(r.rev AS DOUBLE), 0.0) / st.floor_sqm END AS per_sqm
      FROM stores st LEFT JOIN rev r USING (store_id)),
a AS (SELECT *, avg(per_sqm) OVER (PARTITION BY country) AS country_avg_per_sqm FROM s)
SELECT store_id, country, revenue_usd, per_sqm, country_avg_per_sqm,
       per_sqm > country_avg_per_sqm AS above_average FROM a
"""


def staff_sales_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-store sales handled by each staff member, ranked within their store."""
    t = Tables(spark, base_dir)
    baskets = purchase_baskets(sales_lines(t).filter(F.col("staff_id").isNotNull()))
    per_staff = baskets.groupBy("staff_id").agg(F.count(F.lit(1)).alias("purchases"),
                                                F.sum("net_usd").alias("rev"))
    staff = _dim(t.staff.select("staff_id", "store_id"))
    out = per_staff.join(staff, "staff_id", "left")
    rank = F.rank().over(Window.partitionBy("store_id").orderBy(F.col("rev").desc()))
    return out.select("staff_id", "store_id", "purchases", as_double("rev").alias("revenue_usd"),
                      rank.cast("int").alias("rank_in_store"))


STAFF_SALES_PERFORMANCE_SQL = "WITH " + SALES_LINES_SQL + """,
per_staff AS (SELECT staff_id, count(*) AS purchases, sum(net_usd) AS rev FROM baskets
              WHERE staff_id IS NOT NULL GROUP BY 1)
SELECT p.staff_id, s.store_id, p.purchases, CAST(p.rev AS DOUBLE) AS revenue_usd,
       CAST(rank() OVER (PARTITION BY s.store_id ORDER BY p.rev DESC) AS INTEGER) AS rank_in_store
FROM per_staff p LEFT JOIN staff s USING (staff_id)
"""


def product_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, cost and gross margin per product in USD over all sales."""
    t = Tables(spark, base_dir)
    per = sales_lines(t).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"),
                                                   F.sum("net_usd").alias("rev"))
    products = _dim(t.products.select("product_id", "unit_cost"))
    out = per.join(products, "product_id")
    # Narrow types keep the difference exact (no scale lost to the 38-digit cap).
    cost = (F.col("units").cast("decimal(20,0)") * F.col("unit_cost")).cast("decimal(30,2)")
    margin = F.col("rev").cast("decimal(30,10)") - cost
    pct = F.when((F.col("rev") == 0) | F.col("unit_cost").isNull(), F.lit(None)) \
           .otherwise(as_double(margin) / as_double("rev"))
    return out.select("product_id", "units", as_double("rev").alias("revenue_usd"),
                      as_double(cost).alias("cost_usd"), as_double(margin).alias("margin_usd"),
                      pct.alias("margin_pct"))


PRODUCT_MARGIN_SQL = "WITH " + SALES_LINES_SQL + """,
per AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(net_usd) AS rev FROM sales_lines GROUP BY 1)
SELECT per.product_id, units, CAST(rev AS DOUBLE) AS revenue_usd,
       CAST(units * p.unit_cost AS DOUBLE) AS cost_usd,
       CAST(rev - units * p.unit_cost AS DOUBLE) AS margin_usd,
       CASE WHEN rev = 0 OR p.unit_cost IS NULL THEN NULL
            ELSE CAST(rev - units * p.unit_cost AS DOUBLE) / CAST(rev AS DOUBLE) END AS margin_pct
FROM per JOIN products p USING (product_id)
"""


def refund_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refunded share of revenue per product category, both in USD."""
    t = Tables(spark, base_dir)
    products = _dim(t.products.select("product_id", "category"))
    revenue = sales_lines(t).join(products, "product_id").groupBy("category").agg(
        F.sum("net_usd").alias("rev"))
    known = t.purchases.select("purchase_id").distinct()
    refunds = t.refunds.join(known, "purchase_id", "left_semi").join(products, "product_id")
    refunds = with_usd_rate(refunds, t.fx_rates, "currency", F.to_date("refunded_at"))
    per_cat = refunds.groupBy("category").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum(to_usd("amount", "usd_per_unit")).alias("refunded"))
    out = revenue.join(per_cat, "category", "left")
    refunded = F.coalesce(as_double("refunded"), F.lit(0.0))
    return out.select("category", as_double("rev").alias("revenue_usd"),
                      F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
                      refunded.alias("refunded_usd"),
                      F.try_divide(refunded, as_double("rev")).alias("refund_rate"))


REFUND_RATE_BY_CATEGORY_SQL = "WITH " + SALES_LINES_SQL + """,
rev AS (SELECT p.category, sum(s.net_usd) AS rev FROM sales_lines s JOIN products p USING (product_id) GROUP BY 1),
r AS (SELECT r.*, p.category,
             CASE WHEN r.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE f.usd_per_unit END AS rate
      FROM refunds r JOIN products p USING (product_id)
      ASOF LEFT JOIN fx_rates f ON r.currency = f.currency AND CAST(r.refunded_at AS DATE) >= f.rate_date
      WHERE r.purchase_id IN (SELECT purchase_id FROM purchases)),
per_cat AS (SELECT category, count(*) AS refunds,
                   sum(CAST(amount AS DECIMAL(18,2)) * rate) AS refunded FROM r GROUP BY 1)
SELECT rev.category, CAST(rev.rev AS DOUBLE) AS revenue_usd, coalesce(pc.refunds, 0) AS refunds,
       coalesce(CAST(pc.refunded AS DOUBLE), 0.0) AS refunded_usd,
       coalesce(CAST(pc.refunded AS DOUBLE), 0.0) / CAST(rev.rev AS DOUBLE) AS refund_rate
FROM rev LEFT JOIN per_cat pc USING (category)
"""


def guest_vs_member_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue split between guest and member purchases, by channel."""
    baskets = purchase_baskets(sales_lines(Tables(spark, base_dir)))
    per = baskets.groupBy(F.year("purchased_at").alias("year"), "channel",
                          F.col("shopper_id").isNull().alias("is_guest")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("net_usd").alias("rev"))
    year_total = F.sum("rev").over(Window.partitionBy("year"))
    return per.select("year", "channel", "is_guest", "purchases", as_double("rev").alias("revenue_usd"),
                      (as_double("rev") / as_double(year_total)).alias("share"))


GUEST_VS_MEMBER_REVENUE_SQL = "WITH " + SALES_LINES_SQL + """,
per AS (SELECT CAST(year(purchased_at) AS INTEGER) AS year, channel, shopper_id IS NULL AS is_guest,
               count(*) AS purchases, sum(net_usd) AS rev FROM baskets GROUP BY 1, 2, 3)
SELECT year, channel, is_guest, purchases, CAST(rev AS DOUBLE) AS revenue_usd,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY year) AS DOUBLE) AS share FROM per
"""


def coupon_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket size of purchases per coupon code (NONE for no coupon)."""
    baskets = purchase_baskets(sales_lines(Tables(spark, base_dir)))
    code = F.coalesce(upper_trim("coupon_code"), F.lit("NONE"))
    per = baskets.groupBy(code.alias("coupon_code")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("net_usd").alias("rev"),
        F.sum("lines").alias("line_total"))
    return per.select("coupon_code", "purchases",
                      (as_double("rev") / F.col("purchases")).alias("avg_basket_usd"),
                      (F.col("line_total") / F.col("purchases")).alias("avg_lines"))


COUPON_EFFECT_SQL = "WITH " + SALES_LINES_SQL + """
SELECT coalesce(upper(trim(coupon_code)), 'NONE') AS coupon_code, count(*) AS purchases,
       CAST(sum(net_usd) AS DOUBLE) / count(*) AS avg_basket_usd,
       sum(lines) / count(*) AS avg_lines
FROM baskets GROUP BY 1
"""


def shopper_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime purchases, spend, refunds and net value per shopper in USD."""
    t = Tables(spark, base_dir)
    baskets = purchase_baskets(sales_lines(t).filter(F.col("shopper_id").isNotNull()))
    refunds = with_usd_rate(t.refunds.select("purchase_id", "amount", "currency", "refunded_at"),
                            t.fx_rates, "currency", F.to_date("refunded_at"))
    per_purchase_refund = refunds.groupBy("purchase_id").agg(
        F.sum(to_usd("amount", "usd_per_unit")).alias("refunded"))
    joined = baskets.join(per_purchase_refund, "purchase_id", "left")
    per = joined.groupBy("shopper_id").agg(
        F.min("purchased_at").alias("first_purchase"), F.max("purchased_at").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"), F.sum("net_usd").alias("spend"),
        F.coalesce(F.sum("refunded"), F.lit(0).cast("decimal(38,10)")).alias("refunded"))
    return per.select("shopper_id", "first_purchase", "last_purchase", "purchases",
                      as_double("spend").alias("spend_usd"), as_double("refunded").alias("refunded_usd"),
                      as_double(F.col("spend") - F.col("refunded")).alias("net_value_usd"))


SHOPPER_LIFETIME_VALUE_SQL = "WITH " + SALES_LINES_SQL + """,
rf AS (SELECT r.purchase_id, sum(CAST(r.amount AS DECIMAL(18,2)) *
              CASE WHEN r.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE f.usd_per_unit END) AS refunded
       FROM refunds r ASOF LEFT JOIN fx_rates f
         ON r.currency = f.currency AND CAST(r.refunded_at AS DATE) >= f.rate_date GROUP BY 1),
per AS (SELECT b.shopper_id, min(b.purchased_at) AS first_purchase, max(b.purchased_at) AS last_purchase,
               count(*) AS purchases, sum(b.net_usd) AS spend, coalesce(sum(rf.refunded), 0) AS refunded
        FROM baskets b LEFT JOIN rf USING (purchase_id) WHERE b.shopper_id IS NOT NULL GROUP BY 1)
SELECT shopper_id, first_purchase, last_purchase, purchases, CAST(spend AS DOUBLE) AS spend_usd,
       CAST(refunded AS DOUBLE) AS refunded_usd, CAST(spend - refunded AS DOUBLE) AS net_value_usd FROM per
"""


def pareto_spend_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of total spend from each tenth of shoppers ranked by spend."""
    spend = _shopper_spend(sales_lines(Tables(spark, base_dir))).select("shopper_id", "spend")
    pos = ordered_positions(spend, [F.col("spend").desc(), F.col("shopper_id")], out_col="pos")
    n = spend.agg(F.count(F.lit(1)).alias("n"))
    deciles = pos.crossJoin(F.broadcast(n)).withColumn(
        "decile", F.ceil(F.lit(10) * F.col("pos") / F.col("n")).cast("int"))
    per = deciles.groupBy("decile").agg(F.count(F.lit(1)).alias("shoppers"), F.sum("spend").alias("spend"))
    total = F.sum("spend").over(Window.partitionBy())
    per = per.withColumn("share", as_double("spend") / as_double(total))
    cum = F.sum("share").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    return per.select("decile", "shoppers", as_double("spend").alias("spend_usd"), "share",
                      cum.alias("cumulative_share"))


PARETO_SPEND_SHARE_SQL = "WITH " + SALES_LINES_SQL + """,
spend AS (SELECT shopper_id, sum(net_usd) AS spend FROM baskets WHERE shopper_id IS NOT NULL GROUP BY 1),
pos AS (SELECT *, row_number() OVER (ORDER BY spend DESC, shopper_id) AS pos, count(*) OVER () AS n FROM spend),
per AS (SELECT CAST(ceil(10 * pos / n) AS INTEGER) AS decile, count(*) AS shoppers, sum(spend) AS spend
        FROM pos GROUP BY 1),
sh AS (SELECT *, CAST(spend AS DOUBLE) / CAST(sum(spend) OVER () AS DOUBLE) AS share FROM per)
SELECT decile, shoppers, CAST(spend AS DOUBLE) AS spend_usd, share,
       sum(share) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM sh
"""


def exact_basket_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of basket value per channel and year."""
    baskets = purchase_baskets(sales_lines(Tables(spark, base_dir))).select(
        F.year("purchased_at").alias("year"), "channel", as_double("net_usd").alias("v"), "net_usd")
    pct = nearest_rank_percentiles(baskets.select("year", "channel", "v"), "v", ["year", "channel"],
                                   {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    means = baskets.groupBy("year", "channel").agg(F.sum("net_usd").alias("_s"))
    out = pct.join(means, ["year", "channel"])
    return out.select("year", "channel", F.col("n").alias("purchases"),
                      (as_double("_s") / F.col("n")).alias("mean_usd"), "p50", "p90", "p99")


EXACT_BASKET_PERCENTILES_SQL = "WITH " + SALES_LINES_SQL + """,
b AS (SELECT CAST(year(purchased_at) AS INTEGER) AS year, channel, CAST(net_usd AS DOUBLE) AS v, net_usd FROM baskets),
r AS (SELECT *, row_number() OVER (PARTITION BY year, channel ORDER BY v) AS pos,
             count(*) OVER (PARTITION BY year, channel) AS n FROM b)
SELECT year, channel, n AS purchases, CAST(sum(net_usd) AS DOUBLE) / n AS mean_usd,
       max(v) FILTER (WHERE pos = ceil(0.5 * n)) AS p50,
       max(v) FILTER (WHERE pos = ceil(0.9 * n)) AS p90,
       max(v) FILTER (WHERE pos = ceil(0.99 * n)) AS p99
FROM r GROUP BY year, channel, n
"""


def approx_basket_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket value per channel and month.

    Uses the mergeable quantile sketch behind ``percentile_approx``: bounded
    memory per group, combined map-side, rank error at most n / accuracy.
    """
    baskets = purchase_baskets(sales_lines(Tables(spark, base_dir)))
    q = F.percentile_approx(as_double("net_usd"), [0.5, 0.9, 0.99], accuracy)
    per = baskets.groupBy(F.trunc("purchased_at", "month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("purchases"), q.alias("q"))
    return per.select("month", "channel", "purchases", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def age_band_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by the shopper's age band at the time of purchase."""
    t = Tables(spark, base_dir)
    shoppers = t.shoppers.select("shopper_id", "birth_date")
    lines = sales_lines(t).join(shoppers, "shopper_id")
    d, b = F.col("purchase_date"), F.col("birth_date")
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    age = F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    band = (F.when(b.isNull() | (b == F.lit("1900-01-01").cast("date")), "unknown")
             .when(age < 25, "<25").when(age < 35, "25-34").when(age < 45, "35-44")
             .when(age < 55, "45-54").when(age < 65, "55-64").otherwise("65+"))
    baskets = lines.groupBy("purchase_id", "shopper_id", band.alias("age_band")).agg(F.sum("net_usd").alias("rev"))
    per = baskets.groupBy("age_band").agg(F.count_distinct("shopper_id").alias("shoppers"),
                                          F.count(F.lit(1)).alias("purchases"), F.sum("rev").alias("rev"))
    return per.select("age_band", "shoppers", "purchases", as_double("rev").alias("revenue_usd"))


AGE_BAND_REVENUE_SQL = "WITH " + SALES_LINES_SQL + """,
l AS (SELECT s.*, sh.birth_date,
             year(s.purchase_date) - year(sh.birth_date)
               - CASE WHEN month(s.purchase_date) < month(sh.birth_date)
                        OR (month(s.purchase_date) = month(sh.birth_date) AND day(s.purchase_date) < day(sh.birth_date))
                      THEN 1 ELSE 0 END AS age
      FROM sales_lines s JOIN shoppers sh USING (shopper_id)),
b AS (SELECT *, CASE WHEN birth_date IS NULL OR birth_date = DATE '1900-01-01' THEN 'unknown'
                     WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
                     WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band FROM l)
SELECT age_band, count(DISTINCT shopper_id) AS shoppers, count(DISTINCT purchase_id) AS purchases,
       CAST(sum(net_usd) AS DOUBLE) AS revenue_usd FROM b GROUP BY 1
"""
