"""Product, price and basket reports.

Price history and the catalogue have a fixed size; they are broadcast behind
a row-count check.  Basket pair counting prunes with the A-Priori rule (a pair
seen in k baskets needs both products in k baskets) before pairing, and pairs
are only formed inside a basket, whose size is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.money import as_double, line_net
from tillwise.operators.asof import asof_interval_join, validity_intervals
from tillwise.operators.sizing import bounded_broadcast
from tillwise.plans.common import (CURRENT_PURCHASES_SQL, SALES_LINES_SQL, distinct_lines,
                                   current_purchases, kept_lines, with_usd_rate)
from tillwise.functions.text import lower_trim
from tillwise.sources.tables import Tables

MAX_REFERENCE_ROWS = 2_000_000


def products_never_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue products that no purchase line names, whatever the purchase's status."""
    t = Tables(spark, base_dir)
    return t.products.join(t.purchase_lines.select("product_id").distinct(), "product_id", "left_anti").select(
        "product_id", "category", "launched_on", "discontinued")


PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, category, launched_on, discontinued FROM products
WHERE product_id NOT IN (SELECT product_id FROM purchase_lines)
"""


def purchases_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current purchases (any status) with no line at all."""
    t = Tables(spark, base_dir)
    cur = current_purchases(t.purchases)
    return cur.join(t.purchase_lines.select("purchase_id"), "purchase_id", "left_anti").select(
        "purchase_id", "status", lower_trim("channel").alias("channel"), "total_amount")


PURCHASES_WITHOUT_LINES_SQL = "WITH " + CURRENT_PURCHASES_SQL + """
SELECT purchase_id, status, lower(trim(channel)) AS channel, total_amount FROM current_purchases
WHERE purchase_id NOT IN (SELECT purchase_id FROM purchase_lines)
"""


def _line_totals(t: Tables) -> DataFrame:
    lines = distinct_lines(t.purchase_lines)
    return lines.groupBy("purchase_id").agg(F.sum(line_net()).cast("decimal(18,2)").alias("lines_total"))


def total_amount_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current purchases whose stated total is null or differs from the sum of their lines."""
    t = Tables(spark, base_dir)
    cur = current_purchases(t.purchases).select("purchase_id", "total_amount")
    out = cur.join(_line_totals(t), "purchase_id")
    out = out.filter(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total")))
    return out.select("purchase_id", "total_amount", "lines_total",
                      (F.col("total_amount") - F.col("lines_total")).cast("decimal(18,2)").alias("difference"))


TOTAL_AMOUNT_MISMATCH_SQL = "WITH " + CURRENT_PURCHASES_SQL + """,
lt AS (SELECT purchase_id, CAST(sum(quantity * unit_price - coalesce(discount, 0)) AS DECIMAL(18,2)) AS lines_total
       FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY 1)
SELECT c.purchase_id, c.total_amount, lt.lines_total,
       CAST(c.total_amount - lt.lines_total AS DECIMAL(18,2)) AS difference
FROM current_purchases c JOIN lt USING (purchase_id)
WHERE c.total_amount IS NULL OR c.total_amount <> lt.lines_total
"""


def hot_product_share(spark: SparkSession, base_dir: str, top_n: int = 20) -> DataFrame:
    """Monthly lines and basket share of the twenty products on the most lines overall."""
    lines = kept_lines(Tables(spark, base_dir)).withColumn("month", F.trunc("purchased_at", "month"))
    top = (lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), "product_id").limit(top_n).select("product_id"))
    # top_n rows by construction: a proven bound for the broadcast.
    chosen = lines.join(F.broadcast(top), "product_id")
    per = chosen.groupBy("month", "product_id").agg(F.count(F.lit(1)).alias("lines"),
                                                    F.count_distinct("purchase_id").alias("baskets"))
    month_baskets = lines.groupBy("month").agg(F.count_distinct("purchase_id").alias("all_baskets"))
    out = per.join(month_baskets, "month")
    return out.select("month", "product_id", "lines",
                      (F.col("baskets") / F.col("all_baskets")).alias("basket_share"))


HOT_PRODUCT_SHARE_SQL = "WITH " + SALES_LINES_SQL + """,
l AS (SELECT *, CAST(date_trunc('month', purchased_at) AS DATE) AS month FROM kept_lines),
top AS (SELECT product_id FROM l GROUP BY 1 ORDER BY count(*) DESC, product_id LIMIT 20),
per AS (SELECT month, product_id, count(*) AS lines, count(DISTINCT purchase_id) AS baskets
        FROM l WHERE product_id IN (SELECT product_id FROM top) GROUP BY 1, 2),
mb AS (SELECT month, count(DISTINCT purchase_id) AS all_baskets FROM l GROUP BY 1)
SELECT month, product_id, lines, baskets / all_baskets AS basket_share FROM per JOIN mb USING (month)
"""


def heavy_hitter_products(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of each month's sales lines.

    Counts per (month, product) are exact: a hash aggregation whose state is
    one counter per product and month, combined map-side and spilled when
    large, so memory per task stays bounded while the estimate has no error.
    """
    lines = kept_lines(Tables(spark, base_dir)).withColumn("month", F.trunc("purchased_at", "month"))
    counts = lines.groupBy("month", "product_id").agg(F.count(F.lit(1)).alias("lines_est"))
    totals = counts.groupBy("month").agg(F.sum("lines_est").alias("n"))
    out = counts.join(totals, "month").filter(F.col("lines_est") > F.lit(share) * F.col("n"))
    return out.select("month", "product_id", "lines_est")


HEAVY_HITTER_PRODUCTS_SQL = "WITH " + SALES_LINES_SQL + """,
c AS (SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, product_id, count(*) AS lines_est
      FROM kept_lines GROUP BY 1, 2),
n AS (SELECT month, sum(lines_est) AS n FROM c GROUP BY 1)
SELECT month, product_id, lines_est FROM c JOIN n USING (month) WHERE lines_est > 0.01 * n
"""


def basket_pair_affinity(spark: SparkSession, base_dir: str, min_baskets: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_baskets`` baskets: support, confidence, lift."""
    baskets = kept_lines(Tables(spark, base_dir)).select("purchase_id", "product_id").distinct()
    n = baskets.agg(F.count_distinct("purchase_id").alias("n"))
    item_counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("cnt"))
    frequent = item_counts.filter(F.col("cnt") >= min_baskets).select("product_id")
    # Only products that reach the threshold alone can be in a frequent pair.
    fb = baskets.join(frequent, "product_id", "left_semi")
    a = fb.select("purchase_id", F.col("product_id").alias("product_a"))
    b = fb.select("purchase_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "purchase_id").filter(F.col("product_a") < F.col("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")) \
                    .filter(F.col("together") >= min_baskets)
    ca = item_counts.select(F.col("product_id").alias("product_a"), F.col("cnt").alias("cnt_a"))
    cb = item_counts.select(F.col("product_id").alias("product_b"), F.col("cnt").alias("cnt_b"))
    out = together.join(ca, "product_a").join(cb, "product_b").crossJoin(F.broadcast(n))
    support = F.col("together") / F.col("n")
    return out.select(
        "product_a", "product_b", "together", support.alias("support"),
        (F.col("together") / F.col("cnt_a")).alias("confidence_ab"),
        (F.col("together") / F.col("cnt_b")).alias("confidence_ba"),
        (support / ((F.col("cnt_a") / F.col("n")) * (F.col("cnt_b") / F.col("n")))).alias("lift"))


BASKET_PAIR_AFFINITY_SQL = "WITH " + SALES_LINES_SQL + """,
b AS (SELECT DISTINCT purchase_id, product_id FROM kept_lines),
n AS (SELECT count(DISTINCT purchase_id) AS n FROM b),
ic AS (SELECT product_id, count(*) AS cnt FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
      FROM b x JOIN b y ON x.purchase_id = y.purchase_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, together, together / n AS support, together / a.cnt AS confidence_ab,
       together / bb.cnt AS confidence_ba, (together / n) / ((a.cnt / n) * (bb.cnt / n)) AS lift
FROM p JOIN ic a ON a.product_id = p.product_a JOIN ic bb ON bb.product_id = p.product_b, n
"""


def price_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each list price change with the previous price, the change and how long the old price held."""
    prices = Tables(spark, base_dir).product_prices
    w = Window.partitionBy("product_id").orderBy("valid_from")
    out = prices.select("product_id", "valid_from", "price",
                        F.lag("price").over(w).alias("prev_price"),
                        F.lag("valid_from").over(w).alias("prev_from"))
    out = out.filter(F.col("prev_from").isNotNull())
    return out.select(
        "product_id", "valid_from", "price", "prev_price",
        (as_double(F.col("price") - F.col("prev_price")) / as_double("prev_price") * 100).alias("change_pct"),
        F.date_diff(F.to_date("valid_from"), F.to_date("prev_from")).cast("int").alias("days_held"),
        (F.col("price") < F.col("prev_price") * F.lit(0.9).cast("decimal(2,1)")).alias("is_markdown"))


PRICE_CHANGE_HISTORY_SQL = """
WITH p AS (SELECT *, lag(price) OVER w AS prev_price, lag(valid_from) OVER w AS prev_from
           FROM product_prices WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, valid_from, price, prev_price,
       CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) * 100 AS change_pct,
       CAST(datediff('day', CAST(prev_from AS DATE), CAST(valid_from AS DATE)) AS INTEGER) AS days_held,
       price < prev_price * 0.9 AS is_markdown
FROM p WHERE prev_from IS NOT NULL
"""


def price_in_force_audit(spark: SparkSession, base_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Sold lines whose unit price is off the list price in force by more than 5%, or has none."""
    t = Tables(spark, base_dir)
    cur = current_purchases(t.purchases).select("purchase_id", "purchased_at", "currency")
    lines = distinct_lines(t.purchase_lines).join(cur, "purchase_id")
    intervals = validity_intervals(t.product_prices.select("product_id", "valid_from", "price"),
                                   ["product_id"], "valid_from")
    priced = asof_interval_join(lines, intervals, ["product_id"], "purchased_at", "valid_from",
                                max_rows=MAX_REFERENCE_ROWS)
    priced = with_usd_rate(priced, t.fx_rates, "currency", F.to_date("purchased_at"))
    expected = F.round(as_double("price") / as_double("usd_per_unit"), 2)
    out = priced.select("purchase_id", "line_no", "product_id", "unit_price",
                        F.col("price").alias("price_usd"), expected.alias("expected_local"))
    out = out.withColumn("ratio", F.try_divide(as_double("unit_price"), F.col("expected_local")))
    off = (F.col("ratio") < 1 - tolerance) | (F.col("ratio") > 1 + tolerance) | F.col("price_usd").isNull()
    return out.filter(off)


PRICE_IN_FORCE_AUDIT_SQL = "WITH " + CURRENT_PURCHASES_SQL + """,
l AS (SELECT l.*, c.purchased_at, c.currency FROM (SELECT DISTINCT * FROM purchase_lines) l
      JOIN current_purchases c USING (purchase_id)),
pr AS (SELECT l.*, p.price AS price_usd FROM l ASOF LEFT JOIN product_prices p
       ON l.product_id = p.product_id AND l.purchased_at >= p.valid_from),
fx AS (SELECT pr.*, CASE WHEN pr.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE f.usd_per_unit END AS rate
       FROM pr ASOF LEFT JOIN fx_rates f ON pr.currency = f.currency AND CAST(pr.purchased_at AS DATE) >= f.rate_date),
e AS (SELECT purchase_id, line_no, product_id, unit_price, price_usd,
             round(CAST(price_usd AS DOUBLE) / CAST(rate AS DOUBLE), 2) AS expected_local FROM fx)
SELECT *, CAST(unit_price AS DOUBLE) / expected_local AS ratio FROM e
WHERE CAST(unit_price AS DOUBLE) / expected_local < 0.95 OR CAST(unit_price AS DOUBLE) / expected_local > 1.05
   OR price_usd IS NULL
"""


def markdown_effect(spark: SparkSession, base_dir: str, min_cut: float = 0.1, days: int = 28) -> DataFrame:
    """Units sold in the four weeks before and after each price cut of more than a tenth."""
    t = Tables(spark, base_dir)
    w = Window.partitionBy("product_id").orderBy("valid_from")
    prices = t.product_prices.select("product_id", "valid_from", F.lag("price").over(w).alias("prev_price"), "price")
    cuts = prices.filter(F.col("price") < F.col("prev_price") * F.lit(1 - min_cut).cast("decimal(4,2)"))
    near = bounded_broadcast(cuts.select(F.col("product_id").alias("_product"), "valid_from"), MAX_REFERENCE_ROWS)
    sold = kept_lines(t).select("product_id", "purchased_at", "quantity")
    span = F.expr(f"INTERVAL {days} DAYS")
    before = F.col("purchased_at") < F.col("valid_from")
    sold = sold.join(near, (F.col("product_id") == F.col("_product")) & (F.col("purchased_at") >= F.col("valid_from") - span)
                     & (F.col("purchased_at") < F.col("valid_from") + span))
    units = sold.groupBy("product_id", "valid_from").agg(F.sum(F.when(before, F.col("quantity"))).alias("b"),
                                                         F.sum(F.when(~before, F.col("quantity"))).alias("a"))
    out = cuts.join(units, ["product_id", "valid_from"], "left")
    out = out.select("product_id", "valid_from", "prev_price", "price", F.coalesce("b", F.lit(0)).cast("bigint").alias("units_before"),
                     F.coalesce("a", F.lit(0)).cast("bigint").alias("units_after"))
    return out.withColumn("lift", F.try_divide(F.col("units_after").cast("double"), F.col("units_before").cast("double")))


MARKDOWN_EFFECT_SQL = "WITH " + SALES_LINES_SQL + """,
p AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS prev_price FROM product_prices),
m AS (SELECT * FROM p WHERE price < prev_price * 0.9),
u AS (SELECT m.product_id, m.valid_from, sum(quantity) FILTER (WHERE purchased_at < valid_from) AS b,
             sum(quantity) FILTER (WHERE purchased_at >= valid_from) AS a
      FROM m JOIN kept_lines l ON l.product_id = m.product_id AND purchased_at >= valid_from - INTERVAL 28 DAYS
                              AND purchased_at < valid_from + INTERVAL 28 DAYS GROUP BY 1, 2)
SELECT m.product_id, m.valid_from, prev_price, price, CAST(coalesce(b, 0) AS BIGINT) AS units_before,
       CAST(coalesce(a, 0) AS BIGINT) AS units_after, CAST(coalesce(a, 0) AS DOUBLE) / nullif(coalesce(b, 0), 0) AS lift
FROM m LEFT JOIN u ON u.product_id = m.product_id AND u.valid_from = m.valid_from
"""
