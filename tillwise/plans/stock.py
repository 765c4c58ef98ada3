"""Shelf stock: daily levels, out-of-stock runs and turnover against sales.

Counts arrive by count date, several per day for one store-product series.
A day's level is the latest non-null count of that day, taken with a grouped
``max(struct(counted_at, on_hand))`` (combined map-side).  A series holds at
most one row per calendar day, so windows per series stay small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.money import as_double
from tillwise.functions.time import micros
from tillwise.operators.sizing import bounded_broadcast
from tillwise.plans.common import SALES_LINES_SQL, kept_lines, sales_lines
from tillwise.sources.sinks import read_back, table_location, write_table
from tillwise.sources.tables import Tables

SNAPSHOT_COLUMNS = ["store_id", "product_id", "count_date", "on_hand", "counts", "out_of_stock"]
SERIES = ["store_id", "product_id"]


def build_stock_daily_snapshot(counts: DataFrame) -> DataFrame:
    latest = F.max(F.when(F.col("on_hand").isNotNull(), F.struct("counted_at", "on_hand")))
    per = counts.groupBy("store_id", "product_id", "count_date").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("counts"))
    on_hand = F.col("_l.on_hand")
    return per.select("store_id", "product_id", "count_date", on_hand.alias("on_hand"), "counts",
                      (on_hand == 0).alias("out_of_stock"))


def stock_daily_snapshot(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """One stock level per store, product and day with the number of counts; writes the table."""
    snap = build_stock_daily_snapshot(Tables(spark, base_dir).stock_counts)
    path = table_location(spark, "stock_daily_snapshot", target_dir)
    write_table(snap, path)
    return read_back(spark, path, SNAPSHOT_COLUMNS)


STOCK_DAILY_SNAPSHOT_SQL = """
SELECT store_id, product_id, count_date,
       arg_max(on_hand, counted_at) FILTER (WHERE on_hand IS NOT NULL) AS on_hand, count(*) AS counts,
       arg_max(on_hand, counted_at) FILTER (WHERE on_hand IS NOT NULL) = 0 AS out_of_stock
FROM stock_counts GROUP BY 1, 2, 3
"""


def daily_levels(counts: DataFrame) -> DataFrame:
    """Days with a known level only: (store_id, product_id, count_date, level)."""
    snap = build_stock_daily_snapshot(counts)
    return snap.filter(F.col("on_hand").isNotNull()).select(
        "store_id", "product_id", "count_date", F.col("on_hand").alias("level"))


def stock_out_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive calendar days on which a store-product was counted at zero."""
    zero = daily_levels(Tables(spark, base_dir).stock_counts).filter(F.col("level") == 0)
    w = Window.partitionBy(*SERIES).orderBy("count_date")
    # Consecutive days share (day - position): the classic gaps-and-islands key.
    keyed = zero.withColumn("_grp", F.date_sub("count_date", F.row_number().over(w)))
    runs = keyed.groupBy(*SERIES, "_grp").agg(F.min("count_date").alias("first_day"),
                                              F.max("count_date").alias("last_day"),
                                              F.count(F.lit(1)).cast("int").alias("days"))
    return runs.select(*SERIES, "first_day", "last_day", "days")


STOCK_OUT_RUNS_SQL = """
WITH lv AS (SELECT store_id, product_id, count_date,
                   arg_max(on_hand, counted_at) FILTER (WHERE on_hand IS NOT NULL) AS level
            FROM stock_counts GROUP BY 1, 2, 3),
z AS (SELECT *, count_date - CAST(row_number() OVER (PARTITION BY store_id, product_id ORDER BY count_date) AS INTEGER) AS grp
      FROM lv WHERE level = 0)
SELECT store_id, product_id, min(count_date) AS first_day, max(count_date) AS last_day,
       CAST(count(*) AS INTEGER) AS days FROM z GROUP BY store_id, product_id, grp
"""


def inventory_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold per store-product over its counted days against its average stock level."""
    t = Tables(spark, base_dir)
    levels = daily_levels(t.stock_counts)
    series = levels.groupBy(*SERIES).agg(
        F.min("count_date").alias("first_day"), F.max("count_date").alias("last_day"),
        F.count(F.lit(1)).alias("counted_days"), F.avg("level").alias("avg_on_hand"))
    sold = kept_lines(t).filter(F.col("store_id").isNotNull()).select(
        "store_id", "product_id", F.to_date("purchased_at").alias("day"), "quantity")
    matched = sold.join(series.select(*SERIES, "first_day", "last_day"), SERIES) \
                  .filter(F.col("day").between(F.col("first_day"), F.col("last_day")))
    units = matched.groupBy(*SERIES).agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    out = series.join(units, SERIES, "left").withColumn(
        "units_sold", F.coalesce("units_sold", F.lit(0).cast("bigint")))
    turnover = F.when(F.col("avg_on_hand") == 0, F.lit(None)).otherwise(F.col("units_sold") / F.col("avg_on_hand"))
    return out.select(*SERIES, "first_day", "last_day", "counted_days", "avg_on_hand", "units_sold",
                      turnover.alias("turnover"))


INVENTORY_TURNOVER_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) rn
                            FROM purchases) WHERE rn = 1 AND status <> 'cancelled'),
lines AS (SELECT l.*, c.store_id, CAST(c.purchased_at AS DATE) AS day
          FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN cur c USING (purchase_id)),
lv AS (SELECT store_id, product_id, count_date,
              arg_max(on_hand, counted_at) FILTER (WHERE on_hand IS NOT NULL) AS level
       FROM stock_counts GROUP BY 1, 2, 3),
s AS (SELECT store_id, product_id, min(count_date) AS first_day, max(count_date) AS last_day,
             count(*) AS counted_days, avg(level) AS avg_on_hand FROM lv WHERE level IS NOT NULL GROUP BY 1, 2),
u AS (SELECT s.store_id, s.product_id, CAST(sum(l.quantity) AS BIGINT) AS units_sold FROM s JOIN lines l
        ON l.store_id = s.store_id AND l.product_id = s.product_id AND l.day BETWEEN s.first_day AND s.last_day
      GROUP BY 1, 2)
SELECT s.*, coalesce(u.units_sold, 0) AS units_sold,
       CASE WHEN avg_on_hand = 0 THEN NULL ELSE coalesce(u.units_sold, 0) / avg_on_hand END AS turnover
FROM s LEFT JOIN u USING (store_id, product_id)
"""


def store_stockout_cost(spark: SparkSession, base_dir: str, first_day: str = "2023-01-01", last_day: str = "2025-12-31") -> DataFrame:
    """Revenue lost on out-of-stock days per store and category, by the average sales of the other days."""
    t = Tables(spark, base_dir)
    days = (date.fromisoformat(last_day) - date.fromisoformat(first_day)).days + 1
    in_span = F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    out = daily_levels(t.stock_counts).filter("level = 0").select(*SERIES, F.col("count_date").alias("day")).filter(in_span)
    series = out.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("days_out"))
    sold = sales_lines(t).select(*SERIES, F.col("purchase_date").alias("day"), "net_usd").filter(in_span)
    # Summed by day first: what is joined has at most one row for each product, store and day.
    sold = sold.filter("store_id IS NOT NULL").groupBy(*SERIES, "day").agg(F.sum("net_usd").alias("usd"))
    sold = sold.join(out, [*SERIES, "day"], "left_anti").groupBy(*SERIES).agg(F.sum("usd").alias("usd"))
    lost = F.try_divide(as_double("usd"), (F.lit(days) - F.col("days_out")).cast("double")) * F.col("days_out")
    products = t.products.filter("category IS NOT NULL").select("product_id", "category")
    return (series.join(sold, SERIES, "left").join(products, "product_id").groupBy("store_id", "category")
            .agg(F.count(F.lit(1)).alias("products_out"), F.sum("days_out").alias("days_out"),
                 F.coalesce(F.sum(lost), F.lit(0.0)).alias("lost_usd")))


STORE_STOCKOUT_COST_SQL = "WITH " + SALES_LINES_SQL + """,
lv AS (SELECT store_id, product_id, count_date AS day,
              arg_max(on_hand, counted_at) FILTER (WHERE on_hand IS NOT NULL) AS level
       FROM stock_counts WHERE count_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY 1, 2, 3),
o AS (SELECT * FROM lv WHERE level = 0),
s AS (SELECT store_id, product_id, count(*) AS days_out FROM o GROUP BY 1, 2),
r AS (SELECT store_id, product_id, sum(net_usd) AS usd FROM sales_lines l
      WHERE purchase_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
        AND NOT EXISTS (SELECT 1 FROM o WHERE o.store_id = l.store_id AND o.product_id = l.product_id AND o.day = l.purchase_date)
      GROUP BY 1, 2)
SELECT s.store_id, p.category, count(*) AS products_out, CAST(sum(days_out) AS BIGINT) AS days_out,
       coalesce(sum(CAST(usd AS DOUBLE) / (1096 - days_out) * days_out), 0) AS lost_usd
FROM s LEFT JOIN r USING (store_id, product_id) JOIN products p USING (product_id) GROUP BY 1, 2
"""


def outages(counts: DataFrame) -> DataFrame:
    """Times at which a store was out of a product: from a first count of nothing to the next count of some (null while it lasts)."""
    series = Window.partitionBy(*SERIES).orderBy("counted_at")
    counts = counts.filter("on_hand IS NOT NULL").select(*SERIES, "counted_at", (F.col("on_hand") <= 0).alias("is_out"))
    turns = counts.withColumn("was_out", F.lag("is_out").over(series)).filter(~F.col("is_out").eqNullSafe(F.col("was_out")))
    return (turns.withColumn("out_to", F.lead("counted_at").over(series)).filter("is_out")
            .select(*SERIES, F.col("counted_at").alias("out_from"), "out_to"))


def markdowns(prices: DataFrame, below: float = 0.9) -> DataFrame:
    """Periods in which a product's price was below a share of its previous one: ``markdown_from``, ``markdown_to``."""
    history = Window.partitionBy("product_id").orderBy("valid_from")
    prices = prices.withColumn("before", F.lag("price").over(history)).withColumn("markdown_to", F.lead("valid_from").over(history))
    lower = F.col("price") < F.col("before") * F.lit(below).cast("decimal(4,3)")
    return prices.filter(lower).select("product_id", F.col("valid_from").alias("markdown_from"), "markdown_to")


def markdown_stockouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markdowns that ran while a store was out of the product, with the time they shared."""
    t = Tables(spark, base_dir)
    latest = F.broadcast(t.stock_counts.agg(F.max("counted_at").alias("latest")))  # one row
    # Price history grows with the catalogue, so it is the side to send around; a product has few markdowns.
    cuts = bounded_broadcast(markdowns(t.product_prices), 1_000_000)
    both = outages(t.stock_counts).join(cuts, "product_id").crossJoin(latest)
    both = both.withColumn("overlap_from", F.greatest("markdown_from", "out_from"))
    both = both.withColumn("overlap_to", F.least(F.coalesce("markdown_to", "latest"), F.coalesce("out_to", "latest")))
    hours = (micros("overlap_to") - micros("overlap_from")) / 3.6e9
    return both.filter("overlap_from < overlap_to").select("product_id", "store_id", "markdown_from", "out_from", "overlap_from", "overlap_to", hours.alias("hours"))


MARKDOWN_STOCKOUTS_SQL = """
WITH m AS (SELECT product_id, valid_from, price, lag(price) OVER w AS before, lead(valid_from) OVER w AS until
           FROM product_prices WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)),
c AS (SELECT *, lag(on_hand > 0) OVER (PARTITION BY store_id, product_id ORDER BY counted_at) AS had
      FROM (SELECT DISTINCT * FROM stock_counts) WHERE on_hand IS NOT NULL),
o AS (SELECT product_id, store_id, counted_at AS out_from,
             (SELECT min(r.counted_at) FROM c r WHERE r.store_id = c.store_id AND r.product_id = c.product_id
              AND r.on_hand > 0 AND r.counted_at > c.counted_at) AS back
      FROM c WHERE on_hand <= 0 AND coalesce(had, true)),
l AS (SELECT max(counted_at) AS latest FROM stock_counts),
b AS (SELECT m.product_id, store_id, valid_from AS markdown_from, out_from, greatest(valid_from, out_from) AS overlap_from,
             least(coalesce(until, latest), coalesce(back, latest)) AS overlap_to
      FROM m JOIN o USING (product_id), l WHERE price < before * 0.9)
SELECT *, (epoch_us(overlap_to) - epoch_us(overlap_from)) / 3.6e9 AS hours FROM b WHERE overlap_from < overlap_to
"""


def stock_shrinkage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods that vanished between two neighbouring counts of a store without being sold, with their cost.

    Counts and sold units go into one series for each store and product, a row for each moment, so
    both tables are summed before the shuffle and no count is compared with single sales.
    """
    t = Tables(spark, base_dir)
    none = F.lit(None)
    counts = t.stock_counts.filter("on_hand IS NOT NULL").select(*SERIES, F.col("counted_at").alias("at"), "on_hand", none.cast("bigint").alias("units"))
    sales = kept_lines(t).filter("store_id IS NOT NULL").select(*SERIES, F.col("purchased_at").alias("at"), none.cast("int").alias("on_hand"),
                                                                F.col("quantity").cast("bigint").alias("units"))
    moments = counts.unionByName(sales).groupBy(*SERIES, "at").agg(F.max("on_hand").alias("on_hand"), F.sum("units").alias("units"))
    by_time = Window.partitionBy(*SERIES).orderBy("at")
    total = F.coalesce(F.sum("units").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    levels = moments.withColumn("total", total).filter("on_hand IS NOT NULL")
    pairs = levels.select(*SERIES, F.lag("at").over(by_time).alias("from_at"), F.col("at").alias("counted_at"),
                          (F.col("total") - F.lag("total").over(by_time)).alias("sold"), F.lag("on_hand").over(by_time).alias("before"), "on_hand")
    pairs = pairs.withColumn("expected", F.col("before") - F.col("sold")).withColumn("missing", F.col("expected") - F.col("on_hand"))
    costs = bounded_broadcast(t.products.select(F.col("product_id").alias("_product"), F.col("unit_cost").cast("decimal(12,2)").alias("unit_cost")), 1_000_000)
    found = pairs.filter("missing > 0").join(costs, F.col("product_id") == F.col("_product"), "left")
    return found.select(*SERIES, "from_at", "counted_at", "sold", "expected", "on_hand", "missing",
                        (F.col("missing") * F.col("unit_cost")).cast("decimal(24,2)").alias("missing_cost"))


STOCK_SHRINKAGE_AUDIT_SQL = "WITH " + SALES_LINES_SQL + """,
c AS (SELECT store_id, product_id, counted_at, on_hand, lag(counted_at) OVER w AS from_at, lag(on_hand) OVER w AS before
      FROM (SELECT DISTINCT store_id, product_id, counted_at, on_hand FROM stock_counts WHERE on_hand IS NOT NULL)
      WINDOW w AS (PARTITION BY store_id, product_id ORDER BY counted_at)),
s AS (SELECT c.store_id, c.product_id, from_at, counted_at, before, on_hand, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS sold
      FROM c LEFT JOIN kept_lines k ON k.store_id = c.store_id AND k.product_id = c.product_id
                                   AND k.purchased_at > from_at AND k.purchased_at <= counted_at
      WHERE from_at IS NOT NULL GROUP BY ALL)
SELECT s.store_id, s.product_id, from_at, counted_at, sold, before - sold AS expected, on_hand, before - sold - on_hand AS missing,
       CAST((before - sold - on_hand) * CAST(unit_cost AS DECIMAL(12,2)) AS DECIMAL(24,2)) AS missing_cost
FROM s LEFT JOIN products USING (product_id) WHERE before - sold - on_hand > 0
"""
