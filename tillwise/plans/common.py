"""Shared building blocks of the sales reports.

* current purchases: the purchase feed carries revisions (a later row with a
  new status) and resent copies; the current row is the latest ``updated_at``.
* sales lines: distinct lines of current, non-cancelled purchases with the
  line net in the purchase currency and in USD.
* USD conversion: the rate of the currency on the latest rate date on or
  before the row's date (USD is always 1).

Partitioning: current purchases come out of a window keyed by
``purchase_id``; lines are de-duplicated inside a hash partitioning on
``purchase_id`` and join on it, so each of the two big tables shuffles once
and the join adds no exchange.  Per-purchase totals are then aggregated on the same
key without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import RATE_TYPE, line_net, to_usd
from tillwise.functions.text import lower_trim
from tillwise.operators.asof import carry_forward_daily
from tillwise.operators.dedupe import latest_per_key
from tillwise.operators.sizing import fits
from tillwise.sources.tables import Tables

LINE_COLUMNS = ["purchase_id", "line_no", "product_id", "quantity", "unit_price", "discount"]
# The daily rate table is currencies x days of rate history; far below this.
MAX_RATE_ROWS = 2_000_000


def current_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id: its latest revision (copies of it count once)."""
    return latest_per_key(purchases, ["purchase_id"], [F.col("updated_at").desc()])


def kept_purchases(purchases: DataFrame) -> DataFrame:
    """Current purchases whose status is not cancelled, channel normalized."""
    return (current_purchases(purchases)
            .filter(F.col("status") != "cancelled")
            .withColumn("channel", lower_trim("channel")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Purchase lines with resent exact copies counted once, hash-partitioned by purchase_id.

    The de-duplication runs inside the purchase_id partitioning, so a later
    join or aggregation on purchase_id needs no further shuffle of the lines.
    """
    return lines.repartition("purchase_id").dropDuplicates(LINE_COLUMNS)


def kept_lines(t: Tables) -> DataFrame:
    """Distinct lines of kept purchases with the purchase's attributes (no currency work)."""
    kept = kept_purchases(t.purchases).select(
        "purchase_id", "shopper_id", "store_id", "channel", "purchased_at", "currency")
    return distinct_lines(t.purchase_lines).join(kept, "purchase_id")


def with_usd_rate(df: DataFrame, fx: DataFrame, currency_col: str, day: F.Column,
                  rate_col: str = "usd_per_unit") -> DataFrame:
    """Add ``rate_col``: usd_per_unit of the row's currency on the latest rate date on or before ``day``.

    USD is 1; null when the currency has no rate on or before the day.  The
    lookup tables derive from the fixed-size rate table only (currencies x
    days), are broadcast behind a size check and probed by an equi-join, so
    the fact side is neither scanned twice nor shuffled.
    """
    daily = carry_forward_daily(fx, ["currency"], "rate_date", "usd_per_unit").select(
        F.col("currency").alias("_fx_cur"), F.col("rate_date").alias("_fx_day"),
        F.col("usd_per_unit").alias("_fx_rate"))
    last = (fx.groupBy("currency").agg(F.max("rate_date").alias("_fx_last_day"),
                                       F.max_by("usd_per_unit", "rate_date").alias("_fx_last_rate"))
              .withColumnRenamed("currency", "_fx_lcur"))
    # One check covers both: the last-rate table has one row per currency,
    # never more than the daily table.
    if fits(daily, MAX_RATE_ROWS):
        daily, last = F.broadcast(daily), F.broadcast(last)
    out = df.withColumn("_day", day)
    out = out.join(daily, (out[currency_col] == daily["_fx_cur"]) & (out["_day"] == daily["_fx_day"]), "left")
    out = out.join(last, out[currency_col] == last["_fx_lcur"], "left")
    rate = (F.when(F.col(currency_col) == "USD", F.lit(1).cast(RATE_TYPE))
             .when(F.col("_fx_rate").isNotNull(), F.col("_fx_rate"))
             .when(F.col("_day") > F.col("_fx_last_day"), F.col("_fx_last_rate")))
    return (out.withColumn(rate_col, rate.cast(RATE_TYPE))
               .drop("_day", "_fx_cur", "_fx_day", "_fx_rate", "_fx_lcur", "_fx_last_day", "_fx_last_rate"))


def sales_lines(t: Tables) -> DataFrame:
    """Distinct lines of kept purchases with net, USD rate and net_usd (exact decimal).

    Columns: line columns, shopper_id, store_id, staff_id, channel, status,
    purchased_at, purchase_date, currency, coupon_code, total_amount, net,
    usd_per_unit, net_usd.
    """
    kept = kept_purchases(t.purchases).select(
        "purchase_id", "shopper_id", "store_id", "staff_id", "channel", "status",
        "purchased_at", "currency", "coupon_code", "total_amount")
    lines = distinct_lines(t.purchase_lines).join(kept, "purchase_id")
    lines = lines.withColumn("purchase_date", F.to_date("purchased_at"))
    lines = with_usd_rate(lines, t.fx_rates, "currency", F.col("purchase_date"))
    return (lines.withColumn("net", line_net())
                 .withColumn("net_usd", to_usd("net", "usd_per_unit")))


def purchase_baskets(lines: DataFrame) -> DataFrame:
    """One row per kept purchase with lines: units, line count, net and net_usd totals."""
    return (lines.groupBy("purchase_id", "shopper_id", "store_id", "staff_id", "channel",
                          "purchased_at", "purchase_date", "currency", "coupon_code")
                 .agg(F.sum("quantity").cast("bigint").alias("units"),
                      F.count(F.lit(1)).alias("lines"),
                      F.sum("net").alias("net"),
                      F.sum("net_usd").alias("net_usd")))


# Reference SQL pieces (DuckDB) that state the same shared steps; the report
# SQL constants next to each report build on them.
CURRENT_PURCHASES_SQL = """
current_purchases AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) AS rn
    FROM purchases) WHERE rn = 1
)"""

SALES_LINES_SQL = CURRENT_PURCHASES_SQL + """,
kept_purchases AS (
  SELECT * REPLACE (lower(trim(channel)) AS channel) FROM current_purchases WHERE status <> 'cancelled'
),
kept_rated AS (
  SELECT k.*, CAST(k.purchased_at AS DATE) AS purchase_date,
         CASE WHEN k.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE f.usd_per_unit END AS usd_per_unit
  FROM kept_purchases k
  ASOF LEFT JOIN fx_rates f ON k.currency = f.currency AND CAST(k.purchased_at AS DATE) >= f.rate_date
),
sales_lines AS (
  SELECT l.*, k.shopper_id, k.store_id, k.staff_id, k.channel, k.status, k.purchased_at,
         k.purchase_date, k.currency, k.coupon_code, k.total_amount, k.usd_per_unit,
         CAST(l.quantity * l.unit_price - coalesce(l.discount, 0) AS DECIMAL(18,2)) AS net,
         CAST(l.quantity * l.unit_price - coalesce(l.discount, 0) AS DECIMAL(18,2)) * k.usd_per_unit AS net_usd
  FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN kept_rated k ON l.purchase_id = k.purchase_id
),
kept_lines AS (
  SELECT l.*, k.shopper_id, k.store_id, k.channel, k.purchased_at, k.currency
  FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN kept_purchases k ON l.purchase_id = k.purchase_id
),
baskets AS (
  SELECT purchase_id, shopper_id, store_id, staff_id, channel, purchased_at, purchase_date, currency,
         coupon_code, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines,
         sum(net) AS net, sum(net_usd) AS net_usd
  FROM sales_lines GROUP BY ALL
)"""
