"""Refund reports: reasons, reconciliation with what was paid, and the daily ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.money import line_net
from tillwise.functions.text import reason_key
from tillwise.plans.common import CURRENT_PURCHASES_SQL, current_purchases, distinct_lines, kept_lines
from tillwise.sources.tables import Tables


def refund_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refund counts and amounts per quarter, normalized reason and currency."""
    r = Tables(spark, base_dir).refunds
    per = r.groupBy(F.trunc("refunded_at", "quarter").alias("quarter"), reason_key("reason").alias("reason_key"),
                    "currency").agg(F.count(F.lit(1)).alias("refunds"),
                                    F.sum("amount").cast("decimal(18,2)").alias("amount"))
    return per


REFUND_REASON_COUNTS_SQL = """
SELECT CAST(date_trunc('quarter', refunded_at) AS DATE) AS quarter,
       coalesce(nullif(lower(trim(regexp_replace(reason, '\\s+', ' ', 'g'))), ''), 'unknown') AS reason_key,
       currency, count(*) AS refunds, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM refunds GROUP BY 1, 2, 3
"""


def _known_refunds(t: Tables) -> DataFrame:
    return t.refunds.join(t.purchases.select("purchase_id"), "purchase_id", "left_semi")


def refunds_of_unknown_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refunds naming a purchase_id that the purchase feed never carried."""
    t = Tables(spark, base_dir)
    return t.refunds.join(t.purchases.select("purchase_id"), "purchase_id", "left_anti").select(*t.refunds.columns)


REFUNDS_OF_UNKNOWN_PURCHASES_SQL = """
SELECT * FROM refunds WHERE purchase_id NOT IN (SELECT purchase_id FROM purchases)
"""


def refund_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refunds against the net paid per purchase; flags purchases refunded more than they paid."""
    t = Tables(spark, base_dir)
    per_refund = _known_refunds(t).groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("amount").cast("decimal(18,2)").alias("refunded"))
    paid = (distinct_lines(t.purchase_lines).groupBy("purchase_id")
            .agg(F.sum(line_net()).cast("decimal(18,2)").alias("paid")))
    status = current_purchases(t.purchases).select("purchase_id", "status")
    out = per_refund.join(status, "purchase_id").join(paid, "purchase_id", "left")
    out = out.withColumn("paid", F.coalesce("paid", F.lit(0).cast("decimal(18,2)")))
    return out.select("purchase_id", "status", "refunds", "refunded", "paid",
                      (F.col("refunded") > F.col("paid")).alias("over_refunded"))


REFUND_RECONCILIATION_SQL = "WITH " + CURRENT_PURCHASES_SQL + """,
r AS (SELECT purchase_id, count(*) AS refunds, CAST(sum(amount) AS DECIMAL(18,2)) AS refunded
      FROM refunds WHERE purchase_id IN (SELECT purchase_id FROM purchases) GROUP BY 1),
p AS (SELECT purchase_id, CAST(sum(quantity * unit_price - coalesce(discount, 0)) AS DECIMAL(18,2)) AS paid
      FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY 1)
SELECT r.purchase_id, c.status, r.refunds, r.refunded, coalesce(p.paid, CAST(0 AS DECIMAL(18,2))) AS paid,
       r.refunded > coalesce(p.paid, 0) AS over_refunded
FROM r JOIN current_purchases c USING (purchase_id) LEFT JOIN p USING (purchase_id)
"""


def sales_refund_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ledger per currency: sales as credits, refunds as debits, with a running balance."""
    t = Tables(spark, base_dir)
    sales = kept_lines(t).select(F.to_date("purchased_at").alias("entry_date"), "currency",
                                 F.lit("sale").alias("kind"), line_net().alias("amount"))
    refunds = t.refunds.select(F.to_date("refunded_at").alias("entry_date"), "currency",
                               F.lit("refund").alias("kind"), (-F.col("amount")).cast("decimal(18,2)").alias("amount"))
    per = sales.unionByName(refunds).groupBy("entry_date", "currency", "kind").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
    # One row per currency and day: the running balance window is small.
    daily = per.groupBy("currency", "entry_date").agg(F.sum("amount").alias("day_amount"))
    w = Window.partitionBy("currency").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, 0)
    balance = daily.select("currency", "entry_date", F.sum("day_amount").over(w).cast("decimal(18,2)").alias("balance"))
    return per.join(balance, ["currency", "entry_date"]).select(
        "entry_date", "currency", "kind", "entries", "amount", "balance")


SALES_REFUND_LEDGER_SQL = "WITH " + CURRENT_PURCHASES_SQL + """,
k AS (SELECT * FROM current_purchases WHERE status <> 'cancelled'),
e AS (SELECT CAST(k.purchased_at AS DATE) AS entry_date, k.currency, 'sale' AS kind,
             CAST(l.quantity * l.unit_price - coalesce(l.discount, 0) AS DECIMAL(18,2)) AS amount
      FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN k USING (purchase_id)
      UNION ALL
      SELECT CAST(refunded_at AS DATE), currency, 'refund', CAST(-amount AS DECIMAL(18,2)) FROM refunds),
per AS (SELECT entry_date, currency, kind, count(*) AS entries, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
        FROM e GROUP BY 1, 2, 3),
d AS (SELECT currency, entry_date, sum(amount) AS day_amount FROM per GROUP BY 1, 2),
b AS (SELECT currency, entry_date, CAST(sum(day_amount) OVER (PARTITION BY currency ORDER BY entry_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance FROM d)
SELECT per.entry_date, per.currency, kind, entries, amount, balance FROM per JOIN b USING (currency, entry_date)
"""
