"""Loading the raw feeds into clean tables, with quarantines for rows that fail checks.

Every load reads with the declared schema (:mod:`tillwise.sources.schemas`),
drops resent copies, checks rows against the reference data, sends failing
rows with a reason to ``<name>_quarantine`` and writes the clean table.
Writes overwrite the target, so rerunning a load gives the same table.
Lookups against the reference data are semi/anti joins on de-duplicated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import as_double, line_net, to_usd
from tillwise.functions.text import collapse_spaces, empty_to_null, lower_trim, reason_key, upper_trim
from tillwise.functions.web import payload_is_object, payload_struct, url_host, url_path, url_query_param
from tillwise.operators.dedupe import latest_per_key
from tillwise.plans.common import LINE_COLUMNS, with_usd_rate
from tillwise.sources.sinks import read_back, table_location, write_table
from tillwise.sources.tables import Tables

CHANNELS = ["store", "web", "app"]
STATUSES = ["placed", "paid", "shipped", "cancelled"]

PURCHASE_COLUMNS = ["purchase_id", "shopper_id", "store_id", "staff_id", "channel", "status", "purchased_at",
                    "updated_at", "currency", "coupon_code", "total_amount", "revisions"]
LINE_OUT_COLUMNS = LINE_COLUMNS + ["line_net"]
REFUND_COLUMNS = ["refund_id", "purchase_id", "product_id", "refunded_at", "amount", "currency", "amount_usd",
                  "reason_key"]
HIT_COLUMNS = ["hit_id", "visitor_id", "shopper_id", "event_type", "event_time", "received_at", "event_date",
               "host", "path", "utm_source", "utm_campaign", "referrer", "device", "search_term", "purchase_id",
               "screen", "lang", "ms", "ab", "payload_ok"]


def _first_failure(checks: list[tuple]) -> F.Column:
    """The reason of the first failing check, null when all pass."""
    expr = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def build_purchases_current(purchases: DataFrame, fx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current purchases, quarantined rows with reason) from the revision feed."""
    rows = purchases.dropDuplicates(["purchase_id", "updated_at"]).withColumn("channel", lower_trim("channel")) \
                    .withColumn("coupon_code", upper_trim("coupon_code"))
    currencies = fx.select("currency").distinct().withColumn("_known", F.lit(True))
    # Currencies are a handful of codes: the lookup is broadcast.
    rows = rows.join(F.broadcast(currencies), "currency", "left")
    reason = _first_failure([
        (~F.coalesce(F.col("channel").isin(CHANNELS), F.lit(False)), "unknown channel"),
        (~F.coalesce(F.col("status").isin(STATUSES), F.lit(False)), "unknown status"),
        (F.col("_known").isNull(), "unknown currency"),
    ])
    rows = rows.withColumn("reason", reason).drop("_known")
    valid = rows.filter(F.col("reason").isNull()).drop("reason")
    quarantine = rows.filter(F.col("reason").isNotNull())
    revisions = valid.groupBy("purchase_id").agg(F.count_distinct("updated_at").cast("int").alias("revisions"))
    current = latest_per_key(valid, ["purchase_id"], [F.col("updated_at").desc()]).join(revisions, "purchase_id")
    return current.select(*PURCHASE_COLUMNS), quarantine


def load_purchases_current(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Validate the purchase revision feed and write one current row per purchase (idempotent)."""
    t = Tables(spark, base_dir)
    current, quarantine = build_purchases_current(t.purchases, t.fx_rates)
    write_table(quarantine, table_location(spark, "purchases_quarantine", target_dir))
    path = table_location(spark, "purchases_current", target_dir)
    write_table(current, path)
    return read_back(spark, path, PURCHASE_COLUMNS)


LOAD_PURCHASES_CURRENT_SQL = """
WITH r AS (SELECT DISTINCT * REPLACE (lower(trim(channel)) AS channel, upper(trim(coupon_code)) AS coupon_code)
           FROM purchases),
v AS (SELECT * FROM r WHERE channel IN ('store', 'web', 'app') AND status IN ('placed', 'paid', 'shipped', 'cancelled')
      AND currency IN (SELECT currency FROM fx_rates)),
c AS (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) AS rn,
             CAST(count(DISTINCT updated_at) OVER (PARTITION BY purchase_id) AS INTEGER) AS revisions FROM v)
SELECT purchase_id, shopper_id, store_id, staff_id, channel, status, purchased_at, updated_at, currency,
       coupon_code, total_amount, revisions FROM c WHERE rn = 1
"""


def build_purchase_lines(lines: DataFrame, purchases: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines with line_net, quarantined lines with reason)."""
    rows = lines.dropDuplicates(LINE_COLUMNS)
    known_p = purchases.select("purchase_id").distinct().withColumn("_kp", F.lit(True))
    known_x = products.select("product_id").distinct().withColumn("_kx", F.lit(True))
    rows = rows.join(known_p, "purchase_id", "left").join(known_x, "product_id", "left")
    reason = _first_failure([
        (F.col("quantity") <= 0, "quantity not positive"),
        (F.col("unit_price") <= 0, "unit price not positive"),
        (F.coalesce(F.col("discount") < 0, F.lit(False)), "negative discount"),
        (F.col("_kp").isNull(), "unknown purchase"),
        (F.col("_kx").isNull(), "unknown product"),
    ])
    rows = rows.withColumn("reason", reason).drop("_kp", "_kx")
    valid = rows.filter(F.col("reason").isNull())
    # One row per (purchase_id, line_no) even if two different rows share the key.
    valid = latest_per_key(valid, ["purchase_id", "line_no"],
                           [F.col(c).asc_nulls_last() for c in ["product_id", "quantity", "unit_price", "discount"]])
    clean = valid.select(*LINE_COLUMNS, line_net().alias("line_net"))
    return clean, rows.filter(F.col("reason").isNotNull())


def load_purchase_lines(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Check purchase lines against purchases and products and write the clean lines with their net."""
    t = Tables(spark, base_dir)
    clean, quarantine = build_purchase_lines(t.purchase_lines, t.purchases, t.products)
    write_table(quarantine, table_location(spark, "purchase_lines_quarantine", target_dir))
    path = table_location(spark, "purchase_lines_clean", target_dir)
    write_table(clean, path)
    return read_back(spark, path, LINE_OUT_COLUMNS)


LOAD_PURCHASE_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchase_lines),
v AS (SELECT * FROM d WHERE quantity > 0 AND unit_price > 0 AND coalesce(discount >= 0, true)
      AND purchase_id IN (SELECT purchase_id FROM purchases) AND product_id IN (SELECT product_id FROM products)),
o AS (SELECT *, row_number() OVER (PARTITION BY purchase_id, line_no
                                   ORDER BY product_id, quantity, unit_price, discount NULLS LAST) AS rn FROM v)
SELECT purchase_id, line_no, product_id, quantity, unit_price, discount,
       CAST(quantity * unit_price - coalesce(discount, 0) AS DECIMAL(18,2)) AS line_net FROM o WHERE rn = 1
"""


def build_refunds(refunds: DataFrame, purchases: DataFrame, fx: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = purchases.select("purchase_id").distinct()
    ok = refunds.join(known, "purchase_id", "left_semi")
    bad = refunds.join(known, "purchase_id", "left_anti").withColumn("reason", F.lit("unknown purchase"))
    ok = with_usd_rate(ok, fx, "currency", F.to_date("refunded_at"))
    out = ok.select("refund_id", "purchase_id", "product_id", "refunded_at", "amount", "currency",
                    as_double(to_usd("amount", "usd_per_unit")).alias("amount_usd"),
                    reason_key("reason").alias("reason_key"))
    return out, bad


def load_refunds(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Normalize refund reasons, convert to USD and quarantine refunds of unknown purchases."""
    t = Tables(spark, base_dir)
    clean, quarantine = build_refunds(t.refunds, t.purchases, t.fx_rates)
    write_table(quarantine, table_location(spark, "refunds_quarantine", target_dir))
    path = table_location(spark, "refunds_clean", target_dir)
    write_table(clean, path)
    return read_back(spark, path, REFUND_COLUMNS)


LOAD_REFUNDS_SQL = """
SELECT r.refund_id, r.purchase_id, r.product_id, r.refunded_at, r.amount, r.currency,
       CAST(CAST(r.amount AS DECIMAL(18,2)) * CASE WHEN r.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8))
                                                 ELSE f.usd_per_unit END AS DOUBLE) AS amount_usd,
       coalesce(nullif(lower(trim(regexp_replace(r.reason, '\\s+', ' ', 'g'))), ''), 'unknown') AS reason_key
FROM refunds r ASOF LEFT JOIN fx_rates f ON r.currency = f.currency AND CAST(r.refunded_at AS DATE) >= f.rate_date
WHERE r.purchase_id IN (SELECT purchase_id FROM purchases)
"""


def build_web_hits(hits: DataFrame) -> DataFrame:
    """Distinct hits with URL parts and payload fields split out."""
    h = hits.dropDuplicates(["hit_id"])
    p = payload_struct("payload")
    return h.select(
        "hit_id", "visitor_id", "shopper_id", "event_type", "event_time", "received_at",
        F.to_date("event_time").alias("event_date"), url_host("url").alias("host"), url_path("url").alias("path"),
        F.lower(url_query_param("url", "utm_source")).alias("utm_source"),
        F.lower(url_query_param("url", "utm_campaign")).alias("utm_campaign"),
        "referrer", "device", empty_to_null(F.lower(collapse_spaces("search_term"))).alias("search_term"),
        "purchase_id", p.getField("screen").alias("screen"), F.lower(p.getField("lang")).alias("lang"),
        p.getField("ms").try_cast("int").alias("ms"), p.getField("ab").alias("ab"),
        payload_is_object("payload").alias("payload_ok"))


def load_web_hits(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Ingest raw hits: drop retries, split URLs, parse payloads; write partitioned by event date.

    Rows are range-partitioned by (event_date, hit_id) before the write, so
    each task writes a contiguous run of dates with evenly sized files, and a
    day never funnels into a single task.  The number of unparsable payloads
    is written next to the table as a one-row metrics table.
    """
    hits = build_web_hits(Tables(spark, base_dir).web_hits)
    path = table_location(spark, "web_hits_clean", target_dir)
    ordered = hits.repartitionByRange("event_date", "hit_id")
    write_table(ordered, path, partition_by=["event_date"])
    loaded = read_back(spark, path, HIT_COLUMNS)
    metrics = loaded.agg(F.count(F.lit(1)).alias("hits"),
                         F.count(F.when(~F.col("payload_ok"), 1)).alias("unparsable_payloads"))
    write_table(metrics, table_location(spark, "web_hits_load_metrics", target_dir))
    return loaded


_URL_SCHEME = "'^[A-Za-z][A-Za-z0-9+.\\-]*://'"
LOAD_WEB_HITS_SQL = f"""
WITH h AS (SELECT DISTINCT ON (hit_id) *,
                  CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END AS ok FROM web_hits),
q AS (SELECT *, regexp_extract(url, '^[^?#]*\\?([^#]*)', 1) AS qs, CASE WHEN ok THEN payload END AS pj FROM h)
SELECT hit_id, visitor_id, shopper_id, event_type, event_time, received_at, CAST(event_time AS DATE) AS event_date,
       lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^@/?#]*@)?([^/?#:]+)', 1), '')) AS host,
       CASE WHEN regexp_matches(url, {_URL_SCHEME})
            THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) END AS path,
       CASE WHEN regexp_matches(qs, '(?:^|&)utm_source=') THEN lower(regexp_extract(qs, '(?:^|&)utm_source=([^&]*)', 1)) END AS utm_source,
       CASE WHEN regexp_matches(qs, '(?:^|&)utm_campaign=') THEN lower(regexp_extract(qs, '(?:^|&)utm_campaign=([^&]*)', 1)) END AS utm_campaign,
       referrer, device, nullif(lower(trim(regexp_replace(search_term, '\\s+', ' ', 'g'))), '') AS search_term,
       purchase_id,
       CASE WHEN ok THEN json_extract_string(pj, '$.screen') END AS screen,
       CASE WHEN ok THEN lower(json_extract_string(pj, '$.lang')) END AS lang,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(pj, '$.ms') AS INTEGER) END AS ms,
       CASE WHEN ok THEN json_extract_string(pj, '$.ab') END AS ab,
       coalesce(ok, false) AS payload_ok
FROM q
"""
