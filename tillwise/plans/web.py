"""Web analytics over the hit feed: funnels, sessions, traffic sources, bots and delays.

Retried deliveries repeat a hit exactly, so every report first keeps one row
per ``hit_id`` (a hash aggregation on the hit key).  One crawler visitor
holds a large share of all hits: per-visitor counts are grouped aggregates
(combined map-side), and ordered per-visitor scans -- sessions, last touch --
run per (visitor, hour) and are stitched across hours, so the crawler spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.money import as_double, to_usd
from tillwise.functions.text import empty_to_null, text_key
from tillwise.functions.time import hour_start, micros
from tillwise.functions.web import (payload_ms, payload_struct, referrer_domain, url_path,
                                    url_query_param)
from tillwise.operators.ranking import nearest_rank_percentiles
from tillwise.operators.sequence import last_flagged_so_far
from tillwise.plans.common import CURRENT_PURCHASES_SQL, current_purchases, with_usd_rate
from tillwise.sources.sinks import read_back, table_location, write_table
from tillwise.sources.tables import Tables

SESSION_GAP_SECONDS = 30 * 60
SESSION_COLUMNS = ["visitor_id", "session_no", "started_at", "ended_at", "hits", "page_views",
                   "purchased", "landing_path"]

HITS_SQL = "hits AS (SELECT DISTINCT ON (hit_id) * FROM web_hits)"


def distinct_hits(hits: DataFrame) -> DataFrame:
    """One row per hit_id (retries are exact copies)."""
    return hits.dropDuplicates(["hit_id"])


def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_hits(Tables(spark, base_dir).web_hits)


def approx_daily_visitors(spark: SparkSession, base_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct visitors and logged-in shoppers per day.

    Uses mergeable HLL sketches (``hll_sketch_agg``): a sketch per day is
    built in every task and merged after the shuffle, so memory per group is
    bounded (at most 2^lg_config_k registers).  Small days are counted exactly
    (the sketch keeps individual hashes until it fills); large ones have a
    relative standard error of about 1.04 / sqrt(2^lg_config_k), 0.4% at 16.
    """
    hits = _hits(spark, base_dir)

    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")

    return hits.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("hits"), estimate("visitor_id").alias("visitors_est"),
        estimate("shopper_id").alias("shoppers_est"))


def conversion_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visitors per day reaching each funnel stage, and purchase conversion."""
    hits = _hits(spark, base_dir)
    # Distinct (day, stage, visitor) first: one shuffle with map-side de-duplication.
    seen = hits.select(F.to_date("event_time").alias("event_date"), "event_type", "visitor_id").distinct()
    stages = {"viewed": "page_view", "searched": "search", "carted": "add_to_cart",
              "checked_out": "checkout", "purchased": "purchase"}
    per = seen.groupBy("event_date").agg(*[F.count(F.when(F.col("event_type") == v, 1)).alias(k)
                                           for k, v in stages.items()])
    conv = F.when(F.col("viewed") == 0, F.lit(None)).otherwise(F.col("purchased") / F.col("viewed"))
    return per.withColumn("conversion", conv)


CONVERSION_FUNNEL_DAILY_SQL = "WITH " + HITS_SQL + """,
s AS (SELECT DISTINCT CAST(event_time AS DATE) AS event_date, event_type, visitor_id FROM hits),
p AS (SELECT event_date,
             count(*) FILTER (WHERE event_type = 'page_view') AS viewed,
             count(*) FILTER (WHERE event_type = 'search') AS searched,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS carted,
             count(*) FILTER (WHERE event_type = 'checkout') AS checked_out,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchased FROM s GROUP BY 1)
SELECT *, CASE WHEN viewed = 0 THEN NULL ELSE purchased / viewed END AS conversion FROM p
"""


def device_mix_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly distinct visitors per device type, one column per device."""
    hits = _hits(spark, base_dir).select(F.trunc("event_time", "month").alias("month"), "visitor_id",
                                         F.coalesce("device", F.lit("unknown")).alias("device"))
    seen = hits.distinct()
    devices = ["desktop", "mobile", "app", "bot", "unknown"]
    per = seen.groupBy("month").pivot("device", devices).agg(F.count(F.lit(1)))
    total = hits.select("month", "visitor_id").distinct().groupBy("month").agg(
        F.count(F.lit(1)).alias("total_visitors"))
    out = per.join(total, "month")
    return out.select("month", *[F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(d) for d in devices],
                      "total_visitors")


DEVICE_MIX_PIVOT_SQL = "WITH " + HITS_SQL + """,
h AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, visitor_id, coalesce(device, 'unknown') AS device FROM hits)
SELECT month,
       count(DISTINCT visitor_id) FILTER (WHERE device = 'desktop') AS desktop,
       count(DISTINCT visitor_id) FILTER (WHERE device = 'mobile') AS mobile,
       count(DISTINCT visitor_id) FILTER (WHERE device = 'app') AS app,
       count(DISTINCT visitor_id) FILTER (WHERE device = 'bot') AS bot,
       count(DISTINCT visitor_id) FILTER (WHERE device = 'unknown') AS unknown,
       count(DISTINCT visitor_id) AS total_visitors
FROM h GROUP BY 1
"""


def bot_visitor_detection(spark: SparkSession, base_dir: str, max_hits_per_hour: int = 500) -> DataFrame:
    """Visitors flagged as automated by user agent or by more than 500 hits in one clock hour."""
    hits = _hits(spark, base_dir)
    agent_bot = F.lower("user_agent").rlike("bot|crawler|spider")
    per_hour = hits.groupBy("visitor_id", hour_start("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.max(agent_bot.cast("int")).alias("bot_agent"))
    per = per_hour.groupBy("visitor_id").agg(
        F.sum("n").alias("hits"), F.max("n").alias("max_hits_per_hour"),
        (F.max("bot_agent") == 1).alias("agent_rule"))
    per = per.withColumn("rate_rule", F.col("max_hits_per_hour") > max_hits_per_hour)
    total = hits.agg(F.count(F.lit(1)).alias("_all"))
    out = per.filter(F.col("agent_rule") | F.col("rate_rule")).crossJoin(F.broadcast(total))
    return out.select("visitor_id", F.col("hits").cast("bigint"), "max_hits_per_hour", "agent_rule",
                      "rate_rule", (F.col("hits") / F.col("_all")).alias("share_of_all_hits"))


BOT_VISITOR_DETECTION_SQL = "WITH " + HITS_SQL + """,
ph AS (SELECT visitor_id, date_trunc('hour', event_time) AS hour, count(*) AS n,
              max(CASE WHEN regexp_matches(lower(user_agent), 'bot|crawler|spider') THEN 1 ELSE 0 END) AS bot_agent
       FROM hits GROUP BY 1, 2),
pv AS (SELECT visitor_id, CAST(sum(n) AS BIGINT) AS hits, max(n) AS max_hits_per_hour, max(bot_agent) = 1 AS agent_rule
       FROM ph GROUP BY 1)
SELECT visitor_id, hits, max_hits_per_hour, agent_rule, max_hits_per_hour > 500 AS rate_rule,
       hits / (SELECT count(*) FROM hits) AS share_of_all_hits
FROM pv WHERE agent_rule OR max_hits_per_hour > 500
"""


def ab_test_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors and converted visitors per experiment variant from the hit payload."""
    hits = _hits(spark, base_dir).withColumn("ab", payload_struct("payload").getField("ab"))
    first = hits.filter(F.col("ab").isNotNull()).groupBy("visitor_id").agg(
        F.min(F.struct("event_time", "hit_id", "ab")).alias("f"))
    first = first.select("visitor_id", F.col("f.ab").alias("variant"), F.col("f.event_time").alias("first_at"))
    purchases = hits.filter(F.col("event_type") == "purchase").select("visitor_id", "event_time")
    converted = (purchases.join(first, "visitor_id")
                 .filter(F.col("event_time") >= F.col("first_at"))
                 .select("visitor_id").distinct().withColumn("conv", F.lit(1)))
    per = first.join(converted, "visitor_id", "left").groupBy("variant").agg(
        F.count(F.lit(1)).alias("visitors"), F.count("conv").alias("converted"))
    return per.withColumn("rate", F.col("converted") / F.col("visitors"))


AB_TEST_CONVERSION_SQL = "WITH " + HITS_SQL + """,
h AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                     THEN json_extract_string(payload, '$.ab') END AS ab FROM hits),
f AS (SELECT visitor_id, arg_min(ab, (event_time, hit_id)) AS variant, min(event_time) AS first_at
      FROM h WHERE ab IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT f.visitor_id FROM f JOIN h ON h.visitor_id = f.visitor_id
      WHERE h.event_type = 'purchase' AND h.event_time >= f.first_at)
SELECT variant, count(*) AS visitors, count(c.visitor_id) AS converted, count(c.visitor_id) / count(*) AS rate
FROM f LEFT JOIN c USING (visitor_id) GROUP BY 1
"""


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event date: hits, late and very late deliveries, worst delay and retried rows."""
    raw = Tables(spark, base_dir).web_hits
    delay_us = micros("received_at") - micros("event_time")
    hits = distinct_hits(raw).withColumn("_d", delay_us)
    per = hits.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("_d") > 3600 * 1_000_000, 1)).alias("late"),
        F.count(F.when(F.col("_d") > 86400 * 1_000_000, 1)).alias("very_late"),
        F.floor(F.max("_d") / 1_000_000).cast("bigint").alias("max_delay_s"))
    rows = raw.groupBy(F.to_date("event_time").alias("event_date")).agg(F.count(F.lit(1)).alias("_rows"))
    out = per.join(rows, "event_date")
    return out.select("event_date", "hits", "late", "very_late", "max_delay_s",
                      (F.col("_rows") - F.col("hits")).alias("retried"))


LATE_ARRIVAL_REPORT_SQL = "WITH " + HITS_SQL + """,
h AS (SELECT *, epoch_us(received_at) - epoch_us(event_time) AS d FROM hits),
per AS (SELECT CAST(event_time AS DATE) AS event_date, count(*) AS hits,
               count(*) FILTER (WHERE d > 3600000000) AS late, count(*) FILTER (WHERE d > 86400000000) AS very_late,
               CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_s FROM h GROUP BY 1),
r AS (SELECT CAST(event_time AS DATE) AS event_date, count(*) AS rows_ FROM web_hits GROUP BY 1)
SELECT event_date, hits, late, very_late, max_delay_s, rows_ - hits AS retried FROM per JOIN r USING (event_date)
"""


def _hour_sessions(hits: DataFrame, gap_seconds: int) -> DataFrame:
    """Hits with ``_hour`` and ``_part``, which counts the idle gaps in the visitor's hour so far."""
    w = Window.partitionBy("visitor_id", "_hour").orderBy("event_time", "hit_id")
    h = hits.withColumn("_hour", hour_start("event_time"))
    h = h.withColumn("_idle", micros("event_time") - F.lag(micros("event_time")).over(w))
    gaps = F.count(F.when(F.col("_idle") > gap_seconds * 1_000_000, 1))
    return h.withColumn("_part", gaps.over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_idle")


def _number_sessions(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_no`` to the parts of a visitor's hours, of which an hour has a few at most."""
    w = Window.partitionBy("visitor_id").orderBy("_hour", "_part")
    parts = parts.withColumn("_idle", micros("started_at") - F.lag(micros("ended_at")).over(w))
    starts = F.when(F.col("_idle").isNull() | (F.col("_idle") > gap_seconds * 1_000_000), 1)
    count = F.count(starts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return parts.withColumn("session_no", count.cast("int")).drop("_idle")


def build_sessions(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per visitor session: a new session starts after more than ``gap_seconds`` idle.

    Hits are cut and summed up per visitor and hour, in one pass; only these sums are put
    in order per visitor.
    """
    h = _hour_sessions(hits.select("visitor_id", "hit_id", "event_time", "event_type", "url"), gap_seconds)
    parts = h.groupBy("visitor_id", "_hour", "_part").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("event_type") == "page_view", 1)).alias("page_views"),
        F.max(F.col("event_type") == "purchase").alias("purchased"),
        F.min(F.struct("event_time", "hit_id", url_path("url").alias("path"))).alias("_first"))
    return _number_sessions(parts, gap_seconds).groupBy("visitor_id", "session_no").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("hits").alias("hits"), F.sum("page_views").alias("page_views"),
        F.max("purchased").alias("purchased"), F.min("_first").getField("path").alias("landing_path"))


def web_sessions_build(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Cut each visitor's hits into sessions (30 idle minutes apart) and write the sessions table."""
    sessions = build_sessions(_hits(spark, base_dir))
    path = table_location(spark, "web_sessions", target_dir)
    write_table(sessions, path)
    return read_back(spark, path, SESSION_COLUMNS)


SESSIONS_SQL = HITS_SQL + """,
g AS (SELECT *, lag(event_time) OVER (PARTITION BY visitor_id ORDER BY event_time, hit_id) AS prev_t FROM hits),
n AS (SELECT *, sum(CASE WHEN prev_t IS NULL OR epoch_us(event_time) - epoch_us(prev_t) > 1800000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY visitor_id ORDER BY event_time, hit_id ROWS UNBOUNDED PRECEDING) AS session_no FROM g),
sessions AS (
  SELECT visitor_id, CAST(session_no AS INTEGER) AS session_no, min(event_time) AS started_at,
         max(event_time) AS ended_at, count(*) AS hits, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
         bool_or(event_type = 'purchase') AS purchased,
         arg_min(CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://')
                      THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) END,
                 (event_time, hit_id)) AS landing_path
  FROM n GROUP BY 1, 2)"""

WEB_SESSIONS_BUILD_SQL = "WITH " + SESSIONS_SQL + " SELECT * FROM sessions"


def session_stats_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly session counts, depth, duration and conversion."""
    s = build_sessions(_hits(spark, base_dir))
    dur_us = micros("ended_at") - micros("started_at")
    per = s.groupBy(F.trunc("started_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("hits").alias("_hits"), F.sum(dur_us).alias("_dur"),
        F.count(F.when(F.col("hits") == 1, 1)).alias("_single"),
        F.count(F.when(F.col("purchased"), 1)).alias("_bought"))
    return per.select("month", "sessions", (F.col("_hits") / F.col("sessions")).alias("avg_hits"),
                      (F.col("_dur") / F.col("sessions") / 1e6).alias("avg_duration_s"),
                      (F.col("_single") / F.col("sessions")).alias("single_hit_share"),
                      (F.col("_bought") / F.col("sessions")).alias("purchase_share"))


SESSION_STATS_MONTHLY_SQL = "WITH " + SESSIONS_SQL + """
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS sessions,
       sum(hits) / count(*) AS avg_hits,
       sum(epoch_us(ended_at) - epoch_us(started_at)) / count(*) / 1e6 AS avg_duration_s,
       count(*) FILTER (WHERE hits = 1) / count(*) AS single_hit_share,
       count(*) FILTER (WHERE purchased) / count(*) AS purchase_share
FROM sessions GROUP BY 1
"""


def page_navigation_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps from each kind of page to the next page view of the session, or out of the shop."""
    path = F.coalesce(empty_to_null(url_path("url")), F.lit("/"))
    page = F.when(path.startswith("/p/"), "product").when(path.startswith("/c/"), "category").otherwise(path)
    hits = _hits(spark, base_dir).select("visitor_id", "hit_id", "event_time", F.when(F.col("event_type") == "page_view", page).alias("page"))
    h = _hour_sessions(hits, SESSION_GAP_SECONDS)
    keys = ["visitor_id", "_hour", "_part"]
    in_part = Window.partitionBy(*keys).orderBy("event_time", "hit_id")
    inner = h.filter("page IS NOT NULL").select("visitor_id", F.col("page").alias("from_page"), F.lead("page").over(in_part).alias("to_page"))
    # The last page of a part leads to the first page of the session's next part that has one.
    view = F.when(F.col("page").isNotNull(), F.struct("event_time", "hit_id", "page"))
    parts = h.groupBy(*keys).agg(F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
                                 F.min(view).alias("_first"), F.max(view).alias("_last"))
    parts = _number_sessions(parts, SESSION_GAP_SECONDS).filter("_first IS NOT NULL")
    in_session = Window.partitionBy("visitor_id", "session_no").orderBy("_hour", "_part")
    outer = parts.select("visitor_id", F.col("_last.page").alias("from_page"),
                         F.coalesce(F.lead("_first.page").over(in_session), F.lit("(exit)")).alias("to_page"))
    steps = inner.filter("to_page IS NOT NULL").unionByName(outer)
    by_visitor = steps.groupBy("visitor_id", "from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))
    flow = by_visitor.groupBy("from_page", "to_page").agg(F.sum("n").alias("steps"), F.count("visitor_id").alias("visitors"))
    return flow.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_page")))


PAGE_NAVIGATION_FLOW_SQL = "WITH " + SESSIONS_SQL + """,
v AS (SELECT visitor_id, session_no, event_time, hit_id,
             coalesce(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1), ''), '/') AS path
      FROM n WHERE event_type = 'page_view'),
p AS (SELECT *, CASE WHEN path LIKE '/p/%' THEN 'product' WHEN path LIKE '/c/%' THEN 'category' ELSE path END AS page FROM v),
s AS (SELECT visitor_id, page AS from_page, coalesce(lead(page) OVER (PARTITION BY visitor_id, session_no
                                                                     ORDER BY event_time, hit_id), '(exit)') AS to_page FROM p)
SELECT from_page, to_page, count(*) AS steps, count(DISTINCT visitor_id) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM s GROUP BY 1, 2
"""


def landing_page_bounce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions and bounce rate (single-hit sessions) per landing path."""
    s = build_sessions(_hits(spark, base_dir))
    per = s.groupBy("landing_path").agg(F.count(F.lit(1)).alias("sessions"),
                                        F.count(F.when(F.col("hits") == 1, 1)).alias("bounces"))
    return per.withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


LANDING_PAGE_BOUNCE_SQL = "WITH " + SESSIONS_SQL + """
SELECT landing_path, count(*) AS sessions, count(*) FILTER (WHERE hits = 1) AS bounces,
       count(*) FILTER (WHERE hits = 1) / count(*) AS bounce_rate
FROM sessions GROUP BY 1
"""


def referrer_domain_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits, visitors and purchase hits per referring domain ('(direct)' without a referrer)."""
    hits = _hits(spark, base_dir)
    return hits.groupBy(referrer_domain("referrer").alias("domain")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor_id").alias("visitors"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"))


REFERRER_DOMAIN_TRAFFIC_SQL = "WITH " + HITS_SQL + """,
h AS (SELECT *, lower(nullif(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^@/?#]*@)?([^/?#:]+)', 1), '')) AS host
      FROM hits)
SELECT CASE WHEN referrer IS NULL THEN '(direct)' WHEN host IS NULL THEN '(unknown)'
            ELSE regexp_replace(host, '^www\\.', '') END AS domain,
       count(*) AS hits, count(DISTINCT visitor_id) AS visitors, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM h GROUP BY 1
"""


def _utm(col: str, name: str):
    return F.lower(url_query_param(col, name))


def utm_campaign_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits, visitors and purchase hits per utm_source and utm_campaign of the URL."""
    hits = _hits(spark, base_dir).select("visitor_id", "event_type",
                                         _utm("url", "utm_source").alias("utm_source"),
                                         _utm("url", "utm_campaign").alias("utm_campaign"))
    return hits.filter(F.col("utm_source").isNotNull()).groupBy("utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor_id").alias("visitors"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchase_hits"))


def _utm_sql(name: str) -> str:
    return (f"CASE WHEN regexp_matches(regexp_extract(url, '^[^?#]*\\?([^#]*)', 1), '(?:^|&){name}=') "
            f"THEN lower(regexp_extract(regexp_extract(url, '^[^?#]*\\?([^#]*)', 1), '(?:^|&){name}=([^&]*)', 1)) END")


UTM_CAMPAIGN_TRAFFIC_SQL = "WITH " + HITS_SQL + f""",
h AS (SELECT *, {_utm_sql('utm_source')} AS utm_source, {_utm_sql('utm_campaign')} AS utm_campaign FROM hits)
SELECT utm_source, utm_campaign, count(*) AS hits, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_hits
FROM h WHERE utm_source IS NOT NULL GROUP BY 1, 2
"""


def last_touch_attribution(spark: SparkSession, base_dir: str, window_days: int = 7) -> DataFrame:
    """Credit each web purchase to the utm_source of the visitor's latest tagged hit in the prior 7 days."""
    t = Tables(spark, base_dir)
    hits = distinct_hits(t.web_hits).select("hit_id", "visitor_id", "event_type", "event_time", "purchase_id",
                                            _utm("url", "utm_source").alias("src"))
    # Tagged hits and purchase probes in one ordered stream; at equal times the
    # probe sorts after the tagged hits so that they count as "not after" it.
    tagged = hits.filter(F.col("src").isNotNull()).select(
        "visitor_id", "event_time", "hit_id", F.lit(0).alias("kind"), "src",
        F.lit(None).cast("long").alias("purchase_id"))
    probes = hits.filter((F.col("event_type") == "purchase") & F.col("purchase_id").isNotNull()).select(
        "visitor_id", "event_time", "hit_id", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("src"),
        "purchase_id")
    stream = tagged.unionByName(probes)
    carried = last_flagged_so_far(stream, ["visitor_id"], ["event_time", "kind", "hit_id"],
                                  F.col("kind") == 0, F.struct("event_time", "src"),
                                  hour_start("event_time"), "touch")
    credited = carried.filter(F.col("kind") == 1)
    in_window = F.col("touch.event_time") >= F.col("event_time") - F.expr(f"INTERVAL {window_days} DAYS")
    credited = credited.withColumn("source", F.when(F.col("touch").isNotNull() & in_window, F.col("touch.src"))
                                   .otherwise(F.lit("direct")))
    first = credited.groupBy("purchase_id").agg(F.min(F.struct("event_time", "hit_id", "source")).alias("f"))
    first = first.select("purchase_id", F.col("f.source").alias("source"))
    cur = current_purchases(t.purchases).filter(F.col("status") != "cancelled").select(
        "purchase_id", "purchased_at", "currency", "total_amount")
    joined = first.join(cur, "purchase_id")
    joined = with_usd_rate(joined, t.fx_rates, "currency", F.to_date("purchased_at"))
    per = joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum(to_usd("total_amount", "usd_per_unit")), F.lit(0)).alias("rev"))
    return per.select("source", "purchases", as_double("rev").alias("revenue_usd"))


LAST_TOUCH_ATTRIBUTION_SQL = "WITH " + HITS_SQL + ", " + CURRENT_PURCHASES_SQL + f""",
h AS (SELECT *, {_utm_sql('utm_source')} AS src FROM hits),
p AS (SELECT * FROM h WHERE event_type = 'purchase' AND purchase_id IS NOT NULL),
t AS (SELECT p.hit_id AS p_hit, arg_max(x.src, (x.event_time, x.hit_id)) AS src
      FROM p JOIN h x ON x.visitor_id = p.visitor_id AND x.src IS NOT NULL
       AND x.event_time <= p.event_time AND x.event_time >= p.event_time - INTERVAL 7 DAY GROUP BY 1),
c AS (SELECT p.purchase_id, arg_min(coalesce(t.src, 'direct'), (p.event_time, p.hit_id)) AS source
      FROM p LEFT JOIN t ON t.p_hit = p.hit_id GROUP BY 1),
k AS (SELECT c.source, cp.total_amount,
             CASE WHEN cp.currency = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE f.usd_per_unit END AS rate
      FROM c JOIN current_purchases cp USING (purchase_id)
      ASOF LEFT JOIN fx_rates f ON cp.currency = f.currency AND CAST(cp.purchased_at AS DATE) >= f.rate_date
      WHERE cp.status <> 'cancelled')
SELECT source, count(*) AS purchases,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18,2)) * rate), 0) AS DOUBLE) AS revenue_usd
FROM k GROUP BY 1
"""


def page_load_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and exact 95th percentile page load time per page kind and device."""
    hits = _hits(spark, base_dir)
    path = url_path("url")
    kind = (F.when(path.startswith("/p/"), "product").when(path.startswith("/c/"), "category").otherwise(path))
    h = hits.select(kind.alias("page_kind"), F.coalesce("device", F.lit("unknown")).alias("device"),
                    payload_ms("payload").alias("ms")).filter(F.col("ms").isNotNull())
    pct = nearest_rank_percentiles(h, "ms", ["page_kind", "device"], {"p95_ms": 0.95})
    sums = h.groupBy("page_kind", "device").agg(F.sum(F.col("ms").cast("bigint")).alias("_s"))
    out = pct.join(sums, ["page_kind", "device"])
    return out.select("page_kind", "device", F.col("n").alias("hits"), (F.col("_s") / F.col("n")).alias("mean_ms"),
                      F.col("p95_ms").cast("int"))


PAGE_LOAD_TIMES_SQL = "WITH " + HITS_SQL + """,
h AS (SELECT CASE WHEN p LIKE '/p/%' THEN 'product' WHEN p LIKE '/c/%' THEN 'category' ELSE p END AS page_kind,
             coalesce(device, 'unknown') AS device, ms
      FROM (SELECT *, CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://')
                           THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) END AS p,
                   CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                        THEN TRY_CAST(json_extract_string(payload, '$.ms') AS INTEGER) END AS ms FROM hits)
      WHERE ms IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY page_kind, device ORDER BY ms) AS pos,
             count(*) OVER (PARTITION BY page_kind, device) AS n FROM h)
SELECT page_kind, device, n AS hits, sum(ms) / n AS mean_ms,
       CAST(max(ms) FILTER (WHERE pos = ceil(0.95 * n)) AS INTEGER) AS p95_ms
FROM r GROUP BY page_kind, device, n
"""


def top_search_terms(spark: SparkSession, base_dir: str, top_n: int = 20) -> DataFrame:
    """The twenty most searched normalized terms each month."""
    from pyspark.sql import Window
    hits = _hits(spark, base_dir).filter((F.col("event_type") == "search") & F.col("search_term").isNotNull())
    terms = hits.select(F.trunc("event_time", "month").alias("month"),
                        empty_to_null(text_key("search_term")).alias("term"), "visitor_id") \
                .filter(F.col("term").isNotNull())
    per = terms.groupBy("month", "term").agg(F.count(F.lit(1)).alias("searches"),
                                             F.count_distinct("visitor_id").alias("visitors"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("searches").desc(), "term"))
    ranked = per.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top_n)
    return ranked.select("month", "rank", "term", "searches", "visitors")


TOP_SEARCH_TERMS_SQL = "WITH " + HITS_SQL + """,
t AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month,
             nullif(lower(trim(regexp_replace(search_term, '\\s+', ' ', 'g'))), '') AS term, visitor_id
      FROM hits WHERE event_type = 'search' AND search_term IS NOT NULL),
p AS (SELECT month, term, count(*) AS searches, count(DISTINCT visitor_id) AS visitors FROM t
      WHERE term IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY searches DESC, term) AS INTEGER) AS rank,
             term, searches, visitors FROM p)
SELECT * FROM r WHERE rank <= 20
"""
