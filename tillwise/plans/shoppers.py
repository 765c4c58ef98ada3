"""Shopper behaviour reports: first purchases, repeat buying, cohorts, RFM, overlaps.

Per-shopper firsts and counts are grouped aggregates (``min`` of a struct),
which combine map-side, so a hot shopper never lands whole in one task.
Ordered per-shopper scans use the bucketed scan of
:mod:`tillwise.operators.sequence`; ranks over all shoppers use the
range-partitioned positions of :mod:`tillwise.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import as_double
from tillwise.functions.text import lower_trim, upper_trim
from tillwise.operators.dedupe import first_per_key
from tillwise.operators.ranking import exact_medians, values_at_ranks
from tillwise.operators.sequence import previous_in_order, running_count
from tillwise.plans.common import (CURRENT_PURCHASES_SQL, SALES_LINES_SQL, current_purchases,
                                   kept_purchases, purchase_baskets, sales_lines)
from tillwise.session import checkpoint_dir
from tillwise.sources.tables import Tables

KEPT_SQL = CURRENT_PURCHASES_SQL + """,
kept AS (SELECT * REPLACE (lower(trim(channel)) AS channel) FROM current_purchases
         WHERE status <> 'cancelled')"""


def _kept_known(t: Tables) -> DataFrame:
    return kept_purchases(t.purchases).filter(F.col("shopper_id").isNotNull())


def days_between_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every purchase of a known shopper, its number and the days since the previous one."""
    kept = _kept_known(Tables(spark, base_dir)).select("purchase_id", "shopper_id", "purchased_at")
    day = F.to_date("purchased_at")
    order = ["purchased_at", "purchase_id"]
    with_prev = previous_in_order(kept, ["shopper_id"], order, ["purchased_at"], bucket=day)
    numbered = running_count(with_prev, ["shopper_id"], order, F.lit(True), bucket=day, out_col="purchase_no")
    return numbered.select("purchase_id", "shopper_id", "purchase_no",
                           F.date_diff(day, F.to_date("prev_purchased_at")).cast("int").alias("days_since_prev"))


DAYS_BETWEEN_PURCHASES_SQL = "WITH " + KEPT_SQL + """,
o AS (SELECT purchase_id, shopper_id, purchased_at,
             row_number() OVER w AS purchase_no, lag(purchased_at) OVER w AS prev_at
      FROM kept WHERE shopper_id IS NOT NULL
      WINDOW w AS (PARTITION BY shopper_id ORDER BY purchased_at, purchase_id))
SELECT purchase_id, shopper_id, CAST(purchase_no AS INTEGER) AS purchase_no,
       CAST(datediff('day', CAST(prev_at AS DATE), CAST(purchased_at AS DATE)) AS INTEGER) AS days_since_prev
FROM o
"""


def first_purchase_per_shopper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shopper's first kept purchase with its channel and days from signup."""
    t = Tables(spark, base_dir)
    kept = kept_purchases(t.purchases).filter(F.col("shopper_id").isNotNull())
    first = first_per_key(kept, ["shopper_id"], ["purchased_at", "purchase_id"], ["channel"])
    shoppers = t.shoppers.select("shopper_id", "signup_at")
    out = first.join(shoppers, "shopper_id")
    return out.select("shopper_id", "purchase_id", "purchased_at", "channel",
                      F.date_diff(F.to_date("purchased_at"), F.to_date("signup_at")).cast("int")
                      .alias("days_from_signup"))


FIRST_PURCHASE_PER_SHOPPER_SQL = "WITH " + KEPT_SQL + """,
f AS (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY purchased_at, purchase_id) AS rn
      FROM kept WHERE shopper_id IS NOT NULL)
SELECT f.shopper_id, f.purchase_id, f.purchased_at, f.channel,
       CAST(datediff('day', CAST(s.signup_at AS DATE), CAST(f.purchased_at AS DATE)) AS INTEGER) AS days_from_signup
FROM f JOIN shoppers s USING (shopper_id) WHERE rn = 1
"""


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of buying shoppers with two or more purchases, by first year and first channel."""
    kept = _kept_known(Tables(spark, base_dir))
    packed = F.struct("purchased_at", "purchase_id", "channel")
    per = kept.groupBy("shopper_id").agg(F.min(packed).alias("first"), F.count(F.lit(1)).alias("n"))
    groups = per.groupBy(F.year(F.col("first.purchased_at")).alias("first_year"),
                         F.col("first.channel").alias("first_channel")).agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeaters"))
    return groups.withColumn("rate", F.col("repeaters") / F.col("shoppers"))


REPEAT_PURCHASE_RATE_SQL = "WITH " + KEPT_SQL + """,
f AS (SELECT shopper_id, arg_min(channel, (purchased_at, purchase_id)) AS first_channel,
             min(purchased_at) AS first_at, count(*) AS n
      FROM kept WHERE shopper_id IS NOT NULL GROUP BY 1)
SELECT CAST(year(first_at) AS INTEGER) AS first_year, first_channel, count(*) AS shoppers,
       count(*) FILTER (WHERE n >= 2) AS repeaters,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS rate
FROM f GROUP BY 1, 2
"""


def cohort_retention_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each monthly cohort of new buyers that buys again in each later month."""
    kept = _kept_known(Tables(spark, base_dir))
    active = kept.select("shopper_id", F.trunc("purchased_at", "month").alias("month")).distinct()
    cohort = active.groupBy("shopper_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohort, "shopper_id")
    since = F.months_between("month", "cohort_month").cast("int")
    per = joined.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    out = per.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since", "cohort_size", "active",
                      (F.col("active") / F.col("cohort_size")).alias("retention"))


COHORT_RETENTION_MONTHLY_SQL = "WITH " + KEPT_SQL + """,
a AS (SELECT DISTINCT shopper_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month
      FROM kept WHERE shopper_id IS NOT NULL),
c AS (SELECT shopper_id, min(month) AS cohort_month FROM a GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
per AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
               count(*) AS active FROM a JOIN c USING (shopper_id) GROUP BY 1, 2)
SELECT per.cohort_month, months_since, cohort_size, active, active / cohort_size AS retention
FROM per JOIN sz USING (cohort_month)
"""


def shoppers_year_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label shoppers who bought in 2024, 2025 or both."""
    kept = _kept_known(Tables(spark, base_dir))
    year = F.year("purchased_at")
    per = kept.filter(year.isin(2024, 2025)).groupBy("shopper_id").agg(
        F.max(F.when(year == 2024, 1).otherwise(0)).alias("y24"),
        F.max(F.when(year == 2025, 1).otherwise(0)).alias("y25"))
    label = (F.when((F.col("y24") == 1) & (F.col("y25") == 1), "both")
              .when(F.col("y24") == 1, "2024_only").otherwise("2025_only"))
    return per.select("shopper_id", label.alias("label"))


SHOPPERS_YEAR_OVERLAP_SQL = "WITH " + KEPT_SQL + """,
p AS (SELECT shopper_id, max(CASE WHEN year(purchased_at) = 2024 THEN 1 ELSE 0 END) AS y24,
             max(CASE WHEN year(purchased_at) = 2025 THEN 1 ELSE 0 END) AS y25
      FROM kept WHERE shopper_id IS NOT NULL AND year(purchased_at) IN (2024, 2025) GROUP BY 1)
SELECT shopper_id, CASE WHEN y24 = 1 AND y25 = 1 THEN 'both' WHEN y24 = 1 THEN '2024_only'
                        ELSE '2025_only' END AS label FROM p
"""


def signup_to_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, maximum and share converted of days from signup to first purchase, per signup month."""
    t = Tables(spark, base_dir)
    kept = kept_purchases(t.purchases).filter(F.col("shopper_id").isNotNull())
    first = kept.groupBy("shopper_id").agg(F.min("purchased_at").alias("first_at"))
    shoppers = t.shoppers.select("shopper_id", "signup_at",
                                 F.trunc("signup_at", "month").alias("signup_month"))
    days = first.join(shoppers, "shopper_id").select(
        "signup_month", F.date_diff(F.to_date("first_at"), F.to_date("signup_at")).cast("int").alias("days"))
    med = exact_medians(days, "days", ["signup_month"], out_col="median_days")
    mx = days.groupBy("signup_month").agg(F.max("days").alias("max_days"))
    signed = shoppers.groupBy("signup_month").agg(F.count(F.lit(1)).alias("signed"))
    out = med.join(mx, "signup_month").join(signed, "signup_month")
    return out.select("signup_month", F.col("n").alias("shoppers"), "median_days", "max_days",
                      (F.col("n") / F.col("signed")).alias("converted_share"))


SIGNUP_TO_FIRST_PURCHASE_SQL = "WITH " + KEPT_SQL + """,
f AS (SELECT shopper_id, min(purchased_at) AS first_at FROM kept WHERE shopper_id IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(date_trunc('month', s.signup_at) AS DATE) AS signup_month,
             CAST(datediff('day', CAST(s.signup_at AS DATE), CAST(f.first_at AS DATE)) AS INTEGER) AS days
      FROM f JOIN shoppers s USING (shopper_id)),
signed AS (SELECT CAST(date_trunc('month', signup_at) AS DATE) AS signup_month, count(*) AS signed
           FROM shoppers GROUP BY 1)
SELECT signup_month, count(*) AS shoppers, CAST(median(days) AS DOUBLE) AS median_days, max(days) AS max_days,
       count(*) / any_value(signed) AS converted_share
FROM d JOIN signed USING (signup_month) GROUP BY 1
"""


def country_shopper_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers, buyers and marketing opt-in rate per normalized country code."""
    t = Tables(spark, base_dir)
    buyers = kept_purchases(t.purchases).filter(F.col("shopper_id").isNotNull()) \
        .select("shopper_id").distinct().withColumn("is_buyer", F.lit(1))
    s = t.shoppers.select("shopper_id", upper_trim("country").alias("country"), "marketing_opt_in")
    joined = s.join(buyers, "shopper_id", "left")
    per = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count("is_buyer").alias("buyers"),
        F.count(F.when(F.col("marketing_opt_in"), 1)).alias("opted"),
        F.count("marketing_opt_in").alias("answered"))
    rate = F.when(F.col("answered") == 0, F.lit(None)).otherwise(F.col("opted") / F.col("answered"))
    return per.select("country", "shoppers", "buyers", rate.alias("opt_in_rate"))


COUNTRY_SHOPPER_COUNTS_SQL = "WITH " + KEPT_SQL + """,
b AS (SELECT DISTINCT shopper_id FROM kept WHERE shopper_id IS NOT NULL)
SELECT upper(trim(s.country)) AS country, count(*) AS shoppers, count(b.shopper_id) AS buyers,
       CASE WHEN count(s.marketing_opt_in) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE s.marketing_opt_in) / count(s.marketing_opt_in) END AS opt_in_rate
FROM shoppers s LEFT JOIN b USING (shopper_id) GROUP BY 1
"""


def shoppers_without_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers who never appear on any purchase row."""
    t = Tables(spark, base_dir)
    buyers = t.purchases.select("shopper_id").filter(F.col("shopper_id").isNotNull()).distinct()
    return t.shoppers.join(buyers, "shopper_id", "left_anti").select(
        "shopper_id", "signup_at", lower_trim("tier").alias("tier"))


SHOPPERS_WITHOUT_PURCHASES_SQL = """
SELECT shopper_id, signup_at, lower(trim(tier)) AS tier FROM shoppers
WHERE shopper_id NOT IN (SELECT shopper_id FROM purchases WHERE shopper_id IS NOT NULL)
"""


def duplicate_shopper_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized email addresses held by two or more shopper accounts, with their ids."""
    s = Tables(spark, base_dir).shoppers.select("shopper_id", lower_trim("email").alias("email")) \
        .filter(F.col("email").isNotNull())
    per = s.groupBy("email").agg(F.count_distinct("shopper_id").alias("accounts"),
                                 F.array_sort(F.collect_set("shopper_id")).alias("shopper_ids"))
    return per.filter(F.col("accounts") >= 2)


DUPLICATE_SHOPPER_EMAILS_SQL = """
SELECT lower(trim(email)) AS email, count(DISTINCT shopper_id) AS accounts,
       list_sort(list(DISTINCT shopper_id)) AS shopper_ids
FROM shoppers WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT shopper_id) >= 2
"""


def shopper_identity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group accounts that share a normalized email; person_id is the group's smallest id.

    An account has one email, so linking accounts through equal emails makes
    every email's accounts one connected group: the transitive closure is a
    grouped aggregate (map-side combined even for a very common email), joined
    back to the accounts.
    """
    s = Tables(spark, base_dir).shoppers.select("shopper_id", lower_trim("email").alias("email"))
    with_email = s.filter(F.col("email").isNotNull())
    groups = with_email.groupBy("email").agg(F.min("shopper_id").alias("person_id"),
                                             F.count(F.lit(1)).alias("group_size"))
    linked = with_email.join(groups, "email").select("shopper_id", "person_id", "group_size")
    # Accounts without email stay out of the join (a null key would gather them in one task).
    alone = s.filter(F.col("email").isNull()).select(
        "shopper_id", F.col("shopper_id").alias("person_id"), F.lit(1).cast("bigint").alias("group_size"))
    return linked.unionByName(alone)


SHOPPER_IDENTITY_RESOLUTION_SQL = """
WITH s AS (SELECT shopper_id, lower(trim(email)) AS email FROM shoppers),
g AS (SELECT email, min(shopper_id) AS person_id, count(*) AS group_size FROM s WHERE email IS NOT NULL GROUP BY 1)
SELECT s.shopper_id, coalesce(g.person_id, s.shopper_id) AS person_id,
       CAST(coalesce(g.group_size, 1) AS BIGINT) AS group_size
FROM s LEFT JOIN g USING (email)
"""


def shopper_rfm_segments(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) of every buying shopper."""
    baskets = purchase_baskets(sales_lines(Tables(spark, base_dir)).filter(F.col("shopper_id").isNotNull()))
    per = baskets.groupBy("shopper_id").agg(
        F.max("purchase_date").alias("last_day"), F.count(F.lit(1)).alias("frequency"),
        F.sum("net_usd").alias("monetary"))
    per = per.withColumn("recency_days", F.date_diff(F.lit(as_of).cast("date"), "last_day").cast("int"))
    # One row per buying shopper, read four times below: materialize it once.
    checkpoint_dir(spark)
    per = per.checkpoint(eager=True)
    # score = 1 + floor(5 * below / n), below = shoppers strictly worse.  That
    # equals 1 + the number of quintile cut values x(ceil(s * n / 5)), s = 1..4,
    # that the value exceeds, so only four exact order statistics per measure
    # are needed -- no shopper-level ranking.
    cuts = {f"_c{s}": (lambda n, s=s: F.ceil(F.lit(s) * n / 5)) for s in range(1, 5)}
    measures = {"r_score": F.lit(0) - F.col("recency_days"), "f_score": F.col("frequency"),
                "m_score": F.col("monetary")}
    out = per
    for score, value in measures.items():
        q = values_at_ranks(per.select(value.alias("_m")), "_m", [], cuts)
        q = q.select(*[F.col(c).alias(f"{score}{c}") for c in cuts])
        out = out.crossJoin(F.broadcast(q)).withColumn(
            score, (F.lit(1) + sum((value > F.col(f"{score}{c}")).cast("int") for c in cuts)).cast("int"))
        out = out.drop(*[f"{score}{c}" for c in cuts])
    out = out.select("shopper_id", "recency_days", "frequency", as_double("monetary").alias("monetary_usd"),
                     "r_score", "f_score", "m_score")
    return out.withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                              F.col("m_score").cast("string")))


SHOPPER_RFM_SEGMENTS_SQL = "WITH " + SALES_LINES_SQL + """,
per AS (SELECT shopper_id, max(purchase_date) AS last_day, count(*) AS frequency, sum(net_usd) AS monetary
        FROM baskets WHERE shopper_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(datediff('day', last_day, DATE '2026-01-01') AS INTEGER) AS recency_days FROM per),
k AS (SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
             rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n FROM r),
s AS (SELECT shopper_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary_usd,
             CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
             CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
             CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score FROM k)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s
"""


def weekday_hour_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept purchase counts per weekday (1 = Monday) against four hour-of-day bands."""
    kept = kept_purchases(Tables(spark, base_dir).purchases)
    weekday = ((F.dayofweek("purchased_at") + 5) % 7 + 1).alias("weekday")
    band = (F.floor(F.hour("purchased_at") / 6)).cast("int").alias("band")
    counts = kept.groupBy(weekday, band).agg(F.count(F.lit(1)).alias("n"))
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    pivot = counts.groupBy("weekday").pivot("band", [0, 1, 2, 3]).agg(F.first("n"))
    out = days.join(pivot, "weekday", "left")
    names = {"0": "h00_05", "1": "h06_11", "2": "h12_17", "3": "h18_23"}
    cols = [F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(v) for k, v in names.items()]
    out = out.select("weekday", *cols)
    return out.withColumn("total", F.col("h00_05") + F.col("h06_11") + F.col("h12_17") + F.col("h18_23"))


WEEKDAY_HOUR_PIVOT_SQL = "WITH " + KEPT_SQL + """,
d AS (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS weekday),
k AS (SELECT CAST(isodow(purchased_at) AS INTEGER) AS weekday, hour(purchased_at) AS h FROM kept)
SELECT d.weekday,
       count(k.h) FILTER (WHERE k.h BETWEEN 0 AND 5) AS h00_05,
       count(k.h) FILTER (WHERE k.h BETWEEN 6 AND 11) AS h06_11,
       count(k.h) FILTER (WHERE k.h BETWEEN 12 AND 17) AS h12_17,
       count(k.h) FILTER (WHERE k.h BETWEEN 18 AND 23) AS h18_23,
       count(k.h) AS total
FROM d LEFT JOIN k USING (weekday) GROUP BY 1
"""


def _bernoulli_draw(key, fraction: float, seed: int):
    """True for a fraction of keys, decided by a seeded 64-bit hash of the key alone."""
    scale = 1 << 40
    u = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(scale))
    return u < F.lit(int(fraction * scale))


def stratified_purchase_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of current purchases (each drawn independently).

    The draw is a hash of (purchase_id, seed), so it does not depend on how
    the data are partitioned or ordered, and every stratum (month, channel)
    is sampled at the same rate without any per-stratum coordination.
    """
    cur = current_purchases(Tables(spark, base_dir).purchases)
    drawn = cur.filter(_bernoulli_draw(F.col("purchase_id"), fraction, seed))
    return drawn.select("purchase_id", lower_trim("channel").alias("channel"), "status",
                        "purchased_at", "total_amount")
