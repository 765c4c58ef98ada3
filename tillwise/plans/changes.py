"""Change feeds: current shopper table, versioned shopper history, batch merges, erasure.

The shopper change feed is folded per shopper with grouped aggregates: the
last delete (by changed_at, then change_id) cuts the history, and each
attribute takes its last non-null value after that cut, falling back to the
snapshot only when there was no delete.  Because the current table is
re-derived from the snapshot and the whole feed, a rerun after a stop applies
no change twice and gives the same table.

Batch merges keep a versioned target plus a commit log written as a small
Spark table; a version becomes visible only once its log rows are written,
so a stop between the two leaves the previous version current and a restart
redoes the unfinished batches.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.text import lower_trim, op_kind, upper_trim
from tillwise.operators.dedupe import latest_per_key
from tillwise.operators.sizing import bounded_broadcast
from tillwise.session import output_root
from tillwise.sources.sinks import read_back, table_location, write_table
from tillwise.sources.tables import Tables

ATTRS = ["email", "city", "tier", "country"]
SHOPPER_COLUMNS = ["shopper_id", "email", "first_name", "last_name", "phone", "birth_date", "country", "city",
                   "tier", "marketing_opt_in", "signup_at", "last_change_at"]
HISTORY_COLUMNS = ["shopper_id", "valid_from", "valid_to", "email", "city", "tier", "country", "is_current"]
# Ids of one bucket of the merged purchases; new purchases have high ids, so a day's revisions touch few buckets.
BUCKET_IDS = 5_000_000
MERGE_COLUMNS = ["purchase_id", "status", "updated_at", "total_amount", "batches"]


def _normalize(df: DataFrame) -> DataFrame:
    return (df.withColumn("email", lower_trim("email")).withColumn("country", upper_trim("country"))
              .withColumn("tier", F.lower("tier")))


def clean_changes(changes: DataFrame) -> DataFrame:
    """Distinct change rows with op normalized and an ordering struct ``_ord``."""
    return (changes.dropDuplicates().withColumn("op", op_kind("op"))
                   .withColumn("_ord", F.struct("changed_at", "change_id")))


def build_current_shoppers(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    c = clean_changes(changes)
    per = c.groupBy("shopper_id").agg(
        F.max(F.when(F.col("op") == "delete", F.col("_ord"))).alias("_last_del"),
        F.max("changed_at").alias("last_change_at"))
    post = c.join(per.select("shopper_id", "_last_del"), "shopper_id")
    post = post.filter(F.col("_last_del").isNull() | (F.col("_ord") > F.col("_last_del")))
    post = post.filter(F.col("op") != "delete")
    latest = post.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("_post"),
        *[F.max(F.when(F.col(a).isNotNull(), F.struct("_ord", F.col(a).alias("v")))).getField("v").alias(f"_c_{a}")
          for a in ATTRS])
    snap = shoppers.withColumn("_snap", F.lit(True))
    out = snap.join(per, "shopper_id", "full").join(latest, "shopper_id", "left")
    deleted = F.col("_last_del").isNotNull()
    present = F.when(deleted, F.coalesce(F.col("_post"), F.lit(0)) > 0).otherwise(
        F.col("_snap").isNotNull() | (F.coalesce(F.col("_post"), F.lit(0)) > 0))
    out = out.filter(present)
    cols = []
    for c_name in SHOPPER_COLUMNS:
        if c_name == "shopper_id" or c_name == "last_change_at":
            cols.append(F.col(c_name))
        elif c_name in ATTRS:
            cols.append(F.when(deleted, F.col(f"_c_{c_name}"))
                        .otherwise(F.coalesce(F.col(f"_c_{c_name}"), F.col(c_name))).alias(c_name))
        else:
            cols.append(F.when(deleted, F.lit(None)).otherwise(F.col(c_name)).alias(c_name))
    return _normalize(out.select(*cols))


def shopper_current_upsert(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the shopper change feed into the snapshot and write the current shopper table."""
    t = Tables(spark, base_dir)
    current = build_current_shoppers(t.shoppers, t.shopper_changes)
    path = table_location(spark, "shoppers_current", target_dir)
    write_table(current, path)
    return read_back(spark, path, SHOPPER_COLUMNS)


CHANGES_SQL = """
c AS (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY changed_at, change_id) AS seq
      FROM (SELECT DISTINCT * REPLACE (lower(trim(op)) AS op) FROM shopper_changes))"""

SHOPPER_CURRENT_UPSERT_SQL = "WITH " + CHANGES_SQL + """,
per AS (SELECT shopper_id, max(seq) FILTER (WHERE op = 'delete') AS last_del, max(changed_at) AS last_change_at
        FROM c GROUP BY 1),
post AS (SELECT c.shopper_id, count(*) AS n,
                arg_max(email, seq) FILTER (WHERE email IS NOT NULL) AS email,
                arg_max(city, seq) FILTER (WHERE city IS NOT NULL) AS city,
                arg_max(tier, seq) FILTER (WHERE tier IS NOT NULL) AS tier,
                arg_max(country, seq) FILTER (WHERE country IS NOT NULL) AS country
         FROM c JOIN per USING (shopper_id)
         WHERE (per.last_del IS NULL OR c.seq > per.last_del) AND c.op <> 'delete' GROUP BY 1),
j AS (SELECT coalesce(s.shopper_id, per.shopper_id) AS shopper_id, s.shopper_id IS NOT NULL AS in_snap,
             per.last_del, per.last_change_at, coalesce(post.n, 0) AS n,
             s.email AS s_email, s.city AS s_city, s.tier AS s_tier, s.country AS s_country,
             post.email, post.city, post.tier, post.country,
             s.first_name, s.last_name, s.phone, s.birth_date, s.marketing_opt_in, s.signup_at
      FROM shoppers s FULL OUTER JOIN per ON s.shopper_id = per.shopper_id
      LEFT JOIN post ON post.shopper_id = coalesce(s.shopper_id, per.shopper_id))
SELECT shopper_id,
       lower(trim(CASE WHEN last_del IS NOT NULL THEN email ELSE coalesce(email, s_email) END)) AS email,
       CASE WHEN last_del IS NULL THEN first_name END AS first_name,
       CASE WHEN last_del IS NULL THEN last_name END AS last_name,
       CASE WHEN last_del IS NULL THEN phone END AS phone,
       CASE WHEN last_del IS NULL THEN birth_date END AS birth_date,
       upper(trim(CASE WHEN last_del IS NOT NULL THEN country ELSE coalesce(country, s_country) END)) AS country,
       CASE WHEN last_del IS NOT NULL THEN city ELSE coalesce(city, s_city) END AS city,
       lower(CASE WHEN last_del IS NOT NULL THEN tier ELSE coalesce(tier, s_tier) END) AS tier,
       CASE WHEN last_del IS NULL THEN marketing_opt_in END AS marketing_opt_in,
       CASE WHEN last_del IS NULL THEN signup_at END AS signup_at,
       last_change_at
FROM j WHERE CASE WHEN last_del IS NOT NULL THEN n > 0 ELSE in_snap OR n > 0 END
"""


def build_shopper_history(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of each shopper's attributes: one per snapshot start and per change time."""
    c = clean_changes(changes)
    w = Window.partitionBy("shopper_id").orderBy("changed_at", "change_id")
    is_del = F.when(F.col("op") == "delete", 1).otherwise(0)
    c = c.withColumn("_seg", F.coalesce(F.sum(is_del).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    snap = shoppers.select("shopper_id", *[F.col(a).alias(f"_s_{a}") for a in ATTRS])
    c = c.join(snap, "shopper_id", "left")
    ws = (Window.partitionBy("shopper_id", "_seg").orderBy("changed_at", "change_id")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for a in ATTRS:
        carried = F.last(a, ignorenulls=True).over(ws)
        c = c.withColumn(a, F.when(F.col("_seg") == 0, F.coalesce(carried, F.col(f"_s_{a}"))).otherwise(carried))
    # State after all changes at one time: the row with the highest change_id at that time.
    at_time = latest_per_key(c, ["shopper_id", "changed_at"], [F.col("change_id").desc()])
    change_versions = at_time.select("shopper_id", F.col("changed_at").alias("valid_from"), *ATTRS,
                                     (F.col("op") == "delete").alias("_is_delete"))
    snap_versions = shoppers.select("shopper_id", F.col("signup_at").alias("valid_from"), *ATTRS,
                                    F.lit(False).alias("_is_delete"))
    events = snap_versions.unionByName(change_versions)
    we = Window.partitionBy("shopper_id").orderBy("valid_from")
    events = events.withColumn("valid_to", F.lead("valid_from").over(we))
    versions = events.filter(~F.col("_is_delete")).drop("_is_delete")
    versions = versions.withColumn("is_current", F.col("valid_to").isNull())
    return _normalize(versions).select(*HISTORY_COLUMNS)


def shopper_history_scd2(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Build the versioned shopper history (one row per period of unchanged attributes); write it."""
    t = Tables(spark, base_dir)
    history = build_shopper_history(t.shoppers, t.shopper_changes)
    path = table_location(spark, "shopper_history", target_dir)
    write_table(history, path)
    return read_back(spark, path, HISTORY_COLUMNS)


SHOPPER_HISTORY_SCD2_SQL = "WITH " + CHANGES_SQL + """,
g AS (SELECT c.*, coalesce(sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END) OVER (PARTITION BY shopper_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM c),
s AS (SELECT g.*, sh.email AS s_email, sh.city AS s_city, sh.tier AS s_tier, sh.country AS s_country
      FROM g LEFT JOIN shoppers sh USING (shopper_id)),
st AS (SELECT shopper_id, changed_at, seq, op, seg,
              last_value(email IGNORE NULLS) OVER w AS e, last_value(city IGNORE NULLS) OVER w AS ci,
              last_value(tier IGNORE NULLS) OVER w AS ti, last_value(country IGNORE NULLS) OVER w AS co,
              s_email, s_city, s_tier, s_country
       FROM s WINDOW w AS (PARTITION BY shopper_id, seg ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
fin AS (SELECT *, row_number() OVER (PARTITION BY shopper_id, changed_at ORDER BY seq DESC) AS rk FROM st),
ev AS (SELECT shopper_id, changed_at AS valid_from,
              CASE WHEN seg = 0 THEN coalesce(e, s_email) ELSE e END AS email,
              CASE WHEN seg = 0 THEN coalesce(ci, s_city) ELSE ci END AS city,
              CASE WHEN seg = 0 THEN coalesce(ti, s_tier) ELSE ti END AS tier,
              CASE WHEN seg = 0 THEN coalesce(co, s_country) ELSE co END AS country,
              op = 'delete' AS is_del FROM fin WHERE rk = 1
       UNION ALL
       SELECT shopper_id, signup_at, email, city, tier, country, false FROM shoppers),
lv AS (SELECT *, lead(valid_from) OVER (PARTITION BY shopper_id ORDER BY valid_from) AS valid_to FROM ev)
SELECT shopper_id, valid_from, valid_to, lower(trim(email)) AS email, city, lower(tier) AS tier,
       upper(trim(country)) AS country, valid_to IS NULL AS is_current
FROM lv WHERE NOT is_del
"""


def _state_dir(spark: SparkSession, job: str, base_dir: str, target_dir: str | None) -> str:
    """A job's state folder, keyed by its input so different inputs never share a commit log."""
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{(target_dir or output_root(spark)).rstrip('/')}/{job}/{key}"


def _read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """Committed batches: ``version`` of the table they went into, ``batch`` date and its number of ``rows``."""
    try:
        return spark.read.schema("version int, batch date, rows bigint").json(log_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _merged(rows: DataFrame) -> DataFrame:
    """One row per purchase: its latest values, and all dates on which it appeared."""
    latest = rows.groupBy("purchase_id").agg(F.max(F.struct("updated_at", "status", "total_amount")).alias("r"),
                                             F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates"))
    return latest.select("purchase_id", "r.*", "dates", F.floor(F.col("purchase_id") / BUCKET_IDS).alias("bucket"))


def _read_version(spark: SparkSession, state: str, version: int) -> DataFrame:
    """The merged table as of a version: each bucket as the latest version up to it wrote it."""
    table = spark.read.parquet(f"{state}/purchases").filter(F.col("version") <= version)
    newest = table.groupBy("bucket").agg(F.max("version").alias("version"))
    return table.join(F.broadcast(newest), ["bucket", "version"])


def merge_purchase_batches(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                           batches_per_commit: int = 90, max_commits: int | None = None) -> str:
    """Apply the not yet committed daily batches of the purchase feed to the merge target.

    Batches are the dates of updated_at, applied in date order.  A daily run has one;
    a backlog goes in by ``batches_per_commit`` dates at a time.  Only buckets of
    purchase ids that a commit touches are written anew.  A committed date that got more rows since is
    applied again, which changes nothing for the rows that were there.
    ``max_commits`` stops early, as a crash between commits would.  Returns the state folder.
    """
    state = _state_dir(spark, "purchase_revision_merge", base_dir, target_dir)
    log_path = f"{state}/_commits"
    feed = Tables(spark, base_dir).purchases
    batch = F.to_date("updated_at").alias("batch")
    pending, version = feed.groupBy(batch).agg(F.count(F.lit(1)).alias("rows")), 0
    log = _read_log(spark, log_path)
    if log is not None:
        pending = pending.join(log.select("batch", "rows"), ["batch", "rows"], "left_anti")
        version = log.agg(F.max("version")).first()[0] or 0
    # The list of pending batches is metadata: one row per day.
    batches = [tuple(r) for r in pending.orderBy("batch").collect()]
    groups = [batches[i:i + batches_per_commit] for i in range(0, len(batches), batches_per_commit)]
    for group in groups[:max_commits]:
        dates = [day for day, _ in group]
        # The range reaches the scan; the list of dates leaves out what lies between them.
        new = feed.filter((F.col("updated_at") >= F.lit(dates[0])) & (F.col("updated_at") < F.lit(dates[-1] + timedelta(days=1))))
        new = new.withColumn("batch", batch).filter(F.col("batch").isin(dates))
        new = _merged(new.select("purchase_id", "updated_at", "status", "total_amount", F.array("batch").alias("dates")))
        if version > 0:
            old = _read_version(spark, state, version).join(new.select("bucket").distinct(), "bucket", "left_semi")
            new = _merged(old.select("purchase_id", "updated_at", "status", "total_amount", "dates").unionByName(new.drop("bucket")))
        version += 1
        write_table(new, f"{state}/purchases/version={version}", partition_by=["bucket"])
        commit = spark.createDataFrame([(version, *b) for b in group], "version int, batch date, rows bigint")
        commit.coalesce(1).write.mode("append").json(log_path)
    return state


def read_merged_purchases(spark: SparkSession, state: str) -> DataFrame:
    version = _read_log(spark, f"{state}/_commits").agg(F.max("version")).first()[0]
    return _read_version(spark, state, version).withColumn("batches", F.size("dates")).select(*MERGE_COLUMNS)


def purchase_revision_merge(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the purchase revision feed into the purchases table batch by batch (restartable)."""
    state = merge_purchase_batches(spark, base_dir, target_dir)
    return read_merged_purchases(spark, state)


PURCHASE_REVISION_MERGE_SQL = """
WITH f AS (SELECT DISTINCT ON (purchase_id, updated_at) * FROM purchases),
b AS (SELECT purchase_id, CAST(count(DISTINCT CAST(updated_at AS DATE)) AS INTEGER) AS batches FROM f GROUP BY 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) AS rn FROM f)
      WHERE rn = 1)
SELECT purchase_id, status, updated_at, total_amount, batches FROM l JOIN b USING (purchase_id)
"""


def erased_shoppers(changes: DataFrame) -> DataFrame:
    """Shoppers whose last change (by changed_at, then change_id) is a delete."""
    c = clean_changes(changes)
    last = c.groupBy("shopper_id").agg(F.max(F.struct("_ord", "op")).alias("_l"))
    return last.filter(F.col("_l.op") == "delete").select("shopper_id")


def shopper_erasure(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Erase shoppers whose final change is a delete from shoppers, purchases and web hits.

    Writes the shopper table without them (and without any email they used),
    purchases and web hits with their
    shopper_id blanked, and an erasure log with one entry for each erased shopper that
    doesn't say who it was.  Returns the per-shopper row counts.
    """
    t = Tables(spark, base_dir)
    # Broadcast while few: most hits have no shopper and would meet in one task of a shuffle.
    erased = bounded_broadcast(erased_shoppers(t.shopper_changes).withColumn("_erased", F.lit(True)), 1_000_000)
    purchases, hits = t.purchases, t.web_hits
    p_counts = purchases.join(erased, "shopper_id").groupBy("shopper_id").agg(F.count(F.lit(1)).alias("purchase_rows"))
    h_counts = hits.join(erased, "shopper_id").groupBy("shopper_id").agg(F.count(F.lit(1)).alias("hit_rows"))
    report = (erased.select("shopper_id").join(p_counts, "shopper_id", "left").join(h_counts, "shopper_id", "left")
              .select("shopper_id", F.coalesce("purchase_rows", F.lit(0)).cast("bigint").alias("purchase_rows"),
                      F.coalesce("hit_rows", F.lit(0)).cast("bigint").alias("hit_rows")))

    def blank(df: DataFrame) -> DataFrame:
        j = df.join(erased, "shopper_id", "left")
        return j.select(*[F.when(F.col("_erased"), F.lit(None).cast("long")).otherwise(F.col("shopper_id"))
                          .alias("shopper_id") if c == "shopper_id" else F.col(c) for c in df.columns])

    # Any email an erased shopper used (snapshot or feed) is blanked on the
    # accounts that remain, since several accounts can share one address.
    used = (t.shoppers.select("shopper_id", "email")
            .unionByName(t.shopper_changes.select("shopper_id", "email"))
            .join(erased, "shopper_id").select(lower_trim("email").alias("_e")).filter(F.col("_e").isNotNull())
            .distinct().withColumn("_gone", F.lit(True)))
    kept = t.shoppers.join(erased, "shopper_id", "left_anti")
    kept = kept.join(used, lower_trim(kept["email"]) == used["_e"], "left")
    kept = kept.withColumn("email", F.when(F.col("_gone"), F.lit(None).cast("string")).otherwise(F.col("email")))
    write_table(kept.drop("_e", "_gone"), table_location(spark, "shoppers_erased", target_dir))
    write_table(blank(purchases), table_location(spark, "purchases_erased", target_dir))
    write_table(blank(hits), table_location(spark, "web_hits_erased", target_dir))
    log_path = table_location(spark, "erasure_log", target_dir)
    log = report.select(F.expr("uuid()").alias("entry"), "purchase_rows", "hit_rows", F.current_timestamp().alias("erased_at"))
    write_table(log, log_path)
    return report


SHOPPER_ERASURE_SQL = "WITH " + CHANGES_SQL + """,
l AS (SELECT shopper_id, arg_max(op, seq) AS last_op FROM c GROUP BY 1),
e AS (SELECT shopper_id FROM l WHERE last_op = 'delete')
SELECT e.shopper_id,
       (SELECT count(*) FROM purchases p WHERE p.shopper_id = e.shopper_id) AS purchase_rows,
       (SELECT count(*) FROM web_hits h WHERE h.shopper_id = e.shopper_id) AS hit_rows
FROM e
"""
