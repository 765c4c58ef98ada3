"""Shoppers as they were at a point in time, and one wide profile of each shopper.

The state of a shopper holds from one change to the next.  Its start is the signup or,
where the feed knows the shopper earlier, the first change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.money import as_double
from tillwise.operators.dedupe import latest_per_key
from tillwise.plans.changes import CHANGES_SQL, SHOPPER_CURRENT_UPSERT_SQL, build_current_shoppers, clean_changes
from tillwise.plans.common import SALES_LINES_SQL, kept_purchases, sales_lines
from tillwise.sources.sinks import read_back, table_location, write_table
from tillwise.sources.tables import Tables

STATE_ATTRS = ["tier", "city", "country"]
AS_OF_COLUMNS = ["purchase_id", "shopper_id", "purchased_at", "known", "tier", "city", "country"]
PROFILE_COLUMNS = ["shopper_id", "tier", "country", "purchases", "last_purchase", "spend_usd", "favourite_category", "hits", "last_seen"]


def shopper_states(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """``shopper_id``, ``valid_from``, ``valid_to`` (null: still valid), tier, city and country while a shopper exists."""
    snapshot = shoppers.select("shopper_id", F.col("signup_at").alias("changed_at"), F.lit(None).cast("long").alias("change_id"),
                               F.lit("insert").alias("op"), *STATE_ATTRS)
    first = changes.groupBy("shopper_id").agg(F.min("changed_at").alias("_first"))
    snapshot = snapshot.join(first, "shopper_id", "left").withColumn("changed_at", F.least("changed_at", "_first")).drop("_first")
    # A null change_id sorts first, so the snapshot comes before any change at its time.
    events = snapshot.unionByName(clean_changes(changes).select(*snapshot.columns))
    order = Window.partitionBy("shopper_id").orderBy("changed_at", F.col("change_id").asc_nulls_first())
    deleted = F.count(F.when(F.col("op") == "delete", 1))
    events = events.withColumn("_life", deleted.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    life = (Window.partitionBy("shopper_id", "_life").orderBy("changed_at", F.col("change_id").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in STATE_ATTRS:
        # A delete opens the next life and carries no attributes into it.
        value = F.when(F.col("op") != "delete", F.col(name))
        events = events.withColumn(name, F.last(value, ignorenulls=True).over(life))
    at_time = latest_per_key(events, ["shopper_id", "changed_at"], [F.col("change_id").desc_nulls_last()])
    states = at_time.withColumn("valid_to", F.lead("changed_at").over(Window.partitionBy("shopper_id").orderBy("changed_at")))
    return states.filter("op != 'delete'").select(
        "shopper_id", F.col("changed_at").alias("valid_from"), "valid_to", F.lower(F.trim("tier")).alias("tier"), "city",
        F.upper(F.trim("country")).alias("country"))


STATES_SQL = CHANGES_SQL + """,
f AS (SELECT shopper_id, min(changed_at) AS first_at FROM c GROUP BY 1),
e AS (SELECT shopper_id, changed_at, seq, op, tier, city, country FROM c
      UNION ALL SELECT s.shopper_id, least(signup_at, coalesce(first_at, signup_at)), 0, 'insert', tier, city, country
      FROM shoppers s LEFT JOIN f USING (shopper_id)),
l AS (SELECT *, sum(CASE WHEN op = 'delete' THEN 1 ELSE 0 END) OVER (PARTITION BY shopper_id ORDER BY seq) AS life FROM e),
v AS (SELECT shopper_id, changed_at, seq, op, last_value(tier IGNORE NULLS) OVER w AS tier,
             last_value(city IGNORE NULLS) OVER w AS city, last_value(country IGNORE NULLS) OVER w AS country
      FROM l WINDOW w AS (PARTITION BY shopper_id, life ORDER BY seq))"""


def purchase_shopper_as_of(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Purchases with the tier, city and country that their shopper had at that moment; writes the table."""
    t = Tables(spark, base_dir)
    kept = kept_purchases(t.purchases).filter("shopper_id IS NOT NULL").select("purchase_id", "shopper_id", "purchased_at")
    states = shopper_states(t.shoppers, t.shopper_changes).withColumnRenamed("shopper_id", "_shopper")
    held = ((F.col("shopper_id") == F.col("_shopper")) & (F.col("valid_from") <= F.col("purchased_at"))
            & (F.col("valid_to").isNull() | (F.col("purchased_at") < F.col("valid_to"))))
    out = kept.join(states, held, "left").withColumn("known", F.col("_shopper").isNotNull()).select(*AS_OF_COLUMNS)
    path = table_location(spark, "purchases_with_shopper", target_dir)
    write_table(out, path)
    return read_back(spark, path, AS_OF_COLUMNS)


PURCHASE_SHOPPER_AS_OF_SQL = "WITH " + STATES_SQL + """,
p AS (SELECT purchase_id, arg_max(shopper_id, updated_at) AS shopper_id, max(updated_at) AS u FROM purchases GROUP BY 1),
k AS (SELECT DISTINCT p.purchase_id, r.shopper_id, r.purchased_at FROM p JOIN purchases r
      ON r.purchase_id = p.purchase_id AND r.updated_at = p.u WHERE status <> 'cancelled' AND r.shopper_id IS NOT NULL),
j AS (SELECT k.*, v.op, v.tier, v.city, v.country, row_number() OVER (PARTITION BY purchase_id ORDER BY v.seq DESC NULLS LAST) AS rn
      FROM k LEFT JOIN v ON v.shopper_id = k.shopper_id AND v.changed_at <= k.purchased_at)
SELECT purchase_id, shopper_id, purchased_at, coalesce(op <> 'delete', false) AS known,
       CASE WHEN op <> 'delete' THEN lower(trim(tier)) END AS tier, CASE WHEN op <> 'delete' THEN city END AS city,
       CASE WHEN op <> 'delete' THEN upper(trim(country)) END AS country
FROM j WHERE rn = 1
"""


def shopper_tier_migration(spark: SparkSession, base_dir: str, first_month: str = "2023-01-01", last_month: str = "2025-12-01") -> DataFrame:
    """Shoppers by their tier at the start and at the end of each month."""
    t = Tables(spark, base_dir)
    states = shopper_states(t.shoppers, t.shopper_changes)
    end = F.add_months(F.lit(last_month).cast("date"), 1)
    starts = F.sequence(F.lit(first_month).cast("date"), end, F.expr("INTERVAL 1 MONTH"))
    held = F.filter(starts, lambda d: (d.cast("timestamp_ntz") >= F.col("valid_from"))
                    & (F.col("valid_to").isNull() | (d.cast("timestamp_ntz") < F.col("valid_to"))))
    at_start = states.select("shopper_id", F.explode(held).alias("month"), F.struct("tier").alias("state"))
    # The tier at the start of a month is also the one at the end of the month before.
    sides = F.explode(F.array(F.struct("month", F.col("state").alias("from"), F.lit(None).cast("struct<tier:string>").alias("to")),
                              F.struct(F.add_months("month", -1).alias("month"), F.lit(None).cast("struct<tier:string>").alias("from"),
                                       F.col("state").alias("to"))))
    moves = at_start.select("shopper_id", sides.alias("s")).groupBy("shopper_id", "s.month").agg(
        F.max("s.from").alias("from"), F.max("s.to").alias("to")).filter("`from` IS NOT NULL AND `to` IS NOT NULL")
    counts = moves.groupBy("month", F.col("from.tier").alias("from_tier"), F.col("to.tier").alias("to_tier")).agg(F.count(F.lit(1)).alias("shoppers"))
    return counts.withColumn("share", F.col("shoppers") / F.sum("shoppers").over(Window.partitionBy("month", "from_tier")))


SHOPPER_TIER_MIGRATION_SQL = "WITH " + STATES_SQL + """,
m AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS DATE) AS month),
a AS (SELECT m.month, shopper_id, arg_max(op, seq) AS op, max_by(struct_pack(t := tier), seq).t AS tier
      FROM m JOIN v ON v.changed_at <= m.month GROUP BY 1, 2),
p AS (SELECT month, shopper_id, lower(trim(tier)) AS tier FROM a WHERE op <> 'delete')
SELECT s.month, s.tier AS from_tier, e.tier AS to_tier, count(*) AS shoppers,
       count(*) / sum(count(*)) OVER (PARTITION BY s.month, s.tier) AS share
FROM p s JOIN p e ON e.shopper_id = s.shopper_id AND e.month = s.month + INTERVAL 1 MONTH GROUP BY 1, 2, 3
"""


def shopper_profile_build(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """One wide row per current shopper from account, sales and web data; writes the table."""
    t = Tables(spark, base_dir)
    lines = sales_lines(t).filter("shopper_id IS NOT NULL")
    # Summed by purchase first, where the lines already lie, so a purchase counts once.
    baskets = lines.groupBy("purchase_id", "shopper_id", "purchased_at").agg(F.sum("net_usd").alias("usd"))
    sales = baskets.groupBy("shopper_id").agg(F.count(F.lit(1)).alias("purchases"), F.max("purchased_at").alias("last_purchase"),
                                              F.sum("usd").alias("usd"))
    units = lines.join(t.products.select("product_id", "category"), "product_id").groupBy("shopper_id", "category").agg(F.sum("quantity").alias("units"))
    favourite = units.groupBy("shopper_id").agg(F.min(F.struct((-F.col("units")).alias("u"), "category")).getField("category").alias("favourite_category"))
    seen = t.web_hits.filter("shopper_id IS NOT NULL").select("hit_id", "shopper_id", "event_time").dropDuplicates(["hit_id"])
    seen = seen.groupBy("shopper_id").agg(F.count(F.lit(1)).alias("hits"), F.max("event_time").alias("last_seen"))
    out = build_current_shoppers(t.shoppers, t.shopper_changes).select("shopper_id", "tier", "country")
    for part in (sales, favourite, seen):
        out = out.join(part, "shopper_id", "left")
    out = out.withColumn("spend_usd", F.coalesce(as_double("usd"), F.lit(0.0))).fillna(0, ["purchases", "hits"])
    path = table_location(spark, "shopper_profiles", target_dir)
    write_table(out.select(*PROFILE_COLUMNS), path)
    return read_back(spark, path, PROFILE_COLUMNS)


SHOPPER_PROFILE_BUILD_SQL = "WITH " + SALES_LINES_SQL + f""",
cur AS ({SHOPPER_CURRENT_UPSERT_SQL}),
s AS (SELECT shopper_id, count(DISTINCT purchase_id) AS purchases, max(purchased_at) AS last_purchase,
             CAST(coalesce(sum(net_usd), 0) AS DOUBLE) AS spend_usd FROM sales_lines GROUP BY 1),
u AS (SELECT shopper_id, category, sum(quantity) AS units FROM sales_lines JOIN products USING (product_id) GROUP BY 1, 2),
fav AS (SELECT shopper_id, category, row_number() OVER (PARTITION BY shopper_id ORDER BY units DESC, category) AS rn FROM u),
w AS (SELECT shopper_id, count(DISTINCT hit_id) AS hits, max(event_time) AS last_seen FROM web_hits GROUP BY 1)
SELECT shopper_id, tier, country, coalesce(purchases, 0) AS purchases, last_purchase, coalesce(spend_usd, 0) AS spend_usd,
       fav.category AS favourite_category, coalesce(hits, 0) AS hits, last_seen
FROM cur LEFT JOIN s USING (shopper_id) LEFT JOIN (SELECT * FROM fav WHERE rn = 1) fav USING (shopper_id) LEFT JOIN w USING (shopper_id)
"""
