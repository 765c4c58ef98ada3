"""Search terms of the web shop: probable misspellings, and what searches lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.text import empty_to_null, text_key
from tillwise.functions.time import micros
from tillwise.functions.web import url_path
from tillwise.operators.sizing import bounded_broadcast
from tillwise.plans.web import HITS_SQL, distinct_hits
from tillwise.session import checkpoint_dir
from tillwise.sources.tables import Tables

HOUR = 3_600_000_000  # microseconds
MAX_CHANGES = 2
# Above this length a term's parts are its keys, since it has too many variants with two characters less.
LONG = 32


def allowed_changes(term: Column) -> Column:
    """Characters in which a term may differ from its suggestion: none up to 2 characters, one up to 5, else two."""
    return F.when(F.length(term) <= 2, 0).when(F.length(term) <= 5, 1).otherwise(MAX_CHANGES)


def _without_one(terms: Column) -> Column:
    """Every string that comes from one of ``terms`` by leaving out a character."""
    def shorten(term: Column) -> Column:
        places = F.when(F.length(term) > 0, F.sequence(F.lit(1), F.length(term))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term))))

    return F.array_distinct(F.flatten(F.transform(terms, shorten)))


def _deletion_keys(terms: DataFrame) -> DataFrame:
    """``key`` and ``left_out`` (characters missing in it) for each term: itself and its variants with up to two characters less.

    Two terms of distance d have a variant in common with at most d characters left out of either.
    """
    levels = terms.withColumn("_0", F.array("term"))
    for n in range(1, MAX_CHANGES + 1):
        levels = levels.withColumn(f"_{n}", _without_one(F.col(f"_{n - 1}")))

    def numbered(n: int) -> Column:
        return F.transform(f"_{n}", lambda key: F.struct(key.alias("key"), F.lit(n).alias("left_out")))

    keys = F.flatten(F.array(*map(numbered, range(MAX_CHANGES + 1))))
    return levels.select(*terms.columns, F.explode(keys).alias("_k")).select(*terms.columns, "_k.*")


def _part_keys(terms: DataFrame, shifted: bool) -> DataFrame:
    """Keys of long terms: the three thirds of a term, one of which two changes leave whole.

    With ``shifted`` the keys are what stands, in this term, where a term of similar length can have its thirds.
    """
    n, parts = F.length("term"), MAX_CHANGES + 1
    reach = F.array(*[F.lit(i) for i in range(-MAX_CHANGES, MAX_CHANGES + 1)]) if shifted else F.array(F.lit(0))
    rows = terms.select("*", F.explode(reach).alias("_more")).withColumn("_length", n + F.col("_more"))
    rows = rows.select("*", F.explode(F.array(*[F.lit(i) for i in range(parts)])).alias("_part")).select("*", F.explode(reach).alias("_shift"))
    start = F.floor(F.col("_length") * F.col("_part") / parts).cast("int")
    end = F.floor(F.col("_length") * (F.col("_part") + 1) / parts).cast("int")
    text = F.substring("term", start + F.col("_shift") + 1, end - start)
    return rows.filter(start + F.col("_shift") >= 0).select(*terms.columns, F.concat_ws(":", "_length", "_part", text).alias("key")).distinct()


def suggestions(terms: DataFrame) -> DataFrame:
    """The nearest more common term of each term that has one within its allowed changes.

    ``terms`` has each ``term`` once, with its ``searches``.  Candidates share a key of the deletion index, or
    of the parts if one of them is long; then their distance is measured, so none is missed and none is wrong.
    """
    def side(keys: DataFrame, name: str) -> DataFrame:
        return keys.withColumnsRenamed({"term": name, "searches": f"{name}_searches", "left_out": f"{name}_left_out"})

    short, long = terms.filter(F.length("term") <= LONG), terms.filter(F.length("term") >= LONG + 1 - MAX_CHANGES)
    near = side(_deletion_keys(short), "rare").join(side(_deletion_keys(short), "common"), "key")
    near = near.filter(F.greatest("rare_left_out", "common_left_out") <= allowed_changes(F.col("rare")))
    pairs = ["rare", "rare_searches", "common", "common_searches"]
    parts = side(_part_keys(long, shifted=True), "rare").join(side(_part_keys(long, shifted=False), "common"), "key")
    found = near.select(*pairs).unionByName(parts.select(*pairs)).filter("common_searches > rare_searches").distinct()
    found = found.withColumn("distance", F.levenshtein("rare", "common", MAX_CHANGES)).filter((F.col("distance") >= 0) & (F.col("distance") <= allowed_changes(F.col("rare"))))
    best = found.groupBy("rare", "rare_searches").agg(F.min(F.struct("distance", (-F.col("common_searches")).alias("less"), "common")).alias("best"))
    return best.select(F.col("rare").alias("term"), F.col("best.common").alias("suggestion"), "best.distance",
                       F.col("rare_searches").alias("searches"), (-F.col("best.less")).alias("suggestion_searches"))


def search_term_spelling(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each search term the more common one that it probably misspells."""
    checkpoint_dir(spark)
    searches = distinct_hits(Tables(spark, base_dir).web_hits.filter("event_type = 'search'")).select(text_key("search_term").alias("term"))
    return suggestions(searches.filter("term != ''").groupBy("term").agg(F.count(F.lit(1)).alias("searches")).checkpoint())


SEARCH_TERM_SPELLING_SQL = "WITH " + HITS_SQL + """,
t AS (SELECT trim(regexp_replace(lower(search_term), '\\s+', ' ', 'g')) AS term, count(*) AS searches
      FROM hits WHERE event_type = 'search' AND trim(search_term) <> '' GROUP BY 1),
p AS (SELECT a.term, b.term AS suggestion, CAST(levenshtein(a.term, b.term) AS INTEGER) AS distance, a.searches, b.searches AS suggestion_searches
      FROM t a JOIN t b ON b.searches > a.searches)
SELECT * FROM p WHERE distance <= CASE WHEN length(term) <= 2 THEN 0 WHEN length(term) <= 5 THEN 1 ELSE 2 END
QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, suggestion_searches DESC, suggestion) = 1
"""


def search_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What visitors do in the half hour after searching for each term, up to their next search.

    A search matters for half an hour, so it is looked for in the visitor's hits of the same
    hour and in the last search of the hour before.  No task holds more than one hour of a visitor.
    """
    t = Tables(spark, base_dir)
    path = url_path("url")
    hits = distinct_hits(t.web_hits).select(
        "visitor_id", "hit_id", "event_type", micros("event_time").alias("at"), empty_to_null(text_key("search_term")).alias("term"),
        F.when((F.col("event_type") == "page_view") & path.startswith("/p/"), F.substring(path, 4, 100)).alias("page"))
    products = bounded_broadcast(t.products.select("product_id", F.col("product_id").cast("string").alias("_page")), 1_000_000)
    hits = hits.join(products, F.col("page") == F.col("_page"), "left").withColumn("hour", F.floor(F.col("at") / HOUR))
    search = F.when(F.col("event_type") == "search", F.struct("at", "hit_id", "term"))
    so_far = Window.partitionBy("visitor_id", "hour").orderBy("at", "hit_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = hits.groupBy(F.col("visitor_id").alias("_visitor"), (F.col("hour") + 1).alias("_hour")).agg(F.max(search).alias("earlier")).filter("earlier IS NOT NULL")
    steps = (hits.withColumn("recent", F.last(search, ignorenulls=True).over(so_far))
             .join(last, (F.col("visitor_id") == F.col("_visitor")) & (F.col("hour") == F.col("_hour")), "left")
             .withColumn("search", F.coalesce("recent", "earlier"))
             .filter(F.col("search.term").isNotNull() & (F.col("at") - F.col("search.at") <= HOUR // 2)))
    steps = steps.select("search.term", F.col("search.hit_id").alias("search_id"), "event_type", "product_id")

    def happened(condition: Column) -> Column:
        return F.coalesce(F.bool_or(condition), F.lit(False))

    by_search = steps.groupBy("term", "search_id").agg(
        happened(F.col("product_id").isNotNull()).alias("opened"), happened(F.col("event_type") == "add_to_cart").alias("carted"),
        happened(F.col("event_type") == "purchase").alias("bought"), (F.count(F.lit(1)) == 1).alias("dead_end"))  # the search alone
    totals = by_search.groupBy("term").agg(F.count(F.lit(1)).alias("searches"), F.count_if("opened").alias("opened"), F.count_if("carted").alias("carted"),
                                           F.count_if("bought").alias("bought"), F.count_if("dead_end").alias("dead_ends"))
    viewed = steps.filter("product_id IS NOT NULL").select("term", "search_id", "product_id").distinct().groupBy("term", "product_id").count()
    top = viewed.groupBy(F.col("term").alias("_term")).agg(F.max_by("product_id", F.struct("count", -F.col("product_id"))).alias("top_product_id"))
    return totals.join(top, F.col("term") == F.col("_term"), "left").drop("_term")


SEARCH_OUTCOMES_SQL = "WITH " + HITS_SQL + """,
h AS (SELECT h.*, nullif(lower(trim(regexp_replace(search_term, '\\s+', ' ', 'g'))), '') AS term, p.product_id AS viewed
      FROM hits h LEFT JOIN products p ON event_type = 'page_view' AND '/p/' || p.product_id =
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1)),
n AS (SELECT *, count(*) FILTER (WHERE event_type = 'search') OVER (PARTITION BY visitor_id ORDER BY event_time, hit_id) AS no FROM h),
s AS (SELECT s.term, s.hit_id AS search_id, f.event_type, f.viewed
      FROM n s LEFT JOIN n f ON f.visitor_id = s.visitor_id AND f.no = s.no AND f.event_type <> 'search'
                            AND f.event_time <= s.event_time + INTERVAL 30 MINUTE
      WHERE s.event_type = 'search' AND s.term IS NOT NULL),
v AS (SELECT term, viewed, count(DISTINCT search_id) AS n FROM s WHERE viewed IS NOT NULL GROUP BY 1, 2),
t AS (SELECT DISTINCT ON (term) term, viewed FROM v ORDER BY term, n DESC, viewed)
SELECT s.term, count(DISTINCT search_id) AS searches, count(DISTINCT search_id) FILTER (WHERE s.viewed IS NOT NULL) AS opened,
       count(DISTINCT search_id) FILTER (WHERE event_type = 'add_to_cart') AS carted,
       count(DISTINCT search_id) FILTER (WHERE event_type = 'purchase') AS bought,
       count(DISTINCT search_id) FILTER (WHERE event_type IS NULL) AS dead_ends, any_value(t.viewed) AS top_product_id
FROM s LEFT JOIN t USING (term) GROUP BY s.term
"""
