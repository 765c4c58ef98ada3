"""Finding similar shoppers and probable duplicate accounts without comparing all pairs.

Similar product sets: MinHash locality-sensitive hashing with banding.  Each
shopper's set gets ``bands * rows`` min-hashes (a grouped ``min`` over
hashed products); shoppers sharing all ``rows`` min-hashes of any band
become candidates, and every candidate pair is verified with its exact
Jaccard similarity.  A pair with similarity J becomes a candidate with
probability 1 - (1 - J^rows)^bands (96% at J = 0.5 with 5 x 100).  Bands are
that long so that a product on most baskets, such as a carrier bag, rarely
makes two unlike shoppers candidates.

Duplicate accounts: pairs are scored on names, phone, birth date, city and email.  By
the weights, two accounts can only reach the threshold if they share the phone, the
email, or both birth date and city, so these are the keys that bring candidates together
and no pair above the threshold is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.text import lower_trim
from tillwise.plans.common import kept_lines
from tillwise.sources.tables import Tables

MIN_PRODUCTS = 5


def minhash_candidates(sets: DataFrame, bands: int, rows: int, seed: int = 17) -> DataFrame:
    """Candidate pairs (shopper_a < shopper_b) of ``sets`` (shopper_id, items) sharing a band of min-hashes."""
    def band(b):
        mins = F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda r: F.array_min(
            F.transform("items", lambda item: F.xxhash64(item, b * rows + r, F.lit(seed)))))
        return F.xxhash64(b, mins)

    buckets = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), band)
    keyed = sets.select("shopper_id", F.explode(buckets).alias("bucket"))
    a = keyed.select("bucket", F.col("shopper_id").alias("shopper_a"))
    b = keyed.select("bucket", F.col("shopper_id").alias("shopper_b"))
    return a.join(b, "bucket").filter(F.col("shopper_a") < F.col("shopper_b")) \
            .select("shopper_a", "shopper_b").distinct()


def similar_sets(pairs: DataFrame, threshold: float = 0.5, bands: int = 100, rows: int = 5,
                 min_items: int = MIN_PRODUCTS) -> DataFrame:
    """Pairs of keys whose item sets have Jaccard similarity >= ``threshold``.

    ``pairs`` holds (shopper_id, product_id); keys with fewer than
    ``min_items`` distinct items are left out.
    """
    pairs = pairs.select("shopper_id", "product_id").distinct()
    sets = pairs.groupBy("shopper_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"),
                                           F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_items)
    cand = minhash_candidates(sets, bands, rows)
    sa = sets.select(F.col("shopper_id").alias("shopper_a"), F.col("items").alias("ia"))
    sb = sets.select(F.col("shopper_id").alias("shopper_b"), F.col("items").alias("ib"))
    scored = cand.join(sa, "shopper_a").join(sb, "shopper_b")
    jac = F.size(F.array_intersect("ia", "ib")) / F.size(F.array_union("ia", "ib"))
    return scored.select("shopper_a", "shopper_b", jac.alias("jaccard")).filter(F.col("jaccard") >= threshold)


def similar_shoppers(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Pairs of shoppers (with five or more products) whose product sets have Jaccard >= ``threshold``."""
    lines = kept_lines(Tables(spark, base_dir)).filter(F.col("shopper_id").isNotNull())
    return similar_sets(lines.select("shopper_id", "product_id"), threshold)


def _digits(c) -> F.Column:
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(d) >= 7, F.substring(d, -9, 9))


# Evidence weights: a matching name with one strong identifier (email or
# phone), or with birth date and city, reaches the default threshold.
WEIGHTS = {"name": 0.45, "email": 0.35, "phone": 0.3, "bd": 0.2, "city": 0.1}


def fuzzy_shopper_dedupe(spark: SparkSession, base_dir: str, min_score: float = 0.7) -> DataFrame:
    """Pairs of shopper accounts that are probably one person, with a match score and its evidence.

    ``min_score`` must be above what names and one of birth date and city give together.
    """
    if min_score <= WEIGHTS["name"] + max(WEIGHTS["bd"], WEIGHTS["city"]):
        raise ValueError("the candidate keys don't cover so low a score")
    s = Tables(spark, base_dir).shoppers
    placeholder = F.lit("1900-01-01").cast("date")
    p = s.select(
        "shopper_id", lower_trim("first_name").alias("fn"), lower_trim("last_name").alias("ln"),
        lower_trim("city").alias("city"), _digits(F.col("phone")).alias("phone"),
        F.when(F.col("birth_date") != placeholder, F.col("birth_date")).alias("bd"),
        lower_trim("email").alias("email"))
    blocks = [
        F.concat(F.lit("p:"), "phone"),
        F.concat(F.lit("e:"), "email"),
        F.concat(F.lit("b:"), F.col("bd").cast("string"), F.lit(":"), "city"),
    ]
    keyed = reduce(DataFrame.unionByName,
                   [p.select("shopper_id", b.alias("block")).filter(F.col("block").isNotNull()) for b in blocks])
    a = keyed.select("block", F.col("shopper_id").alias("shopper_a"))
    b = keyed.select("block", F.col("shopper_id").alias("shopper_b"))
    cand = a.join(b, "block").filter(F.col("shopper_a") < F.col("shopper_b")).select("shopper_a", "shopper_b").distinct()
    pa = p.select(*[F.col(c).alias(f"a_{c}") for c in p.columns])
    pb = p.select(*[F.col(c).alias(f"b_{c}") for c in p.columns])
    j = cand.join(pa, F.col("shopper_a") == F.col("a_shopper_id")).join(pb, F.col("shopper_b") == F.col("b_shopper_id"))

    def name_sim(x, y):
        full_a, full_b = F.concat_ws(" ", f"a_{x}", f"a_{y}"), F.concat_ws(" ", f"b_{x}", f"b_{y}")
        longest = F.greatest(F.length(full_a), F.length(full_b))
        return F.when(longest == 0, F.lit(0.0)).otherwise(1 - F.levenshtein(full_a, full_b) / longest)

    # A value missing on either side is no evidence.
    same = {c: F.coalesce(F.col(f"a_{c}") == F.col(f"b_{c}"), F.lit(False)) for c in ["phone", "bd", "city", "email"]}
    score = F.least(F.lit(1.0), WEIGHTS["name"] * name_sim("fn", "ln")
                    + sum(WEIGHTS[k] * v.cast("double") for k, v in same.items()))
    evidence = F.concat_ws(",", *[F.when(v, F.lit(k)) for k, v in same.items()])
    out = j.select("shopper_a", "shopper_b", score.alias("score"), name_sim("fn", "ln").alias("name_similarity"),
                   evidence.alias("matched_on"))
    return out.filter(F.col("score") >= min_score)
