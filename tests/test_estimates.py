"""Jobs whose answers are estimates or draws, checked against exact counts."""

import math
from collections import Counter

from tests.oracle import duckdb_rows
from tillwise.plans import shoppers, web


def test_daily_visitor_estimates_within_five_percent(spark, sf001):
    _, rows = duckdb_rows("""
        WITH h AS (SELECT DISTINCT ON (hit_id) * FROM web_hits)
        SELECT CAST(event_time AS DATE), count(*), count(DISTINCT visitor_id), count(DISTINCT shopper_id)
        FROM h GROUP BY 1""", sf001)
    exact = {d: (h, v, s) for d, h, v, s in rows}
    got = web.approx_daily_visitors(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        hits, visitors, shoppers_ = exact[r.event_date]
        assert r.hits == hits
        assert abs(r.visitors_est - visitors) <= 0.05 * visitors
        assert abs(r.shoppers_est - shoppers_) <= 0.05 * shoppers_ + 1e-9


def test_stratified_sample_is_reproducible_and_balanced(spark, sf001):
    a = shoppers.stratified_purchase_sample(spark, sf001, seed=7)
    b = shoppers.stratified_purchase_sample(spark, sf001, seed=7)
    ids_a = [r.purchase_id for r in a.collect()]
    assert len(ids_a) == len(set(ids_a))
    assert sorted(ids_a) == sorted(r.purchase_id for r in b.collect())
    _, rows = duckdb_rows("""
        WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) rn
                                  FROM purchases) WHERE rn = 1)
        SELECT date_trunc('month', purchased_at), lower(trim(channel)), count(*) FROM c GROUP BY 1, 2""", sf001)
    drawn = Counter((r.purchased_at.replace(day=1, hour=0, minute=0, second=0, microsecond=0), r.channel)
                    for r in a.collect())
    for month, channel, n in rows:
        k = drawn.get((month, channel), 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n * 0.99) + 1


def test_sample_rate_on_many_keys(spark):
    """A large made-up key range is drawn close to the requested rate."""
    from pyspark.sql import functions as F
    from tillwise.plans.shoppers import _bernoulli_draw
    n = 200_000
    df = spark.range(n).withColumnRenamed("id", "purchase_id")
    k = df.filter(_bernoulli_draw(F.col("purchase_id"), 0.01, 42)).count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n * 0.99)
