"""Model jobs, checked on held-out data and on built rows with a known answer."""

import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from tillwise.plans import models
from tillwise.sources.tables import Tables


def test_churn_model_scores_and_holdout_auc(spark, sf001):
    out = models.churn_risk_model(spark, sf001)
    rows = out.collect()
    assert rows and all(0.0 <= r.churn_risk <= 1.0 for r in rows)
    assert len({r.shopper_id for r in rows}) == len(rows)
    assert rows[0].holdout_auc > 0.55


def test_kmeans_segments_cover_all_buyers(spark, sf001):
    out = models.shopper_kmeans_segments(spark, sf001, k=4)
    seg = {r.segment for r in out.select("segment").distinct().collect()}
    assert seg <= {0, 1, 2, 3} and len(seg) >= 2
    assert out.count() == out.select("shopper_id").distinct().count()


def test_recommendations_recover_built_tastes(spark):
    """Made-up shoppers in two taste groups; a hidden favourite should be recommended back."""
    rng = random.Random(1)
    rows, hidden = [], {}
    for s in range(1, 81):
        group = range(100, 120) if s % 2 else range(200, 220)
        liked = rng.sample(list(group), 8)
        hidden[s] = liked[0]
        rows += [Row(shopper_id=s + 2**40, product_id=p, strength=3.0, bought=True) for p in liked[1:]]
    recs = models.recommend(spark.createDataFrame(rows), k=10, rank=4).collect()
    by_shopper = {}
    for r in recs:
        by_shopper.setdefault(r.shopper_id - 2**40, []).append(r)
    assert all(len(v) == 10 and sorted(x.rank for x in v) == list(range(1, 11)) for v in by_shopper.values())
    in_group = sum(1 for s, v in by_shopper.items()
                   for x in v if (100 <= x.product_id < 120) == bool(s % 2))
    assert in_group / sum(len(v) for v in by_shopper.values()) > 0.9
    hit = sum(1 for s, v in by_shopper.items() if hidden[s] in {x.product_id for x in v})
    # Chance alone puts 10 of the 33 products a shopper has not bought into the list.
    assert hit / len(by_shopper) > 0.6
    bought = {(r.shopper_id, r.product_id) for r in rows}
    assert not any((r.shopper_id, r.product_id) in bought for r in recs)


def test_recommendations_on_tables(spark, sf001):
    out = models.product_recommendations(spark, sf001)
    assert out.groupBy("shopper_id").count().filter("count <> 10").count() == 0


def test_demand_forecast_beats_naive_on_holdout(spark, sf001):
    """Hold out the last 28 days: forecast totals per series are closer than repeating the prior 28 days."""
    t = Tables(spark, sf001)
    units = models.daily_category_units(t)
    last = units.agg(F.max("day")).first()[0]
    origin = spark.createDataFrame([(last,)], "origin date").select(F.date_sub("origin", 28).alias("origin"))
    dated = units.crossJoin(origin)
    train = dated.filter(F.col("day") <= F.col("origin")).drop("origin")
    fc = models.forecast_units(train, models.stockout_days(t), origin)
    keys = ["store_id", "category"]
    actual = dated.filter(F.col("day") > F.col("origin")).groupBy(*keys).agg(F.sum("units").alias("a"))
    naive = dated.filter((F.col("day") <= F.col("origin")) & (F.col("day") > F.date_sub("origin", 28))) \
                 .groupBy(*keys).agg(F.sum("units").alias("n"))
    j = fc.groupBy(*keys).agg(F.sum("forecast_units").alias("f")).join(actual, keys, "left") \
          .join(naive, keys, "left").fillna(0.0)
    ef, en = F.col("f") - F.col("a"), F.col("n") - F.col("a")
    r = j.agg(F.sum(F.abs(ef)).alias("ef"), F.sum(F.abs(en)).alias("en"), F.sum(ef * ef).alias("qf"), F.sum(en * en).alias("qn"),
              F.sum("a").alias("a")).first()
    # The forecast is a mean, so its squared error has to be the smaller one.
    assert r.a > 0 and r.ef <= 1.05 * r.en and r.qf < r.qn
    full = models.demand_forecast(spark, sf001)
    assert full.groupBy("store_id", "category").count().filter("count <> 28").count() == 0


def test_forecast_of_flat_demand_with_recent_stockouts(spark):
    """Made-up demand of ten units a day, with no sales on fourteen recent days out of stock."""
    days = spark.sql("SELECT 1L AS store_id, 'c' AS category, explode(sequence(date'2024-01-01', date'2024-04-30')) AS day")
    out = days.filter("day > date'2024-04-16'")
    units = days.filter("day <= date'2024-04-16'").withColumn("units", F.lit(10.0))
    origin = spark.sql("SELECT date'2024-04-30' AS origin")
    forecast = models.forecast_units(units, out, origin).collect()
    assert len(forecast) == 28 and all(abs(r.forecast_units - 10) < 1e-9 for r in forecast)
