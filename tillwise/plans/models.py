"""Models over shopper behaviour: churn risk, behavioural segments, recommendations, demand.

Features are grouped aggregates over the sales lines and hits (distributed,
map-side combined); models are Spark ML estimators trained on the cluster.
Time cut-offs derive from the data (its last purchase) through one-row
aggregates joined back, never from the clock.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.money import as_double
from tillwise.functions.web import url_path
from tillwise.operators.ranking import ordered_positions
from tillwise.operators.sizing import bounded_broadcast
from tillwise.plans.common import kept_lines, purchase_baskets, sales_lines
from tillwise.plans.stock import daily_levels
from tillwise.plans.web import distinct_hits
from tillwise.session import checkpoint_dir
from tillwise.sources.tables import Tables

FEATURES = ["recency_days", "frequency", "log_monetary", "tenure_days", "store_share", "web_share",
            "app_share", "hits_90d", "carts_90d"]
# An id and a category take some tens of bytes.
MAX_BROADCAST_PRODUCTS = 1_000_000


def _last_day(t: Tables) -> DataFrame:
    return t.purchases.agg(F.max(F.to_date("purchased_at")).alias("last_day"))


def shopper_features(t: Tables, as_of: DataFrame) -> DataFrame:
    """Behaviour of each buying shopper before the one-row ``as_of`` (column ``as_of``) date."""
    baskets = purchase_baskets(sales_lines(t).filter(F.col("shopper_id").isNotNull()))
    b = baskets.crossJoin(F.broadcast(as_of)).filter(F.col("purchase_date") < F.col("as_of"))
    per = b.groupBy("shopper_id", "as_of").agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("net_usd").alias("monetary"),
        F.max("purchase_date").alias("last_day"), F.min("purchase_date").alias("first_day"),
        *[F.avg((F.col("channel") == c).cast("double")).alias(f"{c}_share") for c in ["store", "web", "app"]])
    hits = distinct_hits(t.web_hits).filter(F.col("shopper_id").isNotNull()).crossJoin(F.broadcast(as_of))
    recent = hits.filter((F.to_date("event_time") < F.col("as_of"))
                         & (F.to_date("event_time") >= F.date_sub("as_of", 90)))
    activity = recent.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("hits_90d"),
        F.count(F.when(F.col("event_type") == "add_to_cart", 1)).alias("carts_90d"))
    out = per.join(activity, "shopper_id", "left")
    return out.select(
        "shopper_id", "as_of", F.date_diff("as_of", "last_day").cast("double").alias("recency_days"),
        F.col("frequency").cast("double"), as_double("monetary").alias("monetary_usd"),
        F.log1p(F.greatest(as_double("monetary"), F.lit(0.0))).alias("log_monetary"),
        F.date_diff("as_of", "first_day").cast("double").alias("tenure_days"),
        "store_share", "web_share", "app_share",
        F.coalesce("hits_90d", F.lit(0)).cast("double").alias("hits_90d"),
        F.coalesce("carts_90d", F.lit(0)).cast("double").alias("carts_90d"))


def churn_training_set(t: Tables, horizon_days: int = 90) -> DataFrame:
    """Features as of (last day - horizon) with label 1 when the shopper bought nothing in the horizon."""
    cut = _last_day(t).select(F.date_sub("last_day", horizon_days).alias("as_of"))
    feats = shopper_features(t, cut)
    later = (kept_lines(t).filter(F.col("shopper_id").isNotNull())
             .select("shopper_id", F.to_date("purchased_at").alias("d")).crossJoin(F.broadcast(cut))
             .filter(F.col("d") >= F.col("as_of")).select("shopper_id").distinct().withColumn("bought", F.lit(1)))
    return feats.join(later, "shopper_id", "left").withColumn(
        "label", F.when(F.col("bought").isNull(), 1.0).otherwise(0.0)).drop("bought")


def churn_risk_model(spark: SparkSession, base_dir: str, horizon_days: int = 90, seed: int = 11) -> DataFrame:
    """Each buying shopper's probability of making no purchase in the next 90 days.

    A logistic regression is trained on features as of 90 days before the
    last purchase, labelled by what happened in those 90 days; its AUC on a
    held-out fifth of the shoppers is reported with every score.  Shoppers
    are then scored on features as of the last purchase day.
    """
    t = Tables(spark, base_dir)
    data = churn_training_set(t, horizon_days)
    checkpoint_dir(spark)
    data = data.checkpoint()  # scaler, fit and test read it
    # By shopper, so that no recomputation moves one from one part to the other
    held_out = F.pmod(F.xxhash64("shopper_id", F.lit(seed)), F.lit(5)) == 0
    train, test = data.filter(~held_out), data.filter(held_out)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    now = _last_day(t).select(F.date_add("last_day", 1).alias("as_of"))
    scored = model.transform(shopper_features(t, now))
    return scored.select("shopper_id", vector_to_array("probability")[1].alias("churn_risk"),
                         F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"), "monetary_usd",
                         F.lit(auc).alias("holdout_auc"))


def shopper_kmeans_segments(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 5) -> DataFrame:
    """Behavioural segments of buying shoppers (k-means on spend, frequency, recency and channel mix)."""
    t = Tables(spark, base_dir)
    now = _last_day(t).select(F.date_add("last_day", 1).alias("as_of"))
    checkpoint_dir(spark)
    feats = shopper_features(t, now).withColumn("log_frequency", F.log1p("frequency")).checkpoint()  # scaler, fit and scoring read it
    cols = ["recency_days", "log_frequency", "log_monetary", "store_share", "web_share", "app_share"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")])
    out = pipe.fit(feats).transform(feats)
    return out.select("shopper_id", F.col("segment").cast("int"), F.col("recency_days").cast("int"),
                      F.col("frequency").cast("bigint"), "monetary_usd", "store_share", "web_share", "app_share")


def implicit_feedback(t: Tables) -> DataFrame:
    """(shopper_id, product_id, strength, bought): purchases weigh 3, add-to-cart 2, product page views 1."""
    bought = kept_lines(t).filter(F.col("shopper_id").isNotNull()).select(
        "shopper_id", "product_id", F.lit(3.0).alias("w"))
    hits = distinct_hits(t.web_hits).filter(F.col("shopper_id").isNotNull() &
                                            F.col("event_type").isin("page_view", "add_to_cart"))
    product = F.regexp_extract(url_path("url"), r"^/p/([0-9]+)$", 1)
    viewed = hits.select("shopper_id", F.when(product != "", product.cast("long")).alias("product_id"),
                         F.when(F.col("event_type") == "add_to_cart", 2.0).otherwise(1.0).alias("w")) \
                 .filter(F.col("product_id").isNotNull())
    return bought.unionByName(viewed).groupBy("shopper_id", "product_id").agg(
        F.sum("w").alias("strength"), (F.max("w") == 3.0).alias("bought"))


def recommend(feedback: DataFrame, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """Top-k products per shopper that the shopper has not bought yet, from implicit feedback.

    Ids of any size are numbered densely for the factorisation.  A shopper with n
    bought products needs the best k + n to have k left; shoppers are asked for in groups of
    like n, so one with many purchases doesn't lengthen the lists of all.
    """
    users = ordered_positions(feedback.select("shopper_id").distinct(), ["shopper_id"], out_col="user").withColumn("user", F.col("user").cast("int"))
    items = ordered_positions(feedback.select("product_id").distinct(), ["product_id"], out_col="item").withColumn("item", F.col("item").cast("int"))
    data = (feedback.join(users, "shopper_id").join(items, "product_id")
            .select("user", "item", "strength", "bought").checkpoint())
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=10,
              regParam=0.05, alpha=20.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(data)
    bought = data.filter("bought").select("user", "item")
    # Group 0 has bought nothing, group g from 2^(g-1) to 2^g - 1 products.
    sizes = data.groupBy("user").agg(F.count(F.when(F.col("bought"), 1)).alias("n"))
    sizes = sizes.select("user", F.ceil(F.log2(F.col("n") + 1)).cast("int").alias("size_group")).checkpoint()
    found = None
    for row in sizes.select("size_group").distinct().collect():
        group = sizes.filter(F.col("size_group") == row.size_group).select("user")
        recs = model.recommendForUserSubset(group, k + 2 ** row.size_group - 1)
        recs = recs.select("user", F.explode("recommendations").alias("r")).select("user", "r.item", F.col("r.rating").alias("score"))
        found = recs if found is None else found.unionByName(recs)
    best = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    new = found.join(bought, ["user", "item"], "left_anti").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return new.join(users, "user").join(items, "item").select("shopper_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten recommended products per shopper from purchases, carts and product page views."""
    return recommend(implicit_feedback(Tables(spark, base_dir)), k)


def daily_category_units(t: Tables) -> DataFrame:
    """In-store units per (store, category, day)."""
    lines = kept_lines(t).filter(F.col("store_id").isNotNull())
    products = bounded_broadcast(t.products.select("product_id", "category"), MAX_BROADCAST_PRODUCTS)
    return (lines.join(products, "product_id")
            .groupBy("store_id", "category", F.to_date("purchased_at").alias("day"))
            .agg(F.sum("quantity").cast("double").alias("units")))


def stockout_days(t: Tables, share: float = 0.5) -> DataFrame:
    """(store, category, day) on which more than ``share`` of the counted products were out of stock."""
    products = bounded_broadcast(t.products.select("product_id", "category"), MAX_BROADCAST_PRODUCTS)
    levels = daily_levels(t.stock_counts).join(products, "product_id")
    per = levels.groupBy("store_id", "category", F.col("count_date").alias("day")).agg(
        F.avg((F.col("level") == 0).cast("double")).alias("_out"))
    return per.filter(F.col("_out") > share).select("store_id", "category", "day")


def forecast_units(units: DataFrame, stockouts: DataFrame, origin: DataFrame, horizon: int = 28,
                   recent_days: int = 28) -> DataFrame:
    """Weekday-seasonal forecast per (store, category) for ``horizon`` days after ``origin`` (column origin).

    All days from the series' first sale on count, days without sales as zero;
    stock-out days are left out (their sales are censored).  The level is the daily mean
    of the last ``recent_days`` (of the whole history if no such day is usable), times the growth of
    the daily mean of all series together against the ``recent_days`` before.  Each weekday's
    share of the mean over the history shapes the week.
    """
    keys = ["store_id", "category"]
    series = units.groupBy(*keys).agg(F.min("day").alias("_first")).crossJoin(F.broadcast(origin)).filter("_first <= origin")
    days = series.select(*keys, "origin", F.explode(F.sequence("_first", "origin")).alias("day"))
    hist = (days.join(units, [*keys, "day"], "left")
                .join(stockouts.withColumn("_so", F.lit(True)), [*keys, "day"], "left")
                .filter(F.col("_so").isNull()).withColumn("units", F.coalesce("units", F.lit(0.0))))
    recent = F.when(F.col("day") > F.date_sub("origin", recent_days), F.col("units"))
    before = F.when(recent.isNull() & (F.col("day") > F.date_sub("origin", 2 * recent_days)), F.col("units"))
    growth = hist.agg((F.avg(recent) / F.nullif(F.avg(before), F.lit(0.0))).alias("_growth"))
    level = hist.groupBy(*keys).agg(F.avg("units").alias("_mean"), F.avg(recent).alias("_recent")).crossJoin(F.broadcast(growth))
    level = level.select(*keys, "_mean", (F.coalesce("_recent", "_mean") * F.coalesce("_growth", F.lit(1.0))).alias("_level"))
    weekday = hist.groupBy(*keys, F.dayofweek("day").alias("dow")).agg(
        F.avg("units").alias("_weekday"), F.count(F.lit(1)).alias("baseline_days"))
    future = series.select(*keys, F.explode(
        F.sequence(F.date_add("origin", 1), F.date_add("origin", horizon))).alias("forecast_date"))
    out = (future.withColumn("dow", F.dayofweek("forecast_date"))
           .join(weekday, [*keys, "dow"], "left").join(level, keys, "left"))
    share = F.when(F.col("_mean") > 0, F.coalesce("_weekday", "_mean") / F.col("_mean")).otherwise(1.0)
    return out.select(*keys, "forecast_date", F.coalesce(F.col("_level") * share, F.lit(0.0)).alias("forecast_units"),
                      F.coalesce("baseline_days", F.lit(0)).cast("int").alias("baseline_days"))


def demand_forecast(spark: SparkSession, base_dir: str, horizon: int = 28) -> DataFrame:
    """Daily units per store and category for the 28 days after the last sales day."""
    t = Tables(spark, base_dir)
    units = daily_category_units(t)
    origin = units.agg(F.max("day").alias("origin"))
    return forecast_units(units, stockout_days(t), origin, horizon)
