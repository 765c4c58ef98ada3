"""Importance of the shop's pages by the paths that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.text import empty_to_null
from tillwise.functions.time import hour_start, micros
from tillwise.functions.web import url_path
from tillwise.operators.sequence import previous_in_order
from tillwise.operators.sizing import bounded_broadcast
from tillwise.plans.web import SESSION_GAP_SECONDS, distinct_hits
from tillwise.session import checkpoint_dir
from tillwise.sources.tables import Tables

# A page and its score take about a hundred bytes.
MAX_BROADCAST_PAGES = 500_000


def link_scores(pages: DataFrame, steps: DataFrame, damping: float = 0.85, max_error: float = 2e-5, max_rounds: int = 200) -> DataFrame:
    """``page`` and ``score`` of every page, by PageRank over weighted steps; the scores add up to 1.

    ``pages`` has each ``page`` once, ``steps`` has ``page``, ``to_page`` and ``weight``.  Where no step leads on, the next page
    is any page.  Each round's scores start from those of the last one.  The rounds end when no score changes by more than
    ``max_error`` of what every page has at least; then no score is off by more than about twice that share of itself.
    """
    checkpoint_dir(pages.sparkSession)
    out = steps.groupBy("page").agg(F.sum("weight").alias("out"))
    shares = steps.join(out, "page").select("page", "to_page", (damping * F.col("weight") / F.col("out")).alias("share")).checkpoint()
    # Without the dead ends all scores are smaller by one factor, so they are left out and the sum is set right at the end.
    scores = pages.join(out, "page", "left").select("page", F.col("out").isNotNull().alias("leads_on"), F.lit(1.0).alias("value")).checkpoint()
    for _ in range(max_rounds):
        known = bounded_broadcast(scores.select("page", "value"), MAX_BROADCAST_PAGES)
        passed = shares.join(known, "page").groupBy(F.col("to_page").alias("_to")).agg(F.sum(F.col("share") * F.col("value")).alias("passed"))
        new = scores.join(passed, F.col("page") == F.col("_to"), "left")
        new = new.select("page", "leads_on", F.col("value").alias("before"), (1 + F.coalesce("passed", F.lit(0.0))).alias("value")).checkpoint()
        change, pages_, all_, leading = new.agg(F.max(F.abs(F.col("value") - F.col("before"))), F.count(F.lit(1)), F.sum("value"),
                                                F.coalesce(F.sum(F.when(F.col("leads_on"), F.col("value"))), F.lit(0.0))).first()
        if change is None or change <= max_error:
            break
        # The scores' sum follows from the equations, which spares the rounds in which it would grow to it.
        scores = new.select("page", "leads_on", (F.col("value") * F.lit(pages_ / (all_ - damping * leading))).alias("value"))
    else:
        raise RuntimeError(f"the scores still change after max_rounds={max_rounds}")
    return new.select("page", (F.col("value") / F.lit(all_ or 1.0)).alias("score"))


def page_steps(views: DataFrame) -> DataFrame:
    """How often a page led to another one within 30 minutes: ``page``, ``to_page``, ``weight``."""
    ordered = previous_in_order(views, ["visitor_id"], ["event_time", "hit_id"], ["event_time", "page"], hour_start("event_time"))
    soon = micros("event_time") - micros("prev_event_time") <= SESSION_GAP_SECONDS * 1_000_000
    return (ordered.filter(soon & (F.col("page") != F.col("prev_page"))).groupBy(F.col("prev_page").alias("page"), F.col("page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("weight")))


def page_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views of each page and its share of the attention that visitors' paths lead to it."""
    hits = distinct_hits(Tables(spark, base_dir).web_hits.filter("event_type = 'page_view'"))
    checkpoint_dir(spark)
    views = hits.select("visitor_id", "hit_id", "event_time", F.coalesce(empty_to_null(url_path("url")), F.lit("/")).alias("page")).checkpoint()
    counts = views.groupBy("page").agg(F.count(F.lit(1)).alias("views")).checkpoint()
    return counts.join(link_scores(counts.select("page"), page_steps(views)), "page").select("page", "views", "score")
