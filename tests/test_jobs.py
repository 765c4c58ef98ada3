"""Steps of the publishing jobs: restarts, reruns, partial refreshes and erasure."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tillwise.plans import changes, ingest, marts
from tillwise.sources.schemas import SCHEMAS


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_resumes_after_a_stop(spark, sf001):
    target_a = tempfile.mkdtemp(prefix="merge-a-")
    target_b = tempfile.mkdtemp(prefix="merge-b-")
    # One uninterrupted run, thirty daily batches per commit.
    state_a = changes.merge_purchase_batches(spark, sf001, target_a, batches_per_commit=30)
    full = _rows(changes.read_merged_purchases(spark, state_a))
    # A run stopped after three commits, then resumed.
    changes.merge_purchase_batches(spark, sf001, target_b, batches_per_commit=30, max_commits=3)
    state_b = changes.merge_purchase_batches(spark, sf001, target_b, batches_per_commit=30)
    assert _rows(changes.read_merged_purchases(spark, state_b)) == full
    # Rerunning when every batch is committed changes nothing.
    changes.merge_purchase_batches(spark, sf001, target_b, batches_per_commit=30)
    assert _rows(changes.read_merged_purchases(spark, state_b)) == full


def test_merge_takes_rows_that_come_later_for_a_committed_date(spark, monkeypatch):
    """Made-up purchases in buckets of ten ids; the second run adds a row to the first date and a new date."""
    monkeypatch.setattr(changes, "BUCKET_IDS", 10)
    base, target = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="merge-")
    schema = SCHEMAS["purchases"]

    def add(*rows):
        frame = spark.createDataFrame([(i, s, datetime.fromisoformat(t)) for i, s, t in rows], "purchase_id long, status string, updated_at timestamp_ntz")
        frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]) \
            .write.mode("append").parquet(f"{base}/purchases.parquet")
        state = changes.merge_purchase_batches(spark, base, target, batches_per_commit=1)
        found = changes.read_merged_purchases(spark, state).collect()
        return state, sorted((r.purchase_id, r.status, r.batches) for r in found)

    _, first = add((1, "placed", "2024-01-01 10:00"), (1, "placed", "2024-01-01 10:00"), (25, "placed", "2024-01-01 11:00"), (1, "paid", "2024-01-02 09:00"))
    assert first == [(1, "paid", 2), (25, "placed", 1)]
    state, second = add((2, "placed", "2024-01-01 12:00"), (1, "cancelled", "2024-01-01 23:00"), (25, "shipped", "2024-01-03 08:00"))
    assert second == [(1, "paid", 2), (2, "placed", 1), (25, "shipped", 2)]
    # The last commit touched one bucket only.
    assert [d for d in os.listdir(f"{state}/purchases/version=4") if d.startswith("bucket")] == ["bucket=2"]


def test_purchase_load_rerun_is_idempotent(spark, sf001):
    target = tempfile.mkdtemp(prefix="load-")
    first = _rows(ingest.load_purchases_current(spark, sf001, target))
    second = _rows(ingest.load_purchases_current(spark, sf001, target))
    assert first == second


def test_invalid_rows_are_quarantined_with_a_reason(spark, odd_dir):
    t_lines = spark.read.parquet(os.path.join(odd_dir, "purchase_lines.parquet"))
    clean, bad = ingest.build_purchase_lines(
        t_lines, spark.read.parquet(os.path.join(odd_dir, "purchases.parquet")),
        spark.read.parquet(os.path.join(odd_dir, "products.parquet")))
    assert bad.filter(F.col("reason").isNull()).count() == 0
    assert bad.count() > 0
    assert clean.filter((F.col("quantity") <= 0) | (F.col("unit_price") <= 0)).count() == 0
    assert clean.groupBy("purchase_id", "line_no").count().filter("count > 1").count() == 0


def test_erased_shoppers_leave_no_trace(spark, sf001):
    target = tempfile.mkdtemp(prefix="erase-")
    report = changes.shopper_erasure(spark, sf001, target)
    erased = {r.shopper_id for r in report.collect()}
    assert erased
    emails = {r.email.strip().lower() for r in spark.read.parquet(os.path.join(sf001, "shoppers.parquet"))
              .filter(F.col("shopper_id").isin(list(erased))).collect() if r.email}
    for name in ["shoppers_erased", "purchases_erased", "web_hits_erased"]:
        df = spark.read.parquet(os.path.join(target, name))
        assert df.filter(F.col("shopper_id").isin(list(erased))).count() == 0
        if "email" in df.columns and emails:
            assert df.filter(F.lower(F.trim("email")).isin(list(emails))).count() == 0
    log = spark.read.parquet(os.path.join(target, "erasure_log"))
    assert "shopper_id" not in log.columns and log.count() == len(erased)


def test_mart_refresh_overwrites_only_changed_dates(spark, sf001):
    target = tempfile.mkdtemp(prefix="mart-")
    full = _rows(marts.daily_store_sales_mart(spark, sf001, target))
    path = os.path.join(target, "daily_store_sales")
    before = {d: os.path.getmtime(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("sales_date=")}
    since = "2025-12-01 00:00:00"
    refreshed = _rows(marts.refresh_daily_store_sales(spark, sf001, target, since=since))
    assert refreshed == full
    changed = {r.sales_date for r in marts.changed_sales_dates(
        spark.read.parquet(os.path.join(sf001, "purchases.parquet")), since).collect()}
    after = {d: os.path.getmtime(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("sales_date=")}
    untouched = [d for d in before if d.split("=")[1] not in {str(c) for c in changed}]
    assert untouched and all(before[d] == after[d] for d in untouched)


def test_refresh_empties_a_date_whose_only_purchase_is_cancelled(spark, sf001):
    base, target = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="mart-")
    for name in ["purchases", "purchase_lines", "fx_rates"]:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"))
    mart = marts.daily_store_sales_mart(spark, base, target)
    day = mart.groupBy("sales_date").agg(F.sum("purchases").alias("n")).orderBy("n", "sales_date").first().sales_date
    changed = tempfile.mkdtemp(prefix="feed-")
    purchases = spark.read.parquet(os.path.join(base, "purchases.parquet"))
    cancelled = (purchases.filter(F.to_date("purchased_at") == F.lit(day)).withColumn("status", F.lit("cancelled"))
                 .withColumn("updated_at", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")).dropDuplicates(["purchase_id"]))
    purchases.unionByName(cancelled).write.parquet(os.path.join(changed, "purchases.parquet"))
    for name in ["purchase_lines", "fx_rates"]:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(changed, f"{name}.parquet"))
    refreshed = _rows(marts.refresh_daily_store_sales(spark, changed, target, since="2029-01-01 00:00:00"))
    assert refreshed and all(day not in r for r in refreshed)
    stored = spark.read.parquet(os.path.join(target, "daily_store_sales"))
    assert stored.count() == len(refreshed) and stored.filter("store_id IS NULL").count() == 0
    assert refreshed == _rows(marts.daily_store_sales_mart(spark, changed, tempfile.mkdtemp(prefix="mart-")))
    assert refreshed == _rows(marts.daily_store_sales_mart(spark, changed, target))
