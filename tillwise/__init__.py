"""tillwise: retail analytics jobs written as Spark DataFrame plans.

The package reads a retail chain's raw tables (stores, staff, products, prices,
exchange rates, shoppers and their change feed, purchases and their lines,
refunds, shelf counts and web hits) and turns them into cleaned tables, marts
and reports.  Every job is a lazy DataFrame plan: filters and projections reach
the Parquet scan, aggregations combine map-side before they shuffle, and the
few steps Spark has no operator for (distributed ranks, bucketed ordered scans,
graph closures) are built from joins, windows and grouped aggregations.

Layout:
  sources/    declared schemas and table readers
  functions/  column expressions (text keys, URLs, JSON payloads, money)
  operators/  reusable plan fragments (latest row per key, as-of lookups,
              skew-safe ordered scans, distributed ranks, graph closures)
  plans/      the batch jobs and reports, one function per job
  streaming/  Structured Streaming jobs over the purchase and hit feeds
"""

__version__ = "0.1.0"
