"""Exchange rates filled to one rate per currency and calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.asof import carry_forward_daily
from tillwise.sources.sinks import read_back, table_location, write_table
from tillwise.sources.tables import Tables

FX_DAILY_COLUMNS = ["currency", "rate_date", "usd_per_unit", "is_filled"]


def build_fx_daily_rates(fx: DataFrame, start: str, end: str) -> DataFrame:
    filled = carry_forward_daily(fx, ["currency"], "rate_date", "usd_per_unit", start=start, end=end)
    return filled.select("currency", "rate_date", F.col("usd_per_unit").cast("decimal(18,8)"), "is_filled")


def fx_daily_rates(spark: SparkSession, base_dir: str, start: str = "2023-01-01", end: str = "2025-12-31",
                   target_dir: str | None = None) -> DataFrame:
    """Every currency and day of the period with the last known rate carried forward; writes the table."""
    daily = build_fx_daily_rates(Tables(spark, base_dir).fx_rates, start, end)
    path = table_location(spark, "fx_daily_rates", target_dir)
    write_table(daily, path)
    return read_back(spark, path, FX_DAILY_COLUMNS)


FX_DAILY_RATES_SQL = """
WITH c AS (SELECT DISTINCT currency FROM fx_rates),
d AS (SELECT c.currency, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS rate_date FROM c)
SELECT d.currency, d.rate_date, f.usd_per_unit,
       d.rate_date NOT IN (SELECT rate_date FROM fx_rates x WHERE x.currency = d.currency) AS is_filled
FROM d ASOF LEFT JOIN fx_rates f ON d.currency = f.currency AND d.rate_date >= f.rate_date
"""
