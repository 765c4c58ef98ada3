"""Column profiles of every raw table and checks of the references between them.

Each column's values are counted by themselves, so a task holds the distinct
values of one column at a time, and the scan reads that column only.  Whole
rows are counted likewise to find the repeated ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import Tables

PROFILED_TABLES = ["stores", "staff", "products", "product_prices", "fx_rates", "shoppers", "shopper_changes",
                   "purchases", "purchase_lines", "refunds", "stock_counts", "web_hits"]


PARTS = ["rows", "nulls", "distinct_values", "duplicate_rows"]


def column_counts(df: DataFrame, table_name: str) -> list[DataFrame]:
    """Parts of the profile of a table, to be summed by ``table_name`` and ``column_name``."""
    def part(counted: DataFrame, column: Column, **counts: Column) -> DataFrame:
        return counted.select(F.lit(table_name).alias("table_name"), column.alias("column_name"),
                           *[counts.get(name, F.lit(0)).cast("bigint").alias(name) for name in PARTS])

    n, value = F.col("_n"), F.col("_value")
    parts = [part(df.select(F.col(c).alias("_value")).groupBy("_value").agg(F.count(F.lit(1)).alias("_n")), F.lit(c),
                  rows=n, nulls=F.when(value.isNull(), n).otherwise(0), distinct_values=value.isNotNull()) for c in df.columns]
    # One row for each column, also of an empty table.
    repeated = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(F.coalesce(F.sum(n - 1), F.lit(0)).alias("_n"))
    return [*parts, part(repeated.withColumn("_value", F.explode(F.array(*map(F.lit, df.columns)))), value, duplicate_rows=n)]


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values and repeated rows of every column of ``tables``."""
    parts = [part for name, df in tables.items() for part in column_counts(df, name)]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name").agg(*[F.sum(name).alias(name) for name in PARTS])


def data_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and repeated rows of every column of every raw table."""
    t = Tables(spark, base_dir)
    return profile_tables({name: getattr(t, name) for name in PROFILED_TABLES})


def _profile_sql(name: str) -> str:
    cols = [f.name for f in SCHEMAS[name].fields]
    parts = [f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
             f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
             f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicate_rows FROM {name}"
             for c in cols]
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(n) for n in PROFILED_TABLES)


# Referenced table and column, and the table and column that refer to it.
REFERENCES = [
    ("stores", "store_id", "staff", "store_id"), ("stores", "store_id", "purchases", "store_id"),
    ("stores", "store_id", "stock_counts", "store_id"),
    ("staff", "staff_id", "staff", "manager_id"), ("staff", "staff_id", "purchases", "staff_id"),
    ("products", "product_id", "product_prices", "product_id"), ("products", "product_id", "purchase_lines", "product_id"),
    ("products", "product_id", "refunds", "product_id"), ("products", "product_id", "stock_counts", "product_id"),
    ("shoppers", "shopper_id", "shopper_changes", "shopper_id"), ("shoppers", "shopper_id", "purchases", "shopper_id"),
    ("shoppers", "shopper_id", "web_hits", "shopper_id"),
    ("purchases", "purchase_id", "purchase_lines", "purchase_id"), ("purchases", "purchase_id", "refunds", "purchase_id"),
    ("purchases", "purchase_id", "web_hits", "purchase_id"),
    ("fx_rates", "currency", "stores", "currency"), ("fx_rates", "currency", "purchases", "currency"),
    ("fx_rates", "currency", "refunds", "currency"),
]


def check_reference(parent: DataFrame, child: DataFrame) -> DataFrame:
    """One row of counts for the references in ``child`` to ``parent`` (one column each).

    Both sides are reduced to distinct values before the join, so a value on
    a large share of the rows, or null, is one row there.
    """
    keys = child.toDF("_key").groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    known = parent.toDF("_known").filter("_known IS NOT NULL").distinct()
    joined = keys.join(known, F.col("_key") == F.col("_known"), "left")
    orphan = F.col("_key").isNotNull() & F.col("_known").isNull()

    def total(rows) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("_n"))), F.lit(0)).cast("bigint")

    return joined.agg(total(F.lit(True)).alias("rows"), total(F.col("_key").isNull()).alias("null_rows"),
                      total(orphan).alias("orphan_rows"), F.count(F.when(orphan, 1)).alias("orphan_keys"))


def referential_integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct values of every reference between the tables that point nowhere."""
    t = Tables(spark, base_dir)
    checks = [check_reference(getattr(t, parent).select(key), getattr(t, child).select(column)).select(
        F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), "*")
        for parent, key, child, column in REFERENCES]
    return reduce(DataFrame.unionByName, checks)


REFERENTIAL_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_keys
FROM {child}""" for parent, key, child, column in REFERENCES)
