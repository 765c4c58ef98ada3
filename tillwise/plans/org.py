"""Stores and staff: opening days, staffing coverage, salaries and the management chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.money import as_double
from tillwise.operators.graph import descendants, walk_to_root
from tillwise.sources.tables import Tables


def store_open_days(spark: SparkSession, base_dir: str, years=(2023, 2024, 2025)) -> DataFrame:
    """Days each store was open in each year (opened_on to closed_on inclusive)."""
    stores = Tables(spark, base_dir).stores.select("store_id", "opened_on", "closed_on")
    year_df = spark.createDataFrame([(y,) for y in years], "year int")
    grid = stores.crossJoin(F.broadcast(year_df))
    lo = F.greatest("opened_on", F.make_date("year", F.lit(1), F.lit(1)))
    hi = F.least(F.coalesce("closed_on", F.make_date("year", F.lit(12), F.lit(31))),
                 F.make_date("year", F.lit(12), F.lit(31)))
    days = F.greatest(F.date_diff(hi, lo) + 1, F.lit(0)).cast("int")
    return grid.select("store_id", "year", days.alias("open_days"))


STORE_OPEN_DAYS_SQL = """
WITH g AS (SELECT s.*, y.year FROM stores s, (SELECT CAST(unnest([2023, 2024, 2025]) AS INTEGER) AS year) y)
SELECT store_id, year,
       CAST(greatest(datediff('day', greatest(opened_on, make_date(year, 1, 1)),
                              least(coalesce(closed_on, make_date(year, 12, 31)), make_date(year, 12, 31))) + 1, 0)
            AS INTEGER) AS open_days
FROM g
"""


def store_staff_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores and staff matched both ways: stores without staff, staff of unknown stores."""
    t = Tables(spark, base_dir)
    per = t.staff.filter(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("staff"),
        F.count(F.when(F.col("job_title") == "Store Manager", 1)).alias("managers"))
    stores = t.stores.select("store_id", "closed_on", F.lit(True).alias("_in"))
    out = stores.join(per, "store_id", "full")
    return out.select("store_id", F.coalesce("_in", F.lit(False)).alias("in_catalogue"),
                      F.coalesce("staff", F.lit(0)).cast("bigint").alias("staff"),
                      F.coalesce("managers", F.lit(0)).cast("bigint").alias("managers"),
                      F.when(F.col("_in"), F.col("closed_on").isNotNull()).alias("closed"))


STORE_STAFF_COVERAGE_SQL = """
WITH p AS (SELECT store_id, count(*) AS staff, count(*) FILTER (WHERE job_title = 'Store Manager') AS managers
           FROM staff WHERE store_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.store_id, p.store_id) AS store_id, s.store_id IS NOT NULL AS in_catalogue,
       coalesce(p.staff, 0) AS staff, coalesce(p.managers, 0) AS managers,
       CASE WHEN s.store_id IS NOT NULL THEN s.closed_on IS NOT NULL END AS closed
FROM stores s FULL OUTER JOIN p ON s.store_id = p.store_id
"""


def staff_salary_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff ranked by salary within their store (dense rank), against the store mean."""
    s = Tables(spark, base_dir).staff.filter(F.col("store_id").isNotNull() & F.col("salary").isNotNull())
    w = Window.partitionBy("store_id")
    avg = as_double(F.sum("salary").over(w)) / F.count(F.lit(1)).over(w)
    out = s.select("staff_id", "store_id", "salary",
                   F.dense_rank().over(w.orderBy(F.col("salary").desc())).cast("int").alias("salary_rank"),
                   avg.alias("store_avg"))
    return out.withColumn("pct_of_avg", as_double("salary") / F.col("store_avg") * 100)


STAFF_SALARY_RANK_SQL = """
WITH s AS (SELECT staff_id, store_id, salary,
                  CAST(dense_rank() OVER (PARTITION BY store_id ORDER BY salary DESC) AS INTEGER) AS salary_rank,
                  CAST(sum(salary) OVER (PARTITION BY store_id) AS DOUBLE) / count(*) OVER (PARTITION BY store_id) AS store_avg
           FROM staff WHERE store_id IS NOT NULL AND salary IS NOT NULL)
SELECT *, CAST(salary AS DOUBLE) / store_avg * 100 AS pct_of_avg FROM s
"""


def staff_hierarchy_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staff member's level, top of chain and id path from the top (null on cycles)."""
    staff = Tables(spark, base_dir).staff.select("staff_id", "manager_id")
    walked = walk_to_root(staff, "staff_id", "manager_id")
    path = F.array_join(F.reverse(F.transform("chain", lambda x: x.cast("string"))), "/")
    return walked.select(F.col("node").alias("staff_id"), F.col("level").cast("int"),
                         F.col("root").alias("top_id"),
                         F.when(F.col("root").isNotNull(), path).alias("path"))


STAFF_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE walk(staff_id, cur, chain, nxt) AS (
  SELECT staff_id, staff_id, [staff_id], manager_id FROM staff
  UNION ALL
  SELECT w.staff_id, s.staff_id, list_append(w.chain, s.staff_id), s.manager_id
  FROM walk w JOIN staff s ON s.staff_id = w.nxt WHERE NOT list_contains(w.chain, w.nxt)
),
tops AS (SELECT staff_id, CAST(len(chain) AS INTEGER) AS level, cur AS top_id,
                array_to_string(list_reverse(chain), '/') AS path
         FROM walk WHERE nxt IS NULL OR nxt NOT IN (SELECT staff_id FROM staff))
SELECT s.staff_id, t.level, t.top_id, t.path FROM staff s LEFT JOIN tops t USING (staff_id)
"""


def manager_span_of_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per manager: direct reports, all reports below, team depth and the reports' payroll."""
    staff = Tables(spark, base_dir).staff.select("staff_id", "manager_id", "salary")
    direct = staff.filter("manager_id != staff_id").groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports"))
    direct = direct.join(staff.select(F.col("staff_id").alias("manager_id")), "manager_id", "left_semi")
    closure = descendants(staff, "manager_id", "staff_id")
    salaries = staff.select(F.col("staff_id").alias("descendant"), "salary")
    below = closure.join(salaries, "descendant", "left").groupBy(F.col("ancestor").alias("manager_id")).agg(
        F.count(F.lit(1)).alias("total_reports"), F.max("distance").cast("int").alias("depth"),
        F.coalesce(F.sum("salary"), F.lit(0)).cast("decimal(18,2)").alias("payroll"))
    out = direct.join(below, "manager_id", "left")
    return out.select("manager_id", "direct_reports",
                      F.coalesce("total_reports", F.lit(0)).cast("bigint").alias("total_reports"),
                      F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
                      F.coalesce("payroll", F.lit(0).cast("decimal(18,2)")).alias("payroll"))


MANAGER_SPAN_OF_CONTROL_SQL = """
WITH RECURSIVE cl(anc, descendant, d, chain) AS (
  SELECT manager_id, staff_id, 1, [manager_id, staff_id] FROM staff WHERE manager_id IS NOT NULL
  UNION ALL
  SELECT cl.anc, s.staff_id, cl.d + 1, list_append(cl.chain, s.staff_id)
  FROM cl JOIN staff s ON s.manager_id = cl.descendant WHERE NOT list_contains(cl.chain, s.staff_id)
),
pairs AS (SELECT anc, descendant, min(d) AS d FROM cl WHERE anc <> descendant GROUP BY 1, 2),
below AS (SELECT p.anc AS manager_id, count(*) AS total_reports, CAST(max(p.d) AS INTEGER) AS depth,
                 CAST(coalesce(sum(s.salary), 0) AS DECIMAL(18,2)) AS payroll
          FROM pairs p LEFT JOIN staff s ON s.staff_id = p.descendant GROUP BY 1),
direct AS (SELECT manager_id, count(*) AS direct_reports FROM staff WHERE manager_id <> staff_id
           AND manager_id IN (SELECT staff_id FROM staff) GROUP BY 1)
SELECT d.manager_id, d.direct_reports, coalesce(b.total_reports, 0) AS total_reports,
       coalesce(b.depth, 0) AS depth, coalesce(b.payroll, CAST(0 AS DECIMAL(18,2))) AS payroll
FROM direct d LEFT JOIN below b USING (manager_id)
"""
