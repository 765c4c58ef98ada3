"""People behind web visitors and shopper accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.text import empty_to_null, lower_trim
from tillwise.operators.graph import connected_components
from tillwise.sources.tables import Tables


def visitor_identity_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every visitor and shopper account with the person it belongs to.

    Visitors and accounts that stand on one hit are linked, and so are accounts that share an email, through
    any number of links.  Hits are reduced to their distinct pairs before anything else, and
    accounts of one email are linked to the smallest of them, so neither a crawler nor
    a shared mailbox gives more than one link for each member.
    """
    t = Tables(spark, base_dir)
    visitor, shopper = F.concat(F.lit("v"), F.col("visitor_id")), F.concat(F.lit("s"), F.col("shopper_id").cast("string"))
    seen = t.web_hits.select(visitor.alias("visitor"), shopper.alias("shopper")).distinct().checkpoint()
    emails = t.shoppers.select(shopper.alias("shopper"), empty_to_null(lower_trim("email")).alias("email")).filter("email IS NOT NULL")
    firsts = emails.groupBy("email").agg(F.min("shopper").alias("first"))
    links = seen.unionByName(emails.join(firsts, "email").select(F.col("first").alias("visitor"), "shopper"))
    groups = connected_components(links)

    members = (seen.select(F.col("visitor").alias("node")).unionByName(seen.select(F.col("shopper").alias("node")))
               .unionByName(t.shoppers.select(shopper.alias("node"))).filter("node IS NOT NULL").distinct())
    members = members.join(groups, "node", "left").select(
        F.when(F.col("node").startswith("v"), "visitor").otherwise("shopper").alias("kind"), F.expr("substr(node, 2)").alias("member_id"),
        F.coalesce("component", "node").alias("person")).checkpoint()
    account = F.when(F.col("kind") == "shopper", F.col("member_id").cast("bigint"))
    people = members.groupBy("person").agg(F.min(account).alias("person_id"), F.count(F.when(F.col("kind") == "visitor", 1)).alias("visitors"),
                                           F.count(account).alias("shoppers"))
    return members.join(people, "person").select("kind", "member_id", "person_id", "visitors", "shoppers")


VISITOR_IDENTITY_GRAPH_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT 'v' || visitor_id AS a, 's' || shopper_id AS b FROM web_hits WHERE shopper_id IS NOT NULL AND visitor_id IS NOT NULL
  UNION
  SELECT 's' || x.shopper_id, 's' || y.shopper_id FROM shoppers x JOIN shoppers y
    ON lower(trim(x.email)) = lower(trim(y.email)) AND trim(x.email) <> '' AND x.shopper_id <> y.shopper_id),
b AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
m AS (SELECT 'v' || visitor_id AS n FROM web_hits WHERE visitor_id IS NOT NULL
      UNION SELECT 's' || shopper_id FROM web_hits WHERE shopper_id IS NOT NULL UNION SELECT 's' || shopper_id FROM shoppers),
reach AS (SELECT n, n AS r FROM m UNION SELECT reach.n, b.b FROM reach JOIN b ON reach.r = b.a)
SELECT CASE WHEN n[1] = 'v' THEN 'visitor' ELSE 'shopper' END AS kind, n[2:] AS member_id,
       min(CASE WHEN r[1] = 's' THEN CAST(r[2:] AS BIGINT) END) AS person_id,
       count(*) FILTER (WHERE r[1] = 'v') AS visitors, count(*) FILTER (WHERE r[1] = 's') AS shoppers
FROM reach GROUP BY n
"""
