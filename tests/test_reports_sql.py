"""Every job with reference SQL matches it on the sf0.01 tables and on the odd tables."""

import importlib
import math
from collections import defaultdict

import pytest

from tests.oracle import assert_same, duckdb_rows
from tests.reports import jobs_with_sql
from tillwise.plans import sales
from tillwise.plans.common import SALES_LINES_SQL

JOBS = jobs_with_sql()


def _run(spark, base, module, name):
    mod = importlib.import_module(f"tillwise.plans.{module}")
    df = getattr(mod, name)(spark, base)
    return assert_same(df, getattr(mod, name.upper() + "_SQL"), base)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference_sql(spark, sf001, module, name):
    _run(spark, sf001, module, name)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, module, name):
    """Nulls, repeated rows and repeated keys (the odd tables) give the same answers."""
    _run(spark, odd_dir, module, name)


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    """Each approximate percentile has a rank within 1% of n of its exact nearest rank."""
    _, rows = duckdb_rows("WITH " + SALES_LINES_SQL + """
        SELECT CAST(date_trunc('month', purchased_at) AS DATE), channel, CAST(net_usd AS DOUBLE)
        FROM baskets""", sf001)
    groups = defaultdict(list)
    for m, c, v in rows:
        groups[(m, c)].append(v)
    got = sales.approx_basket_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.month, r.channel)])
        n = len(vals)
        assert r.purchases == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
