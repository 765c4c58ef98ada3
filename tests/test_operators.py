"""Operators on built rows, against brute-force answers computed in Python."""

import datetime as dt
import random

from pyspark.sql import Row
from pyspark.sql import functions as F
from tillwise.operators.asof import asof_interval_join, carry_forward_daily, validity_intervals
from tillwise.operators.graph import descendants, walk_to_root
from tillwise.operators.ranking import nearest_rank_percentiles, ordered_positions
from tillwise.operators.sequence import last_flagged_so_far, previous_in_order, running_count


def _hits(seed=5):
    """Made-up hits: one hot visitor with a third of all rows, hour-border and equal-time cases."""
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1, 22, 50)
    rows, hid = [], 1
    for v in ["hot"] * 300 + [f"v{i}" for i in range(60) for _ in range(10)]:
        t = base + dt.timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 61, 200]) * rng.randint(0, 40))
        rows.append(Row(visitor_id=v, hit_id=hid, event_time=t, tagged=rng.random() < 0.2))
        hid += 1
    rows.append(Row(visitor_id="hot", hit_id=hid, event_time=rows[0].event_time, tagged=False))
    return rows


def _brute_sessions(rows, gap_s=1800):
    out = {}
    by_v = {}
    for r in rows:
        by_v.setdefault(r.visitor_id, []).append(r)
    for v, rs in by_v.items():
        rs.sort(key=lambda r: (r.event_time, r.hit_id))
        n, prev = 0, None
        for r in rs:
            if prev is None or (r.event_time - prev).total_seconds() > gap_s:
                n += 1
            out[r.hit_id] = (n, prev)
            prev = r.event_time
    return out


def test_bucketed_scans_match_brute_force(spark):
    rows = _hits()
    df = spark.createDataFrame(rows).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
    hour = F.date_trunc("hour", "event_time")
    order = ["event_time", "hit_id"]
    p = previous_in_order(df, ["visitor_id"], order, ["event_time"], bucket=hour)
    gap = F.unix_micros(F.col("event_time").cast("timestamp")) - F.unix_micros(F.col("prev_event_time").cast("timestamp"))
    starts = F.col("prev_event_time").isNull() | (gap > 1800 * 1_000_000)
    s = running_count(p, ["visitor_id"], order, starts, bucket=hour, out_col="session_no")
    got = {r.hit_id: (r.session_no, r.prev_event_time) for r in s.collect()}
    assert got == _brute_sessions(rows)


def test_last_flagged_matches_brute_force(spark):
    rows = _hits(9)
    df = spark.createDataFrame(rows).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
    out = last_flagged_so_far(df, ["visitor_id"], ["event_time", "hit_id"], F.col("tagged"),
                              F.struct("event_time", "hit_id"), F.date_trunc("hour", "event_time"), "touch")
    got = {r.hit_id: (None if r.touch is None else r.touch.hit_id) for r in out.collect()}
    expected = {}
    by_v = {}
    for r in rows:
        by_v.setdefault(r.visitor_id, []).append(r)
    for rs in by_v.values():
        last = None
        for r in sorted(rs, key=lambda r: (r.event_time, r.hit_id)):
            if r.tagged:
                last = r.hit_id
            expected[r.hit_id] = last
    assert got == expected


def test_positions_and_ranks_match_sorting(spark):
    rng = random.Random(2)
    vals = [Row(g="big" if i % 3 else None, k=i, v=rng.choice([1.0, 2.0, 2.0, 3.5, 7.0, rng.random()]))
            for i in range(3000)]
    df = spark.createDataFrame(vals)
    pos = {r.k: r.position for r in ordered_positions(df, ["v", "k"], ["g"]).collect()}
    rank = {r.k: r.position for r in ordered_positions(df, ["v"], ["g"], tie_cols=["v"]).collect()}
    for g in ["big", None]:
        rs = sorted((r for r in vals if r.g == g), key=lambda r: (r.v, r.k))
        for i, r in enumerate(rs):
            assert pos[r.k] == i + 1
            assert rank[r.k] == 1 + sum(1 for x in rs if x.v < r.v)


def test_values_at_ranks_exact_for_big_and_tiny_groups(spark):
    import math
    rng = random.Random(4)
    vals = [Row(g="big", v=float(rng.randint(0, 500))) for _ in range(20000)]
    vals += [Row(g=f"t{i}", v=float(rng.randint(0, 9))) for i in range(40) for _ in range(rng.randint(1, 7))]
    vals += [Row(g="t0", v=None)]
    vals += [Row(g=None, v=float(v)) for v in (3, 1, 2, 2)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r.g: r for r in nearest_rank_percentiles(df, "v", ["g"], {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    groups = {}
    for r in vals:
        if r.v is not None:
            groups.setdefault(r.g, []).append(r.v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        vs.sort()
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert getattr(got[g], name) == vs[math.ceil(p * len(vs)) - 1]
        assert got[g].n == len(vs)


def test_asof_lookups(spark):
    fx = spark.createDataFrame([("EUR", dt.date(2024, 1, 1), 1.1), ("EUR", dt.date(2024, 1, 4), 1.2),
                                ("GBP", dt.date(2024, 1, 2), 1.3)], "currency string, rate_date date, r double")
    daily = {(r.currency, r.rate_date): (r.r, r.is_filled) for r in
             carry_forward_daily(fx, ["currency"], "rate_date", "r", start="2024-01-01", end="2024-01-05").collect()}
    assert daily[("EUR", dt.date(2024, 1, 3))] == (1.1, True)
    assert daily[("EUR", dt.date(2024, 1, 4))] == (1.2, False)
    assert daily[("GBP", dt.date(2024, 1, 1))] == (None, True)
    prices = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 5.0), (1, dt.datetime(2024, 2, 1), 6.0)],
                                   "product_id long, valid_from timestamp_ntz, price double")
    facts = spark.createDataFrame([(1, dt.datetime(2023, 12, 31)), (1, dt.datetime(2024, 1, 31, 23)),
                                   (1, dt.datetime(2024, 2, 1)), (2, dt.datetime(2024, 3, 1))],
                                  "product_id long, t timestamp_ntz")
    out = asof_interval_join(facts, validity_intervals(prices, ["product_id"], "valid_from"),
                             ["product_id"], "t", "valid_from")
    assert sorted((r.t.month, r.price) for r in out.collect()) == [(1, 5.0), (2, 6.0), (3, None), (12, None)]


def test_graph_walks_with_cycles_and_orphans(spark):
    # 1 is the top; 2, 3 report to 1; 4 to 3; 5 -> 6 -> 5 is a cycle; 7 hangs off the cycle; 8's manager is unknown.
    staff = spark.createDataFrame([(1, None), (2, 1), (3, 1), (4, 3), (5, 6), (6, 5), (7, 5), (8, 99)],
                                  "staff_id long, manager_id long")
    walked = {r.node: (r.root, r.level) for r in walk_to_root(staff, "staff_id", "manager_id").collect()}
    assert walked == {1: (1, 1), 2: (1, 2), 3: (1, 2), 4: (1, 3), 5: (None, None), 6: (None, None),
                      7: (None, None), 8: (8, 1)}
    pairs = {(r.ancestor, r.descendant): r.distance for r in descendants(staff, "manager_id", "staff_id").collect()}
    assert pairs[(1, 4)] == 2 and pairs[(1, 2)] == 1 and (5, 5) not in pairs and pairs[(5, 7)] == 1
    assert pairs[(6, 7)] == 2 and pairs[(6, 5)] == 1
