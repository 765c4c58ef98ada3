"""Reports on how shoppers and visitors behave, against plain versions; all rows are made up unless a test reads the tables."""

import datetime as dt
import itertools
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests.oracle import duckdb_rows
from tillwise.operators.graph import connected_components
from tillwise.plans import loyalty, pages, quality, reach, search, stock, trends
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.sinks import write_table


def test_components_of_a_chain_and_a_star(spark):
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, 5000), (None, 7)]
    rng.shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(301)}, **{1000 + i: 1000 for i in range(200)}}


def test_survival_counts_open_waits_while_they_last(spark):
    waits = [("a", 2, True), ("a", 2, True), ("a", 3, False), ("a", 5, True), ("a", 5, False), ("a", 9, False), ("b", 1, False), ("c", 0, True)]
    found = {(r["tier"], r["days"]): r[2:] for r in loyalty.survival_curve(spark.createDataFrame(waits, "tier string, days int, ended boolean"), "tier").collect()}
    assert found == {("a", 2): (6, 2, pytest.approx(4 / 6)), ("a", 5): (3, 1, pytest.approx(4 / 6 * 2 / 3)), ("c", 0): (1, 1, 0.0)}


def followers(histories, sequence):
    """Owners whose steps contain the items at ever later times."""
    def follows(steps):
        wanted = list(sequence)
        for items in steps:
            if wanted and wanted[0] in items:
                wanted.pop(0)
        return not wanted
    return sum(map(follows, histories))


def test_profile_counts_each_column_by_itself(spark, capsys):
    """Rows aren't multiplied by the columns, and an empty table has its rows too."""
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "A")], "n int, t string")
    found = quality.profile_tables({"full": rows, "none": rows.limit(0)})
    found.explain()
    assert "Expand" not in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == [("full", "n", 4, 1, 2, 1), ("full", "t", 4, 1, 2, 1), ("none", "n", 0, 0, 0, 0), ("none", "t", 0, 0, 0, 0)]


def test_sequences_equal_full_enumeration(spark):
    rng = np.random.default_rng(2)
    histories = [[set(rng.choice(list("abc"), rng.integers(1, 3))) for _ in range(rng.integers(1, 7))] for _ in range(40)]
    steps = [(o, 10 * at, item) for o, steps in enumerate(histories) for at, items in enumerate(steps) for item in items]
    found = {tuple(r["items"]): (r["owners"], r["support"], r["confidence"])
             for r in loyalty.frequent_sequences(spark.createDataFrame(steps + steps[:9], "owner int, at int, item string"), 0.2).collect()}
    want = {}
    for length in range(2, 7):
        for sequence in itertools.product("abc", repeat=length):
            n = followers(histories, sequence)
            if n >= 8:
                want[sequence] = (n, n / 40, n / followers(histories, sequence[:-1]))
    assert found == want and max(map(len, want)) == 3


def test_followers_of_each_sequence_in_one_pass():
    """Owner 0 has item 0, then both, then 0; owner 1 has item 1, then 0."""
    steps = np.array([(0, 1, 0), (0, 2, 0), (0, 2, 1), (0, 3, 0), (1, 1, 1), (1, 2, 0)]).T
    pairs = np.array([(0, 0), (0, 1), (1, 0), (1, 1)])
    assert loyalty.followers(*steps, [pairs]).tolist() == [1, 1, 2, 0]
    assert loyalty.followers(*steps, [pairs, np.array([(0, 0), (1, 0), (2, 0)])]).tolist() == [1, 1, 0]


def test_sequences_of_owners_that_span_batches(spark):
    rng, name = np.random.default_rng(3), "spark.sql.execution.arrow.maxRecordsPerBatch"
    steps = spark.createDataFrame([(int(rng.integers(9)), int(rng.integers(30)), str(rng.choice(list("abcd")))) for _ in range(300)], "owner int, at int, item string")
    found, before = [], spark.conf.get(name)
    for rows in (before, "7"):
        spark.conf.set(name, rows)
        found.append(sorted(map(str, loyalty.frequent_sequences(steps.filter("at < 14"), 0.5).collect())))
    spark.conf.set(name, before)
    assert found[0] == found[1] and len(found[0]) > 5


def exact_scores(views, steps):
    names = sorted(views)
    place, n = {p: i for i, p in enumerate(names)}, len(names)
    move = np.zeros((n, n))
    for p, q, w in steps:
        move[place[p], place[q]] += w
    out = move.sum(axis=1, keepdims=True)
    move = np.where(out > 0, move / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * move.T, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("steps", [[], [("a", "b", 3)], [("a", "b", 1), ("b", "a", 1), ("c", "d", 5), ("d", "e", 1), ("d", "c", 2)]])
def test_scores_solve_the_equations(spark, steps):
    names = ["a", "b", "c", "d", "e"]
    found = pages.link_scores(spark.createDataFrame([(p,) for p in names], "page string"), spark.createDataFrame(steps, "page string, to_page string, weight bigint"))
    want = exact_scores(names, steps)
    assert {r["page"]: r["score"] for r in found.collect()} == {p: pytest.approx(s, rel=1e-4) for p, s in want.items()}


def test_page_importance_on_the_tables(spark, sf001):
    path = "coalesce(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1), ''), '/')"
    _, rows = duckdb_rows(f"""SELECT visitor_id, event_time, hit_id, {path} FROM (SELECT DISTINCT ON (hit_id) * FROM web_hits)
                              WHERE event_type = 'page_view' ORDER BY 1, 2, 3""", sf001)
    steps = Counter((a[3], b[3]) for a, b in itertools.pairwise(rows) if a[0] == b[0] and b[1] - a[1] <= dt.timedelta(minutes=30) and a[3] != b[3])
    views = Counter(r[3] for r in rows)
    want = exact_scores(views, [(p, q, w) for (p, q), w in steps.items()])
    found = {r["page"]: (r["views"], r["score"]) for r in pages.page_importance(spark, sf001).collect()}
    assert found == {p: (n, pytest.approx(want[p], rel=1e-4)) for p, n in views.items()}


def test_visitor_spans_within_five_percent(spark, sf001):
    _, rows = duckdb_rows("SELECT DISTINCT CAST(event_time AS DATE), visitor_id FROM web_hits", sf001)
    by_day = defaultdict(set)
    for day, visitor in rows:
        by_day[day if isinstance(day, dt.date) and not isinstance(day, dt.datetime) else day.date()].add(visitor)
    found = {(r["last_day"], r["span_days"]): r["visitors_est"] for r in reach.visitor_sketch_store(spark, sf001).collect()}
    assert set(found) == set(itertools.product(by_day, reach.SPANS))
    for (day, span), estimate in found.items():
        exact = len(set().union(*(by_day.get(day - dt.timedelta(days=i), set()) for i in range(span))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_late_hits_join_their_day(spark, tmp_path):
    def hits(*rows):
        return spark.createDataFrame([(v, dt.datetime(2024, m, d)) for v, m, d in rows], "visitor_id string, event_time timestamp_ntz")

    path = str(tmp_path / "store")
    write_table(reach.day_sketches(hits(("a", 1, 31), ("b", 2, 1), ("c", 2, 9))), path, ["month"])
    reach.add_hits(hits(("a", 2, 1), ("b", 2, 1), ("d", 2, 3), ("e", 4, 1)), path)
    found = {(r["last_day"].isoformat()[5:], r["span_days"]): round(r["visitors_est"]) for r in reach.visitors_over_spans(spark.read.parquet(path), [1, 3, 10, 100]).collect()}
    assert [found["02-01", s] for s in (1, 3, 10, 100)] == [2, 2, 2, 2] and [found["02-03", s] for s in (1, 3)] == [1, 3]
    assert [found["02-09", s] for s in (1, 3, 10, 100)] == [1, 1, 4, 4] and found["04-01", 100] == 5 and len(found) == 20
    assert spark.read.parquet(path).count() == 5


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    terms = {"ab", "a", "é", "ñu", "abc"}
    for length in [3, 4, 5, 6, 7, 30, 31, 32, 33, 34, 35, 60] * 6:
        term = "".join(rng.choice(list("abé "), length)).strip() or "a"
        terms.add(term)
        for _ in range(3):
            changed = list(term)
            for _ in range(rng.integers(1, 4)):
                changed[rng.integers(len(changed))] = rng.choice(["", "x", "bb"])
            terms.add("".join(changed) or "a")
    counts = {t: int(rng.integers(1, 9)) for t in sorted(terms)}
    want = {}
    for t, n in counts.items():
        near = [(edit_distance(t, s), -m, s) for s, m in counts.items() if m > n and abs(len(s) - len(t)) <= 2]
        near = [x for x in near if x[0] <= (0 if len(t) <= 2 else 1 if len(t) <= 5 else 2)]
        if near:
            distance, m, s = min(near)
            want[t] = (s, distance, n, -m)
    found = search.suggestions(spark.createDataFrame(list(counts.items()), "term string, searches bigint")).collect()
    assert {r["term"]: tuple(r)[1:] for r in found} == want and any(len(t) > 33 for t in want)


def test_markdowns_and_outages_that_only_touch(spark, tmp_path):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)

    prices = [(1, at(1), 10), (1, at(5), 8), (1, at(9), 9), (2, at(1), 10), (2, at(3), 9), (3, at(1), 10), (3, at(4), 5)]
    counts = [(1, 1, at(2), 0), (1, 1, at(5), 4), (1, 1, at(6), 0), (1, 1, at(6, 12), None), (1, 1, at(7), 0), (1, 1, at(8), 1), (1, 1, at(9), 0),
              (2, 3, at(10), 0), (1, 2, at(3), 0), (9, 9, at(11), None)]
    tables = {"product_prices": prices, "stock_counts": [(s, p, t.date(), n, t) for s, p, t, n in counts]}
    for name, rows in tables.items():
        typed = [tuple(v if f.dataType.simpleString() != "decimal(12,2)" else Decimal(v) for v, f in zip(r, SCHEMAS[name])) for r in rows]
        spark.createDataFrame(typed, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = sorted(tuple(r) for r in stock.markdown_stockouts(spark, str(tmp_path)).collect())
    assert found == [(1, 1, at(5), at(6), at(6), at(8), 48.0), (3, 2, at(4), at(10), at(10), at(11), 24.0)]


def cost(values, cuts, penalty):
    bounds = [0, *cuts, len(values)]
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(bounds)) + penalty * len(cuts)


def test_level_runs_equal_every_way_to_cut():
    rng = np.random.default_rng(4)
    for _ in range(60):
        values, penalty = rng.integers(0, 4, 9).astype(float), float(rng.choice([0, 0.5, 2, 4]))
        ways = [c for n in range(9) for c in itertools.combinations(range(1, 9), n)]
        best = min(ways, key=lambda c: (round(cost(values, c, penalty), 6), len(c), c))
        assert trends.level_runs(values, penalty) == [0, *best]


def test_planted_level_shifts_are_found(spark):
    rng = np.random.default_rng(5)
    rows = []
    for week in range(156):
        monday = trends.FIRST_WEEK + dt.timedelta(weeks=week)
        rows += [(1, monday, 100.0 + 80 * (week >= 60) - 50 * (week >= 110) + rng.normal() * 5), (2, monday, 70.0 + rng.normal() * 5)]
    rows.append((3, trends.FIRST_WEEK, 50.0))
    found = defaultdict(list)
    for r in sorted(trends.change_points(spark.createDataFrame(rows, "store_id bigint, week date, usd double")).collect()):
        found[r["store_id"]].append(((r["first_week"] - trends.FIRST_WEEK).days // 7, r["weeks"], r["change_usd"] and round(r["change_usd"], -1)))
    assert found[1] == [(0, 60, None), (60, 50, 80), (110, 46, -50)] and found[2] == [(0, 156, None)]
    assert sum(n for _, n, _ in found[3]) == 156
