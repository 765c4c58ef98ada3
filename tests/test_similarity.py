"""Similar product sets and duplicate accounts, checked against brute force on built rows."""

import datetime as dt
import itertools
import random
import tempfile

from pyspark.sql import Row

from tillwise.plans import similarity


def _built_sets(seed=3):
    """Made-up shoppers: clusters of near-identical baskets, random ones, and a product every basket holds."""
    rng = random.Random(seed)
    sets = {}
    sid = 1
    for cluster in range(25):
        core = rng.sample(range(1000, 1400), 8)
        for _ in range(4):
            s = set(core)
            s -= set(rng.sample(sorted(s), rng.randint(0, 2)))
            s |= set(rng.sample(range(1000, 1400), rng.randint(0, 3)))
            sets[sid] = s | {7}
            sid += 1
    for _ in range(150):
        sets[sid] = set(rng.sample(range(1000, 1400), rng.randint(3, 12))) | {7}
        sid += 1
    sets[sid] = {7, 1001}          # too few products: left out
    return sets


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_similar_sets_recall_and_precision(spark):
    sets = _built_sets()
    rows = [Row(shopper_id=s, product_id=p) for s, items in sets.items() for p in items]
    rows += rows[:40]              # repeated rows do not matter
    got = {(r.shopper_a, r.shopper_b): r.jaccard
           for r in similarity.similar_sets(spark.createDataFrame(rows)).collect()}
    eligible = sorted(s for s, items in sets.items() if len(items) >= 5)
    truth = {(a, b): _jaccard(sets[a], sets[b]) for a, b in itertools.combinations(eligible, 2)}
    high = {k for k, v in truth.items() if v >= 0.5}
    assert len(high) >= 50
    assert len(high & set(got)) >= 0.9 * len(high)
    assert all(truth[k] >= 0.4 for k in got)
    assert all(abs(got[k] - truth[k]) < 1e-12 for k in got)


def test_fuzzy_dedupe_finds_shared_identity(spark, sf001):
    pairs = similarity.fuzzy_shopper_dedupe(spark, sf001).collect()
    assert pairs
    assert all(r.shopper_a < r.shopper_b and r.score >= 0.7 for r in pairs)
    assert len({(r.shopper_a, r.shopper_b) for r in pairs}) == len(pairs)


def test_sets_alike_through_common_products_are_found(spark):
    """Made-up shoppers who share six products that everybody holds, and one of their own."""
    rows = [Row(shopper_id=s, product_id=p) for s in range(40) for p in [*range(6), 100 + s]]
    got = similarity.similar_sets(spark.createDataFrame(rows)).count()
    assert got >= 0.9 * 40 * 39 / 2


def test_planted_duplicates_are_found_and_look_alikes_left_alone(spark):
    """Made-up people: each duplicate keeps one strong identifier, each look-alike shares only weak ones."""
    rng = random.Random(5)
    names = ["".join(rng.choice(["ka", "lo", "mi", "ren", "to", "sal"]) for _ in range(3)) for _ in range(60)]
    people, pairs = [], set()

    def add(first, last, phone, born, city, email):
        people.append((len(people), email, first, last, phone, born, city))
        return len(people) - 1

    for i in range(40):
        first, last, born, city = names[i], names[-1 - i], dt.date(1960 + i, 3, 1 + i % 28), f"City{i % 5}"
        a = add(first, last, f"+1 555 {1000000 + i}", born, city, f"{i}@example.com")
        if i % 4 == 0:      # same phone, written differently, and a typing error in the name
            pairs.add((a, add(first + "e", last, f"1-555-{1000000 + i}", born, None, None)))
        elif i % 4 == 1:    # same email in other case
            pairs.add((a, add(first.upper(), last, None, None, None, f" {i}@Example.com ")))
        elif i % 4 == 2:    # same birth date and city; the surname starts with another sound
            pairs.add((a, add(first, "x" + last[1:], None, born, city.upper(), None)))
        else:               # a namesake in the same city, and somebody else of the same household
            add(first, last, None, dt.date(1999, 1, 1), city, None)
            add("Quentin", "Zyxw", f"+1 555 {1000000 + i}", None, city, None)
    folder = tempfile.mkdtemp(prefix="people-")
    people = spark.createDataFrame(people, "shopper_id long, email string, first_name string, last_name string, phone string, birth_date date, city string")
    people.write.parquet(f"{folder}/shoppers.parquet")
    found = {(r.shopper_a, r.shopper_b) for r in similarity.fuzzy_shopper_dedupe(spark, folder).collect()}
    assert found == pairs
