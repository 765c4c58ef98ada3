"""The manifest against trees hashed one node at a time; rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillwise.llm.manifest import FANOUT, fold, merkle_manifest, record_hash

SCHEMA = "doc_id bigint, text string, source string, proof string"
COLUMNS = ["doc_id", "source", "text"]


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[1])))


def tree(nodes):
    """The root of ``nodes`` and each node's siblings, level by level."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % FANOUT
            siblings[i] += nodes[first:at] + nodes[at + 1:first + FANOUT]
            place[i] = at // FANOUT
        nodes = [hashed(*nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 16, None: 17}, {"": 256, "é": 257, "z": 1, None: 2}, {"big": 4200, **{f"s{i}": 1 + i % 3 for i in range(300)}}])
def test_equals_trees_hashed_node_by_node(spark, sizes):
    rows = [(i, None if i % 7 == 0 else f"tëxt {i}", source, "x") for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)
    found = merkle_manifest(docs, COLUMNS, keep=["text"])
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf_of(r) for r in rows if r[2] == s]) for s in groups}
    root, beyond = tree([trees[s][0] for s in groups])
    want = {}
    for s, more in zip(groups, beyond):
        for i, (r, own) in enumerate(zip([r for r in rows if r[2] == s], trees[s][1])):
            want[leaf_of(r)] = (i, r[1], trees[s][0], "".join(own + more))
    assert len(found) == len(rows) == len(want)
    for r in found:
        proof = "".join(p["left"] + p["right"] for p in r["proof"])
        assert (r["doc_id"], r["text"], r["subroot"], proof) == want[r["leaf"]] and r["root"] == r["folded"] == root


def test_a_changed_row_does_not_fold_to_the_root_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, "One", "a", None), (1, "One", "a", None), (None, "", "a", None), (2, None, None, None)], SCHEMA)
    docs = docs.withColumn("received", record_hash([F.col("doc_id"), F.col("source"), F.lower("text")]))
    rows = merkle_manifest(docs, COLUMNS, keep=["received"]).withColumn("same", fold(F.col("received"), F.col("proof")) == F.col("root")).collect()
    assert sorted((r["doc_id"] or 0, r["same"]) for r in rows) == [(0, True), (1, False), (1, False), (2, True)]
    assert merkle_manifest(docs.limit(0), COLUMNS).count() == 0
