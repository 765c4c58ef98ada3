"""Near-duplicate operators against brute force on rows that the tests build."""

import numpy as np
import xxhash

from tillwise.operators.graph import connected_components
from tillwise.llm.embeddings import bucket_keys, miss_probability, near_vectors, plan_tables, same_step
from tillwise.llm.simhash import near_duplicates


def components(links, ids):
    """Smallest id that each reaches; ``links`` is a matrix."""
    found = np.array(ids)
    while True:
        least = np.minimum(found, np.where(links, found[None, :], 1 << 60).min(axis=1))
        if (least == found).all():
            return found.tolist()
        found = least


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (500, 500), (None, 3), (60, 59)]
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rng = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choice(vocabulary, 150)) for _ in range(20)]
    for i in range(60):  # near copies of a few texts, and copies of those
        base = texts[i % 3].split()
        base[int(rng.integers(len(base)))] = "changed"
        texts.append(" ".join(base))
    texts += texts[:10] + ["", None, "  ", "one", "One two\tthree", "one two three"]
    rows = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, simhash string")
    found = sorted(near_duplicates(rows, max_distance=4).collect())
    prints = np.array([plain_simhash(t) for t in texts], np.uint64)
    assert [r["simhash"] % 2**64 for r in found] == prints.tolist()
    links = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    assert [r["component_id"] for r in found] == components(links, [r["doc_id"] for r in found])
    assert near_duplicates(rows.limit(0)).count() == 0


def test_embedding_links(spark, monkeypatch):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((5, 16))
    vectors = [(base[i % 5] + rng.standard_normal(16) * 0.04 * (i % 7)).astype(np.float32).tolist() for i in range(300)]
    vectors += vectors[:20] + [[2 * x for x in vectors[3]]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, vectors[0], None), (905, [], 1), (906, [1.0], 1)]
    monkeypatch.setattr("tillwise.llm.embeddings.GROUP", 16)  # so that buckets are split
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    found = sorted(near_vectors(table).collect())
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    np.fill_diagonal(links, False)
    assert links.sum() > 1000
    assert [r["n_links"] for r in found] == links.sum(axis=1).tolist() + [0] * len(odd)
    assert [r["component_id"] for r in found] == components(links, np.arange(len(unit))) + [r[0] for r in odd]
    assert [r["kept"] for r in found] == [r["vec_id"] == r["component_id"] for r in found]
    assert near_vectors(table.limit(0)).count() == 0


def test_embedding_tables_follow_the_number_of_vectors():
    def compared(vectors):
        tables, hashes = plan_tables(vectors, 0.98)
        assert miss_probability(0.98, tables, hashes) <= 2e-5
        return vectors**2 * tables * same_step(0.0) ** hashes

    assert all(compared(10 * n) < 30 * compared(n) for n in (10**6, 10**7, 10**8, 10**9))
    # The chances hold for real vectors: at cosine 0.98 all pairs meet, and few unrelated ones do.
    rng = np.random.default_rng(8)
    tables, hashes = plan_tables(10**7, 0.98)
    met, strangers = 0, 0
    for _ in range(1000):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        keys = [bucket_keys(v, tables, hashes) for v in (a, 0.98 * a + np.sqrt(1 - 0.98**2) * b, b)]
        met += (keys[0] == keys[1]).any()
        strangers += (keys[0] == keys[2]).any()
    assert met >= 999 and strangers < 15
