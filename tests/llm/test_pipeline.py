import os

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_filter_in_turn(spark, folder):
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base_dir).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, base_dir)
    assert sorted((r["doc_id"], r["text"]) for r in last.collect()) == sorted((r["doc_id"], r["text"] or "") for r in docs.collect())


def test_null_and_repeated_ids(spark, tmp_path):
    """Made-up rows: what happens to a row doesn't depend on others with its id."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rng = np.random.default_rng(7)
    good, fine, leak = (" ".join("".join(rng.choice(list("abcdeiou"), 5)) for _ in range(60)) for _ in range(3))
    rows = [(1, good), (1, "12 34"), (None, fine), (None, "56 78"), (None, leak), (2, leak), (2, good), (3, fine), (4, good), (4, good)]
    docs = spark.createDataFrame([(i, t, "xx", None, len(t)) for i, t in rows], schema)
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def kept(stage, docs):
        return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)

    letters = [r for r in rows if r[1][0].isalpha()]
    assert kept(corpus_pipeline.keep_known_languages, docs) == sorted(letters, key=str)
    assert kept(corpus_pipeline.remove_leaks, docs) == sorted((r for r in rows if r[1] != leak), key=str)
    once = kept(corpus_pipeline.keep_one_of_each_group, docs.filter("doc_id IS NULL OR doc_id > 2"))
    assert once == sorted([(4, good), *(r for r in rows if r[0] is None)], key=str)


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(i, f"Menu\nstory {i}", "xx", "s", 9, i, "k") for i in range(20)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, unwanted int, row string")
    docs = docs.withColumns({c: docs["unwanted"] for c in ("_host", "_unwanted", "_kept", "kept", "host", "key", "of_host", "_unwanted_key")})
    for name, stage in corpus_pipeline.STAGES[1:3]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and found.filter("_host = unwanted AND key = doc_id AND row = 'k'").count() == 20


def test_one_full_copy_of_a_large_group_survives(spark):
    # Made-up texts: 60 exact copies, 60 copies that differ in a word, and 100 other pages of one source
    rng = np.random.default_rng(6)

    def story():
        return [" ".join("".join(rng.choice(list("abcdeiou"), 5)) for _ in range(40)) for _ in range(8)]

    exact, near, texts = "\n".join(story()), story(), []
    texts += [exact] * 60
    for i in range(60):
        lines = list(near)
        lines[i % 8] += f" word{i}"
        texts.append("\n".join(lines))
    texts += ["\n".join(["Menu", *story()]) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, "xx", "site", len(t)) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for stage in (corpus_pipeline.remove_boilerplate, corpus_pipeline.keep_one_of_each_group):
        docs = stage(spark, docs, "").checkpoint()
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert kept[0] == exact and kept[60] == texts[60]
    assert sorted(kept) == [0, 60, *range(120, 220)] and not any("Menu" in t for t in kept.values())
