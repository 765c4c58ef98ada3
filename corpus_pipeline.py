"""From raw documents to training tokens.

``STAGES`` lists the stages in their order.  Each takes ``(spark, docs, base_dir)``,
works on what the stage before kept, and is written as Parquet before the next one reads it.
All but the last return the columns of ``documents``.  Rows are told apart by their id and text, so null and
repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.boilerplate import drop_boilerplate
from tillwise.llm.bpe import encode_texts
from tillwise.llm.common import drop_rows, new_folder, read_documents, row_key
from tillwise.llm.decontaminate import find_leaks
from tillwise.llm.language import UNDETERMINED, identify_language, train_language_models
from tillwise.llm.queries import MAX_DISTANCE, SHINGLE_WORDS, vocabulary_path
from tillwise.llm.simhash import near_duplicates

# Below this share of the evidence no language stands out.
MIN_LANGUAGE_SCORE = 0.5


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(docs).alias("key"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; null texts, those without letters and those with no clear language go."""
    found = identify_language(_keyed(docs), train_language_models(docs), id_col="key")
    unclear = found.filter((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SCORE))
    return drop_rows(docs, unclear.select("key"), row_key(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages; a null text stays null."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; null texts count as empty ones."""
    found = near_duplicates(_keyed(docs), id_col="key", shingle_words=SHINGLE_WORDS, max_distance=MAX_DISTANCE)
    kept = drop_rows(docs, found.filter("key != component_id").select("key"), row_key(docs))
    repeated = found.filter("key = component_id").groupBy("key").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("key").checkpoint()
    if repeated.isEmpty():
        return kept
    # Rows that repeat both id and text share a key; one of them stays.
    once = docs.join(repeated, row_key(docs) == repeated["key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return drop_rows(kept, repeated, row_key(kept)).unionByName(once)


def remove_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no passage of the benchmark; null texts contain none."""
    return drop_rows(docs, find_leaks(_keyed(docs), read_documents(spark, base_dir, "benchmark"), id_col="key").select("key"), row_key(docs))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``text``, decoded from the ids, of every document; a null text counts as empty."""
    tokens = encode_texts(docs, vocabulary_path(), decoded_col="text")
    return tokens.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "text")


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what a stage returns is written to the shared checkpoint folder."""
    docs = read_documents(spark, base_dir)
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
