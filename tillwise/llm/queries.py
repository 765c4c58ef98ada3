"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, base_dir)``, works on every row of its table and
returns a compact result: decisions, counts and digests instead of texts.
"""

from __future__ import annotations

import os
import secrets
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe, token_store
from tillwise.llm.boilerplate import drop_boilerplate
from tillwise.llm.common import MAX_BROADCAST_IDS, crc32_fold, new_folder, read_documents
from tillwise.llm.decontaminate import find_leaks
from tillwise.llm.embeddings import near_vectors
from tillwise.llm.language import identify_language, train_language_models
from tillwise.llm.packing import pack_documents
from tillwise.llm.pseudonyms import pseudonymise_documents
from tillwise.llm.secret_scan import ENTROPY, find_secrets
from tillwise.llm.simhash import near_duplicates
from tillwise.llm.toxicity import score_toxicity, train_toxicity
from tillwise.operators.sizing import bounded_broadcast

VOCABULARY = "byte_bpe_50k.json"
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TOXIC_FROM = 0.3
SEQUENCE_IDS = 1024
SEPARATOR_ID = 0
#: The session setting that holds the secret key of the pseudonyms, in hexadecimal.
KEY_SETTING = "spark.tillwise.pseudonymKey"


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; one document in five is held out from training."""
    docs = read_documents(spark, base_dir)
    held_out = crc32_fold("doc_id", 5) == 0
    models = train_language_models(docs.filter(~held_out))
    return identify_language(docs, models).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the passage and its edits."""
    return find_leaks(read_documents(spark, base_dir), read_documents(spark, base_dir, "benchmark"))


def document_pseudonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    Without a key in the session's settings a new one is drawn for this run and kept nowhere:
    equal values are linked within the result, and nobody can trace them back.
    """
    key = spark.conf.get(KEY_SETTING, None)
    return pseudonymise_documents(read_documents(spark, base_dir), bytes.fromhex(key) if key else secrets.token_bytes(32))


def document_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens stand in a token store written from all documents, with their checksum."""
    path = new_folder(spark, "token-store")
    token_store.write_store(read_documents(spark, base_dir), path, vocabulary_path())

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(x.as_buffer()) for x in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_store.read_store(spark, path).mapInArrow(check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences, with the checksum of its ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, start, doc_tokens, sequence, offset, ids = batch.columns
            ends, raw = ids.offsets.to_numpy(), memoryview(ids.values.to_numpy()).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            length = pa.array(np.diff(ends), pa.int64())
            yield pa.record_batch([doc_id, start, length, pa.array(sums, pa.int64()), doc_tokens, sequence, offset], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    pieces = pack_documents(read_documents(spark, base_dir), vocabulary_path(), SEPARATOR_ID, SEQUENCE_IDS)
    return pieces.mapInArrow(check, ", ".join(f"{c} bigint" for c in names))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of those of known form, and all spans."""
    found = find_secrets(read_documents(spark, base_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != ENTROPY)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary_path()
    tokens = bpe.decode_tokens(bpe.encode_texts(read_documents(spark, base_dir), path), path)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return tokens.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; one labelled document in four is held out from training."""
    docs, labels = read_documents(spark, base_dir), read_documents(spark, base_dir, "labels")
    held_out = crc32_fold("doc_id", 4) == 2
    labels = bounded_broadcast(labels.select("doc_id", "toxic"), MAX_BROADCAST_IDS)  # spares the texts a shuffle
    labelled = docs.filter(~held_out).select("doc_id", "text").join(labels, "doc_id")
    scores = score_toxicity(docs, train_toxicity(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings of one label."""
    return near_vectors(read_documents(spark, base_dir, "embeddings"))


def document_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return drop_boilerplate(read_documents(spark, base_dir)).select("doc_id", "text", "lines_dropped")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = near_duplicates(read_documents(spark, base_dir), shingle_words=SHINGLE_WORDS, max_distance=MAX_DISTANCE)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
