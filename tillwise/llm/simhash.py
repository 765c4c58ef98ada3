"""Near-duplicate documents by SimHash and deletion-variant signatures.

Two 64-bit fingerprints that differ in at most ``d`` bits, cut into
``d // 2 + 1`` segments, have a segment in which they differ by one bit at most.
Every fingerprint is therefore indexed under each segment as it is, and under
each variant of the segment in which one bit is a wildcard.  Fingerprints that
meet under a key are compared in full, so no pair within the distance is lost.

Exact copies share a fingerprint, which is indexed once.  A key's fingerprints are
linked by a search that leaves each one as soon as it is reached, so a large
group of near copies gives a chain of links and never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.graph import connected_components
from tillwise.session import checkpoint_dir

BITS = 64
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``, ASCII letters in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    # With single spaces between the words, every shingle is a slice.
    data = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    size = min(shingle_words, len(words))
    starts = [0, *(spaces[:len(words) - size] + 1).tolist()]
    ends = [*spaces[size - 1:].tolist(), len(data)]
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), BLOCK):
        raw = b"".join([digest(data[a:b], SEED) for a, b in zip(starts[i:i + BLOCK], ends[i:i + BLOCK])])
        bits = np.unpackbits(np.frombuffer(raw, np.uint8)).reshape(-1, BITS)
        # 255 rows at most fit the sums of bytes
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id_col`` and ``simhash`` (the 64 bits as a signed long) of every row; null texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py() or b"", shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], names=[id_col, "simhash"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(compute, f"`{id_col}` {kind}, simhash bigint")


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """Shift and width of each segment."""
    edges = np.linspace(0, BITS, max_distance // 2 + 2).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]


def index_variants(prints: DataFrame, max_distance: int) -> DataFrame:
    """``key`` and ``simhash`` for each segment as it is and with each bit as a wildcard."""
    segments = _segments(max_distance)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                values = batch.column(0).slice(start, BLOCK).to_numpy().view(np.uint64)
                keys, number = [], 0
                for shift, width in segments:
                    segment = (values >> np.uint64(shift)) & np.uint64((1 << width) - 1)
                    for wildcard in [0, *(1 << i for i in range(width))]:
                        # Variants are told apart by a number in the bits above the segment
                        keys.append((segment & ~np.uint64(wildcard)) | np.uint64(number << 48 if width <= 48 else 0))
                        number += 1
                yield pa.record_batch({"key": np.concatenate(keys).view(np.int64), "simhash": np.tile(values, len(keys)).view(np.int64)})

    return prints.select("simhash").mapInArrow(expand, "key bigint, simhash bigint")


def _link(values: np.ndarray, max_distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what can be connected among ``values``, one at most for each value."""
    left, right = [], []
    reached, rest = values[:1], values[1:]
    while len(rest):
        if not len(reached):
            reached, rest = rest[:1], rest[1:]
            continue
        near = np.bitwise_count(rest ^ reached[0]) <= max_distance
        if near.any():
            found = rest[near]
            left.append(np.full(len(found), reached[0]))
            right.append(found)
            reached, rest = np.concatenate([reached[1:], found]), rest[~near]
        else:
            reached = reached[1:]
    return left, right


def _compare_groups(key: np.ndarray, value: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Links within the runs of equal keys; pairs of neighbours are compared at once, longer runs one by one."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(key)])
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= max_distance]
    left, right = [value[near]], [value[near + 1]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        a, b = _link(value[start:start + size], max_distance)
        left += a
        right += b
    return pa.record_batch({"a": np.concatenate(left).view(np.int64), "b": np.concatenate(right).view(np.int64)})


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all those within ``max_distance`` bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by key.  The last key of a batch may go on in the next.
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            key, value = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if cut or (waiting and len(key) and waiting[-1][0][-1] != key[0]):
                waiting.append((key[:cut], value[:cut]))
                yield _compare_groups(*map(np.concatenate, zip(*waiting)), max_distance)
                waiting = []
            if cut < len(key):
                waiting.append((key[cut:], value[cut:]))
        if waiting:
            yield _compare_groups(*map(np.concatenate, zip(*waiting)), max_distance)

    keyed = index_variants(prints, max_distance).repartition("key").sortWithinPartitions("key")
    return keyed.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``id_col``, ``simhash`` and ``component_id`` of every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_distance`` bits (below 64) are linked;
    ``component_id`` is the smallest id that a row reaches by links, itself
    included.  A text of fewer words than a shingle is one shingle; without words the
    fingerprint is 0, which links like any other.  Repeated rows fall in one component.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min(id_col).alias("_first")).checkpoint()
    found = connected_components(links(distinct, max_distance))
    # Only fingerprints with a link to another one are in a component of several.
    joined = distinct.join(found, distinct["simhash"] == found["node"]).select("simhash", "component", "_first")
    first = joined.groupBy(F.col("component").alias("_component")).agg(F.min("_first").alias("_least"))
    joined = joined.join(first, joined["component"] == first["_component"]).select("simhash", F.col("_least").alias("component_id"))
    alone = distinct.join(joined.select(F.col("simhash").alias("_linked")), F.col("simhash") == F.col("_linked"), "left_anti")
    groups = joined.unionByName(alone.select("simhash", F.col("_first").alias("component_id"))).withColumnRenamed("simhash", "_simhash")
    return prints.join(groups, prints["simhash"] == groups["_simhash"]).select(id_col, "simhash", "component_id")
