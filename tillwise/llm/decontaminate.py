"""Search for benchmark passages in documents by q-gram lemma filtering.

A passage of m bytes with at most k edits shares at least ``m + 1 - q (k + 1)``
of its q-grams with the place where it stands, all within k + 1 neighbouring
diagonals (document position minus passage position).  Shared q-grams are
counted in overlapping bands of diagonals; bands that reach the bound are
aligned with the passage, and only an alignment within k edits is a leak.

Long items are searched whole and in overlapping parts, so that a document with a
good piece of one is found too.  Short items have to stand there literally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwise.llm.common import new_folder

Q = 8  # a q-gram is one 64-bit integer
BLOCK = 1 << 20
TABLE_BITS = 22
# A q-gram that a passage repeats more often says little about where it stands.
MAX_REPEATS = 4
PART, PART_STEP = 160, 40
# Case and ASCII punctuation don't count.  One byte stays one byte, so positions hold.
_FOLD = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def _grams(data: bytes) -> np.ndarray:
    return np.ndarray((max(len(data) - Q + 1, 0),), "<u8", data, strides=(1,)).copy() if len(data) >= Q else np.array([], "<u8")


def _cell(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.intp)


def align(passage: bytes, data: bytes, first: int, diagonals: int, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``passage`` into a part of ``data``, and where the part ends.

    Only alignments on the ``diagonals`` from ``first`` on are looked at; None if they all need more than ``budget`` edits.
    """
    at = data.find(passage, max(first, 0), max(first + diagonals + len(passage), 0))
    if at >= 0:
        return 0, at + len(passage)
    # Before and after the data stands a byte that equals none.
    text = np.full(len(passage) + diagonals, -1, np.int16)
    low, high = max(first, 0), min(first + len(text), len(data))
    text[low - first:max(high, low) - first] = np.frombuffer(data, np.uint8)[low:high]
    steps, edits = np.arange(diagonals), np.zeros(diagonals, np.int64)
    for i, byte in enumerate(passage):
        best = edits + (text[i:i + diagonals] != byte)
        best[:-1] = np.minimum(best[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(best - steps) + steps
        if edits.min() > budget:
            return None
    ends = first + len(passage) + steps
    edits = np.where((ends >= 0) & (ends <= len(data)), edits, budget + 1)
    least = int(edits.argmin())
    return (int(edits[least]), int(ends[least])) if edits[least] <= budget else None


class PassageIndex:
    """The q-grams of a set of items and of their parts, with what each needs to count as found."""

    def __init__(self, items: list[bytes], max_edit_rate: float, literal_below: int):
        parts = [(i, t[min(a, len(t) - PART):][:PART]) for i, t in enumerate(items) if len(t) >= PART + 2 * PART_STEP
                 for a in range(0, len(t) - PART + PART_STEP, PART_STEP)]
        self.item = [*range(len(items)), *(i for i, _ in parts)]
        self.items = len(items)
        self.passages = [*items, *(t for _, t in parts)]
        grams, places = [], []
        for passage in self.passages:
            found = _grams(passage)
            _, which, count = np.unique(found, return_inverse=True, return_counts=True)
            # Blanks alone, such as an indented line or a row of dashes, say nothing at all.
            telling = np.flatnonzero((count[which] <= MAX_REPEATS) & (found != _grams(b" " * Q)[0]))
            grams.append(found[telling])
            places.append(telling)
        lengths = np.array([len(p) for p in self.passages], np.int64)
        shared = np.array([len(g) for g in grams], np.int64)
        # An edit changes Q of the q-grams at most.  Passages that mostly repeat themselves may have fewer edits.
        budget = np.where(lengths < literal_below, 0, (lengths * max_edit_rate).astype(np.int64))
        self.budget = np.minimum(budget, np.maximum(shared - 1, 0) // Q)
        self.needed = np.maximum(shared - Q * self.budget, 1)
        # Those that do nothing else are few, and are looked up as they are.
        self.repeating = [i for i in range(len(items)) if not shared[i] and items[i].strip()]
        gram = np.concatenate([*grams, np.array([], "<u8")])
        order = np.argsort(gram, kind="stable")
        self.owner = np.repeat(np.arange(len(self.passages)), shared)[order]
        self.place = np.concatenate([*places, np.array([], int)])[order].astype(np.int64)
        self.gram, self.first, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.longest = int(lengths.max(initial=0))
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[_cell(self.gram)] = True

    def bands(self, data: bytes) -> list[tuple[int, int]]:
        """Passage and first diagonal of each band of ``data`` with enough shared q-grams."""
        grams = _grams(data)
        at = np.flatnonzero(self.known[_cell(grams)])
        if not len(at) or not len(self.gram):
            return []
        grams = grams[at]
        known = np.minimum(np.searchsorted(self.gram, grams), len(self.gram) - 1)
        same = self.gram[known] == grams
        at, known = at[same], known[same]
        n = self.count[known]
        if n.sum() < self.needed.min(initial=1):
            return []
        entry = np.repeat(self.first[known] - n.cumsum() + n, n) + np.arange(n.sum())
        owner = self.owner[entry]
        # A band is two strips of k + 1 diagonals; strips are counted once and added in pairs.
        strip = (np.repeat(at, n) - self.place[entry] + self.longest) // (self.budget[owner] + 1)
        key, shared = np.unique((owner << 40) | strip, return_counts=True)
        joined = np.append(np.where(key[1:] == key[:-1] + 1, shared[1:], 0), 0)  # what the next strip adds
        needed = self.needed[key >> 40]
        # The band before a strip matters where no strip with a count starts it.
        starts = np.concatenate([key[shared + joined >= needed], key[shared >= needed] - 1])
        return [(k >> 40, (k & ((1 << 40) - 1)) * (int(self.budget[k >> 40]) + 1) - self.longest) for k in np.unique(starts).tolist()]

    def search(self, data: bytes) -> dict[int, tuple[int, int, bool]]:
        """The items that stand in ``data``: fewest edits, the end of that place, and whether it is the whole item."""
        found: dict[int, tuple[int, int, bool]] = {}
        for item in self.repeating:
            if (at := data.find(self.passages[item])) >= 0:
                found[item] = 0, at + len(self.passages[item]), True
        overlap = 2 * (self.longest + Q)
        for start in range(0, len(data), BLOCK):
            offset = max(start - overlap, 0)
            part = data[offset:start + BLOCK]
            for owner, diagonal in self.bands(part):  # whole items come first
                item, whole = self.item[owner], owner < self.items
                if not whole and item in found:
                    continue
                budget = int(self.budget[owner])
                hit = align(self.passages[owner], part, diagonal - budget, 4 * budget + 2, budget)
                if hit and (item not in found or whole > found[item][2] or hit[0] < found[item][0]):
                    found[item] = hit[0], offset + hit[1], whole
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", max_edit_rate: float = 0.08,
               min_length: int = 24, literal_below: int = 48, max_index_bytes: int = 4_000_000) -> DataFrame:
    """One row per document and benchmark item that stands in it within the edit budget.

    ``id_col``, ``item_col``, ``edits`` (0 for a literal copy), ``end_byte``,
    where the best place ends in the UTF-8 text, and ``whole``, false if only a part of the item stands there.  Case and ASCII punctuation
    don't count.  An item may differ in ``max_edit_rate`` of its bytes, one below ``literal_below`` bytes in none.  Any piece of
    ``PART + PART_STEP`` bytes of a longer item is found.  Items
    below ``min_length`` bytes are ordinary phrases that prove no leak, and like null texts are left out.
    Repeated documents or items give repeated rows.  Texts of any length are searched block by block.

    The items are searched in blocks of ``max_index_bytes``: only a block's passages are sent to the
    executors at a time, so a large benchmark takes more passes and no more memory.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    items = items.filter(F.length("text") >= min_length)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / max_index_bytes))
    kind, item_kind = (f.schema[c].dataType.simpleString() for f, c in ((docs, id_col), (benchmark, item_col)))
    schema = f"`{id_col}` {kind}, `{item_col}` {item_kind}, edits int, end_byte bigint, whole boolean"
    folder = new_folder(spark, "leaks") if blocks > 1 else None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = _search(docs, [r["item"] for r in rows], [bytes(r["text"]) for r in rows], id_col, item_col, text_col, (max_edit_rate, literal_below), schema)
        if folder is None:
            return found
        found.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _search(docs: DataFrame, ids: list, texts: list[bytes], id_col: str, item_col: str, text_col: str,
            limits: tuple[float, int], schema: str) -> DataFrame:
    names = [id_col, item_col, "edits", "end_byte", "whole"]
    arrow_type = to_arrow_type(StructType.fromDDL(schema)[item_col].dataType)
    index = PassageIndex([t.translate(_FOLD) for t in texts], *limits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, owner, *found) for i, text in enumerate(batch.column(1)) if text.is_valid and ids
                    for owner, found in sorted(index.search(text.as_py().translate(_FOLD)).items())]
            place, owner, edits, end, whole = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.record_batch([batch.column(0).take(pa.array(place, pa.int64())), pa.array([ids[o] for o in owner], arrow_type),
                                   pa.array(edits, pa.int32()), pa.array(end, pa.int64()), pa.array(whole, pa.bool_())], names=names)

    return docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text")).mapInArrow(search, schema)
