"""Language identification by prediction by partial matching (PPM).

Each language gets a variable-order byte context tree: the contexts of up to
``order`` bytes that its training text shows often enough, with the counts of
the bytes that follow them.  A byte never seen in a context is coded by an
escape to the next shorter context, whose remaining bytes share the escape's
probability, so each context holds a proper distribution.  The counts are frozen after training:
the cost of every byte in every context is worked out once, and a text's exact
code length in a language is a sum of table look-ups.  The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BLOCK = 1 << 18
# Bytes below 0x80 that are no letter carry no language; they all count as a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def _bytes_of(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(_FOLD)


@dataclass(frozen=True)
class ContextTree:
    """A frozen PPM model; ``child`` and ``cost`` are flat tables of one row per context.

    ``child[row + older byte]`` is the row of the context that is one byte longer.
    Where the tree ends, it leads to a copy of the row that has no way on.
    """

    symbols: bytes  # for each byte its column
    width: int
    child: np.ndarray
    cost: np.ndarray
    order: int

    def code_length(self, data: bytes) -> float:
        """Bits that the model needs for ``data``; blocks of it are coded in constant memory."""
        data = b" " * self.order + data
        total = 0.0
        for start in range(self.order, len(data), BLOCK):
            part = data[start - self.order:start + BLOCK].translate(self.symbols)
            columns = np.frombuffer(part, np.uint8).astype(np.intp)
            n = len(columns) - self.order
            row = np.zeros(n, np.intp)
            for back in range(1, self.order + 1):
                row += columns[self.order - back:self.order - back + n]
                row = self.child.take(row)
            row += columns[self.order:]
            total += float(self.cost.take(row).sum(dtype=np.float64))
        return total


def build_tree(grams: np.ndarray, counts: np.ndarray, order: int, min_count: int) -> ContextTree:
    """Tree from counted byte strings of length ``order + 1`` (packed big-endian into integers).

    A context becomes a node if it occurs at least ``min_count`` times.
    """
    seen = np.unique(np.concatenate([(grams >> (8 * i)) & 255 for i in range(order + 1)]))
    width = len(seen) + 1  # the last column stands for any one byte that was never seen
    column = np.full(256, width - 1)
    column[seen] = np.arange(width - 1)
    following = column[grams & 255]
    context = np.zeros(len(grams), np.int64)
    codes = np.zeros(1, np.int64)
    # Above the root, every byte is as likely as any other.
    shorter = np.full((1, width), 1 / 256)
    levels: list[np.ndarray] = []
    links: list[tuple[np.ndarray, np.ndarray]] = []
    first = before = 0
    for depth in range(order + 1):
        if depth:
            scale = width ** (depth - 1)
            context += column[(grams >> (8 * depth)) & 255] * scale
            found, place = np.unique(context, return_inverse=True)
            kept = np.bincount(place, counts, len(found)) >= min_count
            parent = np.searchsorted(codes, found[kept] % scale)
            links.append((before + parent, found[kept] // scale))
            shorter, codes = levels[-1][parent], found[kept]
            row = np.where(kept, kept.cumsum() - 1, -1)[place]
        else:
            row = np.zeros(len(grams), np.int64)
        n = np.bincount(row[row >= 0] * width + following[row >= 0], counts[row >= 0], len(codes) * width).reshape(-1, width)
        known = n > 0
        whole = np.maximum(n.sum(axis=1) + known.sum(axis=1), 1)[:, None]
        # The escape's share goes to the bytes that this context doesn't know, as the shorter one weighs them.
        left = np.maximum(1 - (shorter * known).sum(axis=1), 1e-12)[:, None]
        escape = np.where(known.any(axis=1), known.sum(axis=1), 1)[:, None] / whole
        levels.append(np.where(known, n / whole, shorter * escape / left))
        before, first = first, first + len(codes)
    size = first
    child = np.repeat((np.arange(2 * size) % size + size) * width, width).reshape(2 * size, width)
    start = 1
    for parent, older in links:
        child[parent, older] = (start + np.arange(len(parent))) * width
        start += len(parent)
    cost = -np.log2(np.maximum(np.concatenate(levels), 1e-30)).astype(np.float32).ravel()
    return ContextTree(bytes(column.astype(np.uint8)), width, child.ravel(), np.concatenate([cost, cost]), order)


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """Counts of all byte strings of length ``order + 1`` by language; in: ``lang``, ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
            for lang, part in frame.groupby("lang"):
                data = np.frombuffer((b" " * order).join([b"", *map(_bytes_of, part["text"])]), np.uint8).astype(np.int64)
                gram = np.zeros(max(len(data) - order, 0), np.int64)
                for i in range(order + 1):
                    gram = (gram << 8) | data[i:i + len(gram)]
                found, n = np.unique(gram, return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "gram": found, "n": n.astype(np.int64)})

    return (texts.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def train_language_models(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                          order: int = 3, rows_per_language: int = 2000, min_count: int = 200,
                          ) -> dict[str, ContextTree]:
    """One context tree per language of ``labelled``; rows without a language or text are left out.

    About ``rows_per_language`` whole texts of each language are used, chosen by
    a hash of the id, so a repeated run learns the same.  The sample bounds what
    reaches the driver: at most one row for each distinct byte string of its texts.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
    # pmod of the hash: a number from 0 to 1 that depends on the id alone
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    grams = count_grams(rows.filter(chance < share[F.col("lang")]), order).toPandas()
    return {lang: build_tree(part["gram"].to_numpy(), part["n"].to_numpy(), order, min_count)
            for lang, part in sorted(grams.groupby("lang"))}


def identify_language(docs: DataFrame, models: dict[str, ContextTree], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` and ``bits_per_byte`` of every row of ``docs``.

    ``score`` is the language's share of the evidence, 0 to 1: how much likelier
    it makes the text than the other languages do.  A text that is null or has no letter
    gets ``und``, score 0 and null bits; so does every text when ``models`` is empty.  Ties go
    to the language first in the alphabet.  Repeated rows give repeated results.
    """
    langs = sorted(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rates = [], [], []
            for text in batch.column(1).to_pylist():
                if text is None or not langs:
                    names.append(UNDETERMINED), scores.append(0.0), rates.append(None)
                    continue
                data = _bytes_of(text)
                bits = np.array([models[lang].code_length(data) for lang in langs])
                best = int(bits.argmin())
                names.append(langs[best])
                scores.append(float(1.0 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
                rates.append(float(bits[best] / max(len(data), 1)))
            yield pa.record_batch([batch.column(0), pa.array(names), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())],
                                  names=[id_col, "lang_pred", "score", "bits_per_byte"])

    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    rows = docs.select(F.col(id_col), text.alias("_text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_col}` {kind}, lang_pred string, score double, bits_per_byte double")
