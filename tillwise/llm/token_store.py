"""Token ids in directly addressable codes (DAC).

An id is cut into chunks of eight bits, the lowest first.  Level 0 holds the first chunk of
every id, level 1 the second chunk of those that need one, and so on.  For each
level but the last a bitmap tells which ids go on, and a rank directory counts the
set bits before each block of the bitmap.  So the chunks of any token are found by
its position and no block is decoded for it.

A store is a Parquet table of shards, each the codes of successive documents
with the position at which each starts, in ascending order of the document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.encoder import text_encoder

RANK_BLOCK = 512
TOKENS_PER_SHARD = 1_000_000
END_ID = 2


@dataclass(frozen=True)
class Codes:
    """The levels of one shard: chunks, bitmap and rank directory."""

    chunks: list[np.ndarray]
    more: list[np.ndarray]
    rank: list[np.ndarray]

    @classmethod
    def pack(cls, ids: np.ndarray) -> Codes:
        chunks, more, rank = [], [], []
        rest = ids.astype("<u4")
        while True:
            chunks.append((rest & 255).astype(np.uint8))
            goes_on = rest > 255
            if not goes_on.any():
                return cls(chunks, more, rank)
            bits = np.packbits(goes_on, bitorder="little")
            blocks = np.add.reduceat(goes_on, np.arange(0, len(goes_on), RANK_BLOCK), dtype=np.int64)
            more.append(bits)
            rank.append((blocks.cumsum() - blocks).astype("<u4"))
            rest = rest[goes_on] >> 8

    def ones_before(self, level: int, at: int) -> int:
        block = at // RANK_BLOCK
        if block >= len(self.rank[level]):  # one past the last full block
            block -= 1
        bits = self.more[level][block * RANK_BLOCK // 8:(at + 7) // 8].copy()
        if at % 8 and len(bits):
            bits[-1] &= (1 << at % 8) - 1
        return int(self.rank[level][block]) + int(np.bitwise_count(bits).sum())

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop``, read from their own chunks alone."""
        out = self.chunks[0][start:stop].astype("<u4")
        where = np.arange(stop - start)
        for level in range(len(self.more)):
            if not len(where):
                break
            first = start // 8
            bits = np.unpackbits(self.more[level][first:(stop + 7) // 8], bitorder="little")[start - first * 8:stop - first * 8]
            where = where[bits.view(bool)]
            start = self.ones_before(level, start)
            stop = start + len(where)
            out[where] |= self.chunks[level + 1][start:stop].astype("<u4") << np.uint32(8 * (level + 1))
        return out


def write_store(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end each with ``END_ID`` and write the ids to a new store at ``path``.

    A null text counts as empty.  Documents come in ascending order of their id, null ids first; rows that
    repeat an id are all written, in any order.  An empty table gives an empty store.
    """
    def shard(part: int, before: int, ids: list, tokens: list[np.ndarray]) -> dict:
        codes = Codes.pack(np.concatenate(tokens))
        starts = np.cumsum([0, *map(len, tokens)])
        return {"part": part, "before": before, "n_tokens": int(starts[-1]), "doc_ids": ids, "starts": starts.tolist(),
                "chunks": [c.tobytes() for c in codes.chunks], "more": [c.tobytes() for c in codes.more], "rank": [c.tobytes() for c in codes.rank]}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        before, ids, tokens, size = 0, [], [], 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(name)
                tokens.append(np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)))
                size += len(tokens[-1])
                if size >= TOKENS_PER_SHARD:
                    yield pa.RecordBatch.from_pylist([shard(part, before, ids, tokens)], schema)
                    before, ids, tokens, size = before + size, [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([shard(part, before, ids, tokens)], schema)

    kind = docs.schema[id_col].dataType
    ddl = (f"part int, before bigint, n_tokens bigint, doc_ids array<{kind.simpleString()}>, starts array<bigint>, "
           "chunks array<binary>, more array<binary>, rank array<binary>")
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Range partitions keep the order of the ids across tasks, and the parts are numbered by it.
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, ddl).write.parquet(path)


def read_store(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``tokens`` of each document of a store.

    ``tokens`` are the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    # One row for each part that was written, whatever its size.
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    ends = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    offset = {r["part"]: start for r, start in zip(sizes, ends)}

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, ids, starts, *levels = (batch.column(i)[row] for i in range(batch.num_columns))
                chunks, more, rank = ([np.frombuffer(x, kind) for x in level.as_py()] for level, kind in zip(levels, (np.uint8, np.uint8, "<u4")))
                codes, at = Codes(chunks, more, rank), np.array(starts.as_py())
                first = offset[part.as_py()] + before.as_py()
                for i in range(0, len(at) - 1, 1000):
                    pairs = list(zip(at[i:i + 1000].tolist(), at[i + 1:i + 1001].tolist()))
                    tokens = [codes.read(a, b).tobytes() for a, b in pairs]
                    yield pa.record_batch([ids.values.slice(i, len(pairs)), pa.array([first + a for a, _ in pairs], pa.int64()),
                                           pa.array([b - a for a, b in pairs], pa.int64()), pa.array(tokens, pa.binary())],
                                          names=[id_col, "start", "n_tokens", "tokens"])

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return (shards.select("part", "before", "doc_ids", "starts", "chunks", "more", "rank")
            .mapInArrow(unpack, f"`{id_col}` {kind}, start bigint, n_tokens bigint, tokens binary"))
