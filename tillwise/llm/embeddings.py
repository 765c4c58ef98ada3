"""Near-duplicate vectors by p-stable hashing.

A vector of length 1 is projected on random Gaussian directions, and each
projection is cut into steps of one width.  The steps of several projections
make a bucket; near vectors fall in one bucket of at least one of the tables with a
probability that ``miss_probability`` states.  All vectors that share a bucket
are compared by their exact cosine.  The number of projections in a bucket grows with the
logarithm of the vectors and the number of tables follows it, so a vector meets about as many
unrelated ones in a table of a billion vectors as in one of a thousand.

Equal vectors are hashed once.  Buckets above ``GROUP`` vectors are split into groups, and each pair of
groups is compared in a task of its own.  What leaves a task is a count of links and
one neighbour for each vector, never a pair for each link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.graph import connected_components
from tillwise.session import checkpoint_dir

MIN_HASHES = 8
MAX_MISS = 2e-5
WIDTH = 2.0
GROUP = 512


def same_step(cosine: float, width: float = WIDTH) -> float:
    """Chance that one projection puts two vectors of this cosine in the same step."""
    distance = math.sqrt(max(2 - 2 * cosine, 1e-18))
    r = width / distance
    outside = math.erfc(r / math.sqrt(2)) / 2
    return 1 - 2 * outside - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def miss_probability(cosine: float, tables: int, hashes: int) -> float:
    """Chance that two vectors of this cosine share no bucket."""
    return (1 - same_step(cosine) ** hashes) ** tables


def plan_tables(vectors: int, min_cosine: float) -> tuple[int, int]:
    """Number of tables, and of projections in each, for so many vectors of one label.

    A bucket holds about ``GROUP`` unrelated vectors at most, and a pair at
    ``min_cosine`` is missed with a probability of at most ``MAX_MISS``.
    """
    wanted = math.log(max(vectors / GROUP, 1)) / -math.log(same_step(0.0))
    hashes = max(MIN_HASHES, math.ceil(wanted))
    return math.ceil(math.log(MAX_MISS) / math.log1p(-min(same_step(min_cosine) ** hashes, 1 - 1e-9))), hashes


def bucket_keys(unit: np.ndarray, tables: int, hashes: int, seed: int = 7) -> np.ndarray:
    """The bucket of a vector of length 1 in each table, as a hash of its steps."""
    directions, offsets, mix = _directions(len(unit), tables * hashes, seed)
    steps = np.floor(unit @ directions / WIDTH + offsets).astype(np.int64)
    keys = (steps * mix).reshape(tables, hashes).sum(axis=1)
    return (keys ^ (keys >> 31)).astype(np.int32)


@lru_cache(maxsize=8)
def _directions(dimensions: int, n: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng([seed, dimensions])
    return random.standard_normal((dimensions, n)), random.random(n), random.integers(1, 1 << 62, n) | 1


def _unit(vector: pa.Scalar) -> np.ndarray:
    values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
    values = values / np.abs(values).max()  # so that no square overflows
    return values / np.linalg.norm(values)


def compare_group(ids: np.ndarray, copies: np.ndarray, side: np.ndarray, table: int, keys: np.ndarray, unit: np.ndarray,
                  min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each vector of a bucket, and the smallest id that it reaches by them (or its own).

    A pair that shares the bucket of an earlier table is left to that one, so no link counts twice.
    With two groups (``side`` 0 and 1) only pairs across them count.
    """
    near = unit @ unit.T >= min_cosine
    np.fill_diagonal(near, False)
    if side.any():
        near &= side[:, None] != side[None, :]
    a, b = np.nonzero(near)
    first = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    a, b = a[first], b[first]
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
    return np.bincount(a, copies[b], len(ids)).astype(np.int64), least


def _buckets(vectors: DataFrame, tables: int, hashes: int) -> DataFrame:
    """A row for each vector and table: ``table`` and ``key`` beside the columns of ``vectors``, of which ``vector`` is the last."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [bucket_keys(_unit(v), tables, hashes).tolist() for v in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int32()))], names=[*batch.schema.names, "keys"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    hashed = vectors.mapInArrow(hash_vectors, f"{schema}, keys array<int>")
    return hashed.select("*", F.posexplode("keys").alias("table", "key"))


def _compare(buckets: DataFrame, min_cosine: float) -> DataFrame:
    """``rep``, ``links`` and ``least`` for the vectors of each bucket."""
    bucket = ["label", "dimensions", "table", "key"]
    sizes = buckets.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    rows = buckets.join(sizes, bucket)
    groups = F.ceil(F.col("size") / GROUP).cast("int")
    own = F.pmod(F.xxhash64("rep"), groups).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), groups - 1)))
    rows = rows.select(F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("task"), *bucket,
                       F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       (F.col("own") > F.col("other")).cast("int").alias("side"), "rep", "copies", "keys", "vector")
    order = ["task", *bucket, "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None  # the last group of a batch may go on in the next
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            starts = _starts(table, order)
            for a, b in zip(starts, starts[1:]):
                yield from _links_of(table.slice(a, b - a), min_cosine)
            waiting = table.slice(starts[-1]) if starts else None
        if waiting is not None:
            yield from _links_of(waiting, min_cosine)

    kind = buckets.schema["rep"].dataType.simpleString()
    return (rows.repartition("task").sortWithinPartitions(*order)
            .mapInArrow(compare, f"rep {kind}, links bigint, least {kind}"))


def _starts(table: pa.Table, order: list[str]) -> list[int]:
    """Where the runs of rows that are equal in ``order`` begin."""
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for name in order:
        values = table[name].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed).tolist()


def _links_of(group: pa.Table, min_cosine: float) -> Iterator[pa.RecordBatch]:
    if group.num_rows < 2:
        return
    ids, copies, side = (group[c].to_numpy() for c in ("rep", "copies", "side"))
    keys = np.array(group["keys"].to_pylist())
    unit = np.array([_unit(v) for v in group["vector"]])
    links, least = compare_group(ids, copies, side, group["table"][0].as_py(), keys, unit, min_cosine)
    found = links > 0
    if found.any():
        yield pa.record_batch({"rep": ids[found], "links": links[found], "least": least[found]})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 min_cosine: float = 0.98) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Vectors of the same label whose cosine, in double precision, is at least ``min_cosine`` are linked.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the row that has it.  Nothing links with a null
    label, or with a vector that is null, empty, zero, of another length or holds a null or
    non-finite component.  Ids are whole numbers; rows that repeat one count as copies of one another if they are alike.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    # Two hashes of 96 bits together stand for the vector, which is shuffled once here.
    rows = rows.select("id", "label", "sound", "vector", F.xxhash64("vector").alias("h1"), F.hash("vector").alias("h2"))
    distinct = (rows.filter("sound").groupBy("label", "h1", "h2")
                .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).checkpoint())
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    buckets = _buckets(distinct.select("rep", "copies", "label", F.size("vector").alias("dimensions"), "vector"), *plan_tables(largest, min_cosine))
    found = _compare(buckets, min_cosine).checkpoint()
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("rep", "least")).withColumnsRenamed({"node": "rep"})
    known = (distinct.select("label", "h1", "h2", "rep", "copies").join(links, "rep", "left").join(groups, "rep", "left")
             .select(F.col("label").alias("_label"), F.col("h1").alias("_h1"), F.col("h2").alias("_h2"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    same = F.col("sound") & (F.col("label") == F.col("_label")) & (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2"))
    out = rows.drop("vector").join(known, same, "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id"),
                      (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
