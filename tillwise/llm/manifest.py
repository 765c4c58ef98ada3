"""Merkle manifest of a dataset: a hash of every row, one root for all, and a proof for each row.

Rows are leaves.  In each group (a source, say) every ``FANOUT`` successive nodes are hashed into
their parent until one is left, and the same is done with the groups' roots.  Who knows the root can
check one row with its proof alone, the nodes beside its way up.

The nodes of a tree are cut into aligned blocks.  A block keeps each of its levels as one string
of hashes, so a node's siblings and the input of its parent are substrings of
fixed width.  The blocks' roots are the next nodes, cut into blocks again.  A block
has at most ``BLOCK`` nodes, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import ordered_positions
from tillwise.operators.sizing import bounded_broadcast
from tillwise.session import checkpoint_dir

HASH = 64  # hexadecimal digits
FANOUT = 16
RUN = FANOUT * HASH
BLOCK = FANOUT * FANOUT  # two levels in one block
# A group's way to the root is up to a few KB.
MAX_BROADCAST_GROUPS = 10_000
NO_SIBLINGS = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_hash(values: Sequence[Column]) -> Column:
    """Hash of a row: each value as its UTF-8 length, a colon and its text, a null as a dash."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*map(framed, values)))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, s: digest(F.concat(s["left"], node, s["right"])))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _parents(level: Column) -> Column:
    """The next level: the hash of each run of ``FANOUT`` nodes."""
    def hash_runs(nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(nodes), F.lit(RUN))
        return F.array_join(F.transform(starts, lambda at: digest(F.substring(nodes, at, F.lit(RUN)))), "")

    return _bind(level, hash_runs)


def _siblings(level: Column, node: Column) -> Column:
    """What stands before and after a node in its run."""
    def around(run: Column) -> Column:
        at = (node % FANOUT) * HASH
        return F.struct(F.substring(run, F.lit(1), at).alias("left"), F.substring(run, at + HASH + 1, F.lit(RUN)).alias("right"))

    return _bind(F.substring(level, (node - node % FANOUT) * HASH + 1, F.lit(RUN)), around)


def _rise(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of ``nodes`` (``tree``, ``place`` from 0, ``hash``, ``item``), then those of the blocks' roots, up to one block a tree.

    A block has ``nodes`` (number in the whole tree), ``items``, its two lower levels and its ``top``.
    """
    rounds: list[DataFrame] = []
    while not rounds or not nodes.isEmpty():
        sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes"))
        rows = F.array_sort(F.collect_list(F.struct("place", "hash", "item")))
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(rows.alias("rows"))
        blocks = blocks.join(bounded_broadcast(sizes, MAX_BROADCAST_GROUPS), "tree")
        blocks = blocks.select("tree", "block", "nodes", F.col("rows")["item"].alias("items"), F.array_join(F.col("rows")["hash"], "").alias("level0"))
        blocks = blocks.withColumn("level1", F.when(F.col("nodes") > 1, _parents(F.col("level0"))).otherwise(F.col("level0")))
        blocks = blocks.withColumn("top", F.when(F.col("nodes") > FANOUT, _parents(F.col("level1"))).otherwise(F.col("level1"))).checkpoint()
        rounds.append(blocks)
        nodes = blocks.filter(F.col("nodes") > BLOCK).select("tree", F.col("block").alias("place"), F.col("top").alias("hash"), F.col("block").alias("item"))
    return rounds


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root`` of every tree: the top of the round in which it has one block."""
    found = [blocks.filter(F.col("nodes") <= BLOCK).select("tree", F.col("top").alias("root")) for blocks in rounds]
    roots = found[0]
    for more in found[1:]:
        roots = roots.unionByName(more)
    return roots


def _descend(rounds: list[DataFrame], ends: DataFrame | None = None) -> DataFrame:
    """``tree``, ``place``, ``item``, ``hash`` and ``proof`` of the nodes of the first round.

    ``ends`` has for each tree the ``beyond``, the siblings on the way on from its root; its other columns are returned too.
    """
    none = F.array().cast(NO_SIBLINGS)
    paths: DataFrame | None = None
    for step, blocks in reversed(list(enumerate(rounds))):
        on, more = none, []
        if paths is not None:
            above = paths.select(F.struct("tree", F.col("place").alias("block")).alias("_above"), F.col("proof").alias("_on"))
            blocks = blocks.join(above, F.struct("tree", "block") == F.col("_above"), "left")
            on = F.coalesce("_on", none)
        if step == 0 and ends is not None:
            more = [c for c in ends.columns if c not in ("tree", "beyond")]
            blocks = blocks.join(bounded_broadcast(ends, MAX_BROADCAST_GROUPS), "tree")
            on = F.concat(on, "beyond")
        nodes = blocks.select("*", on.alias("_way"), F.posexplode("items").alias("_i", "item"))
        i = F.col("_i")
        first = F.when(F.col("nodes") > 1, F.array(_siblings(F.col("level0"), i))).otherwise(none)
        second = F.when(F.col("nodes") > FANOUT, F.array(_siblings(F.col("level1"), F.floor(i / FANOUT).cast("int")))).otherwise(none)
        paths = nodes.select("tree", (F.col("block") * BLOCK + i).alias("place"), "item", F.substring("level0", i * HASH + 1, F.lit(HASH)).alias("hash"),
                             F.concat(first, second, "_way").alias("proof"), *more)
    return paths


def merkle_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """``id_col``, ``leaf``, ``subroot``, ``root``, ``proof`` and the columns ``keep`` of every row of ``docs``.

    ``leaf`` is the hash of the row's ``columns``, ``subroot`` that of its group and ``root`` that of all.  ``proof`` has the siblings
    (``left``, ``right``) of each level from the leaf to the root; ``fold`` leads from a leaf to the root with them.
    Rows go by id in their group, null ids first and repeated ids by their leaf; groups go by name, the null group first.  An
    empty table has no rows and no root.  Only hashes, ids and ``keep`` are shuffled.
    """
    checkpoint_dir(docs.sparkSession)
    item = F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)])
    leaves = docs.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), record_hash([F.col(c) for c in columns]).alias("hash"), item.alias("item"))
    placed = ordered_positions(leaves.checkpoint(), ["id", "hash"], ["group"], out_col="place")
    rounds = _rise(placed.select(F.struct("group").alias("tree"), (F.col("place") - 1).alias("place"), "hash", "item").checkpoint())

    roots = _roots(rounds).select(F.col("tree")["group"].alias("group"), F.col("root").alias("hash")).checkpoint()
    groups = ordered_positions(roots, ["group"], out_col="place")
    groups = _rise(groups.select(F.lit(0).alias("tree"), (F.col("place") - 1).alias("place"), "hash", F.struct("group").alias("item")).checkpoint())
    ends = _descend(groups).join(F.broadcast(_roots(groups)), "tree")  # one row
    ends = ends.select(F.col("item").alias("tree"), F.col("proof").alias("beyond"), F.col("hash").alias("subroot"), "root").checkpoint()

    found = _descend(rounds, ends)
    return found.select(F.col("item")["id"].alias(id_col), F.col("hash").alias("leaf"), "subroot", "root", "proof",
                        *[F.col("item")[f"keep{i}"].alias(c) for i, c in enumerate(keep)])
