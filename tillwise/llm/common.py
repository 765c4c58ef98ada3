"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.sizing import bounded_broadcast
from tillwise.session import checkpoint_dir

# Ids are 8 bytes, so a broadcast of this many takes a few tens of MB.
MAX_BROADCAST_IDS = 1_000_000


def read_documents(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """Read a table of the corpus folder with the schema its files carry."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def crc32_fold(id_col: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id written as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def new_folder(spark: SparkSession, name: str) -> str:
    """A path nobody used before, in the checkpoint folder all executors share."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """What tells rows apart even where ids are null or repeated: the id and a hash of the text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def drop_rows(df: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """``df`` without the rows whose ``key`` is in ``keys`` (one column of structs, whose null fields equal each other).

    The keys are broadcast when there are at most ``MAX_BROADCAST_IDS`` of them,
    so that the texts need no shuffle; beyond that both sides are shuffled by key.
    """
    unwanted = bounded_broadcast(keys.toDF("_unwanted_key").distinct().checkpoint(), MAX_BROADCAST_IDS)
    return df.join(unwanted, key == unwanted["_unwanted_key"], "left_anti")
