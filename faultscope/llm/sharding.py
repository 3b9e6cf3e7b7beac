"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, so no
ring table has to be kept, and adding a shard at the end moves only the rows
that the new shard takes (one in ``shards + 1`` on average).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm import frames

# Multiplier of the 64-bit linear congruential generator in the published algorithm.
_STEP = np.uint64(2862933555777941757)
# Numbering pieces per shard: each holds a bounded share of the shard's rows.
PIECES = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards - 1`` of every unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * _STEP + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard column for a long ``key``; a null key counts as 0."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards), dtype="int32")

    return place(F.coalesce(key.cast("long"), F.lit(0)))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with an int column ``shard``; a column of that name is replaced.

    No row moves between tasks.  Rows with equal keys share a shard, and a
    null key counts as 0.  An empty table stays empty.
    """
    return docs.withColumn("shard", shard_of(F.col(key), shards))


def number_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with a long column ``slot``: 0, 1, 2, ... without gaps inside each ``shard``.

    Every shard is cut into pieces by a hash of the ``order`` columns.  Rows
    are numbered inside their piece, after the rows of the earlier pieces, so
    a shard of any size is spread over many tasks.  Rows that agree in all
    ``order`` columns are interchangeable and still get slots of their own.
    """
    pieces = rows.withColumn("piece", F.pmod(F.xxhash64(*order), F.lit(PIECES)).cast("int"))
    counts = pieces.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "piece").orderBy(*order)
    numbered = pieces.withColumn("place", F.row_number().over(inside))
    # At most PIECES rows per shard, whatever the number of documents.
    return numbered.join(F.broadcast(starts), ["shard", "piece"]).select(
        *rows.columns, (F.col("start") + F.col("place") - 1).alias("slot")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in 8 shards; also say where each would go with a ninth shard.

    One row per document: its size in bytes (plus one for the separator), a
    checksum of its text to verify the written shard, its shard and its slot.
    A null text has no bytes, and its checksum is that of the empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = frames.read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = rows.withColumn("law", F.lit("key")).withColumn("shard", shard_of(F.col("doc_id"), 8))
    placed = placed.withColumn("grown_shard", shard_of(F.col("doc_id"), 9))
    return number_slots(placed, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
