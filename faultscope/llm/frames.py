"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.session import new_checkpoint_folder

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Lazy DataFrame over ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_count(text: Column | str) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shared_folder(spark: SparkSession) -> str:
    """Folder that the driver and all executors see (see :func:`faultscope.session.new_checkpoint_folder`)."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(new_checkpoint_folder(spark))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Fix ``df`` in the shared folder and cut its lineage.

    Later stages then read the same rows even after executors are lost.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def uniform(*keys: Column | str, seed: int) -> Column:
    """A repeatable draw from (0, 1) that depends on ``keys`` and ``seed`` alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))
