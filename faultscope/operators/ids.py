"""Consecutive ids in arrival order.

Ids are 1-based positions in the order of a sequence column, offset by the
largest id already stored, so they continue across appends without gaps.
The sequence is cut into fixed ranges of values: a row's id is the number of
rows in earlier ranges plus its place inside its own.  Only the data decides
it, so a recomputed task gives the same ids, and no task sorts more than one
range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits of the sequence number inside one range: few enough values to sort whole crashes in memory.
RANGE_BITS = 17


def assign_ids(df: DataFrame, seq_col: str = "record_seq", start_after: int = 0, name: str = "id",
               key_col: str | None = None) -> DataFrame:
    """Add ``name`` = ``start_after`` + the 1-based rank of ``seq_col``.

    Rows that share a sequence number, or have none (they come first), are
    ordered by ``key_col``; null numbers are spread over ranges by its hash.
    """
    seq, key = F.col(seq_col), F.col(key_col or seq_col)
    unnumbered = F.pmod(F.xxhash64(key), F.lit(1 << 12)) - F.lit((1 << 62) + (1 << 12))
    ranged = df.withColumn("_range", F.coalesce(F.shiftright(seq, RANGE_BITS), unnumbered))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range of sequence numbers.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(seq, key))
    numbered = ranged.withColumn("_place", place).join(offsets, "_range")
    position = F.col("_before") + F.col("_place") + F.lit(int(start_after))
    return numbered.withColumn(name, position.cast("long")).drop("_range", "_place", "_before")
