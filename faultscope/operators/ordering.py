"""Distributed row positions in a total order.

A plain ``row_number()`` over an unpartitioned window moves every row into
one task.  ``positions`` instead sorts with a range exchange (balanced by
sampled bounds, so a hot key value does not land in one task when the order
is total), tags each row with its partition and offset inside it, cuts the
lineage so those tags are fixed, and adds the running row count of earlier
partitions from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based position column ``name`` in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for positions
    to be deterministic.  With ``within`` the positions restart at 1 for
    each group of those columns; ``order`` must then start with them.
    """
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    tagged = tagged.withColumn("_part", part).withColumn("_local", local)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sort, so this window is small by construction.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long")
    )
    if within:
        starts = out.groupBy(*within).agg(F.min(name).alias("_start"))
        out = out.join(starts, list(within)).withColumn(
            name, (F.col(name) - F.col("_start") + F.lit(1)).cast("long")
        ).drop("_start")
    return out.drop("_mid", "_part", "_local", "_offset")


def running_max_before(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    name: str = "max_before",
) -> DataFrame:
    """Add ``name`` = the largest ``value`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order.  The first row (and rows after only
    nulls) get null.  Like :func:`positions`, the prefix is computed from a
    range-partitioned sort: each task takes the running maximum inside its
    slice, and the maxima of earlier slices come from a table with one row
    per slice, so no task ever holds more than one slice of the input.
    """
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    slices = tagged.groupBy("_part").agg(F.max(value).alias("_slice_max"))
    # One row per slice of the sort, so this window is small by construction.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("_part", F.max("_slice_max").over(earlier).alias("_earlier_max"))
    inside = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(F.broadcast(carried), "_part").withColumn(
        name, F.greatest(F.col("_earlier_max"), F.max(value).over(inside))
    )
    return out.drop("_mid", "_part", "_earlier_max")
