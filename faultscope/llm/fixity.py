"""Fixity audit of archive replicas with Merkle trees.

Each archived record is hashed with its place.  Hashes of neighbouring
records form the hash of an offset range, ranges form wider ranges, and so on
up to one root for each file and one for the archive.  Two replicas are
compared from the root down, and only branches that differ are opened.

A record that is cut from a file moves all later ones up.  Those are found
again by their hash, so that the cut counts as the one fault that it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm import frames

# Bits of the offset that a range leaves out: 64 KiB at the bottom, 16 times wider at each level, up to 64 GiB.
LEVELS = (16, 20, 24, 28, 32, 36)
# Files are gathered in this many groups below the root.
FILE_GROUPS = 1024


def _digest(place: str) -> Column:
    """One hash over the hashes of all children, in the order of ``place``."""
    children = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), "digest")))
    return F.sha2(F.to_json(children), 256).alias("digest")


def record_hashes(records: DataFrame) -> DataFrame:
    """Leaves of the tree from ``records`` (file, offset, record): one row for each place in a file.

    Null counts as the empty name, offset 0 and an empty record.  Records
    that claim the same place share a leaf, which also depends on their number.
    """
    record = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    placed = records.select(
        F.coalesce("file", F.lit("")).alias("file"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
        F.sha2(record, 256).alias("digest"),
        F.octet_length(record).cast("long").alias("length"),
    )
    counted = placed.groupBy("file", "offset", "digest", "length").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("file", "offset").agg(
        F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("digest", "length", "n")))), 256).alias("digest")
    )


def tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the Merkle tree, leaves first; every level names its ``parent``."""
    level = frames.checkpointed(record_hashes(records)).withColumnRenamed("offset", "place")
    levels = []
    for bits in LEVELS:
        levels.append(level.withColumn("parent", F.shiftright("place", bits if len(levels) == 0 else 4)))
        level = levels[-1].groupBy("file", "parent").agg(_digest("place")).withColumnRenamed("parent", "place")
        if len(levels) == 1:  # all ranges above are made from these few rows
            level = frames.checkpointed(level)
    levels.append(level.withColumn("parent", F.lit(0).cast("long")))
    files = level.groupBy("file").agg(_digest("place"))
    levels.append(files.select("file", F.lit(0).cast("long").alias("place"), "digest", F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS)).alias("parent")))
    groups = levels[-1].groupBy("parent").agg(_digest("file"))
    levels.append(groups.select(F.lit("").alias("file"), F.col("parent").alias("place"), "digest", F.lit(0).cast("long").alias("parent")))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    key = ["file", "place", "parent"]
    both = ours.withColumnRenamed("digest", "ours").join(theirs.withColumnRenamed("digest", "theirs"), key, "full")
    return frames.checkpointed(both.where(~F.col("ours").eqNullSafe(F.col("theirs"))))


def _faults(leaves: DataFrame) -> DataFrame:
    """What happened to the records of differing ``leaves`` (file, place, ours, theirs)."""
    side = lambda name: F.when(F.col(name).isNotNull(), F.struct(F.lit(name).alias("side"), F.col(name).alias("digest")))
    records = leaves.select("file", "place", F.explode(F.array_compact(F.array(side("ours"), side("theirs")))).alias("of")).select("file", "place", "of.*")
    # Of equal records, those belong together that lie as far apart as the last record before them that is there
    # just once; of the others the first here is the first there, and so on.
    equal = Window.partitionBy("file", "digest")
    of = lambda name: F.when(F.col("side") == name, F.col("place"))
    once = (F.count(of("ours")).over(equal) == 1) & (F.count(of("theirs")).over(equal) == 1)
    records = records.withColumn("shift", F.when(once, F.max(of("theirs")).over(equal) - F.max(of("ours")).over(equal)))
    shift = F.last("shift", ignorenulls=True).over(Window.partitionBy("file", "side").orderBy("place"))
    records = records.withColumn("due", F.when(F.col("side") == "ours", F.col("place") + F.coalesce(shift, F.lit(0))).otherwise(F.col("place")))
    here = Window.partitionBy("file", "digest", "due")
    first = F.row_number().over(Window.partitionBy("file", "digest", "due", "side").orderBy("place")) == 1
    records = records.withColumn("met", first & (F.size(F.collect_set("side").over(here)) == 2))
    number = F.row_number().over(Window.partitionBy("file", "digest", "side", "met").orderBy("due", "place"))
    place = lambda name: F.max(of(name)).alias(name)
    records = records.withColumn("number", number).groupBy("file", "digest", "met", "number").agg(place("ours"), place("theirs"))
    # A file's other records keep their order when one is cut out or put in.
    before = Window.partitionBy("file").orderBy("ours").rowsBetween(Window.unboundedPreceding, -1)
    both = records.where("ours is not null and theirs is not null").withColumn("reach", F.max("theirs").over(before))
    moved = both.where("theirs < reach").select("file", F.col("ours").alias("offset"), F.lit("moved").alias("problem"))
    alone = records.where("ours is null or theirs is null").groupBy("file", F.coalesce("ours", "theirs").alias("offset"))
    counts = alone.agg(F.count("ours").alias("lost"), F.count("theirs").alias("new"))
    problem = F.when(F.col("new") == 0, "missing").when(F.col("lost") == 0, "added").otherwise("changed")
    return moved.union(counts.select("file", "offset", problem))


def locate_damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas (file, offset, record) of an archive.

    Returns ``file``, ``offset`` and ``problem``: ``changed``, ``missing``
    from the replica, ``added`` to it, or ``moved`` behind a later record.
    Offsets are those of the original, for added records those of the
    replica.  Equal replicas, empty ones included, give no rows.
    """
    ours, theirs = tree(original), tree(replica)
    found = _differing(ours.pop(), theirs.pop())
    # Groups of files are opened by their number, files and ranges by name and place.
    opened = found.select(F.col("place").alias("parent"))
    while ours:
        found = _differing(*(side.pop().join(opened, opened.columns, "left_semi") for side in (ours, theirs)))
        opened = found.select("file", F.col("place").alias("parent"))
    return _faults(found)
