"""Tables that grow batch by batch, with a list of the batches that count.

Every batch is written into a folder of its own and counts only from the
moment it is on the list.  A run that stops before leaves a folder that
nobody reads, and the next run starts from the same list.  Batches are
merged as they add up: the merged one takes their place on the list, so
readers see every row once and never have many small files to open.  Folders
that are no longer listed stay on disk until the owner of the storage
removes them.  One run at a time may write to a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Spark skips folders whose names start with "_" when it reads a table.
LIST = "_batches"
_ENTRY = "place int, key string, folder string, rows long, level int, facts map<string,string>"
_VERSION = re.compile(r"/version=(\d+)/")
# So many batches of one size are merged into one of the next.
MERGED = 16


def _latest(spark: SparkSession, path: str) -> tuple[int, list[Row]]:
    """Version and entries of the present list; merging keeps it short."""
    folder = f"{path.rstrip('/')}/{LIST}"
    try:
        files = spark.read.schema(_ENTRY).parquet(folder).inputFiles()
    except AnalysisException:
        return 0, []
    newest = max((int(_VERSION.search(f)[1]) for f in files), default=0)
    if not newest:
        return 0, []
    return newest, spark.read.schema(_ENTRY).parquet(f"{folder}/version={newest}").where("folder <> ''").orderBy("place").collect()


def listed(spark: SparkSession, path: str) -> list[Row]:
    """The batches that count, oldest first."""
    return _latest(spark, path)[1]


def read(spark: SparkSession, path: str, schema: str, of: list[Row] | None = None) -> DataFrame | None:
    """Rows of all listed batches, or of those in ``of``; None for a table without batches."""
    folders = [f"{path.rstrip('/')}/{entry.folder}" for entry in (listed(spark, path) if of is None else of)]
    if not folders:
        return None
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*names)


def write(rows: DataFrame, path: str, by: tuple[str, ...] = ()) -> tuple[str, int]:
    """Write a batch that does not count yet; return its folder and number of rows."""
    folder = f"batch={uuid.uuid4().hex}"
    rows.write.partitionBy(*by).parquet(f"{path.rstrip('/')}/{folder}")
    return folder, rows.sparkSession.read.schema(rows.schema).parquet(f"{path.rstrip('/')}/{folder}").count()


def _publish(spark: SparkSession, path: str, version: int, entries: list[tuple]) -> None:
    """Make ``entries`` the new list; a reader sees the old one or the new one."""
    rows = [(place, *entry) for place, entry in enumerate(entries)] or [(0, "", "", 0, 0, {})]
    spark.createDataFrame(rows, _ENTRY).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{LIST}/version={version + 1}")


def add(spark: SparkSession, path: str, key: str, batch: tuple[str, int], facts: dict[str, str] | None = None, alone: bool = False) -> None:
    """Put a written ``batch`` on the list, in place of one with the same ``key``; ``alone`` drops all others."""
    version, entries = _latest(spark, path)
    others = [] if alone else [tuple(e)[1:] for e in entries if e.key != key]
    _publish(spark, path, version, [*others, (key, *batch, 0, facts or {})])


def merge(spark: SparkSession, path: str, schema: str, rewrite: Callable[[DataFrame], DataFrame] = lambda rows: rows.coalesce(1), by: tuple[str, ...] = ()) -> None:
    """Merge batches of one size once there are enough of them; ``rewrite`` arranges or sums up their rows.

    The newest batch stays as it is, so that its writer can still replace it.
    """
    version, entries = _latest(spark, path)
    for level in range(max((e.level for e in entries), default=0) + 1):
        alike = [e for e in entries[:-1] if e.level == level]
        if len(alike) >= MERGED:
            merged = write(rewrite(read(spark, path, schema, alike)), path, by)
            rest = [tuple(e)[1:] for e in entries if e not in alike]
            newest = alike[-1]
            _publish(spark, path, version, [(newest.key, *merged, level + 1, newest.facts), *rest])
            return
