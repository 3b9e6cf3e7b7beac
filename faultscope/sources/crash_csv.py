"""Reading crash CSV uploads whose headers use any known column layout.

Devices and tools write the crash CSV under several header layouts
(``category_name`` instead of ``fault_type``, ``cpu`` instead of
``cpu_usage`` and so on).  Each layout is read in its own pass, because one
CSV read over files with different headers would bind columns by position.
The header decides which alias fills each standard column: the first alias
present wins, case-sensitively, and a column with no alias present is empty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope import catalogs

# CSV options for crash files: quoted fields with doubled quotes, multi-line
# values kept, surrounding spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# A file with values over several lines is read by one task, so files are kept short.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "maxRecordsPerFile": "20000"}

# Reading keeps empty text apart from missing values: the writer quotes an
# empty string ("") and leaves a null unquoted and empty, and the reader
# maps only the unquoted empty field to null (through a marker that no
# crash text contains).
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def normalize_columns(raw: DataFrame, keep: Iterable[str] = ("record_seq",)) -> DataFrame:
    """Map a CSV read with any known header layout onto the 13 standard crash columns.

    ``keep`` names extra columns carried through unchanged when present.
    Values stay text as read.
    """
    present = set(raw.columns)
    cols = [F.col(c) for c in keep if c in present]
    for name in catalogs.CRASH_COLUMNS:
        source = next((a for a in catalogs.COLUMN_ALIASES[name] if a in present), None)
        value = F.col(source).cast("string") if source is not None else F.lit("")
        cols.append(value.alias(name))
    return raw.select(*cols)


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read one folder (or file) of crash CSV sharing one header, all values as text."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)


def read_crash_csv(spark: SparkSession, paths: Iterable[str],
                   keep: Iterable[str] = ("record_seq",)) -> DataFrame:
    """Read crash CSV from several layouts, one pass per path, as the 13 standard columns.

    Every path holds files of one header layout; results are unioned, all rows kept.
    """
    keep = tuple(keep)
    frames = [normalize_columns(read_layout(spark, p), keep) for p in paths]
    if not frames:
        raise ValueError("no crash CSV paths given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
