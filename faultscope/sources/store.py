"""The crash store: one history for crashes of every source, as Parquet by stage and event date.

A stored crash is known by its source (``log``, ``fault_log`` or ``core``)
and its key there, so sources that number their records alike do not get in
each other's way.  Uploaded rows and analysed rows are kept as two stages.
Appends continue the ids of the history and skip what their stage already
holds, so a restarted append stores nothing twice.  An append counts as a whole or
not at all (see :mod:`faultscope.sources.batches`): wherever it stops, ids
stay unique and without gaps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope import catalogs
from faultscope.functions import text as TX
from faultscope.operators.ids import assign_ids
from faultscope.operators.ordering import positions
from faultscope.session import materialize
from faultscope.sources import batches
from faultscope.sources.reports import read_report_csv

UPLOADED, ANALYSED = "uploaded", "analysed"

STORE_SCHEMA = (
    "id long, record_seq long, source string, record_key string, timestamp string, event_time timestamp_ntz, "
    "fault_type string, file string, line int, cpu_usage double, mem_usage double, signature string, "
    "probable_cause string, severity string, solution_hint string, confidence double, backtrace string, "
    "proposed_solution string, ml_prediction string, stage string, event_date date"
)
_STORED = [field.split()[0] for field in STORE_SCHEMA.split(", ")]
_KEY = ["source", "record_key"]
_DIAGNOSIS_SCHEMA = "severity string, confidence double, probable_cause string, proposed_solution string"
# What a new judgement of a stored crash may change.
DIAGNOSIS = [field.split()[0] for field in _DIAGNOSIS_SCHEMA.split(", ")]


def keyed_rows(crashes: DataFrame, source: str, stage: str) -> DataFrame:
    """Crash rows with the columns of the store, all but ``id``.

    Rows need either ``record_seq`` or ``record_key``.  ``event_date`` is the
    date of the event time (null when undated), and ``signature`` is null
    when the rows carry none.
    """
    rows = crashes
    if "event_time" not in rows.columns:
        rows = rows.withColumn("event_time", TX.event_time(F.col("timestamp")))
    if "record_seq" not in rows.columns:
        rows = rows.withColumn("record_seq", F.lit(None).cast("long"))
    if "record_key" not in rows.columns:
        rows = rows.withColumn("record_key", F.col("record_seq").cast("string"))
    if "signature" not in rows.columns:
        rows = rows.withColumn("signature", F.lit(None).cast("string"))
    rows = rows.withColumn("source", F.lit(source)).withColumn("stage", F.lit(stage))
    rows = rows.withColumn("event_date", F.to_date("event_time")).withColumnRenamed("solution", "proposed_solution")
    return rows.select(*_STORED[1:])


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the store, or None when there is no store at ``path``."""
    return batches.read(spark, path, STORE_SCHEMA)


def last_stored_id(spark: SparkSession, path: str) -> int:
    """Largest id that the appends to the store have given (0 for none)."""
    return max((int(entry.facts["last_id"]) for entry in batches.listed(spark, path)), default=0)


_FOLDERS = ("stage", "event_date")
# Bits of an id inside one file of a date: a million ids.
_FILE_BITS = 20


def _arranged(rows: DataFrame) -> DataFrame:
    """Store rows so that a date gets one file for each million ids, not one for each task."""
    return rows.select(*_STORED).repartition("event_date", F.shiftright("id", _FILE_BITS)).sortWithinPartitions(*_FOLDERS, "id")


def _add(rows: DataFrame, path: str, key: str, last_id: int, by_number: bool = True, alone: bool = False) -> int:
    """Number ``rows`` from ``last_id`` on, in the order of their number or key, and add them; return how many there are."""
    spark = rows.sparkSession
    if by_number:
        numbered = assign_ids(rows, "record_seq", last_id, key_col="record_key")
    else:
        numbered = positions(rows, [F.col("record_key")], "id").withColumn("id", F.col("id") + last_id)
    folder, added = batches.write(_arranged(numbered), path, _FOLDERS)
    if added or alone:
        batches.add(spark, path, f"{key}-{uuid.uuid4().hex}", (folder, added), {"last_id": str(last_id + added)}, alone)
        batches.merge(spark, path, STORE_SCHEMA, _arranged, _FOLDERS)
    return added


def append_batch(crashes: DataFrame, path: str, key: str, source: str = "log", stage: str = ANALYSED) -> int:
    """Append crashes that their stage does not hold yet; return their number.

    Only stored rows between the smallest and largest key of the batch are
    read to find repeats.  ``key`` names the append in the store's list.
    """
    spark = crashes.sparkSession
    fresh = keyed_rows(crashes, source, stage)
    stored = read_store(spark, path)
    if stored is not None:
        # Numbers are compared as numbers, so that a batch of new ones needs no old files.
        low, high, first, last = fresh.agg(F.min("record_seq"), F.max("record_seq"), F.min("record_key"), F.max("record_key")).first()
        near = F.col("record_key").between(first, last) if low is None else F.col("record_seq").between(low, high) | F.col("record_seq").isNull()
        same = (F.col("stage") == stage) & (F.col("source") == source) & near
        fresh = fresh.join(stored.where(same).select(*_KEY), _KEY, "left_anti")
    return _add(fresh, path, key, last_stored_id(spark, path), by_number="record_seq" in crashes.columns)


def replace_diagnoses(spark: SparkSession, path: str, judged: DataFrame, replaced_path: str) -> None:
    """Give stored analysed crashes new diagnoses and keep the old ones.

    ``judged`` has every analysed crash as it is stored, and beside it the
    struct ``new`` with its ``DIAGNOSIS`` from now on.
    Diagnoses that change are first kept in the table at ``replaced_path``.
    Then the rewritten history takes the place of the old one as a whole, so
    a run that stops before leaves the store as it was.  Nothing is
    written if all diagnoses stay the same.
    """
    changed = ~F.struct(*DIAGNOSIS).eqNullSafe(F.col("new"))
    old = materialize(judged.where(changed).select("id", *_KEY, *DIAGNOSIS))
    if old.isEmpty():
        return
    newest = batches.listed(spark, path)[-1]
    # A run that starts over replaces what it kept before.
    batches.add(spark, replaced_path, newest.folder, batches.write(old, replaced_path))
    rewritten = judged.select(*(F.col(f"new.{c}") if c in DIAGNOSIS else F.col(c) for c in _STORED))
    others = read_store(spark, path).where(F.col("stage") != ANALYSED)
    batches.add(spark, path, newest.key, batches.write(_arranged(rewritten.union(others)), path, _FOLDERS), newest.facts, alone=True)


def replaced_diagnoses(spark: SparkSession, replaced_path: str) -> DataFrame | None:
    """Diagnoses that :func:`replace_diagnoses` replaced so far; None if there are none."""
    return batches.read(spark, replaced_path, "id long, source string, record_key string, " + _DIAGNOSIS_SCHEMA)


def store_crashes(analysed: DataFrame, path: str, mode: str = "append", key: str = "append") -> DataFrame:
    """Add analysed crashes to the store at ``path`` and return all analysed rows in it.

    ``mode='append'`` continues ids after the largest stored id and skips
    crashes already present; ``mode='reset'`` starts the store anew and
    numbers from 1.  ``key`` names the append in the store's list.
    """
    spark = analysed.sparkSession
    if mode not in ("append", "reset"):
        raise ValueError(f"unknown store mode {mode!r}")
    if mode == "reset":
        _add(keyed_rows(analysed, "log", ANALYSED), path, "reset", 0, alone=True)
    else:
        append_batch(analysed, path, key)
    return read_store(spark, path).where(F.col("stage") == ANALYSED)


def read_crash_table(spark: SparkSession, store_path: str, report_csv_path: str) -> DataFrame:
    """Stored crashes for investigation, or the CSV report's rows when the store is absent or empty.

    Crashes of all sources are listed, each once: analysed if it has been,
    else as uploaded.  Rows carry the 13 crash columns typed as on ingestion,
    the parsed event time, and the crash's source and key.
    """
    stored = read_store(spark, store_path)
    if stored is not None and not stored.isEmpty():
        analysed = stored.where(F.col("stage") == ANALYSED)
        waiting = stored.where(F.col("stage") == UPLOADED).join(analysed.select(*_KEY), _KEY, "left_anti")
        rows = analysed.unionByName(waiting).withColumnRenamed("proposed_solution", "solution")
    else:
        rows = read_report_csv(spark, report_csv_path).withColumn("source", F.lit("log")).withColumn(
            "record_key", F.col("record_seq").cast("string"))
    return rows.select(
        "record_seq", *catalogs.CRASH_COLUMNS, TX.event_time(F.col("timestamp")).alias("event_time"), *_KEY
    )
