"""Crash uploads as a stream: continuous triage into the crash store, and hourly rates.

Both jobs take a streaming DataFrame of uploaded crash lines (the
``crash_log`` columns, all crash fields as text) whose micro-batches come
in arrival order, as :func:`faultscope.streaming.landing.landing_stream`
gives them.

* Triage normalizes and analyses each micro-batch and appends it to the
  crash store with :func:`faultscope.sources.store.append_batch`, keyed by
  the batch id, so a batch replayed after a failure adds no crash twice.
* Hourly rates drop rows whose event time is more than the allowed lateness
  behind the latest event time of earlier uploads, then add each batch's
  per-hour counts to a sink table.  The latest event time seen so far is
  listed with the counts of its batch.  A replayed batch takes the place of
  its first try, and old counts are summed up as batches add up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultscope.operators import ingest, investigate, triage
from faultscope.sources import batches, store
from faultscope.streaming.landing import start_batches

COUNTS = "hour timestamp_ntz, n long"


def triage_batch(uploads: DataFrame) -> DataFrame:
    """Analysed crash rows of one batch of uploaded lines (blank records dropped)."""
    return triage.analyze(ingest.normalize_crashes(uploads))


def start_crash_triage(uploads: DataFrame, store_path: str, checkpoint: str, name: str = "crash-triage",
                       trigger: dict | None = None) -> StreamingQuery:
    """Continuously triage uploads and append the analysed rows to the crash store."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(triage_batch(batch), store_path, f"{name}-{batch_id}")

    return start_batches(uploads, handle, checkpoint, name, trigger)


def count_batch(uploads: DataFrame, batch_id: int, sink: str,
                lateness_seconds: int = investigate.DEFAULT_LATENESS_SECONDS) -> None:
    """Add one batch of uploads to the hourly counts in ``sink`` (idempotent per batch id)."""
    spark = uploads.sparkSession
    rows = ingest.normalize_crashes(uploads).select("record_seq", "event_time").persist(StorageLevel.MEMORY_AND_DISK)
    key = str(batch_id)
    times = [datetime.fromisoformat(e.facts["latest"]) for e in batches.listed(spark, sink) if e.key != key and e.facts["latest"]]
    seen_before = max(times, default=None)
    kept = investigate.drop_late_rows(rows, lateness_seconds, seen_before)
    written = batches.write(investigate.hourly_crash_rate(kept).coalesce(1), sink)
    latest = max(filter(None, (rows.agg(F.max("event_time")).first()[0], seen_before)), default=None)
    batches.add(spark, sink, key, written, {"latest": latest.isoformat() if latest else ""})
    batches.merge(spark, sink, COUNTS, _by_hour)
    rows.unpersist()


def _by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour").agg(F.sum("n").alias("n")).coalesce(1)


def start_crash_rate(uploads: DataFrame, sink: str, checkpoint: str,
                     lateness_seconds: int = investigate.DEFAULT_LATENESS_SECONDS,
                     name: str = "crash-rate", trigger: dict | None = None) -> StreamingQuery:
    """Keep hourly crash counts in ``sink`` current as uploads stream in."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, batch_id, sink, lateness_seconds)

    return start_batches(uploads, handle, checkpoint, name, trigger)


def hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current crashes per event hour: the sum of every batch's counts in ``sink``."""
    return _by_hour(batches.read(spark, sink, COUNTS))
