"""Normalizing uploaded crash lines into typed crash rows.

Uploads carry every field as text.  Ingestion keeps the text columns as
they are (null becomes the empty string), reads numbers leniently from
their longest valid prefix, parses the event time when it has one of the
accepted shapes and drops only records with neither a fault type nor a
timestamp.  Everything is a narrow projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions import text as T

# Text columns of a crash row besides the numeric ones.
TEXT_COLUMNS = (
    "timestamp", "fault_type", "file", "probable_cause", "severity",
    "solution_hint", "backtrace", "solution", "ml_prediction",
)

# Columns of a normalized crash row, in order.
CRASH_ROW_COLUMNS = (
    "record_seq", "host", "received_at", "timestamp", "event_time", "fault_type", "file", "line",
    "cpu_usage", "mem_usage", "probable_cause", "severity", "solution_hint", "confidence",
    "backtrace", "solution", "ml_prediction",
)


def is_blank_record(fault_type: Column, timestamp: Column) -> Column:
    """True when both fault type and timestamp are null or empty (no trimming)."""
    return (F.coalesce(fault_type, F.lit("")) == F.lit("")) & (
        F.coalesce(timestamp, F.lit("")) == F.lit("")
    )


def drop_blank_records(raw: DataFrame) -> DataFrame:
    """Drop records whose fault type and timestamp are both missing."""
    return raw.filter(~is_blank_record(F.col("fault_type"), F.col("timestamp")))


def coerce_fields(raw: DataFrame) -> DataFrame:
    """Typed values of the numeric crash fields, read leniently from text."""
    return raw.select(
        "record_seq",
        T.leading_int("line").alias("line_value"),
        T.leading_double("cpu_usage").alias("cpu_value"),
        T.leading_double("mem_usage").alias("mem_value"),
        T.leading_double("confidence").alias("confidence_value"),
        T.text_or_empty("fault_type").alias("fault_type_text"),
    )


def normalize_crashes(raw: DataFrame) -> DataFrame:
    """Typed crash rows from uploaded crash lines, blank records dropped.

    ``raw`` has the upload columns (``record_seq``, ``host``, ``received_at``
    and the 13 crash fields as text).  Repeated content is kept: every
    ``record_seq`` is one crash.
    """
    kept = drop_blank_records(raw)
    return kept.select(
        "record_seq",
        "host",
        "received_at",
        T.text_or_empty("timestamp").alias("timestamp"),
        T.event_time("timestamp").alias("event_time"),
        T.text_or_empty("fault_type").alias("fault_type"),
        T.text_or_empty("file").alias("file"),
        T.leading_int("line").alias("line"),
        T.leading_double("cpu_usage").alias("cpu_usage"),
        T.leading_double("mem_usage").alias("mem_usage"),
        T.text_or_empty("probable_cause").alias("probable_cause"),
        T.text_or_empty("severity").alias("severity"),
        T.text_or_empty("solution_hint").alias("solution_hint"),
        T.leading_double("confidence").alias("confidence"),
        T.text_or_empty("backtrace").alias("backtrace"),
        T.text_or_empty("solution").alias("solution"),
        T.text_or_empty("ml_prediction").alias("ml_prediction"),
    )
