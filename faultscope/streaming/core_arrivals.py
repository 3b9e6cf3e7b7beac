"""Core arrivals as a stream: one record per core as its sidecar lands.

Sidecars are read from their landing folder as a stream, parsed as
:func:`faultscope.operators.cores.read_sidecars` parses them, and given the
core's conventional name ``core.<executable>.<pid>.<timestamp>`` and the
first signal pattern of its signal.  A sidecar with executable, pid, signal
and timestamp goes to the arrivals table; any other goes to a side table
with the reason, so broken uploads can be looked at instead of vanishing.

Repeated deliveries of a path are dropped by Spark's streaming
deduplication, whose state lives in the checkpoint.  Only complete sidecars
count as delivered, so one that arrives broken first is still recorded when
it is sent again.  By
default it is kept for every path ever seen (exact, growing with the number
of cores, spread over the shuffle partitions); with ``dedup_horizon`` the
state is bounded to that much arrival time and older repeats are no longer
recognized.  Both tables list their rows by micro-batch id, so a replayed
batch takes the place of its first try, and merge small batches as they add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultscope.functions import rules
from faultscope.operators.cores import read_sidecars
from faultscope.sources import batches
from faultscope.sources.tables import as_instants
from faultscope.streaming.landing import start_batches

ARRIVALS = ("core_path string, core_name string, executable string, pid int, signal int, event_time timestamp, "
            "hostname string, pattern_name string")
BROKEN = "core_path string, modified_at timestamp, reason string"


def is_complete(parsed: DataFrame) -> Column:
    """A sidecar that parsed with executable, pid, signal and timestamp present."""
    return (
        F.col("parsed") & F.col("executable").isNotNull() & F.col("pid").isNotNull()
        & F.col("signal").isNotNull() & F.col("event_time").isNotNull()
    )


def failure_reason() -> Column:
    """Why a sidecar was not recorded."""
    return (
        F.when(~F.col("parsed"), F.lit("not one JSON object"))
        .when(F.col("executable").isNull(), F.lit("no executable"))
        .when(F.col("pid").isNull(), F.lit("no numeric pid"))
        .when(F.col("signal").isNull(), F.lit("no numeric signal"))
        .otherwise(F.lit("no epoch timestamp"))
    )


def core_arrivals(sidecar_rows: DataFrame) -> DataFrame:
    """Arrival records of the complete sidecars among ``read_sidecars`` rows."""
    name = F.concat_ws(".", F.lit("core"), F.col("executable"), F.col("pid").cast("string"),
                       F.col("timestamp_text"))
    pattern = rules.first_signal_pattern(F.col("signal"))
    return sidecar_rows.filter(is_complete(sidecar_rows)).select(
        "core_path", name.alias("core_name"), "executable", "pid", "signal", "event_time", "hostname",
        pattern.getField("pattern_name").alias("pattern_name"),
    )


def broken_sidecars(sidecar_rows: DataFrame) -> DataFrame:
    """Sidecars that could not be recorded, with the reason."""
    return sidecar_rows.filter(~is_complete(sidecar_rows)).select(
        "core_path", "modified_at", failure_reason().alias("reason")
    )


def start_core_arrivals(sidecars: DataFrame, sink: str, broken_sink: str, checkpoint: str,
                        dedup_horizon: str | None = None, name: str = "core-arrivals",
                        trigger: dict | None = None) -> StreamingQuery:
    """Record arriving sidecars in ``sink`` and broken ones in ``broken_sink``.

    ``sidecars`` is a stream with the sidecar table's columns (``path``,
    ``modified_at``, ``body``).
    """
    parsed = read_sidecars(sidecars)
    broken = F.concat(F.lit("broken "), F.xxhash64(*parsed.columns).cast("string"))
    parsed = parsed.withColumn("delivery", F.when(is_complete(parsed), F.lit("complete")).otherwise(broken))
    key = ["core_path", "delivery"]
    if dedup_horizon:
        unique = parsed.withWatermark("modified_at", dedup_horizon).dropDuplicatesWithinWatermark(key)
    else:
        unique = parsed.dropDuplicates(key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = as_instants(batch).persist()
        for path, rows, schema in ((sink, core_arrivals(batch), ARRIVALS), (broken_sink, broken_sidecars(batch), BROKEN)):
            batches.add(batch.sparkSession, path, str(batch_id), batches.write(rows, path))
            batches.merge(batch.sparkSession, path, schema)
        batch.unpersist()

    return start_batches(unique, handle, checkpoint, name, trigger)


def recorded_cores(spark: SparkSession, sink: str) -> DataFrame:
    """Every core recorded so far in ``sink``."""
    return batches.read(spark, sink, ARRIVALS)


def unrecorded_sidecars(spark: SparkSession, broken_sink: str) -> DataFrame:
    """Sidecars that could not be recorded so far, with the reason."""
    return batches.read(spark, broken_sink, BROKEN)
