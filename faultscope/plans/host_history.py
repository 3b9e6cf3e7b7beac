"""Jobs over the history of each host."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import cores, host_history, snapshots
from faultscope.plans.core_dumps import parsed_transcripts
from faultscope.plans.crash_log import crash_rows
from faultscope.sources.tables import read_table


def load_before_crash(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a device was overloaded already: the last load sample before each crash."""
    samples = snapshots.derive_host_metrics(read_table(spark, folder, "proc_samples"))
    return host_history.load_before_crash(crash_rows(spark, folder), samples)


def crash_loops(spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=10), least: int = 3) -> DataFrame:
    """Devices that restart and crash again within minutes, with how often and by which faults."""
    return host_history.crash_loops(crash_rows(spark, folder), gap, least)


def fault_cascades(spark: SparkSession, folder: str, within: timedelta = timedelta(hours=1), least: int = 2) -> DataFrame:
    """Faults that bring on other faults on the same device."""
    return host_history.fault_cascades(crash_rows(spark, folder), within, least)


def link_cores_to_crashes(spark: SparkSession, folder: str, within: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Each crash once: logged crashes with the core dumps they left, and what has no counterpart."""
    parsed = parsed_transcripts(spark, folder)
    dumps = cores.cores_to_crashes(parsed).select("core_path", "fault_type").join(parsed.select("core_path", "top_function"), "core_path")
    taken = read_table(spark, folder, "transcripts").select("core_path", "host", "modified_at")
    return host_history.link_cores(crash_rows(spark, folder), dumps.join(taken, "core_path"), within)
