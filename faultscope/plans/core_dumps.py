"""Jobs over uploaded core dumps: transcripts, folder listings and sidecars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import cores
from faultscope.plans.crash_log import crash_rows
from faultscope.sources.tables import read_table

TRANSCRIPTS = "transcripts"
CORE_FILES = "core_files"
SIDECARS = "sidecars"


def parsed_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every transcript with its parsed fields."""
    return cores.parse_transcripts(read_table(spark, folder, TRANSCRIPTS))


def parse_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Signal, fault address, top frame and parse status of each transcript."""
    return parsed_transcripts(spark, folder).select(
        "core_path", "crash_signal", "signal_number", "fault_address", "top_function", "top_file",
        "top_line", "n_frames", "parsed_ok", "parse_error", "timestamp",
    )


def extract_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Every backtrace frame of each transcript, in text order."""
    return cores.extract_frames(read_table(spark, folder, TRANSCRIPTS))


def extract_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Register dump of each transcript as a name-to-value map."""
    return cores.extract_registers(read_table(spark, folder, TRANSCRIPTS))


def detect_executable(spark: SparkSession, folder: str) -> DataFrame:
    """Program that produced each core."""
    return cores.detect_executable(read_table(spark, folder, TRANSCRIPTS))


def cores_to_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crash rows of every parsed core."""
    return cores.cores_to_crashes(parsed_transcripts(spark, folder))


def union_crash_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Logged crashes and core-derived crashes in one table, all rows kept."""
    return cores.union_crash_sources(crash_rows(spark, folder), cores_to_crashes(spark, folder))


def scan_core_files(spark: SparkSession, folder: str) -> DataFrame:
    """Core files of the crash folders."""
    return cores.scan_core_files(read_table(spark, folder, CORE_FILES))


def sidecar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sidecar metadata."""
    return cores.read_sidecars(read_table(spark, folder, SIDECARS))


def read_sidecars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed metadata of each core's sidecar."""
    return sidecar_rows(spark, folder).select(
        "core_path", "parsed", "core_file", "executable", "pid", "signal", "event_time", "hostname"
    )


def core_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Files named like cores with their sidecar metadata."""
    return cores.core_inventory(read_table(spark, folder, CORE_FILES), read_table(spark, folder, SIDECARS))


def signal_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Inventoried core files per signal."""
    return cores.signal_distribution(core_inventory(spark, folder))


def enrich_signals(spark: SparkSession, folder: str) -> DataFrame:
    """First signal pattern of each sidecar's signal."""
    return cores.enrich_signals(sidecar_rows(spark, folder))


def resolve_signal_names(spark: SparkSession, folder: str) -> DataFrame:
    """Signal numbers to names and names to numbers."""
    return cores.resolve_signal_names(sidecar_rows(spark, folder), parsed_transcripts(spark, folder))


def core_transcript_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: listed cores missing a transcript or sidecar, and transcripts of unlisted cores."""
    return cores.core_transcript_gaps(read_table(spark, folder, CORE_FILES), read_table(spark, folder, TRANSCRIPTS),
                                      read_table(spark, folder, SIDECARS))


def core_crash_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Core dumps grouped by the top named functions of their backtrace."""
    return cores.core_crash_sites(read_table(spark, folder, TRANSCRIPTS))


def program_crash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which program to fix first."""
    return cores.program_crash_report(read_table(spark, folder, "core_files"), read_table(spark, folder, "transcripts"))
