"""Jobs over the uploaded crash log.

Each job takes a Spark session and the folder holding the crash tables,
reads what it needs lazily and composes operators into one plan.  Results
are DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import ingest, investigate, team_rules, triage
from faultscope.operators.ids import assign_ids as number_rows
from faultscope.sources.tables import read_table

CRASH_LOG = "crash_log"


def crash_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, normalized crash rows of the uploaded crash log."""
    return ingest.normalize_crashes(read_table(spark, folder, CRASH_LOG))


def analysed_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crash rows after rule triage, all report columns set."""
    return triage.analyze(crash_rows(spark, folder))


def graded_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crash rows with severity and confidence from rule triage (investigation view)."""
    return triage.with_rule_grades(crash_rows(spark, folder))


def ingest_crash_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed crash rows: lenient numbers, parsed event time, blank records dropped."""
    return crash_rows(spark, folder).select(*ingest.CRASH_ROW_COLUMNS)


def coerce_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient numeric values of every uploaded crash line."""
    return ingest.coerce_fields(read_table(spark, folder, CRASH_LOG))


def analyze_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based triage: signature, cause, severity, confidence and first fix per crash."""
    return analysed_crashes(spark, folder).select(
        "record_seq", "signature", "probable_cause", "severity", "solution_hint",
        "confidence", "backtrace", "solution", "ml_prediction",
    )


def fleet_triage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Crash counts and mean confidence per fault type, signature, severity and fix."""
    return investigate.fleet_triage_summary(analysed_crashes(spark, folder))


def match_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Every signature each crash's text matches, with load-boosted confidence."""
    return triage.match_signatures(crash_rows(spark, folder))


def primary_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """First matching signature of each crash with report, actions and embedded note."""
    return triage.primary_diagnosis(crash_rows(spark, folder))


def diagnosis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-crash diagnosis text."""
    return triage.diagnosis_report(crash_rows(spark, folder))


def embedded_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded impact class and note of each crash's signature."""
    return triage.embedded_impact(crash_rows(spark, folder))


def load_risk_level(spark: SparkSession, folder: str) -> DataFrame:
    """Load grade of each crash."""
    return triage.load_risk_level(crash_rows(spark, folder))


def propose_solutions(spark: SparkSession, folder: str, embedded: bool = False) -> DataFrame:
    """Playbook proposal of each crash by its exact fault type."""
    return triage.propose_solutions(crash_rows(spark, folder), embedded=embedded)


def system_impact(spark: SparkSession, folder: str) -> DataFrame:
    """System impact of each crash from its load and the playbook fix time."""
    return triage.system_impact(crash_rows(spark, folder))


def quick_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Immediate actions for each distinct uploaded fault type."""
    return triage.quick_fixes(read_table(spark, folder, CRASH_LOG))


def embedded_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded recommendations for each distinct uploaded fault type."""
    return triage.embedded_recommendations(read_table(spark, folder, CRASH_LOG))


def signature_solutions(spark: SparkSession, folder: str) -> DataFrame:
    """Solutions of the first signature containing each distinct fault type."""
    return triage.signature_solutions(read_table(spark, folder, CRASH_LOG))


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of the crash overview."""
    return investigate.overview_kpis(graded_crashes(spark, folder))


def fault_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes per fault type, most frequent first."""
    return investigate.fault_distribution(crash_rows(spark, folder))


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share per triaged severity."""
    return investigate.severity_distribution(graded_crashes(spark, folder))


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and mean triaged confidence."""
    return investigate.summary_stats(graded_crashes(spark, folder))


def confidence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Triaged confidence in 20 equal bins."""
    return investigate.confidence_histogram(graded_crashes(spark, folder))


def hourly_crash_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes per event hour."""
    return investigate.hourly_crash_rate(crash_rows(spark, folder))


def hourly_rate_by_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes per event hour and matched signature, with the hour's share."""
    return investigate.hourly_rate_by_signature(graded_crashes(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fault types and severities offered as filters."""
    return investigate.filter_options(graded_crashes(spark, folder))


def filter_crashes(spark: SparkSession, folder: str, fault_type: str = investigate.ALL,
                   severity: str = investigate.ALL) -> DataFrame:
    """Crashes matching an optional exact fault type and severity."""
    return investigate.filter_crashes(graded_crashes(spark, folder), fault_type, severity).select(
        "record_seq", "fault_type", "severity", "confidence"
    )


def search_crashes(spark: SparkSession, folder: str, term: str = "segmentation") -> DataFrame:
    """Crashes with any column containing ``term``, ignoring case."""
    rows = ingest_crash_log(spark, folder)
    return investigate.search_crashes(rows, term).select("record_seq", "fault_type")


def filter_coverage(spark: SparkSession, folder: str, fault_type: str = investigate.ALL,
                    severity: str = investigate.ALL, term: str = "") -> DataFrame:
    """Rows passing the filter and search, beside the total."""
    return investigate.filter_coverage(graded_crashes(spark, folder), fault_type, severity, term)


def crash_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Dated crashes, oldest first, with type, severity and cause."""
    return investigate.crash_timeline(graded_crashes(spark, folder))


def latest_crashes(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The most recent crashes, newest first."""
    return investigate.latest_crashes(graded_crashes(spark, folder), k)


def triage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One-line text digest of the crash set."""
    return investigate.triage_digest(graded_crashes(spark, folder))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive ids from 1 in arrival order of every uploaded line."""
    raw = read_table(spark, folder, CRASH_LOG).select("record_seq")
    return number_rows(raw, "record_seq").select("record_seq", "id")


def repeated_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: uploads, distinct contents and re-sent uploads of the crash log."""
    return investigate.repeated_uploads(read_table(spark, folder, CRASH_LOG))


def crash_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Event hours where a signature's crash count is far above its trailing daily mean."""
    return investigate.crash_bursts(graded_crashes(spark, folder))


def triage_with_own_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes triaged by the fleet team's own rules instead of the built-in signatures."""
    return team_rules.triage_with_rules(crash_rows(spark, folder), read_table(spark, folder, "crash_rules"))


def rule_review(spark: SparkSession, folder: str) -> DataFrame:
    """How many crashes each of the team's own rules matches, decides and newly explains."""
    return team_rules.review_rules(crash_rows(spark, folder), read_table(spark, folder, "crash_rules"))


def own_rule_suggestions(spark: SparkSession, folder: str, least: int = 10) -> DataFrame:
    """Frequent fault texts that nothing explains yet, to write rules for."""
    return team_rules.suggest_rules(crash_rows(spark, folder), read_table(spark, folder, "crash_rules"), least)
