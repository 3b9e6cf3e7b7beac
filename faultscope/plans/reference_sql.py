"""Index of the DuckDB reference SQL of every job that has one, by job name.

The SQL itself sits beside each plan module (``crash_log_sql``,
``devices_sql``, ``core_dumps_sql``, ``cause_model_sql``); tests compare
each job with its entry here.
"""

from __future__ import annotations

from faultscope.plans.crash_log_sql import (
    ANALYZE_CRASHES_SQL,
    ASSIGN_IDS_SQL,
    COERCE_FIELDS_SQL,
    CONFIDENCE_HISTOGRAM_SQL,
    CRASH_BURSTS_SQL,
    CRASH_TIMELINE_SQL,
    FAULT_DISTRIBUTION_SQL,
    FILTER_OPTIONS_SQL,
    FLEET_TRIAGE_SUMMARY_SQL,
    HOURLY_CRASH_RATE_SQL,
    HOURLY_RATE_BY_SIGNATURE_SQL,
    INGEST_CRASH_LOG_SQL,
    LATEST_CRASHES_SQL,
    LOAD_RISK_LEVEL_SQL,
    OVERVIEW_KPIS_SQL,
    FILTER_COVERAGE_SQL,
    FILTER_CRASHES_SQL,
    REPEATED_UPLOADS_SQL,
    SEARCH_CRASHES_SQL,
    SEVERITY_DISTRIBUTION_SQL,
    SUMMARY_STATS_SQL,
)
from faultscope.plans.host_history_sql import CRASH_LOOPS_SQL, LOAD_BEFORE_CRASH_SQL
from faultscope.plans.own_rules_sql import OWN_RULE_SUGGESTIONS_SQL, RULE_REVIEW_SQL, TRIAGE_WITH_OWN_RULES_SQL
from faultscope.plans.core_dumps_sql import (
    CORE_TRANSCRIPT_GAPS_SQL,
    DETECT_EXECUTABLE_SQL,
    SCAN_CORE_FILES_SQL,
)
from faultscope.plans.cause_model_sql import (
    CAUSE_PROBABILITIES_SQL,
    COMMON_CAUSES_SQL,
)

REFERENCE_SQL: dict[str, str] = {
    "rule_review": RULE_REVIEW_SQL,
    "triage_with_own_rules": TRIAGE_WITH_OWN_RULES_SQL,
    "own_rule_suggestions": OWN_RULE_SUGGESTIONS_SQL,
    "load_before_crash": LOAD_BEFORE_CRASH_SQL,
    "crash_loops": CRASH_LOOPS_SQL,
    "search_crashes": SEARCH_CRASHES_SQL,
    "filter_crashes": FILTER_CRASHES_SQL,
    "filter_coverage": FILTER_COVERAGE_SQL,
    "core_transcript_gaps": CORE_TRANSCRIPT_GAPS_SQL,
    "repeated_uploads": REPEATED_UPLOADS_SQL,
    "crash_bursts": CRASH_BURSTS_SQL,
    "ingest_crash_log": INGEST_CRASH_LOG_SQL,
    "coerce_fields": COERCE_FIELDS_SQL,
    "load_risk_level": LOAD_RISK_LEVEL_SQL,
    "analyze_crashes": ANALYZE_CRASHES_SQL,
    "fleet_triage_summary": FLEET_TRIAGE_SUMMARY_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "fault_distribution": FAULT_DISTRIBUTION_SQL,
    "severity_distribution": SEVERITY_DISTRIBUTION_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "confidence_histogram": CONFIDENCE_HISTOGRAM_SQL,
    "hourly_crash_rate": HOURLY_CRASH_RATE_SQL,
    "hourly_rate_by_signature": HOURLY_RATE_BY_SIGNATURE_SQL,
    "crash_timeline": CRASH_TIMELINE_SQL,
    "latest_crashes": LATEST_CRASHES_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "assign_ids": ASSIGN_IDS_SQL,
    "scan_core_files": SCAN_CORE_FILES_SQL,
    "cause_probabilities": CAUSE_PROBABILITIES_SQL,
    "common_causes": COMMON_CAUSES_SQL,
    "detect_executable": DETECT_EXECUTABLE_SQL,
}
