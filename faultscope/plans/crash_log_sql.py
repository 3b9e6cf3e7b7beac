"""DuckDB reference SQL for the crash-log jobs.

Each constant computes the same rows as the job of the same name in
``faultscope.plans.crash_log``, written independently in DuckDB SQL over the
raw tables registered as views under their table names.  Catalog texts are
spliced in from the same catalogs the jobs use, so the SQL checks the
logic, not the wording.  Tests compare every job with its reference.
"""

from __future__ import annotations

from faultscope import catalogs


def quoted(text: str) -> str:
    """A DuckDB string literal of ``text``."""
    return "'" + text.replace("'", "''") + "'"


# Lenient number parsing and event-time shape, as DuckDB expressions over a column.
def _int_prefix(col: str) -> str:
    return f"COALESCE(TRY_CAST(regexp_extract({col}, '^\\s*([+-]?\\d+)', 1) AS INTEGER), 0)"


def _double_prefix(col: str) -> str:
    raw = f"TRY_CAST(regexp_extract({col}, '^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?)', 1) AS DOUBLE)"
    return f"(CASE WHEN {raw} IS NULL OR isnan({raw}) OR isinf({raw}) THEN 0.0 ELSE {raw} END)"


def _event_time(col: str) -> str:
    shape = "'^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?$'"
    return (f"(CASE WHEN regexp_matches(trim({col}), {shape}) "
            f"THEN TRY_CAST(replace(trim({col}), 'T', ' ') AS TIMESTAMP) END)")


CRASH_ROWS_SQL = f"""
SELECT record_seq, host, received_at,
       COALESCE(timestamp, '') AS timestamp,
       {_event_time('timestamp')} AS event_time,
       COALESCE(fault_type, '') AS fault_type,
       COALESCE(file, '') AS file,
       {_int_prefix('line')} AS line,
       {_double_prefix('cpu_usage')} AS cpu_usage,
       {_double_prefix('mem_usage')} AS mem_usage,
       COALESCE(probable_cause, '') AS probable_cause,
       COALESCE(severity, '') AS severity,
       COALESCE(solution_hint, '') AS solution_hint,
       {_double_prefix('confidence')} AS confidence,
       COALESCE(backtrace, '') AS backtrace,
       COALESCE(solution, '') AS solution,
       COALESCE(ml_prediction, '') AS ml_prediction
FROM crash_log
WHERE NOT (COALESCE(fault_type, '') = '' AND COALESCE(timestamp, '') = '')
"""


def _signature_case(field: str) -> str:
    """CASE over lower(fault_type || ' ') giving one signature attribute."""
    parts = []
    for order, sig in enumerate(catalogs.SIGNATURES, start=1):
        value = {"order": str(order), "pattern": quoted(sig.pattern), "severity": str(sig.severity),
                 "confidence": f"{sig.confidence!r}::DOUBLE", "category": quoted(sig.category), "cause": quoted(sig.cause),
                 "hint": quoted(sig.hint)}[field]
        parts.append(f"WHEN contains(lower(fault_type || ' '), {quoted(sig.pattern.lower())}) THEN {value}")
    u = catalogs.UNKNOWN_SIGNATURE
    default = {"order": "0", "pattern": quoted(u.pattern), "severity": str(u.severity),
               "confidence": f"{u.confidence!r}::DOUBLE", "category": quoted(u.category), "cause": quoted(u.cause),
               "hint": quoted(u.hint)}[field]
    return "CASE " + " ".join(parts) + f" ELSE {default} END"


GRADED_SQL = f"""
WITH rows AS ({CRASH_ROWS_SQL}),
sig AS (
  SELECT *, {_signature_case('pattern')} AS signature, {_signature_case('severity')} AS sig_severity,
         {_signature_case('confidence')} AS base_conf, {_signature_case('category')} AS category,
         {_signature_case('cause')} AS sig_cause, {_signature_case('hint')} AS sig_hint
  FROM rows
),
boosted AS (
  SELECT *,
    (category = 'Memory' AND mem_usage > 90.0) AS mem_boost,
    (category = 'System' AND cpu_usage > 85.0) AS cpu_boost
  FROM sig
)
SELECT *,
  CASE WHEN cpu_boost THEN least(1.0::DOUBLE, (CASE WHEN mem_boost THEN least(1.0::DOUBLE, base_conf + 0.08::DOUBLE) ELSE base_conf END) + 0.05::DOUBLE)
       ELSE (CASE WHEN mem_boost THEN least(1.0::DOUBLE, base_conf + 0.08::DOUBLE) ELSE base_conf END) END AS rule_confidence,
  CASE sig_severity WHEN 4 THEN 'CRITICAL' WHEN 3 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' ELSE 'LOW' END AS rule_severity
FROM boosted
"""

_FIRST_ACTION = "CASE fault_type " + " ".join(
    f"WHEN {quoted(e.key)} THEN {quoted(e.immediate[0])}" for e in catalogs.PLAYBOOK
) + f" ELSE {quoted(catalogs.PLAYBOOK_DEFAULT.immediate[0])} END"

ANALYSED_SQL = f"""
SELECT record_seq, host, received_at, timestamp, event_time, fault_type, file, line, cpu_usage, mem_usage,
       signature,
       sig_cause || CASE WHEN mem_boost THEN {quoted(catalogs.MEMORY_BOOST[4])} ELSE '' END
                 || CASE WHEN cpu_boost THEN {quoted(catalogs.SYSTEM_BOOST[4])} ELSE '' END AS probable_cause,
       rule_severity AS severity, sig_hint AS solution_hint, rule_confidence AS confidence, backtrace,
       {_FIRST_ACTION} AS solution,
       'ML Analysis: ' || printf('%.6f', rule_confidence * 100.0) || '% confidence' AS ml_prediction
FROM ({GRADED_SQL})
"""

INGEST_CRASH_LOG_SQL = CRASH_ROWS_SQL

COERCE_FIELDS_SQL = f"""
SELECT record_seq, {_int_prefix('line')} AS line_value, {_double_prefix('cpu_usage')} AS cpu_value,
       {_double_prefix('mem_usage')} AS mem_value, {_double_prefix('confidence')} AS confidence_value,
       COALESCE(fault_type, '') AS fault_type_text
FROM crash_log
"""

LOAD_RISK_LEVEL_SQL = f"""
SELECT record_seq, greatest(cpu_usage, mem_usage) AS load,
  CASE WHEN greatest(cpu_usage, mem_usage) > 90 THEN 'CRITICAL' WHEN greatest(cpu_usage, mem_usage) > 70 THEN 'HIGH'
       WHEN greatest(cpu_usage, mem_usage) > 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk
FROM ({CRASH_ROWS_SQL})
"""

ANALYZE_CRASHES_SQL = f"""
SELECT record_seq, signature, probable_cause, severity, solution_hint, confidence, backtrace, solution, ml_prediction
FROM ({ANALYSED_SQL})
"""

FLEET_TRIAGE_SUMMARY_SQL = f"""
SELECT fault_type, signature, severity, solution, count(*)::BIGINT AS n, avg(confidence) AS mean_confidence
FROM ({ANALYSED_SQL}) GROUP BY ALL
"""

OVERVIEW_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE rule_severity = 'CRITICAL')::BIGINT AS critical,
       count(*) FILTER (WHERE rule_severity = 'HIGH')::BIGINT AS high,
       count(DISTINCT NULLIF(fault_type, ''))::BIGINT AS fault_types
FROM ({GRADED_SQL})
"""

FAULT_DISTRIBUTION_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, fault_type ASC))::INTEGER AS rank, fault_type, n
FROM (SELECT fault_type, count(*)::BIGINT AS n FROM ({CRASH_ROWS_SQL}) GROUP BY fault_type)
"""

SEVERITY_DISTRIBUTION_SQL = f"""
SELECT rule_severity AS severity, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({GRADED_SQL}) GROUP BY rule_severity
"""

SUMMARY_STATS_SQL = f"""
SELECT count(*)::BIGINT AS total, COALESCE(avg(rule_confidence), 0.0) AS mean_confidence FROM ({GRADED_SQL})
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
SELECT bin, bin / 20.0::DOUBLE AS lower, count(*)::BIGINT AS n
FROM (SELECT least(floor(round(rule_confidence * 20.0::DOUBLE, 6)), 19)::INTEGER AS bin FROM ({GRADED_SQL}))
GROUP BY bin
"""

HOURLY_CRASH_RATE_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, count(*)::BIGINT AS n
FROM ({CRASH_ROWS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1
"""

HOURLY_RATE_BY_SIGNATURE_SQL = f"""
SELECT hour, signature, n, n / sum(n) OVER (PARTITION BY hour) AS share
FROM (SELECT date_trunc('hour', event_time) AS hour, signature, count(*)::BIGINT AS n
      FROM ({GRADED_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2)
"""

CRASH_TIMELINE_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time, record_seq)::BIGINT AS position, record_seq, event_time,
       fault_type, rule_severity AS severity, probable_cause
FROM ({GRADED_SQL}) WHERE event_time IS NOT NULL
"""

LATEST_CRASHES_SQL = f"""
SELECT (row_number() OVER (ORDER BY event_time DESC NULLS LAST, record_seq DESC))::INTEGER AS position,
       record_seq, event_time, fault_type, rule_severity AS severity
FROM ({GRADED_SQL})
ORDER BY event_time DESC NULLS LAST, record_seq DESC LIMIT 100
"""

FILTER_OPTIONS_SQL = f"""
SELECT field, (row_number() OVER (PARTITION BY field ORDER BY value) - 1)::INTEGER AS pos, value
FROM (SELECT DISTINCT 'fault_type' AS field, fault_type AS value FROM ({GRADED_SQL}) WHERE fault_type <> ''
      UNION
      SELECT DISTINCT 'severity', rule_severity FROM ({GRADED_SQL}) WHERE rule_severity <> '')
"""

ASSIGN_IDS_SQL = """
SELECT record_seq, row_number() OVER (ORDER BY record_seq)::BIGINT AS id FROM crash_log
"""


REPEATED_UPLOADS_SQL = """
WITH per_content AS (
  SELECT host, count(*) AS n FROM crash_log
  GROUP BY host, timestamp, fault_type, file, line, cpu_usage, mem_usage, probable_cause, severity,
           solution_hint, confidence, backtrace, solution, ml_prediction
)
SELECT host, sum(n)::BIGINT AS uploads, count(*)::BIGINT AS distinct_contents, sum(n - 1)::BIGINT AS resent
FROM per_content GROUP BY host
"""

# Hours with at least 5 crashes of a signature and more than 3 times its mean over the 24 hours before.
CRASH_BURSTS_SQL = f"""
WITH counts AS (
  SELECT signature, date_trunc('hour', event_time) AS hour, count(*)::BIGINT AS n
  FROM ({GRADED_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL
),
with_mean AS (
  SELECT signature, hour, n,
         COALESCE(sum(n) OVER (PARTITION BY signature ORDER BY floor(epoch(hour) / 3600)::BIGINT
                               RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS trailing_mean
  FROM counts
)
SELECT signature, hour, n, trailing_mean FROM with_mean WHERE n >= 5 AND n > 3.0 * trailing_mean
"""


# Columns of a typed crash row, searched as text.
_ROW_COLUMNS = (
    "record_seq", "host", "received_at", "timestamp", "event_time", "fault_type", "file", "line", "cpu_usage",
    "mem_usage", "probable_cause", "severity", "solution_hint", "confidence", "backtrace", "solution",
    "ml_prediction",
)


def search_crashes_sql(term: str) -> str:
    """Crashes whose any column, as text, contains ``term`` ignoring case."""
    needle = quoted(term.lower())
    test = " OR ".join(f"COALESCE(contains(lower(CAST({c} AS VARCHAR)), {needle}), false)" for c in _ROW_COLUMNS)
    return f"SELECT record_seq, fault_type FROM ({CRASH_ROWS_SQL}) WHERE {test}"


SEARCH_CRASHES_SQL = search_crashes_sql("segmentation")

FILTER_CRASHES_SQL = f"""
SELECT record_seq, fault_type, rule_severity AS severity, rule_confidence AS confidence FROM ({GRADED_SQL})
"""

FILTER_COVERAGE_SQL = f"""
SELECT count(*)::BIGINT AS passing, count(*)::BIGINT AS total FROM ({GRADED_SQL})
"""
