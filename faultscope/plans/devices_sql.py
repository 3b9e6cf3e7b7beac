"""DuckDB reference SQL for the device and fault-log jobs.

Each constant computes the same rows as the job of the same name in
``faultscope.plans.devices``, written independently in DuckDB SQL over the
raw tables registered as views under their table names.  Catalog texts are
spliced in from the same catalogs the jobs use, so the SQL checks the
logic, not the wording.  Tests compare every job with its reference.
"""

from __future__ import annotations

from faultscope import catalogs
from faultscope.plans.crash_log_sql import quoted


VALID_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, host, unix_timestamp, ({catalogs.SNAPSHOT_DEFAULT_AS_OF} - unix_timestamp)::BIGINT AS age_seconds,
       stack_depth
FROM snapshots
WHERE is_valid AND key = {catalogs.SNAPSHOT_KEY} AND not_key = {catalogs.SNAPSHOT_NOT_KEY}
  AND unix_timestamp <> 0 AND stack_depth BETWEEN 0 AND {catalogs.SNAPSHOT_MAX_DEPTH}
  AND {catalogs.SNAPSHOT_DEFAULT_AS_OF} - unix_timestamp <= {catalogs.SNAPSHOT_MAX_AGE_SECONDS}
"""


def _snapshot_case(field: str) -> str:
    parts = []
    for r in catalogs.SNAPSHOT_RULES:
        value = {"label": quoted(r.label), "cause": quoted(r.cause), "severity": quoted(r.severity),
                 "recommendation": quoted(r.recommendation), "score": str(r.score)}[field]
        parts.append(f"WHEN {r.code} THEN {value}")
    u = catalogs.SNAPSHOT_UNKNOWN
    default = {"label": quoted(u.label), "cause": quoted(u.cause), "severity": quoted(u.severity),
               "recommendation": quoted(u.recommendation), "score": str(u.score)}[field]
    return "CASE fault_type " + " ".join(parts) + f" ELSE {default} END"


CLASSIFY_SNAPSHOTS_SQL = f"""
WITH f AS (
  SELECT *,
    COALESCE(system_metrics.memory_total_kb > 0
             AND 100.0 * system_metrics.memory_used_kb / system_metrics.memory_total_kb > 90.0, false) AS memory_flag,
    COALESCE(system_metrics.cpu_usage_percent > 90.0, false) AS cpu_flag
  FROM snapshots)
SELECT snapshot_id, {_snapshot_case('label')} AS fault_label,
       {_snapshot_case('cause')} || CASE WHEN memory_flag THEN {quoted(catalogs.SNAPSHOT_MEMORY_SUFFIX)} ELSE '' END
         || CASE WHEN cpu_flag THEN {quoted(catalogs.SNAPSHOT_CPU_SUFFIX)} ELSE '' END AS probable_cause,
       {_snapshot_case('severity')} AS severity, {_snapshot_case('recommendation')} AS recommendation,
       least({_snapshot_case('score')} + CASE WHEN memory_flag THEN 10 ELSE 0 END
             + CASE WHEN cpu_flag THEN 5 ELSE 0 END, 100)::INTEGER AS confidence_score,
       memory_flag, cpu_flag
FROM f
"""


def _category_case(index: int) -> str:
    parts = []
    for cid, (name, sev, sig) in enumerate(catalogs.FAULT_CATEGORIES):
        text = (catalogs.FAULT_CATEGORY_TEXT[cid] if cid < len(catalogs.FAULT_CATEGORY_TEXT)
                else catalogs.FAULT_CATEGORY_DEFAULT_TEXT)
        value = [quoted(name), str(sev), str(sig), quoted(text[0]), quoted(text[1])][index]
        parts.append(f"WHEN {cid} THEN {value}")
    name, sev, sig = catalogs.FAULT_CATEGORY_UNKNOWN
    text = catalogs.FAULT_CATEGORY_DEFAULT_TEXT
    default = [quoted(name), str(sev), str(sig), quoted(text[0]), quoted(text[1])][index]
    return "CASE category " + " ".join(parts) + f" ELSE {default} END"


FAULT_LOG_TO_CRASHES_SQL = f"""
SELECT log_seq, timestamp, {_category_case(0)} AS fault_type, ({_category_case(1)})::INTEGER AS severity,
       ({_category_case(2)})::INTEGER AS signal, {_category_case(3)} AS description, {_category_case(4)} AS hint
FROM fault_log
"""


CPU_FROM_COUNTERS_SQL = """
WITH w AS (
  SELECT sample_id, host, sampled_at, idle, kernel, "user",
    lag(idle) OVER h AS p_idle, lag(kernel) OVER h AS p_kernel, lag("user") OVER h AS p_user
  FROM cpu_counters WINDOW h AS (PARTITION BY host ORDER BY sampled_at, sample_id))
SELECT sample_id, host, sampled_at,
  CASE WHEN p_idle IS NOT NULL AND p_idle <> 0 AND (kernel - p_kernel) + ("user" - p_user) <> 0
       THEN 100.0 * (1.0 - (idle - p_idle)::DOUBLE / ((kernel - p_kernel) + ("user" - p_user))::DOUBLE)
       ELSE 0.0 END AS cpu_percent
FROM w
"""
