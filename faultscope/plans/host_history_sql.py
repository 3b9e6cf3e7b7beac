"""DuckDB reference SQL for the jobs over host histories."""

from __future__ import annotations

from faultscope.plans.crash_log_sql import CRASH_ROWS_SQL

_COUNTER = "coalesce(try_cast(string_split_regex(trim(cpu), '[ \\t]+')[{}] AS BIGINT), 0)"
_TOTAL = " + ".join(_COUNTER.format(i) for i in range(1, 8))

LOAD_BEFORE_CRASH_SQL = f"""
WITH read AS (
  SELECT sample_id, host, sampled_at, regexp_extract(stat, '(?m)^cpu [ \\t]*([^\\n]*)', 1) AS cpu,
         coalesce(try_cast(regexp_extract(meminfo, '(?m)^MemTotal:[ \\t]*(\\d+)', 1) AS BIGINT), 0) AS total_kb,
         coalesce(try_cast(regexp_extract(meminfo, '(?m)^MemAvailable:[ \\t]*(\\d+)', 1) AS BIGINT), 0) AS free_kb
  FROM proc_samples
),
loads AS (
  SELECT sample_id, host, sampled_at,
         CASE WHEN {_TOTAL} > 0 THEN 100.0 * (1.0 - ({_COUNTER.format(4)} + {_COUNTER.format(5)})::DOUBLE / ({_TOTAL})::DOUBLE)
              ELSE 0.0 END AS cpu_percent,
         CASE WHEN total_kb > 0 THEN 100.0 * greatest(total_kb - free_kb, 0) / total_kb END AS mem_percent
  FROM read QUALIFY row_number() OVER (PARTITION BY host, sampled_at ORDER BY sample_id DESC) = 1
)
SELECT c.record_seq, s.sample_id, floor((epoch_us(c.event_time) - epoch_us(s.sampled_at)) / 1000000)::BIGINT AS age_seconds,
       s.cpu_percent, s.mem_percent,
       CASE WHEN s.sample_id IS NULL THEN NULL WHEN greatest(s.cpu_percent, s.mem_percent) > 90 THEN 'CRITICAL'
            WHEN greatest(s.cpu_percent, s.mem_percent) > 70 THEN 'HIGH'
            WHEN greatest(s.cpu_percent, s.mem_percent) > 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk
FROM (SELECT * FROM ({CRASH_ROWS_SQL}) WHERE event_time IS NOT NULL) c
ASOF LEFT JOIN loads s ON c.host = s.host AND c.event_time >= s.sampled_at
"""

CRASH_LOOPS_SQL = f"""
WITH single AS (SELECT DISTINCT host, event_time, fault_type FROM ({CRASH_ROWS_SQL}) WHERE event_time IS NOT NULL),
marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY host ORDER BY event_time) > INTERVAL 10 MINUTE, true) AS apart
  FROM single
),
numbered AS (SELECT *, sum(apart::INTEGER) OVER (PARTITION BY host ORDER BY event_time) AS run FROM marked)
SELECT host, min(event_time) AS started_at, max(event_time) AS ended_at, count(*)::BIGINT AS crashes,
       list_sort(list(DISTINCT fault_type)) AS fault_types
FROM numbered GROUP BY host, run HAVING count(*) >= 3
"""
