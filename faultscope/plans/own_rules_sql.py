"""DuckDB reference SQL for the jobs with the fleet team's own rules; it compares every fault type with every rule."""

from __future__ import annotations

from faultscope import catalogs
from faultscope.plans.crash_log_sql import ANALYSED_SQL, CRASH_ROWS_SQL, quoted

_MATCHES = f"""
rules AS (
  SELECT *, coalesce(translate(pattern, ' ' || chr(9) || chr(10) || chr(13), '') <> '' AND severity BETWEEN 1 AND 4
                     AND confidence BETWEEN 0 AND 1 AND NOT isnan(confidence), false) AS usable
  FROM crash_rules
),
types AS (
  SELECT fault_type, any_value(signature) AS signature, count(*) AS n FROM ({ANALYSED_SQL}) GROUP BY fault_type
),
matches AS (
  SELECT fault_type, signature, n, rule_id, rule_id = min(rule_id) OVER (PARTITION BY fault_type) AS decides
  FROM types JOIN rules ON usable AND contains(lower(fault_type || ' '), lower(pattern))
)
"""

RULE_REVIEW_SQL = f"""
WITH {_MATCHES}
SELECT r.rule_id, r.usable, coalesce(sum(n), 0)::BIGINT AS matched, coalesce(sum(n) FILTER (WHERE decides), 0)::BIGINT AS decided,
       coalesce(sum(n) FILTER (WHERE decides AND signature = {quoted(catalogs.UNKNOWN_SIGNATURE.pattern)}), 0)::BIGINT AS newly_diagnosed
FROM rules r LEFT JOIN matches m ON r.rule_id = m.rule_id GROUP BY ALL
"""

_MEMORY, _SYSTEM = catalogs.MEMORY_BOOST, catalogs.SYSTEM_BOOST
_IN_MEMORY, _IN_SYSTEM = (f"(coalesce(r.category, '') = {quoted(b[0])} AND c.{b[1]} > {b[2]})" for b in (_MEMORY, _SYSTEM))

TRIAGE_WITH_OWN_RULES_SQL = f"""
WITH {_MATCHES}
SELECT c.record_seq, r.rule_id,
       CASE WHEN r.rule_id IS NULL THEN ''
            ELSE coalesce(r.cause, '') || CASE WHEN {_IN_MEMORY} THEN {quoted(_MEMORY[4])} WHEN {_IN_SYSTEM} THEN {quoted(_SYSTEM[4])} ELSE '' END
       END AS probable_cause,
       CASE r.severity WHEN 4 THEN 'CRITICAL' WHEN 3 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       CASE WHEN r.rule_id IS NULL THEN 0.3::DOUBLE
            ELSE least(1.0::DOUBLE, r.confidence + CASE WHEN {_IN_MEMORY} THEN {_MEMORY[3]}::DOUBLE WHEN {_IN_SYSTEM} THEN {_SYSTEM[3]}::DOUBLE ELSE 0.0::DOUBLE END)
       END AS confidence,
       CASE WHEN r.rule_id IS NULL THEN '' ELSE coalesce(r.actions[1], '') END AS solution
FROM ({CRASH_ROWS_SQL}) c LEFT JOIN (SELECT fault_type, rule_id FROM matches WHERE decides) m ON c.fault_type = m.fault_type
LEFT JOIN rules r ON r.rule_id = m.rule_id
"""

OWN_RULE_SUGGESTIONS_SQL = f"""
WITH {_MATCHES}
SELECT trim(lower(fault_type), ' ' || chr(9) || chr(10) || chr(13)) AS text, count(*)::BIGINT AS crashes, count(DISTINCT host)::BIGINT AS hosts
FROM ({ANALYSED_SQL})
WHERE signature = {quoted(catalogs.UNKNOWN_SIGNATURE.pattern)} AND fault_type NOT IN (SELECT fault_type FROM matches)
GROUP BY text HAVING count(*) >= 10 AND text <> ''
"""
