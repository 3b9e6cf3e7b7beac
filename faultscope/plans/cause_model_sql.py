"""DuckDB reference SQL for the cause-model jobs.

Each constant computes the same rows as the job of the same name in
``faultscope.plans.cause_model``, written independently in DuckDB SQL over the
raw tables registered as views under their table names.  Catalog texts are
spliced in from the same catalogs the jobs use, so the SQL checks the
logic, not the wording.  Tests compare every job with its reference.
"""

from __future__ import annotations

CAUSE_PROBABILITIES_SQL = """
SELECT cause, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS probability
FROM training_examples GROUP BY cause
"""

COMMON_CAUSES_SQL = """
SELECT (row_number() OVER (ORDER BY n DESC, cause))::INTEGER AS rank, cause, n
FROM (SELECT cause, count(*)::BIGINT AS n FROM training_examples GROUP BY cause)
"""
