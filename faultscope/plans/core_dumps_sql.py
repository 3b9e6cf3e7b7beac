"""DuckDB reference SQL for the core-file jobs.

Each constant computes the same rows as the job of the same name in
``faultscope.plans.core_dumps``, written independently in DuckDB SQL over the
raw tables registered as views under their table names.  Catalog texts are
spliced in from the same catalogs the jobs use, so the SQL checks the
logic, not the wording.  Tests compare every job with its reference.
"""

from __future__ import annotations

SCAN_CORE_FILES_SQL = """
WITH f AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS basename FROM core_files)
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, basename, length, modified_at
FROM f
WHERE (basename = 'core' OR starts_with(basename, 'core.') OR (suffix(basename, '.core') AND length(basename) > 5))
  AND NOT suffix(basename, '.json')
"""


DETECT_EXECUTABLE_SQL = """
SELECT core_path, COALESCE(regexp_extract(file_description, 'from ''([^'']*)''', 1), '') AS executable
FROM transcripts
"""


CORE_TRANSCRIPT_GAPS_SQL = f"""
WITH cores AS (
  SELECT path, regexp_extract(directory, '([^/]*)$', 1) AS host FROM ({SCAN_CORE_FILES_SQL})
),
per_host AS (
  SELECT c.host, count(*) AS cores,
         count(*) FILTER (WHERE t.core_path IS NULL) AS missing_transcript,
         count(*) FILTER (WHERE s.core_path IS NULL) AS missing_sidecar
  FROM cores c
  LEFT JOIN (SELECT DISTINCT core_path FROM transcripts) t ON t.core_path = c.path
  LEFT JOIN (SELECT DISTINCT regexp_replace(path, '\\.json$', '') AS core_path FROM sidecars) s ON s.core_path = c.path
  GROUP BY c.host
),
orphans AS (
  SELECT host, count(*) AS orphan_transcripts FROM transcripts
  WHERE core_path NOT IN (SELECT path FROM cores) GROUP BY host
)
SELECT COALESCE(p.host, o.host) AS host, COALESCE(cores, 0)::BIGINT AS cores,
       COALESCE(missing_transcript, 0)::BIGINT AS missing_transcript,
       COALESCE(missing_sidecar, 0)::BIGINT AS missing_sidecar,
       COALESCE(orphan_transcripts, 0)::BIGINT AS orphan_transcripts
FROM per_host p FULL OUTER JOIN orphans o ON p.host = o.host
"""
