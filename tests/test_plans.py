"""Physical plan properties that matter at scale.

Rule triage is one narrow stage (no shuffle), no job runs Python per row,
scans read only the columns a job uses, and ordered outputs never gather
all rows into one task.
"""

from __future__ import annotations

import pytest

from faultscope.plans import core_dumps, crash_log


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_schemas(df) -> list[str]:
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    return [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]


def test_rule_triage_has_no_shuffle(spark, tables):
    plan = plan_text(crash_log.analyze_crashes(spark, tables))
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scans_read_only_needed_columns(spark, small_tables):
    kpis = crash_log.overview_kpis(spark, small_tables)
    schemas = " ".join(scan_schemas(kpis))
    assert "backtrace" not in schemas and "solution_hint" not in schemas
    listing = core_dumps.scan_core_files(spark, small_tables)
    assert all("content" not in s for s in scan_schemas(listing))


def test_ordered_outputs_gather_only_per_partition_counts(spark, small_tables):
    for df in (crash_log.crash_timeline(spark, small_tables), crash_log.assign_ids(spark, small_tables),
               crash_log.fault_distribution(spark, small_tables)):
        df.count()
        lines = [x.strip(" +-:") for x in plan_text(df).splitlines()]
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only the table with one row per sort partition or id range is gathered into one task.
                feeding = next(x for x in lines[i + 1:] if x)
                assert "keys=[_part" in feeding or "keys=[_range" in feeding, feeding
