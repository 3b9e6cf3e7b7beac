"""Each job with reference SQL returns exactly the rows DuckDB computes over the same tables."""

from __future__ import annotations

import pytest

from faultscope.plans import  crash_log
from helpers import assert_same_rows, duck_rows

TABLES = ("crash_log", "snapshots", "fault_log", "cpu_counters", "core_files", "transcripts", "training_examples",
          "sidecars", "proc_samples", "crash_rules")


@pytest.mark.parametrize("term", ["SIGSEGV", "0x4", "2026-04-01 1", "95.0", "é", ""])
def test_search_matches_reference_for_other_terms(spark, tables, term):
    from faultscope.plans.crash_log_sql import search_crashes_sql

    df = crash_log.search_crashes(spark, tables, term)
    got = [r.asDict() for r in df.collect()]
    want = duck_rows(search_crashes_sql(term), tables, TABLES)
    assert len(got) == len(want)
    assert_same_rows(got, want, df.columns)
