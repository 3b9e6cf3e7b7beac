"""Hand-worked cases of lenient parsing, signature matching, playbook lookup and load grading."""

from __future__ import annotations

from pyspark.sql import functions as F

from faultscope import catalogs
from faultscope.operators import ingest, investigate, triage

RAW_COLUMNS = (
    "record_seq bigint, host string, received_at timestamp_ntz, timestamp string, fault_type string, "
    "file string, line string, cpu_usage string, mem_usage string, probable_cause string, severity string, "
    "solution_hint string, confidence string, backtrace string, solution string, ml_prediction string"
)


def crash_rows(spark, rows):
    """Typed crash rows from (record_seq, fault_type, cpu, mem, backtrace) tuples."""
    full = [(seq, "host-a", None, "2026-03-01 10:00:00", ft, "a.c", "1", cpu, mem, None, None, None, None, bt, None, None)
            for seq, ft, cpu, mem, bt in rows]
    return ingest.normalize_crashes(spark.createDataFrame(full, RAW_COLUMNS))


def test_lenient_numbers(spark):
    values = [("12abc", 12), ("3.7", 3), ("3370846180", 0), ("x", 0), (" 42", 42), ("-1", -1), ("", 0), (None, 0)]
    doubles = [("12.5%", 12.5), ("1e2", 100.0), ("0x10", 0.0), ("-5", -5.0), ("nan", 0.0), ("inf", 0.0),
               ("NaN", 0.0), ("", 0.0), (None, 0.0), (" 33.5", 33.5), ("90.1", 90.1)]
    rows = [(i, "h", None, "t", "f", "a", line, cpu, None, None, None, None, None, None, None, None)
            for i, (line, cpu) in enumerate(zip([v for v, _ in values] + [None] * 3,
                                                [v for v, _ in doubles]))]
    raw = spark.createDataFrame(rows, RAW_COLUMNS)
    got = {r.record_seq: r for r in ingest.coerce_fields(raw).collect()}
    for i, (_, want) in enumerate(values):
        assert got[i].line_value == want
    for i, (_, want) in enumerate(doubles):
        assert got[i].cpu_value == want


def test_event_time_shapes(spark):
    stamps = ["2026-03-01 10:00:00", "2026-03-01T10:00:00", "  2026-03-01 10:00:00.250 ", "2026-03-01T10:00:00Z",
              "2026-03-01", "1772339879", "not-a-date", "", None, "2026-02-30 10:00:00"]
    rows = [(i, "h", None, s, "x", None, None, None, None, None, None, None, None, None, None, None)
            for i, s in enumerate(stamps)]
    got = {r.record_seq: r.event_time for r in ingest.normalize_crashes(spark.createDataFrame(rows, RAW_COLUMNS)).collect()}
    assert got[0] is not None and got[1] == got[0]
    assert got[2].microsecond == 250000
    assert all(got[i] is None for i in (3, 4, 5, 6, 7, 8, 9))


def test_blank_records_dropped_only_when_both_missing(spark):
    rows = [(1, "h", None, "", "", None, None, None, None, None, None, None, None, None, None, None),
            (2, "h", None, None, None, None, None, None, None, None, None, None, None, None, None, None),
            (3, "h", None, " ", "", None, None, None, None, None, None, None, None, None, None, None),
            (4, "h", None, "", "x", None, None, None, None, None, None, None, None, None, None, None)]
    kept = ingest.normalize_crashes(spark.createDataFrame(rows, RAW_COLUMNS)).select("record_seq").collect()
    assert sorted(r.record_seq for r in kept) == [3, 4]


def test_first_signature_and_boosts(spark):
    df = crash_rows(spark, [
        (1, "SIGSEGV", "0", "0", ""),
        (2, "Segmentation Fault", "0", "0", ""),
        (3, "SIGSEGV/NullPtr", "0", "90", ""),
        (4, "SIGSEGV/NullPtr", "0", "90.1", ""),
        (5, "Deadlock / Infinite Loop", "85", "0", ""),
        (6, "Deadlock / Infinite Loop", "86", "0", ""),
        (7, "SIGFPE/DivZero HeapCorrupt", "0", "0", ""),
        (8, "sigsegv/nullptr in worker", "0", "0", "Deadlock"),
    ])
    got = {r.record_seq: r for r in triage.analyze(df).collect()}
    assert (got[1].signature, got[1].severity, got[1].confidence) == ("Unknown", "LOW", 0.3)
    assert got[2].signature == "Unknown"
    assert got[3].confidence == 0.92
    assert got[4].confidence == 1.0 and got[4].probable_cause.endswith(" [Memory Exhaustion Critical]")
    assert (got[5].severity, got[5].confidence) == ("HIGH", 0.75)
    assert got[6].confidence == 0.8 and got[6].probable_cause.endswith(" [High System Load]")
    assert (got[7].signature, got[7].confidence) == ("SIGFPE/DivZero", 0.88)
    assert got[8].signature == "SIGSEGV/NullPtr"
    assert got[1].ml_prediction == "ML Analysis: 30.000000% confidence"
    # The stack is never matched by primary diagnosis but is by the full match list.
    matches = triage.match_signatures(df).filter("record_seq in (7, 8)").collect()
    assert sorted((r.record_seq, r.signature) for r in matches) == [
        (7, "HeapCorrupt"), (7, "SIGFPE/DivZero"), (8, "Deadlock"), (8, "SIGSEGV/NullPtr")]


def test_playbook_proposals(spark):
    df = crash_rows(spark, [
        (1, "SIGFPE/DivZero", "80", "0", ""),
        (2, "SIGFPE/DivZero", "91", "0", ""),
        (3, "Assert/Abort", "99", "0", ""),
        (4, "HeapCorrupt", "0", "0", ""),
    ])
    got = {r.record_seq: r for r in triage.propose_solutions(df, embedded=True).collect()}
    assert got[1].risk == "MEDIUM" and got[2].risk == "CRITICAL"
    assert (got[3].matched, got[3].risk, got[3].n_embedded) == (False, "UNKNOWN", 2)
    assert got[4].n_embedded == 8
    entry = next(e for e in catalogs.PLAYBOOK if e.key == "HeapCorrupt")
    assert got[4].embedded_actions == [*entry.embedded, *catalogs.EMBEDDED_RECOMMENDATIONS["memory"]]


def test_signature_solutions_reverse_match(spark):
    df = spark.createDataFrame([("SIGSEGV",), ("",), ("sigsegv",), (None,)], "fault_type string")
    got = {r.fault_type: r for r in triage.signature_solutions(df).collect()}
    assert got["SIGSEGV"].signature == "SIGSEGV/NullPtr"
    assert got[""].signature == "SIGSEGV/NullPtr"
    assert got["sigsegv"].signature is None and got["sigsegv"].n_solutions == 3
    assert len(got) == 3


def test_load_risk_thresholds(spark):
    df = crash_rows(spark, [(1, "x", "50", "0", ""), (2, "x", "70", "0", ""), (3, "x", "0", "90", ""),
                            (4, "x", "90.1", "0", "")])
    got = {r.record_seq: r.risk for r in triage.load_risk_level(df).collect()}
    assert got == {1: "LOW", 2: "MEDIUM", 3: "HIGH", 4: "CRITICAL"}


def test_percent_text_and_stack_depth(spark):
    df = crash_rows(spark, [(1, "x", "0", "0", "a\nb\nc"), (2, "SIGSEGV/NullPtr", "0", "95", ""),
                            (3, "Deadlock", "0", "0", "")])
    got = {r.record_seq: r for r in triage.diagnosis_report(df).collect()}
    assert (got[1].confidence_pct, got[1].stack_depth) == ("30", 2)
    assert got[2].confidence_pct == "100"
    assert got[3].confidence_pct == "75"
    assert "75%" in got[3].report and "System" in got[3].report


def test_summary_of_no_rows(spark):
    empty = crash_rows(spark, [(1, "x", "0", "0", "")]).filter(F.lit(False))
    row = investigate.summary_stats(triage.with_rule_grades(empty)).collect()[0]
    assert (row.total, row.mean_confidence) == (0, 0.0)


def test_confidence_bins(spark):
    df = spark.createDataFrame([(0.3,), (0.05,), (1.0,), (0.85 + 0.08,), (0.0,)], "confidence double")
    got = {r.bin: r.n for r in investigate.confidence_histogram(df).collect()}
    assert got == {6: 1, 1: 1, 19: 1, 18: 1, 0: 1}
