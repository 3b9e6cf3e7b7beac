"""Runs that stop at any point, and tables of many small batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from faultscope.operators import triage
from faultscope.plans import core_dumps, crash_log, pipeline
from faultscope.sources import batches, reports, store
from helpers import assert_same_rows

NUMBERS = "n long"


class Stopped(Exception):
    pass


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], NUMBERS)


def stop_at(monkeypatch, module, name, after):
    """Make ``module.name`` fail, before or after it has done its work."""
    work = getattr(module, name)

    def stopped(*args, **kwargs):
        if after:
            work(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(module, name, stopped)


@pytest.mark.parametrize(("name", "after"), [("write", False), ("write", True), ("_publish", False), ("_publish", True), ("merge", False)])
def test_ids_stay_unique_and_gapless_wherever_an_append_stops(spark, scratch_dir, monkeypatch, name, after):
    path = os.path.join(scratch_dir, "store")
    kinds = ("record_seq long, timestamp string, fault_type string, file string, line int, cpu_usage double, mem_usage double, probable_cause string, "
             "severity string, solution_hint string, confidence double, backtrace string, solution string, ml_prediction string")
    crashes = lambda *seqs: spark.createDataFrame([(s, "2026-04-01 10:00:00", "Timeout", "", 0, 0.0, 0.0, "", "", "", 0.0, "", "", "") for s in seqs], kinds)
    store.append_batch(crashes(1, 2, 3), path, "first")
    with monkeypatch.context() as patch:
        stop_at(patch, batches, name, after)
        with pytest.raises(Stopped):
            store.append_batch(crashes(4, 5, 10_000), path, "stopped")
    # Another source comes next, with records numbered alike, and then the stopped append again.
    store.append_batch(crashes(4, 5), path, "other", source="fault_log")
    store.append_batch(crashes(4, 5, 10_000), path, "stopped")
    rows = store.read_store(spark, path).select("id", "source", "record_seq").collect()
    assert sorted(r.id for r in rows) == list(range(1, 9))
    assert sorted((r.source, r.record_seq) for r in rows) == [("fault_log", 4), ("fault_log", 5)] + [("log", s) for s in (1, 2, 3, 4, 5, 10_000)]


def test_many_batches_leave_few_to_read_and_lose_nothing(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batches, "MERGED", 3)
    path = os.path.join(scratch_dir, "numbers")
    assert batches.read(spark, path, NUMBERS) is None
    for n in range(20):
        batches.add(spark, path, str(n), batches.write(numbers(spark, n), path))
        # The newest batch comes once more, as after a restart.
        batches.add(spark, path, str(n), batches.write(numbers(spark, n), path))
        if n == 10:
            with monkeypatch.context() as patch:
                stop_at(patch, batches, "_publish", False)
                patch.setattr(batches, "MERGED", 1)
                with pytest.raises(Stopped):
                    batches.merge(spark, path, NUMBERS)
        batches.merge(spark, path, NUMBERS)
        assert len(batches.listed(spark, path)) <= 9
    assert sorted(r.n for r in batches.read(spark, path, NUMBERS).collect()) == list(range(20))


def test_new_rules_change_the_history_once_and_keep_what_they_replace(spark, small_tables, scratch_dir, monkeypatch):
    path, replaced = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "replaced")
    store.store_crashes(triage.analyze(crash_log.crash_rows(spark, small_tables)), path)
    columns = ["id", "record_seq", *store.DIAGNOSIS]
    stored = lambda: {r.id: tuple(r) for r in store.read_store(spark, path).select(*columns).collect()}
    before, rules = stored(), spark.read.parquet(f"{small_tables}/crash_rules.parquet")
    with monkeypatch.context() as patch:
        stop_at(patch, store, "_arranged", False)
        with pytest.raises(Stopped):
            pipeline.retriage_history(spark, rules, path, replaced)
    assert stored() == before
    shown = {r.id: r for r in pipeline.retriage_history(spark, rules, path, replaced).collect()}
    after = stored()
    ruled = {r.record_seq: r for r in crash_log.triage_with_own_rules(spark, small_tables).where("rule_id is not null").collect()}
    assert {r.record_seq for r in shown.values()} == set(ruled) and set(after) == set(before)
    for i, (_, seq, severity, confidence, cause, solution) in after.items():
        if i in shown:
            rule = ruled[seq]
            assert (severity, confidence, cause, solution) == (rule.severity, rule.confidence, rule.probable_cause, rule.solution)
            assert (shown[i].old_severity, shown[i].severity, shown[i].rule_id) == (before[i][2], severity, rule.rule_id)
        else:
            assert after[i] == before[i]
    kept = {r.id: (r.id, after[r.id][1], *(r[c] for c in store.DIAGNOSIS)) for r in store.replaced_diagnoses(spark, replaced).collect()}
    assert kept == {i: row for i, row in before.items() if after[i] != row}
    # The same rules again change nothing; without rules the built-in diagnoses return.
    versions = len(os.listdir(os.path.join(path, batches.LIST)))
    pipeline.retriage_history(spark, rules, path, replaced)
    assert len(os.listdir(os.path.join(path, batches.LIST))) == versions
    pipeline.retriage_history(spark, rules.limit(0), path, replaced)
    assert stored() == before


def test_rejudged_history_keeps_crashes_that_wait_for_triage_and_missing_values(spark, scratch_dir):
    path, replaced = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "replaced")
    kinds = ("record_seq long, timestamp string, fault_type string, file string, line int, cpu_usage double, mem_usage double, probable_cause string, "
             "severity string, solution_hint string, confidence double, backtrace string, solution string, ml_prediction string, signature string")
    row = lambda seq, kind, severity: (seq, None, kind, None, None, None, None, None, severity, "own hint", None, None, None, "own note", "own name")
    rows = [row(1, "Timeout", None), row(1, "Timeout", None), row(2, None, "HIGH"), row(None, "other", "LOW")]
    store.append_batch(spark.createDataFrame(rows, kinds), path, "analysed")
    store.append_batch(spark.createDataFrame(rows[:1], kinds), path, "waiting", stage=store.UPLOADED)
    unchanged = [c for c in store.read_store(spark, path).columns if c not in store.DIAGNOSIS]
    stored = lambda *columns: sorted(map(str, store.read_store(spark, path).select(*columns).collect()))
    before, waiting = stored(*unchanged), store.read_store(spark, path).where(F.col("stage") == store.UPLOADED).collect()
    rules = spark.createDataFrame([(7, "time", "slow", 3, 0.5, "Logic", ["wait"])],
                                  "rule_id long, pattern string, cause string, severity int, confidence double, category string, actions array<string>")
    shown = pipeline.retriage_history(spark, rules, path, replaced).collect()
    assert [(r.record_seq, r.rule_id, r.old_severity, r.severity, r.old_confidence, r.confidence) for r in shown] == [(1, 7, None, "HIGH", None, 0.5)] * 2
    assert stored(*unchanged) == before
    assert store.read_store(spark, path).where(F.col("stage") == store.UPLOADED).collect() == waiting
    assert store.replaced_diagnoses(spark, replaced).count() == 4


def test_nightly_run_numbers_all_sources_in_order_and_reruns_add_nothing(spark, small_tables, scratch_dir):
    paths = [os.path.join(scratch_dir, name) for name in ("store", "csv", "json", "failures")]
    history = pipeline.triage_all_sources(spark, small_tables, *paths, "1780272000")
    rows = sorted(history.select("id", "source", "record_seq", "record_key", "signature", "severity", "confidence").collect())
    assert [r.id for r in rows] == list(range(1, len(rows) + 1))
    order = [(("log", "fault_log", "core").index(r.source), r.record_seq or 0, r.record_key) for r in rows]
    assert order == sorted(order)
    assert {(r.severity, r.confidence) for r in rows if r.source != "log" and r.signature == "Unknown"} == {("LOW", 0.3)}
    again = pipeline.triage_all_sources(spark, small_tables, *paths, "1780272000")
    assert sorted(again.select(*rows[0].asDict()).collect()) == rows
    assert reports.read_report_csv(spark, paths[1]).count() == reports.read_report_json(spark, paths[2]).count() == len(rows)
    parsed = core_dumps.parse_transcripts(spark, small_tables)
    assert_same_rows(
        [r.asDict() for r in spark.read.parquet(paths[3]).collect()],
        [r.asDict() for r in parsed.where("not parsed_ok").select("core_path", "parse_error").collect()], ["core_path", "parse_error"],
    )
