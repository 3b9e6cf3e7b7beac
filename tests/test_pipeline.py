"""End-to-end jobs write their store, reports and side outputs, and reruns add nothing twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from faultscope.plans import core_dumps, crash_log, pipeline
from faultscope.sources import reports
from helpers import assert_same_rows


def test_ingest_to_store_rerun_stores_nothing_twice(spark, small_tables, scratch_dir):
    path = os.path.join(scratch_dir, "ingested")
    rows = pipeline.ingest_to_store(spark, small_tables, path)
    pipeline.ingest_to_store(spark, small_tables, path)
    stored = spark.read.parquet(path)
    n = rows.count()
    assert stored.count() == n == stored.select("record_seq").distinct().count()
    assert sorted(r.id for r in stored.select("id").collect()) == list(range(1, n + 1))


def test_analyze_and_publish_writes_reports_and_store(spark, small_tables, scratch_dir):
    csv_path, json_path = os.path.join(scratch_dir, "report"), os.path.join(scratch_dir, "json")
    store_path = os.path.join(scratch_dir, "store")
    analysed = pipeline.analyze_and_publish(spark, small_tables, csv_path, json_path, store_path, "1780272000")
    cols = ["record_seq", "fault_type", "severity", "confidence", "backtrace"]
    want = [r.asDict() for r in analysed.select(*cols).collect()]
    assert_same_rows([r.asDict() for r in reports.read_report_csv(spark, csv_path).select(*cols).collect()],
                     want, cols)
    assert_same_rows([r.asDict() for r in reports.read_report_json(spark, json_path).select(*cols).collect()],
                     want, cols)
    stored = spark.read.parquet(store_path).select("record_seq", "signature").collect()
    assert len(stored) == len(want)
    assert {r.signature for r in stored} <= {r.signature for r in crash_log.analyze_crashes(
        spark, small_tables).select("signature").distinct().collect()}


def test_ingest_cores_once_per_path_with_failures(spark, small_tables, scratch_dir):
    store_path, failures = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "failures")
    union = pipeline.ingest_cores(spark, small_tables, store_path, failures)
    pipeline.ingest_cores(spark, small_tables, store_path, failures)
    parsed = core_dumps.parse_transcripts(spark, small_tables)
    n_ok = parsed.filter("parsed_ok").count()
    stored = spark.read.parquet(store_path)
    assert stored.count() == n_ok == stored.select("record_key").distinct().count()
    failed = spark.read.parquet(failures)
    assert failed.count() == parsed.count() - n_ok
    assert failed.filter("parse_error IS NULL OR parse_error = ''").count() == 0
    assert union.count() == crash_log.ingest_crash_log(spark, small_tables).count() + n_ok


def test_one_store_keeps_every_source_once(spark, small_tables, scratch_dir):
    from faultscope.sources import store

    path, report = os.path.join(scratch_dir, "store"), [os.path.join(scratch_dir, n) for n in ("csv", "json", "csv2", "json2")]
    for run in (0, 2):  # the second run must add nothing
        pipeline.ingest_to_store(spark, small_tables, path)
        pipeline.fault_log_to_store(spark, small_tables, path)
        pipeline.ingest_cores(spark, small_tables, path, os.path.join(scratch_dir, "failures"))
        if run == 0:
            waiting = store.read_crash_table(spark, path, "").where("source = 'log'").count()
        pipeline.analyze_and_publish(spark, small_tables, report[run], report[run + 1], path, "1780272000")
    crashes = store.read_crash_table(spark, path, "")
    found = {r.source: (r.n, r.distinct) for r in crashes.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("record_key").alias("distinct")).collect()}
    logged = crash_log.crash_rows(spark, small_tables).count()
    faults = spark.read.parquet(os.path.join(small_tables, "fault_log.parquet")).count()
    cores = core_dumps.parse_transcripts(spark, small_tables).where("parsed_ok").count()
    assert found == {"log": (logged, logged), "fault_log": (faults, faults), "core": (cores, cores)}
    assert waiting == logged
    ids = sorted(r.id for r in store.read_store(spark, path).select("id").collect())
    assert ids == list(range(1, 2 * logged + faults + cores + 1))


def test_crash_csv_binds_by_header_with_fallbacks(spark, scratch_dir):
    from faultscope.sources import crash_csv

    # Made-up crash lines for the test, under two header layouts.
    standard = spark.createDataFrame(
        [("1", "2026-04-01 10:00:00", "Deadlock", "95", "12.5%", "x")],
        "record_seq string, timestamp string, fault_type string, cpu_usage string, mem_usage string, "
        "probable_cause string")
    fallback = spark.createDataFrame(
        [("2", "2026-04-01 11:00:00", "Timeout", "Heap Corruption", "50", "", "y"),
         ("3", "", "", "", "1", "2", "blank record")],
        "record_seq string, timestamp string, category string, category_name string, cpu string, mem string, "
        "cause string")
    paths = [os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")]
    standard.write.options(**crash_csv.CSV_OPTIONS).csv(paths[0])
    fallback.write.options(**crash_csv.CSV_OPTIONS).csv(paths[1])
    store_path = os.path.join(scratch_dir, "store")
    rows = {r.record_seq: r for r in pipeline.ingest_crash_csv(spark, paths, store_path).collect()}
    pipeline.ingest_crash_csv(spark, paths, store_path)
    # category_name comes before category in the fallback order; line 3 is blank and dropped.
    assert sorted(rows) == [1, 2]
    assert (rows[1].fault_type, rows[1].cpu_usage, rows[1].mem_usage) == ("Deadlock", 95.0, 12.5)
    assert (rows[2].fault_type, rows[2].probable_cause, rows[2].mem_usage) == ("Heap Corruption", "y", 0.0)
    assert spark.read.parquet(store_path).count() == 2


def test_saved_model_scores_like_the_trained_one(spark, small_tables, scratch_dir):
    from faultscope.operators import similarity
    from faultscope.plans import cause_model

    saved = pipeline.train_and_save(spark, small_tables, os.path.join(scratch_dir, "model"))
    trained = cause_model.train_cause_model(spark, small_tables)
    cols = ["model_key", "cause", "trained", "examples"]
    assert_same_rows([r.asDict() for r in saved.collect()], [r.asDict() for r in trained.collect()], cols)
    crashes = crash_log.crash_rows(spark, small_tables)
    a = similarity.predict_cause(crashes, saved).collect()
    b = similarity.predict_cause(crashes, trained).collect()
    pcols = ["record_seq", "model_key", "cause", "confidence"]
    assert_same_rows([r.asDict() for r in a], [r.asDict() for r in b], pcols)
