"""Late-row rule, crash store appends and the streaming jobs on small landed files."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from faultscope.operators import investigate
from faultscope.sources import store
from faultscope.streaming import core_arrivals, uploads
from faultscope.streaming.landing import landing_stream

UPLOAD_SCHEMA = (
    "record_seq long, host string, received_at timestamp_ntz, timestamp string, fault_type string, "
    "file string, line string, cpu_usage string, mem_usage string, probable_cause string, severity string, "
    "solution_hint string, confidence string, backtrace string, solution string, ml_prediction string"
)
SIDECAR_SCHEMA = "path string, modified_at timestamp_ntz, body string"

START = dt.datetime(2026, 3, 1)
DAY = 24 * 3600


def upload_rows(n: int = 300, seed: int = 7):
    """Made-up uploads: mostly on time, some days late, some undated, blank or repeated."""
    rnd = random.Random(seed)
    rows = []
    clock = START
    for seq in range(n):
        clock += dt.timedelta(minutes=rnd.randint(5, 90))
        kind = rnd.random()
        if kind < 0.1:
            event = clock - dt.timedelta(days=rnd.uniform(6.5, 9.5))
        elif kind < 0.15:
            event = None
        else:
            event = clock - dt.timedelta(minutes=rnd.randint(0, 120))
        stamp = event.strftime("%Y-%m-%d %H:%M:%S") if event else rnd.choice(["", "not-a-date", None])
        fault = rnd.choice(["SIGSEGV/NullPtr in reader", "Deadlock", "Timeout", "", None])
        if kind > 0.97:
            stamp, fault = "", ""
        rows.append((seq, "edge-gw-000.plant-a.fleet.invalid", clock, stamp, fault, "a.c", "12abc",
                     rnd.choice(["95", "50", "nan", None]), rnd.choice(["91.5", "12.5%", ""]),
                     None, "", None, None, "line 1\nline 2", None, None))
    return rows


def brute_force_rate(rows, lateness_seconds):
    """Hourly counts under the late-row rule, row by row in upload order."""
    seen = None
    counts = {}
    for r in sorted(rows, key=lambda r: r[0]):
        stamp, fault = r[3], r[4]
        if not stamp and not fault:
            continue
        try:
            event = dt.datetime.strptime(stamp.strip(), "%Y-%m-%d %H:%M:%S") if stamp else None
        except ValueError:
            event = None
        if event is None:
            continue
        if seen is None or event >= seen - dt.timedelta(seconds=lateness_seconds):
            hour = event.replace(minute=0, second=0)
            counts[hour] = counts.get(hour, 0) + 1
        seen = event if seen is None else max(seen, event)
    return counts


def land(spark, rows, schema, folder, files, first_mtime=1780272000):
    """Write rows as ``files`` Parquet files (in row order) with increasing modification times."""
    per = -(-len(rows) // files)
    for i in range(files):
        chunk = rows[i * per:(i + 1) * per]
        if not chunk:
            continue
        target = os.path.join(folder + "-staging", f"{first_mtime + i}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            if name.endswith(".parquet"):
                landed = os.path.join(folder, f"batch-{first_mtime + i}.parquet")
                os.rename(os.path.join(target, name), landed)
                os.utime(landed, (first_mtime + i, first_mtime + i))


def as_counts(df):
    return {r["hour"]: r["n"] for r in df.collect()}


def test_drop_late_rows_matches_row_by_row_rule(spark):
    rows = upload_rows()
    from faultscope.operators import ingest

    crashes = ingest.normalize_crashes(spark.createDataFrame(rows, UPLOAD_SCHEMA).repartition(5))
    for lateness in (7 * DAY, DAY, 10**9):
        got = as_counts(investigate.hourly_rate_within_lateness(crashes, lateness))
        assert got == brute_force_rate(rows, lateness)
    # With a lateness larger than the span it is the plain hourly rate.
    assert as_counts(investigate.hourly_rate_within_lateness(crashes, 10**9)) == as_counts(
        investigate.hourly_crash_rate(crashes))


def test_rate_stream_does_not_depend_on_batch_boundaries(spark, scratch_dir):
    rows = upload_rows()
    want = brute_force_rate(rows, 7 * DAY)
    for files, per_batch in ((6, 1), (6, 4)):
        base = os.path.join(scratch_dir, f"rate-{files}-{per_batch}")
        landing, sink = os.path.join(base, "landing"), os.path.join(base, "sink")
        os.makedirs(landing)
        land(spark, rows, UPLOAD_SCHEMA, landing, files)
        stream = landing_stream(spark, landing, spark.createDataFrame([], UPLOAD_SCHEMA).schema, per_batch)
        uploads.start_crash_rate(stream, sink, os.path.join(base, "ckpt")).awaitTermination()
        assert as_counts(uploads.hourly_counts(spark, sink)) == want


def test_triage_stream_restart_adds_nothing_twice(spark, scratch_dir):
    rows = upload_rows(120, seed=3)
    landing, store_path = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    ckpt = os.path.join(scratch_dir, "ckpt")
    os.makedirs(landing)
    schema = spark.createDataFrame([], UPLOAD_SCHEMA).schema
    land(spark, rows[:60], UPLOAD_SCHEMA, landing, 3)
    uploads.start_crash_triage(landing_stream(spark, landing, schema), store_path, ckpt).awaitTermination()
    land(spark, rows[60:], UPLOAD_SCHEMA, landing, 3, first_mtime=1780272100)
    uploads.start_crash_triage(landing_stream(spark, landing, schema), store_path, ckpt).awaitTermination()
    stored = spark.read.parquet(store_path).select("id", "record_seq").collect()
    kept = [r[0] for r in rows if (r[3] or "") != "" or (r[4] or "") != ""]
    assert sorted(r.record_seq for r in stored) == sorted(kept)
    # Ids are 1..n in record order, with no gap between the two runs.
    by_seq = sorted(stored, key=lambda r: r.record_seq)
    assert [r.id for r in by_seq] == list(range(1, len(kept) + 1))


def test_store_append_continues_ids_and_skips_stored_rows(spark, scratch_dir):
    from faultscope.operators import ingest, triage

    rows = upload_rows(40, seed=11)
    analysed = triage.analyze(ingest.normalize_crashes(spark.createDataFrame(rows, UPLOAD_SCHEMA)))
    path = os.path.join(scratch_dir, "store")
    store.store_crashes(analysed.filter(F.col("record_seq") < 20), path, mode="reset")
    store.store_crashes(analysed.filter(F.col("record_seq") < 30), path, key="second")
    # The same append again (a replay) and then everything: nothing is stored twice.
    store.store_crashes(analysed.filter(F.col("record_seq") < 30), path, key="second")
    stored = store.store_crashes(analysed, path).select("id", "record_seq", "event_date").collect()
    n = analysed.count()
    assert len(stored) == n
    assert sorted(r.id for r in stored) == list(range(1, n + 1))
    assert all(a.id < b.id for a, b in zip(sorted(stored, key=lambda r: r.record_seq),
                                           sorted(stored, key=lambda r: r.record_seq)[1:]))
    # A reset starts again at 1.
    again = store.store_crashes(analysed.filter(F.col("record_seq") >= 30), path, mode="reset").collect()
    assert sorted(r.id for r in again) == list(range(1, len(again) + 1))


def test_core_arrivals_once_per_path_with_broken_side_output(spark, scratch_dir):
    when = dt.datetime(2026, 5, 1, 8, 0, 0)
    # Made-up sidecar bodies for the test: complete, quoted pid, broken JSON, repeated delivery.
    good = '{\n "core_file": "core.app.10.1777622400",\n "executable": "app",\n "pid": 10,\n "signal": 11,\n' \
           ' "timestamp": "1777622400",\n "hostname": "dev-1.fleet.invalid"\n}'
    quoted = good.replace('"pid": 10', '"pid": "10"')
    fpe = good.replace('"signal": 11', '"signal": 8')
    first = [("/var/crash/a/core.app.10.1777622400.json", when, good),
             ("/var/crash/b/core.app.10.1777622400.json", when, quoted),
             ("/var/crash/c/core.app.10.1777622400.json", when, '{"executable": "app", "pid": 1'),
             ("/var/crash/d/core.app.10.1777622400.json", when, fpe)]
    second = [("/var/crash/a/core.app.10.1777622400.json", when + dt.timedelta(hours=1), good),
              ("/var/crash/c/core.app.10.1777622400.json", when + dt.timedelta(hours=1), good),
              ("/var/crash/e/core.app.10.1777622400.json", when - dt.timedelta(days=2), good)]
    landing, sink, broken = (os.path.join(scratch_dir, n) for n in ("landing", "sink", "broken"))
    os.makedirs(landing)
    ckpt = os.path.join(scratch_dir, "ckpt")
    schema = spark.createDataFrame([], SIDECAR_SCHEMA).schema
    land(spark, first, SIDECAR_SCHEMA, landing, 2)
    core_arrivals.start_core_arrivals(landing_stream(spark, landing, schema), sink, broken, ckpt).awaitTermination()
    land(spark, second, SIDECAR_SCHEMA, landing, 1, first_mtime=1780272100)
    core_arrivals.start_core_arrivals(landing_stream(spark, landing, schema), sink, broken, ckpt).awaitTermination()
    got = {r.core_path: r for r in core_arrivals.recorded_cores(spark, sink).collect()}
    assert sorted(got) == [f"/var/crash/{x}/core.app.10.1777622400" for x in "acde"]
    a = got["/var/crash/a/core.app.10.1777622400"]
    assert (a.core_name, a.pid, a.signal, a.pattern_name) == ("core.app.10.1777622400", 10, 11, "SIGSEGV")
    assert got["/var/crash/d/core.app.10.1777622400"].pattern_name == "SIGFPE"
    reasons = {r.core_path: r.reason for r in core_arrivals.unrecorded_sidecars(spark, broken).collect()}
    assert reasons == {"/var/crash/b/core.app.10.1777622400": "no numeric pid",
                       "/var/crash/c/core.app.10.1777622400": "not one JSON object"}
