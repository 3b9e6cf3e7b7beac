"""Loads before crashes and crash loops against plain searches; one made-up host has most rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from faultscope.operators import host_history

START = datetime(2026, 3, 31, 20)


def busy_crashes(rng, rows):
    """Crashes over two days, nine in ten of them on one host, with repeated times and uploads."""
    crashes = []
    for seq in range(rows):
        host = "busy" if rng.random() < 0.9 else f"quiet-{rng.randrange(4)}"
        time = START + timedelta(seconds=rng.randrange(0, 48 * 3600, 60 if rng.random() < 0.5 else 1))
        crashes.append((seq, host, time, rng.choice(["Timeout", "é", "", "Abort"])))
    crashes += [(rows + i, *rng.choice(crashes)[1:]) for i in range(rows // 4)]
    return crashes + [(2 * rows, "busy", None, "Timeout"), (2 * rows + 1, "new", START, "Timeout")]


def test_each_crash_gets_the_last_sample_of_its_host(spark):
    rng = random.Random(2)
    crashes = busy_crashes(rng, 400)
    samples = [
        (i, rng.choice(["busy", "busy", "quiet-1", "quiet-2", None]), START + timedelta(seconds=rng.randrange(3600, 40 * 3600, 60)), rng.uniform(0, 100), *rng.choice([(80, 100), (10, 100), (5, 0)]))
        for i in range(150)
    ]
    # One host was last seen long before its crashes.
    samples.append((900, "quiet-3", START - timedelta(days=40, microseconds=1), 95.0, 1, 100))
    got = host_history.load_before_crash(
        spark.createDataFrame(crashes, "record_seq long, host string, event_time timestamp_ntz, fault_type string"),
        spark.createDataFrame(samples, "sample_id long, host string, sampled_at timestamp, cpu_percent double, memory_used_kb long, memory_total_kb long"),
    )
    want = {}
    for seq, host, time, _ in crashes:
        if time is not None:
            earlier = [s for s in samples if s[1] == host and s[2] <= time]
            last = max(earlier, key=lambda s: (s[2], s[0]), default=None)
            if last is None:
                want[seq] = (None,) * 5
            else:
                memory = 100.0 * last[4] / last[5] if last[5] else None
                load = max(last[3], memory or 0)
                level = "CRITICAL" if load > 90 else "HIGH" if load > 70 else "MEDIUM" if load > 50 else "LOW"
                want[seq] = (last[0], (time - last[2]) // timedelta(seconds=1), last[3], memory, level)
    rows = got.collect()
    assert len(rows) == len(want)
    assert {r[0]: tuple(r)[1:] for r in rows} == want


def loops(crashes, gap, least):
    hosts = {}
    for _, host, time, fault in crashes:
        if time is not None:
            hosts.setdefault(host, set()).add((time, fault))
    found = set()
    for host, rows in hosts.items():
        run = []
        for time, fault in [*sorted(rows), (datetime.max, "")]:
            if run and time - run[-1][0] > gap:
                if len(run) >= least:
                    found.add((host, run[0][0], run[-1][0], len(run), tuple(sorted({f for _, f in run}))))
                run = []
            run.append((time, fault))
    return found


def test_loops_equal_one_pass_over_each_host(spark):
    rng = random.Random(5)
    crashes = busy_crashes(rng, 500)
    # A loop over midnight and many hours, one exactly as slow as allowed, and one re-sent crash.
    crashes += [(5000 + i, "looping", START + timedelta(minutes=7 * i), "Timeout") for i in range(100)]
    crashes += [(6000 + i, "slow", START + timedelta(minutes=10 * i), "Timeout") for i in range(9)]
    crashes += [(7000 + i, "once", START, "Timeout") for i in range(5)]
    table = spark.createDataFrame(crashes, "record_seq long, host string, event_time timestamp_ntz, fault_type string")
    for gap, least in ((timedelta(minutes=10), 3), (timedelta(minutes=2), 2), (timedelta(hours=3), 1)):
        rows = host_history.crash_loops(table, gap, least).collect()
        assert {(*r[:4], tuple(r[4])) for r in map(tuple, rows)} == loops(crashes, gap, least)
        assert len(rows) == len(loops(crashes, gap, least))


def test_cascades_equal_a_look_around_every_crash(spark):
    rng = random.Random(9)
    crashes = [(s, h, t, f) for s, h, t, f in busy_crashes(rng, 300)]
    hour = timedelta(hours=1)
    crashes += [(9000, "edge", START, "First"), (9001, "edge", START + hour, "Second"), (9002, "edge", START + 2 * hour + timedelta(microseconds=1), "First")]
    got = host_history.fault_cascades(spark.createDataFrame(crashes, "record_seq long, host string, event_time timestamp_ntz, fault_type string"), hour, 1)
    single = {c[1:] for c in crashes if c[2] is not None and c[3]}
    want = {}
    for host, time, fault in single:
        near = [(t - time, f) for h, t, f in single if h == host and f != fault and abs(t - time) <= hour]
        for other in {f for _, f in near}:
            pair = want.setdefault((fault, other), [0, 0])
            pair[0] += any(f == other and d > timedelta(0) for d, f in near)
            pair[1] += any(f == other and d < timedelta(0) for d, f in near)
    total = lambda fault: sum(f == fault for _, _, f in single)
    assert {tuple(r) for r in got.collect()} == {(a, b, total(a), *n) for (a, b), n in want.items() if n[0] >= 1}


def test_cores_are_linked_to_the_crash_right_before_them(spark):
    rng = random.Random(10)
    at = lambda: START + timedelta(seconds=rng.randrange(0, 6 * 3600, 30))
    crashes = [(i, rng.choice(["busy", "busy", "busy", "b"]), rng.choice([at(), at(), at(), None]), f"type {i}") for i in range(200)]
    cores = [(f"core.{i}", rng.choice(["busy", "busy", "b", "c"]), at(), "SIGSEGV", rng.choice(["main", None])) for i in range(150)]
    got = host_history.link_cores(
        spark.createDataFrame(crashes, "record_seq long, host string, event_time timestamp_ntz, fault_type string"),
        spark.createDataFrame(cores, "core_path string, host string, modified_at timestamp, fault_type string, top_function string"),
    ).collect()
    want, used = set(), set()
    for path, host, time, fault, function in cores:
        earlier = [c for c in crashes if c[1] == host and c[2] is not None and c[2] <= time]
        crash = max(earlier, key=lambda c: (c[2], c[0]), default=None)
        first = crash and min((c for c in cores if c[1] == host and c[2] >= crash[2]), key=lambda c: (c[2], c[0]))
        if crash and first[0] == path and time - crash[2] <= timedelta(minutes=5):
            used.add(crash[0])
            want.add((crash[0], path, host, crash[3], function, int((time - crash[2]).total_seconds())))
        else:
            want.add((None, path, host, fault, function, None))
    want |= {(c[0], None, c[1], c[3], None, None) for c in crashes if c[0] not in used}
    assert len(used) > 20 and len(got) == len(want) and {tuple(r) for r in got} == want
