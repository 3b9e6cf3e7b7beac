"""Debugger transcript parsing, core listings and sidecar metadata."""

from __future__ import annotations

import datetime as dt

from faultscope.operators import cores

# A made-up debugger transcript for the test: two backtraces of one thread,
# a frame without an address, a library frame and a repeated register.
TRANSCRIPT = """Program terminated with signal SIGSEGV, Segmentation fault.
#0  0x0000000000401136 in read_sensor (p=0x0) at sensor.c:42
#1  0x0000000000401190 in main () at main.c:7
#2  inlined_fn (x=1) at util.h:3
#3  0x00007f0000029d90 in __libc_start_main () from /lib/libc.so.6
rax            0x0                 0
rip            0x401136            0x401136 <read_sensor+16>
rax            0x1                 1
Thread 1 (LWP 4242):
#0  0x0000000000401136 in read_sensor (p=0x0) at sensor.c:42
"""

T_SCHEMA = "core_path string, host string, modified_at timestamp_ntz, transcript string, file_description string"


def transcripts(spark):
    when = dt.datetime(2026, 4, 1, 12, 30, 5)
    rows = [
        ("/c/core.app.1.1", "h", when, TRANSCRIPT, "core.app.1.1: ELF core file, from '/usr/bin/app --fast', real uid"),
        ("/c/core.app.2.2", "h", when, "Program terminated with signal\nSIGABRT, Aborted.", None),
        ("/c/core.app.3.3", "h", when, "Program received signal SIGKILL\nAddress 0xdeadbeef bad", "data"),
        ("/c/core.app.4.4", "h", when, "", "core.app.4.4: ELF core file"),
    ]
    return spark.createDataFrame(rows, T_SCHEMA)


def test_parse_transcript_fields(spark):
    got = {r.core_path: r for r in cores.parse_transcripts(transcripts(spark)).collect()}
    a = got["/c/core.app.1.1"]
    assert (a.crash_signal, a.signal_number, a.fault_address) == ("SIGSEGV", 11, None)
    assert [f.frame_no for f in a.frames] == [0, 1, 3, 0]
    assert (a.top_function, a.top_file, a.top_line, a.n_frames) == ("read_sensor", "sensor.c", 42, 4)
    assert a.frames[2].file == "" and a.frames[2].line == 0
    assert a.registers == {"rax": "0x1", "rip": "0x401136"}
    assert a.parsed_ok and a.parse_error is None and a.timestamp == "2026-04-01T12:30:05"
    assert not got["/c/core.app.2.2"].parsed_ok
    c = got["/c/core.app.3.3"]
    assert (c.crash_signal, c.signal_number, c.fault_address, c.parsed_ok) == ("SIGKILL", 9, "0xdeadbeef", True)
    assert got["/c/core.app.4.4"].parse_error is not None


def test_cores_become_crash_rows(spark):
    rows = {r.core_path: r for r in cores.cores_to_crashes(cores.parse_transcripts(transcripts(spark))).collect()}
    assert set(rows) == {"/c/core.app.1.1", "/c/core.app.3.3"}
    a = rows["/c/core.app.1.1"]
    assert a.solution_hint == "gdb /usr/bin/app /c/core.app.1.1"
    assert a.probable_cause == "Core dump: crash at read_sensor"
    assert (a.severity, a.confidence, a.cpu_usage) == ("CRITICAL", 0.9, 0.0)
    assert len(a.backtrace) == 300 and "\n" not in a.backtrace
    c = rows["/c/core.app.3.3"]
    assert c.solution_hint == "gdb ./binary /c/core.app.3.3"
    assert c.probable_cause == "Core dump: crash at unknown_function" and c.line == 0 and c.file == ""


def test_core_names(spark):
    paths = ["/d/core", "/d/core.app.1.2", "/d/app.core", "/d/.core", "/d/core.app.1.2.json", "/d/_core.hidden",
             "/d/README.txt", "/d/Core.x"]
    listing = spark.createDataFrame([(p, 10, dt.datetime(2026, 1, 1)) for p in paths],
                                    "path string, length long, modified_at timestamp_ntz")
    got = sorted(r.basename for r in cores.scan_core_files(listing).collect())
    assert got == ["app.core", "core", "core.app.1.2"]


# Made-up sidecar bodies: valid, quoted pid, signal name, truncated, empty, extra field.
SIDECARS = [
    ("/d/core.a.1.100.json", '{"core_file": "/d/core.a.1.100", "executable": "a", "pid": 1, "signal": 11, '
                             '"timestamp": "100", "hostname": "h"}'),
    ("/d/core.b.2.200.json", '{"executable": "b", "pid": "2", "signal": "SIGABRT", "timestamp": "200"}'),
    ("/d/core.c.3.300.json", '{"executable": "c", "pid": 3, "sig'),
    ("/d/core.d.4.400.json", ""),
    ("/d/core.e.5.500.json", '{"executable": "e", "pid": 5, "signal": 9, "timestamp": "x5", "extra": [1]}'),
]


def test_sidecar_parsing(spark):
    df = spark.createDataFrame([(p, dt.datetime(2026, 1, 1), b) for p, b in SIDECARS],
                               "path string, modified_at timestamp_ntz, body string")
    got = {r.core_path: r for r in cores.read_sidecars(df).collect()}
    a = got["/d/core.a.1.100"]
    assert (a.parsed, a.pid, a.signal, a.executable) == (True, 1, 11, "a")
    assert a.event_time.timestamp() == 100
    b = got["/d/core.b.2.200"]
    assert (b.parsed, b.pid, b.signal, b.hostname) == (True, None, None, None)
    assert not got["/d/core.c.3.300"].parsed and got["/d/core.c.3.300"].executable is None
    assert not got["/d/core.d.4.400"].parsed
    e = got["/d/core.e.5.500"]
    assert (e.signal, e.event_time) == (9, None)
    patterns = {r.core_path: r.pattern_name for r in cores.enrich_signals(cores.read_sidecars(df)).collect()}
    assert patterns["/d/core.a.1.100"] == "SIGSEGV" and patterns["/d/core.e.5.500"] == "Unknown"


def test_inventory_marks_missing_metadata(spark):
    listing = spark.createDataFrame(
        [("/d/core.a.1.100", 2048, dt.datetime(2026, 1, 1, 8)), ("/d/core.c.3.300", 1000, dt.datetime(2026, 1, 1)),
         ("/d/core.a.1.100.json", 10, dt.datetime(2026, 1, 1)), ("/d/notes.txt", 10, dt.datetime(2026, 1, 1))],
        "path string, length long, modified_at timestamp_ntz")
    side = spark.createDataFrame([(p, dt.datetime(2026, 1, 1), b) for p, b in SIDECARS],
                                 "path string, modified_at timestamp_ntz, body string")
    got = {r.path: r for r in cores.core_inventory(listing, side).collect()}
    assert set(got) == {"/d/core.a.1.100", "/d/core.c.3.300"}
    a = got["/d/core.a.1.100"]
    assert (a.size_kb, a.mtime, a.pid, a.signal) == (2.0, "2026-01-01 08:00:00", "1", "11")
    assert (got["/d/core.c.3.300"].executable, got["/d/core.c.3.300"].size_kb) == ("?", 1.0)


def test_sidecar_bodies_must_be_one_object_with_a_time_in_range(spark):
    from faultscope.operators.cores import read_sidecars

    # Made-up sidecars for the test.
    body = '{"executable": "app", "pid": 7, "signal": 11, "timestamp": "%s"}'
    good = body % 1780272000
    bodies = {"good": good, "nanoseconds": body % 1780272000000000000, "trailing": good + " x", "two": good + good,
              "list": good + "," + good, "empty": ""}
    rows = spark.createDataFrame([(f"/{k}.json", b) for k, b in bodies.items()], "path string, body string")
    found = {r.core_path: (r.parsed, r.pid, r.event_time is not None)
             for r in read_sidecars(rows.selectExpr("path", "body", "timestamp'2026-01-01' AS modified_at")).collect()}
    nothing = (False, None, False)
    assert found == {"/good": (True, 7, True), "/nanoseconds": (True, 7, False), "/trailing": nothing,
                     "/two": nothing, "/list": nothing, "/empty": nothing}


def test_bodies_that_close_a_list_are_not_one_object(spark):
    # Made-up bodies: the first object is complete, but something follows it.
    bodies = ['{"pid":1}] x', '{"pid":1}] , [2', '{"pid":1}, {"pid":2}', '{"pid":1}, 5] x', '{"pid":1}]', '{"pid":1},', '[{"pid":1}]', '{"pid":1} \n']
    rows = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "path string, body string")
    read = cores.read_sidecars(rows.selectExpr("path", "body", "timestamp'2026-01-01' AS modified_at")).collect()
    assert {bodies[int(r.core_path)]: (r.parsed, r.pid) for r in read} == {b: (False, None) for b in bodies[:-1]} | {bodies[-1]: (True, 1)}


def test_programs_are_ranked_by_their_cores(spark):
    files = [("/a/core.app.1.10", 5), ("/a/core.app.2.10", 0), ("/b/core.app.3.10", 7), ("/b/core.my.app.4.10", 1), ("/b/core.app", 1), ("/b/core..1.2", 1), ("/b/core.x.1.2.json", 9)]
    frame = lambda name: f"#0  0x00000000004011d6 in {name} (x=1) at main.c:1\n"
    texts = [("/a/core.app.1.10", frame("write")), ("/a/core.app.2.10", frame("read")), ("/b/core.my.app.4.10", "")]
    listing = spark.createDataFrame(files, "path string, length long").selectExpr("*", "timestamp'2026-01-01' AS modified_at")
    report = cores.program_crash_report(listing, spark.createDataFrame(texts, "core_path string, transcript string"))
    assert sorted(map(tuple, report.collect())) == [("app", 3, 2, 12, "read", 1), ("my.app", 1, 1, 1, None, 0)]
