"""Triage, core and model jobs on rows small enough to work out by hand."""

from __future__ import annotations

import datetime as dt

from faultscope.catalogs import Playbook, Signature
from faultscope.operators import cores, similarity, team_rules, triage

CRASH = "record_seq long, fault_type string, backtrace string, cpu_usage double, mem_usage double"


def crashes(spark):
    return spark.createDataFrame([
        (1, "HeapCorrupt in pool", "#0 a\n#1 b\n", 10.0, 95.5),
        (2, "Deadlock", "", 2594063523.0, 0.0005),
        (3, "StackOverflow", "Deadlock", 91.0, 20.0),
        (4, "sigsegv/nullptr", "", 0.0, 0.0),
        (5, "something else", "", 50.0, 70.0),
    ], CRASH)


def test_first_signature_with_its_report(spark):
    rows = {r.record_seq: r for r in triage.primary_diagnosis(crashes(spark)).collect()}
    assert {k: (r.signature, r.severity_label, round(r.confidence, 9), r.category, r.stack_depth, r.n_actions)
            for k, r in rows.items()} == {
        1: ("HeapCorrupt", "CRITICAL", 0.98, "Memory", 2, 4), 2: ("Deadlock", "HIGH", 0.80, "System", 0, 4),
        3: ("StackOverflow", "CRITICAL", 0.85, "Memory", 0, 4), 4: ("SIGSEGV/NullPtr", "CRITICAL", 0.92, "Memory", 0, 4),
        5: ("Unknown", "LOW", 0.30, "Unknown", 0, 4),
    }
    for part in ("[Memory Exhaustion Critical]", "CRITICAL", "98%", "Memory", "10.0", "95.5", "2 line"):
        assert part in rows[1].report
    assert "2594063523.0" in rows[2].report and "0.0005" in rows[2].report
    impact = {r.record_seq: (r.impact_class, r.note) for r in triage.embedded_impact(crashes(spark)).collect()}
    assert {k: v[0] for k, v in impact.items()} == {1: "memory", 2: "deadlock", 3: "stack", 4: "default", 5: "default"}
    assert all(rows[k].embedded_note == note for k, (_, note) in impact.items())
    assert impact[4] == impact[5]


def test_system_impact_names_load_and_fix_time(spark):
    rows = {r.record_seq: r for r in triage.system_impact(crashes(spark)).collect()}
    assert {k: (r.level, r.cpu_warning, r.mem_warning, r.fix_time) for k, r in rows.items()} == {
        1: ("CRITICAL", False, True, None), 2: ("CRITICAL", True, False, "4-6 hours"),
        3: ("CRITICAL", True, False, "4-8 hours"), 4: ("LOW", False, False, None), 5: ("MEDIUM", False, False, None),
    }
    assert "Deadlock" in rows[2].impact and "4-6 hours" in rows[2].impact and "CRITICAL" in rows[2].impact


def test_lists_per_fault_type(spark):
    fixes = triage.quick_fixes(crashes(spark)).collect()
    assert {(r.fault_type, r.matched) for r in fixes} == {
        ("HeapCorrupt in pool", False), ("Deadlock", True), ("StackOverflow", True), ("sigsegv/nullptr", False),
        ("something else", False)}
    assert sorted((r.fault_type, r.pos) for r in fixes) == sorted((t, p) for t in {r.fault_type for r in fixes} for p in range(3))
    advice = triage.embedded_recommendations(crashes(spark)).collect()
    assert {(r.fault_type, r.impact_class) for r in advice} == {
        ("HeapCorrupt in pool", "memory"), ("Deadlock", "deadlock"), ("StackOverflow", "stack"),
        ("sigsegv/nullptr", "default"), ("something else", "default")}
    assert len(advice) == 20 and len({(r.impact_class, r.pos, r.recommendation) for r in advice}) == 16


def test_own_signatures_and_playbook_change_the_diagnosis(spark):
    own = (Signature("something", 3, 0.6, "Logic", "Known here", "Look", ("Fix it",)),)
    book = (Playbook("something else", "LOW", ("Do this",), (), (), "1 day", "none"),)
    row = {r.record_seq: r for r in triage.analyze(crashes(spark), own, book).collect()}
    assert (row[5].signature, row[5].severity, row[5].confidence, row[5].solution) == ("something", "HIGH", 0.6, "Do this")
    assert row[2].signature == "Unknown"


def test_rules_from_a_table(spark):
    rules = spark.createDataFrame([
        (3, "ELSE", "late", 1, 0.5, "Logic", ["x"]), (1, " \t", "blank", 1, 0.5, "Logic", ["x"]),
        (2, "Heap", None, 4, 0.95, "Memory", ["first", "second"]), (4, "dead", "d", 5, 0.5, "System", []),
        (5, "deadlock ", "waits", 3, 0.5, "System", []), (6, "stack", "s", 2, float("nan"), "Memory", None),
    ], "rule_id long, pattern string, cause string, severity int, confidence double, category string, actions array<string>")
    found = {r.record_seq: tuple(r)[1:] for r in team_rules.triage_with_rules(crashes(spark), rules).collect()}
    assert found == {
        1: (2, " [Memory Exhaustion Critical]", "CRITICAL", 1.0, "first"), 2: (5, "waits [High System Load]", "HIGH", 0.55, ""),
        3: (None, "", "LOW", 0.3, ""), 4: (None, "", "LOW", 0.3, ""), 5: (3, "late", "LOW", 0.5, "x"),
    }
    assert {r.rule_id: r.reason for r in team_rules.unusable_rules(rules).collect()} == {
        1: "no pattern", 4: "severity is not 1 to 4", 6: "confidence is not 0 to 1"}


def test_many_rules_need_no_larger_plan_than_few(spark):
    kinds = "rule_id long, pattern string, cause string, severity int, confidence double, category string, actions array<string>"
    patterns = [f"fault {i}" for i in range(20_000)] + ["é", "%", "a_b", "FAULT 19999 again", "\U0001f525 fire", "x"]
    rules = spark.createDataFrame([(i, p, "c", 1, 0.5, "Logic", []) for i, p in enumerate(patterns)], kinds)
    types = ["Fault 7", "fault 123", "É", "50% a_b", "axb", "fault 19999 again", "on \U0001f525 FIRE", ""]
    matches = team_rules.rule_matches(spark.createDataFrame([(t,) for t in types], "fault_type string"), rules)
    found = {tuple(r) for r in matches.collect()}
    assert found == {(t, i) for t in types for i, p in enumerate(patterns) if p.lower() in t.lower() + " "}
    plan = lambda some: len(team_rules.triage_with_rules(crashes(spark), some)._jdf.queryExecution().optimizedPlan().toString())
    assert plan(rules) < 1.2 * plan(rules.where("rule_id < 60"))


def test_crashes_stay_in_place_unless_many_types_have_a_rule(spark, monkeypatch):
    kinds = "rule_id long, pattern string, cause string, severity int, confidence double, category string, actions array<string>"
    rules = spark.createDataFrame([(1, "dead", "waits", 3, 0.5, "System", ["x"]), (2, "else", "late", 1, 0.5, "Logic", None)], kinds)
    rows = crashes(spark).union(spark.createDataFrame([(2, "Deadlock", "again", 1.0, 1.0), (6, None, None, None, None)], CRASH))
    found = {}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limit in (team_rules.BROADCAST_BYTES, 0):
            monkeypatch.setattr(team_rules, "BROADCAST_BYTES", limit)
            triaged = team_rules.triage_with_rules(rows, rules, keep=["backtrace"])
            moved = "Exchange hashpartitioning(fault_type" in triaged._jdf.queryExecution().executedPlan().toString()
            found[moved] = sorted(map(str, triaged.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert set(found) == {False, True} and found[False] == found[True]
    assert len(found[False]) == 7 and sum("rule_id=1," in row for row in found[False]) == 2


def test_cores_are_grouped_by_their_crash_site(spark):
    frame = lambda n, name: f"#{n}  0x00000000004011d6 in {name} (x=1) at main.c:{n}\n"
    first = frame(0, "??") + frame(1, "read") + frame(2, "parse") + frame(3, "main") + frame(4, "start")
    at = [dt.datetime(2026, 5, d) for d in (1, 2, 3, 4)]
    rows = [("a", at[1], first), ("b", at[0], first + frame(0, "other")), ("a", at[2], frame(0, "read")), ("c", at[3], "")]
    found = cores.core_crash_sites(spark.createDataFrame(rows, "host string, modified_at timestamp, transcript string"))
    assert {tuple(r) for r in found.collect()} == {("read parse main", 2, 2, at[0], at[1]), ("read", 1, 1, at[2], at[2])}


def test_signals_are_counted_and_named(spark):
    inventory = spark.createDataFrame([("11",), ("11",), ("?",)], "signal string")
    assert {tuple(r) for r in cores.signal_distribution(inventory).collect()} == {("11", 2), ("?", 1)}
    sidecars = spark.createDataFrame([(11,), (11,), (64,), (None,)], "signal int")
    parsed = spark.createDataFrame([("SIGFPE",), ("SIGKILL",), (None,)], "crash_signal string")
    assert {tuple(r) for r in cores.resolve_signal_names(sidecars, parsed).collect()} == {
        ("to_name", 11, "SIGSEGV"), ("to_name", 64, "UNKNOWN"), ("to_number", 8, "SIGFPE"), ("to_number", 0, "SIGKILL")}


def test_accuracy_on_held_out_examples(spark):
    texts = [("disk full", "disk"), ("net down", "net"), ("disk slow", "disk"), ("net lost", "net"),
             ("cpu hot", "cpu"), ("disk full again", "disk"), ("net down", "cable"), ("deadlock", "lock")]
    examples = spark.createDataFrame([(i * 7, *t) for i, t in enumerate(texts)], "example_id long, description string, cause string")
    # Trained on six; "net down" was labelled otherwise, and a seed key wins "deadlock".
    assert tuple(similarity.holdout_accuracy(examples, 75).first()) == (6, 2, 0, 0.0)
    assert tuple(similarity.holdout_accuracy(examples, 63).first()) == (5, 3, 1, 1 / 3)
    assert tuple(similarity.holdout_accuracy(examples, 100).first()) == (8, 0, 0, None)
