"""Rule-based triage of crash rows.

A crash is matched against the ordered signature catalog by literal,
case-folded substring; the first match (or the unknown signature) gives the
cause, severity, confidence and hint, adjusted for system load.  The
solution playbook is looked up by the exact crash type.  Catalog lookups
are literal expressions, so triage is one narrow stage with no shuffle and
runs the same way on batches and streams.  A fleet with rules of its own
passes them as ``signatures`` and ``playbook``; order decides among them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope import catalogs
from faultscope.catalogs import Playbook, Signature
from faultscope.functions import risk as R
from faultscope.functions import rules
from faultscope.functions.text import double_text


def match_text(fault_type: Column, stack: Column | None = None) -> Column:
    """Lower-cased text that signatures are matched against."""
    tail = stack if stack is not None else F.lit("")
    return F.lower(F.concat(fault_type, F.lit(" "), tail))


def with_first_signature(crashes: DataFrame, name: str = "sig",
                         signatures: Sequence[Signature] = catalogs.SIGNATURES) -> DataFrame:
    """Add the first matching signature of ``fault_type`` as struct column ``name``.

    Only the crash description is matched, never the stack text.
    """
    return crashes.withColumn(name, rules.first_signature(match_text(F.col("fault_type")), tuple(signatures)))


def match_signatures(crashes: DataFrame,
                     signatures: Sequence[Signature] = catalogs.SIGNATURES) -> DataFrame:
    """Every signature whose pattern occurs in the crash text, one row each.

    The text is ``lower(fault_type + ' ' + backtrace)``.  A crash with no match
    gives one Unknown row with rule order 0.  Confidence includes the load
    boosts; ``boosted`` tells whether one applied.
    """
    text = match_text(F.col("fault_type"), F.col("backtrace"))
    hits = F.array_compact(F.array(*[
        F.when(F.contains(text, F.lit(sig.pattern.lower())), rules.signature_struct(sig, order))
        for order, sig in enumerate(signatures, start=1)
    ]))
    unknown = F.array(rules.signature_struct(catalogs.UNKNOWN_SIGNATURE, 0))
    exploded = crashes.select(
        "record_seq", "cpu_usage", "mem_usage",
        F.explode(F.when(F.size(hits) > 0, hits).otherwise(unknown)).alias("sig"),
    )
    cpu, mem, sig = F.col("cpu_usage"), F.col("mem_usage"), F.col("sig")
    memory, system = rules.boosted(sig, cpu, mem)
    return exploded.select(
        "record_seq",
        sig.getField("rule_order").alias("rule_order"),
        sig.getField("signature").alias("signature"),
        sig.getField("severity").alias("severity"),
        sig.getField("category").alias("category"),
        rules.boosted_confidence(sig, cpu, mem).alias("confidence"),
        (memory | system).alias("boosted"),
    )


def stack_depth(backtrace: Column) -> Column:
    """Stack depth as the number of newline characters in the stack text."""
    return F.coalesce(F.regexp_count(backtrace, F.lit("\n")), F.lit(0)).cast("int")


def diagnosis_report_text(cause: Column, label: Column, confidence: Column, category: Column,
                          cpu: Column, mem: Column, depth: Column) -> Column:
    """A short note for the triage queue: what happened, how sure that is, and under what load."""
    return F.concat(
        F.lit("["), label, F.lit("] "), cause, F.lit(".\n"),
        R.percent_text(confidence), F.lit("% sure; kind of fault: "), category, F.lit(".\n"),
        F.lit("At that moment cpu "), double_text(cpu), F.lit(" and mem "), double_text(mem),
        F.lit("; the stack text has "), depth.cast("string"), F.lit(" line breaks."),
    )


def primary_diagnosis(crashes: DataFrame,
                      signatures: Sequence[Signature] = catalogs.SIGNATURES) -> DataFrame:
    """First matching signature of each crash with its report, actions and embedded note."""
    df = with_first_signature(crashes, signatures=signatures)
    sig, cpu, mem = F.col("sig"), F.col("cpu_usage"), F.col("mem_usage")
    conf = rules.boosted_confidence(sig, cpu, mem)
    label = R.severity_label(sig.getField("severity"))
    depth = stack_depth(F.col("backtrace"))
    cause = rules.boosted_cause(sig, cpu, mem)
    return df.select(
        "record_seq",
        sig.getField("signature").alias("signature"),
        label.alias("severity_label"),
        conf.alias("confidence"),
        sig.getField("category").alias("category"),
        depth.alias("stack_depth"),
        F.size(sig.getField("solutions")).cast("int").alias("n_actions"),
        rules.impact_note(rules.impact_class(sig.getField("signature"))).alias("embedded_note"),
        diagnosis_report_text(cause, label, conf, sig.getField("category"), cpu, mem, depth).alias("report"),
    )


def diagnosis_report(crashes: DataFrame,
                     signatures: Sequence[Signature] = catalogs.SIGNATURES) -> DataFrame:
    """Per-crash diagnosis text and the pieces it is built from."""
    df = with_first_signature(crashes, signatures=signatures)
    sig, cpu, mem = F.col("sig"), F.col("cpu_usage"), F.col("mem_usage")
    conf = rules.boosted_confidence(sig, cpu, mem)
    label = R.severity_label(sig.getField("severity"))
    depth = stack_depth(F.col("backtrace"))
    return df.select(
        "record_seq",
        label.alias("severity_label"),
        R.percent_text(conf).alias("confidence_pct"),
        depth.alias("stack_depth"),
        diagnosis_report_text(rules.boosted_cause(sig, cpu, mem), label, conf,
                              sig.getField("category"), cpu, mem, depth).alias("report"),
    )


def embedded_impact(crashes: DataFrame,
                    signatures: Sequence[Signature] = catalogs.SIGNATURES) -> DataFrame:
    """Embedded impact class and note of each crash's first signature name."""
    df = with_first_signature(crashes, signatures=signatures)
    cls = rules.impact_class(F.col("sig").getField("signature"))
    return df.select("record_seq", cls.alias("impact_class"), rules.impact_note(cls).alias("note"))


def load_risk_level(crashes: DataFrame) -> DataFrame:
    """Load at crash time and its risk grade."""
    return crashes.select(
        "record_seq",
        R.load_of("cpu_usage", "mem_usage").alias("load"),
        R.load_risk("cpu_usage", "mem_usage").alias("risk"),
    )


def propose_solutions(crashes: DataFrame, embedded: bool = False,
                      playbook: Sequence[Playbook] = catalogs.PLAYBOOK) -> DataFrame:
    """Playbook proposal for each crash by its exact fault type.

    On a playbook hit, the risk becomes CRITICAL when the load risk is
    CRITICAL, and with ``embedded`` the four embedded recommendations of the
    crash type are appended to the embedded actions.  A miss gets the default
    proposal unchanged.
    """
    entry = rules.playbook_entry(F.col("fault_type"), playbook)
    df = crashes.select("record_seq", "fault_type", "cpu_usage", "mem_usage", entry.alias("p"))
    p = F.col("p")
    hit = p.getField("matched")
    critical = R.load_risk("cpu_usage", "mem_usage") == F.lit("CRITICAL")
    risk = F.when(hit & critical, F.lit("CRITICAL")).otherwise(p.getField("risk"))
    extra = rules.embedded_recommendations(rules.impact_class(F.col("fault_type")))
    emb = p.getField("embedded")
    if embedded:
        emb = F.when(hit, F.concat(emb, extra)).otherwise(emb)
    return df.select(
        "record_seq",
        hit.alias("matched"),
        risk.alias("risk"),
        p.getField("fix_time").alias("fix_time"),
        p.getField("immediate").alias("immediate"),
        p.getField("preventive").alias("preventive"),
        emb.alias("embedded_actions"),
        F.size(emb).cast("int").alias("n_embedded"),
    )


def system_impact(crashes: DataFrame, playbook: Sequence[Playbook] = catalogs.PLAYBOOK) -> DataFrame:
    """Load level, load warnings and playbook fix time of each crash, with a summary text."""
    cpu, mem = F.col("cpu_usage"), F.col("mem_usage")
    level = R.load_risk(cpu, mem)
    entry = rules.playbook_entry(F.col("fault_type"), playbook)
    fix_time = F.when(entry.getField("matched"), entry.getField("fix_time"))
    cpu_warn, mem_warn = cpu > F.lit(90.0), mem > F.lit(90.0)
    impact = F.concat_ws(
        " ",
        F.concat(F.lit("Load was "), level, F.lit(".")),
        F.when(cpu_warn, F.lit(catalogs.CPU_WARNING)),
        F.when(mem_warn, F.lit(catalogs.MEM_WARNING)),
        F.concat(F.lit("Plan "), fix_time, F.lit(" to fix "), F.col("fault_type"), F.lit(".")),
    )
    return crashes.select(
        "record_seq",
        level.alias("level"),
        cpu_warn.alias("cpu_warning"),
        mem_warn.alias("mem_warning"),
        fix_time.alias("fix_time"),
        impact.alias("impact"),
    )


def distinct_fault_types(crashes: DataFrame, null_as_empty: bool = False) -> DataFrame:
    """Distinct fault-type texts; nulls dropped, or read as empty with ``null_as_empty``."""
    col = F.coalesce(F.col("fault_type"), F.lit("")) if null_as_empty else F.col("fault_type")
    out = crashes.select(col.alias("fault_type"))
    if not null_as_empty:
        out = out.filter(F.col("fault_type").isNotNull())
    return out.distinct()


def quick_fixes(crashes: DataFrame, playbook: Sequence[Playbook] = catalogs.PLAYBOOK) -> DataFrame:
    """Immediate actions of each distinct fault type, one row per action."""
    types = distinct_fault_types(crashes)
    keys = F.array(*[F.lit(e.key) for e in playbook])
    return types.select(
        "fault_type",
        F.posexplode(rules.quick_fix_actions(F.col("fault_type"), playbook)).alias("pos", "action"),
        F.array_contains(keys, F.col("fault_type")).alias("matched"),
    ).select("fault_type", F.col("pos").cast("int").alias("pos"), "action", "matched")


def embedded_recommendations(crashes: DataFrame) -> DataFrame:
    """Four embedded recommendations per distinct fault type, one row each."""
    types = distinct_fault_types(crashes)
    cls = rules.impact_class(F.col("fault_type"))
    return types.select(
        "fault_type", cls.alias("impact_class"),
        F.posexplode(rules.embedded_recommendations(cls)).alias("pos", "recommendation"),
    ).select("fault_type", "impact_class", F.col("pos").cast("int").alias("pos"), "recommendation")


def signature_solutions(crashes: DataFrame,
                        signatures: Sequence[Signature] = catalogs.SIGNATURES) -> DataFrame:
    """Solutions of the first signature whose pattern contains the fault type.

    This is the reverse of signature matching and case-sensitive: an empty
    type matches the first signature, and no match gives the default list.
    """
    types = distinct_fault_types(crashes, null_as_empty=True)
    ft = F.col("fault_type")
    expr = None
    for order, sig in enumerate(signatures, start=1):
        cond = F.contains(F.lit(sig.pattern), ft)
        value = F.struct(F.lit(sig.pattern).alias("signature"),
                         F.array(*[F.lit(s) for s in sig.solutions]).alias("solutions"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = F.struct(F.lit(None).cast("string").alias("signature"),
                       F.array(*[F.lit(s) for s in catalogs.SIGNATURE_DEFAULT_SOLUTIONS]).alias("solutions"))
    found = expr.otherwise(default)
    return types.select(
        "fault_type",
        found.getField("signature").alias("signature"),
        found.getField("solutions").alias("solutions"),
        F.size(found.getField("solutions")).cast("int").alias("n_solutions"),
    )


def rule_prediction(confidence: Column) -> Column:
    """Producer tag of rule triage: ``ML Analysis: <p>% confidence``."""
    return F.concat(F.lit(catalogs.RULE_PREDICTION_PREFIX), R.six_decimals(confidence * F.lit(100.0)),
                    F.lit(catalogs.RULE_PREDICTION_SUFFIX))


def analyze(crashes: DataFrame, signatures: Sequence[Signature] = catalogs.SIGNATURES,
            playbook: Sequence[Playbook] = catalogs.PLAYBOOK) -> DataFrame:
    """Rule triage of crash rows: one analysed row per crash row.

    Timestamp, fault type, file, line and loads pass through, as does the
    uploaded backtrace.  Cause, severity, hint, confidence, solution and the
    prediction tag are set from the first signature and the playbook; the
    solution is the first immediate action of the playbook proposal.
    ``signature`` names the matched rule.
    """
    df = with_first_signature(crashes, signatures=signatures)
    sig, cpu, mem = F.col("sig"), F.col("cpu_usage"), F.col("mem_usage")
    conf = rules.boosted_confidence(sig, cpu, mem)
    entry = rules.playbook_entry(F.col("fault_type"), playbook)
    first_action = F.coalesce(
        F.get(entry.getField("immediate"), 0),
        rules.impact_note(rules.impact_class(sig.getField("signature"))),
    )
    passthrough = [c for c in crashes.columns if c not in _REPLACED]
    return df.select(
        *passthrough,
        sig.getField("signature").alias("signature"),
        rules.boosted_cause(sig, cpu, mem).alias("probable_cause"),
        R.severity_label(sig.getField("severity")).alias("severity"),
        sig.getField("hint").alias("solution_hint"),
        conf.alias("confidence"),
        first_action.alias("solution"),
        rule_prediction(conf).alias("ml_prediction"),
    )


_REPLACED = {"probable_cause", "severity", "solution_hint", "confidence", "solution", "ml_prediction"}


def with_rule_grades(crashes: DataFrame,
                     signatures: Sequence[Signature] = catalogs.SIGNATURES) -> DataFrame:
    """Crash rows with severity and confidence replaced by the rule triage's grade.

    This is the investigation view: uploaded text stays as sent, while
    severity, confidence and the matched signature come from rule triage.
    """
    df = with_first_signature(crashes, signatures=signatures)
    sig, cpu, mem = F.col("sig"), F.col("cpu_usage"), F.col("mem_usage")
    keep = [c for c in crashes.columns if c not in ("severity", "confidence")]
    return df.select(
        *keep,
        sig.getField("signature").alias("signature"),
        R.severity_label(sig.getField("severity")).alias("severity"),
        rules.boosted_confidence(sig, cpu, mem).alias("confidence"),
    )
