"""Triage with rules that a fleet team keeps in a table of its own.

Rules are tried in ``rule_id`` order; the first whose pattern occurs in a
crash's fault type decides.  Each distinct fault type is matched once,
however many crashes share it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope import catalogs
from faultscope.functions import risk
from faultscope.functions.rules import first_signature
from faultscope.operators.triage import match_text
from faultscope.session import materialize

_TEXTS = ("cause", "category")
# Characters of a pattern that the index files it under.
FRAGMENT = 5
# Decided fault types are sent to all tasks only up to this size; a larger table is joined by a shuffle.
BROADCAST_BYTES = 8 << 20


def problem() -> Column:
    """Why a rule cannot be used; null if it can."""
    blank = F.coalesce(F.translate("pattern", " \t\r\n", "") == "", F.lit(True))
    severe = F.coalesce(F.col("severity").between(1, 4), F.lit(False))
    sure = F.coalesce(F.col("confidence").between(0, 1) & ~F.isnan("confidence"), F.lit(False))
    return F.when(blank, "no pattern").when(~severe, "severity is not 1 to 4").when(~sure, "confidence is not 0 to 1")


def unusable_rules(rules: DataFrame) -> DataFrame:
    """Rules that triage sets aside, with the reason."""
    return rules.withColumn("reason", problem()).where("reason IS NOT NULL").select("rule_id", "pattern", "reason")


def _fragments(text: Column, length: int) -> Column:
    """Distinct pieces of ``length`` characters in ``text``."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)))


def _searched(fault_type: Column | str) -> Column:
    """The text in which patterns are looked for."""
    return F.lower(F.concat(fault_type, F.lit(" ")))


def rule_matches(types: DataFrame, rules: DataFrame) -> DataFrame:
    """Every usable rule that matches each ``fault_type`` of ``types`` (distinct): ``fault_type``, ``rule_id``.

    Patterns are found through an index of short fragments.  A pattern is
    filed under the one of its fragments that the fewest fault types hold, and only
    those types are compared with it, so the work does not grow with
    rules times types.
    """
    usable = rules.where(problem().isNull()).select("rule_id", F.lower("pattern").alias("pattern"))
    patterns = usable.select("pattern").distinct()
    length = F.least(F.length("pattern"), F.lit(FRAGMENT))
    lengths = [row.n for row in patterns.select(length.alias("n")).distinct().collect()]  # FRAGMENT values at most
    if not lengths:
        return types.select("fault_type", F.lit(None).cast("long").alias("rule_id")).limit(0)
    pieces = F.explode(F.flatten(F.array(*(_fragments(_searched("fault_type"), n) for n in lengths)))).alias("piece")
    held = types.select(F.md5("fault_type").alias("type_key"), pieces)
    own = F.coalesce(*(F.when(length == n, _fragments(F.col("pattern"), n)) for n in lengths))
    wanted = materialize(patterns.select("pattern", F.explode(own).alias("piece")))
    uses = held.join(wanted.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))
    # A pattern with a fragment that no type holds matches nothing.
    filed = wanted.join(uses, "piece", "left").groupBy("pattern").agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "piece")).alias("key"))
    filed = filed.where("key.uses > 0").select("pattern", "key.piece")
    likely = held.join(filed, "piece").select("type_key", "pattern")
    texts = types.select("fault_type", F.md5("fault_type").alias("type_key"))
    found = likely.join(texts, "type_key").where(F.contains(_searched("fault_type"), F.col("pattern")))
    return found.join(usable, "pattern").select("fault_type", "rule_id")


def first_rules(types: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that decides each ``fault_type`` of ``types``; types without one are left out."""
    return rule_matches(types, rules).groupBy("fault_type").agg(F.min("rule_id").alias("rule_id"))


def triage_with_rules(crashes: DataFrame, rules: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per crash with the first of ``rules`` that matches its fault type.

    A high load raises the confidence and is named in the cause, as with the
    built-in signatures.  Without a matching rule, ``rule_id`` is null and
    the severity LOW.  ``keep`` names more columns of ``crashes`` to return.
    """
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    advice = rules.select(
        "rule_id", *map(text, _TEXTS), F.col("severity").cast("int").alias("rule_severity"), F.col("confidence").alias("rule_confidence"),
        F.coalesce(F.get("actions", F.lit(0)), F.lit("")).alias("action"),
    )
    decided = materialize(first_rules(crashes.select("fault_type").distinct(), rules).join(advice, "rule_id"))
    size = decided.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        decided = F.broadcast(decided)
    used = dict.fromkeys(("record_seq", "fault_type", "cpu_usage", "mem_usage", *keep))
    matched = crashes.select(*used).join(decided, "fault_type", "left")
    added, suffix = F.lit(0.0), F.lit("")
    for category, load, limit, more, note in (catalogs.MEMORY_BOOST, catalogs.SYSTEM_BOOST):
        applies = (F.col("category") == category) & (F.col(load) > limit)
        added, suffix = F.when(applies, more).otherwise(added), F.when(applies, note).otherwise(suffix)
    found = F.col("rule_id").isNotNull()
    return matched.select(
        "record_seq",
        "rule_id",
        F.when(found, F.concat("cause", suffix)).otherwise("").alias("probable_cause"),
        risk.severity_label("rule_severity").alias("severity"),
        F.when(found, F.least(F.lit(1.0), F.col("rule_confidence") + added)).otherwise(0.30).alias("confidence"),
        F.when(found, F.col("action")).otherwise("").alias("solution"),
        *(c for c in keep if c != "record_seq"),
    )


def _unknown() -> Column:
    """Whether no built-in signature matches ``fault_type``."""
    return first_signature(match_text(F.col("fault_type")), tuple(catalogs.SIGNATURES))["signature"] == catalogs.UNKNOWN_SIGNATURE.pattern


def review_rules(crashes: DataFrame, rules: DataFrame) -> DataFrame:
    """What each of ``rules`` would do to ``crashes``, to find dead and hidden rules before they go live.

    One row per rule: whether it is ``usable``, and how many crashes it
    ``matched``, ``decided`` (no earlier rule matches them) and
    ``newly_diagnosed`` (no built-in signature does either).
    """
    types = materialize(crashes.groupBy("fault_type").agg(F.count(F.lit(1)).alias("n"), F.any_value(_unknown()).alias("unknown")))
    matches = materialize(rule_matches(types, rules))
    first = matches.groupBy("fault_type").agg(F.min("rule_id").alias("rule_id"))
    uses = matches.withColumn("decides", F.lit(False)).union(first.withColumn("decides", F.lit(True))).join(types, "fault_type")
    crashes_where = lambda condition: F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))
    counts = uses.groupBy("rule_id").agg(
        crashes_where("not decides").alias("matched"), crashes_where("decides").alias("decided"),
        crashes_where("decides and unknown").alias("newly_diagnosed"),
    )
    reviewed = rules.select("rule_id", problem().isNull().alias("usable")).join(counts, "rule_id", "left")
    return reviewed.select("rule_id", "usable", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]))


def suggest_rules(crashes: DataFrame, rules: DataFrame, least: int = 10) -> DataFrame:
    """Fault texts of at least ``least`` crashes that neither a signature nor one of ``rules`` matches.

    Case and white space around a text do not matter.  Returns ``text``,
    ``crashes`` and the number of ``hosts``.
    """
    types = crashes.select("fault_type").distinct().where(_unknown())
    unexplained = types.join(rule_matches(types, rules), "fault_type", "left_anti")
    text = F.trim(F.lower("fault_type"), F.lit(" \t\r\n")).alias("text")
    rows = crashes.join(unexplained, "fault_type", "left_semi").select(text, "host").where("text <> ''")
    counts = rows.groupBy("text").agg(F.count(F.lit(1)).alias("crashes"), F.countDistinct("host").alias("hosts"))
    return counts.where(F.col("crashes") >= least)
