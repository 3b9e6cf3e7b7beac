"""Catalog lookups expressed as literal column expressions.

The rule catalogs are small and fixed, so a lookup is a ``when`` chain or a
literal map instead of a join: no shuffle, no broadcast, and the whole
lookup stays inside whole-stage codegen and works unchanged on streams.
The literal tables are built once per process and reused by every plan
(a column expression is not bound to a session), which keeps plan building
fast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultscope import catalogs
from faultscope.catalogs import Playbook, Signature

SIGNATURE_TYPE = (
    "struct<rule_order:int,signature:string,severity:int,confidence:double,category:string,"
    "cause:string,hint:string,solutions:array<string>>"
)


def signature_struct(sig: Signature, order: int) -> Column:
    """One signature as a literal struct."""
    return F.struct(
        F.lit(order).cast("int").alias("rule_order"),
        F.lit(sig.pattern).alias("signature"),
        F.lit(sig.severity).cast("int").alias("severity"),
        F.lit(sig.confidence).cast("double").alias("confidence"),
        F.lit(sig.category).alias("category"),
        F.lit(sig.cause).alias("cause"),
        F.lit(sig.hint).alias("hint"),
        F.array(*[F.lit(s) for s in sig.solutions]).alias("solutions"),
    )


def signature_index(
    match_text: Column,
    signatures: Sequence[Signature] = catalogs.SIGNATURES,
) -> Column:
    """Catalog position (1-based) of the first signature occurring in ``match_text``, else 0."""
    expr = None
    for order, sig in enumerate(signatures, start=1):
        cond = F.contains(match_text, F.lit(sig.pattern.lower()))
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


@cache
def signature_table(
    signatures: Sequence[Signature] = catalogs.SIGNATURES,
    unknown: Signature = catalogs.UNKNOWN_SIGNATURE,
) -> Column:
    """Literal array of signature structs: the unknown signature first, then the catalog."""
    return F.array(signature_struct(unknown, 0),
                   *[signature_struct(s, i) for i, s in enumerate(signatures, start=1)])


def first_signature(
    match_text: Column,
    signatures: Sequence[Signature] = catalogs.SIGNATURES,
    unknown: Signature = catalogs.UNKNOWN_SIGNATURE,
) -> Column:
    """The first signature whose lower-cased pattern occurs in ``match_text``.

    ``match_text`` must already be lower-cased.  Matching is literal, slash
    included; no match gives the unknown signature with rule order 0.  The
    match yields a small integer and the signature is one lookup in a
    literal table, which keeps the generated code small.
    """
    return F.get(signature_table(signatures, unknown), signature_index(match_text, signatures))


@cache
def all_signatures(
    signatures: Sequence[Signature] = catalogs.SIGNATURES,
) -> Column:
    """Literal array of every signature struct, in catalog order."""
    return F.array(*[signature_struct(s, i) for i, s in enumerate(signatures, start=1)])


def boosted(sig: Column, cpu: Column, mem: Column) -> Column:
    """Whether a load boost applies to the signature struct ``sig``."""
    mem_cat, _, mem_limit, _, _ = catalogs.MEMORY_BOOST
    sys_cat, _, cpu_limit, _, _ = catalogs.SYSTEM_BOOST
    memory = (sig.getField("category") == F.lit(mem_cat)) & (mem > F.lit(mem_limit))
    system = (sig.getField("category") == F.lit(sys_cat)) & (cpu > F.lit(cpu_limit))
    return memory, system


def boosted_confidence(sig: Column, cpu: Column, mem: Column) -> Column:
    """Base confidence plus the memory and system load boosts, capped at 1.0."""
    memory, system = boosted(sig, cpu, mem)
    conf = sig.getField("confidence")
    conf = F.when(memory, F.least(F.lit(1.0), conf + F.lit(catalogs.MEMORY_BOOST[3]))).otherwise(conf)
    conf = F.when(system, F.least(F.lit(1.0), conf + F.lit(catalogs.SYSTEM_BOOST[3]))).otherwise(conf)
    return conf


def boosted_cause(sig: Column, cpu: Column, mem: Column) -> Column:
    """Signature cause with the suffix of each load boost that applies."""
    memory, system = boosted(sig, cpu, mem)
    return F.concat(
        sig.getField("cause"),
        F.when(memory, F.lit(catalogs.MEMORY_BOOST[4])).otherwise(F.lit("")),
        F.when(system, F.lit(catalogs.SYSTEM_BOOST[4])).otherwise(F.lit("")),
    )


def impact_class(name: Column) -> Column:
    """Embedded impact class of a name by case-sensitive substring, in order."""
    expr = None
    for cls, needles in catalogs.IMPACT_CLASSES:
        cond = None
        for needle in needles:
            c = F.contains(name, F.lit(needle))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return F.coalesce(expr, F.lit(catalogs.IMPACT_DEFAULT_CLASS))


def _literal_map(mapping: dict, value_of) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), value_of(value)])
    return F.create_map(*pairs)


@cache
def _impact_notes() -> Column:
    return _literal_map(catalogs.IMPACT_NOTES, F.lit)


@cache
def _recommendation_lists() -> Column:
    return _literal_map(catalogs.EMBEDDED_RECOMMENDATIONS, lambda v: F.array(*[F.lit(x) for x in v]))


def impact_note(cls: Column) -> Column:
    """Fixed impact note of an impact class."""
    return F.element_at(_impact_notes(), cls)


def embedded_recommendations(cls: Column) -> Column:
    """The four embedded recommendations of an impact class."""
    return F.element_at(_recommendation_lists(), cls)


def playbook_struct(entry: Playbook, matched: bool) -> Column:
    return F.struct(
        F.lit(matched).alias("matched"),
        F.lit(entry.risk).alias("risk"),
        F.array(*[F.lit(x) for x in entry.immediate]).alias("immediate"),
        F.array(*[F.lit(x) for x in entry.preventive]).alias("preventive"),
        F.array(*[F.lit(x) for x in entry.embedded]).alias("embedded"),
        F.lit(entry.fix_time).alias("fix_time"),
        F.lit(entry.testing).alias("testing"),
    )


@cache
def _playbook_tables(playbook: Sequence[Playbook], default: Playbook) -> tuple[Column, Column]:
    book = F.create_map(*[x for e in playbook for x in (F.lit(e.key), playbook_struct(e, True))])
    return book, playbook_struct(default, False)


def playbook_entry(
    fault_type: Column,
    playbook: Sequence[Playbook] = catalogs.PLAYBOOK,
    default: Playbook = catalogs.PLAYBOOK_DEFAULT,
) -> Column:
    """Playbook proposal for an exact, case-sensitive crash type, else the default."""
    book, fallback = _playbook_tables(tuple(playbook), default)
    return F.coalesce(F.try_element_at(book, fault_type), fallback)


@cache
def _quick_fix_tables(playbook: Sequence[Playbook]) -> tuple[Column, Column]:
    book = F.create_map(
        *[x for e in playbook for x in (F.lit(e.key), F.array(*[F.lit(a) for a in e.immediate]))]
    )
    return book, F.array(*[F.lit(a) for a in catalogs.QUICK_FIX_DEFAULT])


def quick_fix_actions(fault_type: Column, playbook: Sequence[Playbook] = catalogs.PLAYBOOK) -> Column:
    """Immediate actions of a playbook key, else the quick-fix default list."""
    book, default = _quick_fix_tables(tuple(playbook))
    return F.coalesce(F.try_element_at(book, fault_type), default)


@cache
def _signal_names() -> Column:
    return F.array(*[F.lit(n) for n in catalogs.LINUX_SIGNAL_NAMES])


def signal_name(number: Column) -> Column:
    """Linux signal name of numbers 1 to 31, else UNKNOWN."""
    names = _signal_names()
    in_range = (number >= F.lit(1)) & (number <= F.lit(len(catalogs.LINUX_SIGNAL_NAMES)))
    return F.when(in_range, F.get(names, number - F.lit(1))).otherwise(F.lit(catalogs.SIGNAL_NAME_UNKNOWN))


@cache
def _signal_numbers(items: tuple[tuple[str, int], ...]) -> Column:
    return _literal_map(dict(items), lambda v: F.lit(v).cast("int"))


def signal_number(name: Column, table: dict[str, int]) -> Column:
    """Signal number of a name in ``table``, else 0."""
    lookup = _signal_numbers(tuple(table.items()))
    return F.coalesce(F.try_element_at(lookup, name), F.lit(0))


def first_signal_pattern(number: Column) -> Column:
    """The first signal pattern with this number (11 is always SIGSEGV), else Unknown."""
    lookup, unknown = _signal_pattern_tables()
    return F.coalesce(F.try_element_at(lookup, number), unknown)


@cache
def _signal_pattern_tables() -> tuple[Column, Column]:
    first: dict[int, catalogs.SignalPattern] = {}
    for p in catalogs.SIGNAL_PATTERNS:
        first.setdefault(p.number, p)

    def as_struct(p: catalogs.SignalPattern) -> Column:
        return F.struct(
            F.lit(p.name).alias("pattern_name"),
            F.lit(p.severity).cast("int").alias("severity"),
            F.lit(p.description).alias("description"),
            F.lit(p.hint).alias("hint"),
        )

    return _literal_map(first, as_struct), as_struct(catalogs.SIGNAL_UNKNOWN)


def fault_category(category: Column) -> Column:
    """Name, severity, signal, description and hint of a fault-injection category id."""
    lookup, unknown = _fault_category_tables()
    return F.coalesce(F.try_element_at(lookup, category), unknown)


@cache
def _fault_category_tables() -> tuple[Column, Column]:

    def as_struct(name: str, sev: int, sig: int, text: tuple[str, str]) -> Column:
        return F.struct(
            F.lit(name).alias("name"),
            F.lit(sev).cast("int").alias("severity"),
            F.lit(sig).cast("int").alias("signal"),
            F.lit(text[0]).alias("description"),
            F.lit(text[1]).alias("hint"),
        )

    table = {}
    for cid, (name, sev, sig) in enumerate(catalogs.FAULT_CATEGORIES):
        text = (catalogs.FAULT_CATEGORY_TEXT[cid] if cid < len(catalogs.FAULT_CATEGORY_TEXT)
                else catalogs.FAULT_CATEGORY_DEFAULT_TEXT)
        table[cid] = as_struct(name, sev, sig, text)
    lookup = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), v)])
    name, sev, sig = catalogs.FAULT_CATEGORY_UNKNOWN
    return lookup, as_struct(name, sev, sig, catalogs.FAULT_CATEGORY_DEFAULT_TEXT)


def snapshot_rule(code: Column) -> Column:
    """Cause label, cause text, severity, advice and score of a snapshot fault code."""
    lookup, unknown = _snapshot_tables()
    return F.coalesce(F.try_element_at(lookup, code), unknown)


@cache
def _snapshot_tables() -> tuple[Column, Column]:

    def as_struct(r: catalogs.SnapshotRule) -> Column:
        return F.struct(
            F.lit(r.label).alias("label"),
            F.lit(r.cause).alias("cause"),
            F.lit(r.severity).alias("severity"),
            F.lit(r.recommendation).alias("recommendation"),
            F.lit(r.score).cast("int").alias("score"),
        )

    lookup = F.create_map(*[x for r in catalogs.SNAPSHOT_RULES for x in (F.lit(r.code), as_struct(r))])
    return lookup, as_struct(catalogs.SNAPSHOT_UNKNOWN)
