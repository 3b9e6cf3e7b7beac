"""Column expressions for severity, load risk and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultscope import catalogs


def load_of(cpu: Column | str, mem: Column | str) -> Column:
    """System load at crash time: the larger of cpu and memory percent."""
    return F.greatest(_c(cpu), _c(mem))


def load_risk(cpu: Column | str, mem: Column | str) -> Column:
    """LOW, MEDIUM, HIGH or CRITICAL from the larger of cpu and memory percent.

    Thresholds are strict: 50 is LOW, 70 MEDIUM, 90 HIGH and 90.1 CRITICAL.
    """
    load = load_of(cpu, mem)
    expr = None
    for threshold, label in catalogs.RISK_THRESHOLDS:
        cond = load > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(catalogs.RISK_DEFAULT))


def severity_label(severity: Column | str) -> Column:
    """Severity number to label: 4 CRITICAL, 3 HIGH, 2 MEDIUM, otherwise LOW."""
    sev = _c(severity)
    expr = None
    for number, label in catalogs.SEVERITY_LABELS.items():
        cond = sev == F.lit(number)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit(catalogs.SEVERITY_DEFAULT_LABEL))


def six_decimals(value: Column) -> Column:
    """Fixed notation with six decimals, as in ``30.000000``."""
    return F.format_string("%.6f", value)


def short_number(value: Column) -> Column:
    """At most six significant digits without trailing zeros (30, 93, 33.3333)."""
    text = F.format_string("%.6g", value)
    stripped = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(F.instr(text, ".") > 0, stripped).otherwise(text)


def percent_text(confidence: Column) -> Column:
    """Confidence 0 to 1 as a short percent number without the sign."""
    return short_number(confidence * F.lit(100.0))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
