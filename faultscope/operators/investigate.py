"""Investigation queries over analysed crashes.

Headline counts, distributions, hourly rates, filters, search, timelines and
a text digest.  Aggregates use Spark's partial (map-side) aggregation, so a
fault type holding a large share of all rows is pre-counted in every task
before the shuffle.  Ordered outputs with a position column use
:func:`faultscope.operators.ordering.positions` instead of a single-task
window; bounded top-k outputs use ``orderBy().limit()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from faultscope.functions import text
from faultscope.operators.ordering import positions, running_max_before

ALL = "All"


def overview_kpis(graded: DataFrame) -> DataFrame:
    """Total rows, CRITICAL rows, HIGH rows and distinct non-empty fault types."""
    fault = F.when(F.col("fault_type") != F.lit(""), F.col("fault_type"))
    return graded.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("severity") == F.lit("CRITICAL")).alias("critical"),
        F.count_if(F.col("severity") == F.lit("HIGH")).alias("high"),
        F.count_distinct(fault).alias("fault_types"),
    )


def fault_counts(crashes: DataFrame) -> DataFrame:
    """Crashes per exact fault-type text; the empty type is its own group."""
    return crashes.groupBy("fault_type").agg(F.count(F.lit(1)).alias("n"))


def fault_distribution(crashes: DataFrame) -> DataFrame:
    """Crashes per fault type ranked by count descending, ties by name."""
    counts = fault_counts(crashes)
    ranked = positions(counts, [F.col("n").desc(), F.col("fault_type").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "fault_type", "n")


def severity_distribution(graded: DataFrame) -> DataFrame:
    """Count and share of each severity value present."""
    counts = graded.groupBy("severity").agg(F.count(F.lit(1)).alias("n"))
    # One row per severity, so this window is small by construction.
    return counts.select("severity", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def summary_stats(graded: DataFrame) -> DataFrame:
    """Row count and mean confidence; the mean of no rows is 0.0."""
    return graded.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.avg("confidence"), F.lit(0.0)).alias("mean_confidence"),
    )


def confidence_bin(confidence: Column, bins: int = 20) -> Column:
    """Equal-width bin of a 0-1 confidence; 1.0 lands in the last bin."""
    scaled = F.round(confidence * F.lit(float(bins)), 6)
    return F.least(F.floor(scaled), F.lit(bins - 1)).cast("int")


def confidence_histogram(graded: DataFrame, bins: int = 20) -> DataFrame:
    """Rows per confidence bin, for non-empty bins only."""
    counts = graded.groupBy(confidence_bin(F.col("confidence"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select("bin", (F.col("bin") / F.lit(float(bins))).alias("lower"), "n")


def event_hour(event_time: Column) -> Column:
    """Clock hour of a zoneless event time (no session time zone involved)."""
    return F.make_timestamp_ntz(
        F.year(event_time), F.month(event_time), F.dayofmonth(event_time),
        F.hour(event_time), F.lit(0), F.lit(0),
    )


def hourly_crash_rate(crashes: DataFrame) -> DataFrame:
    """Crashes per event hour; rows without an event time are left out."""
    timed = crashes.filter(F.col("event_time").isNotNull())
    return timed.groupBy(event_hour(F.col("event_time")).alias("hour")).agg(F.count(F.lit(1)).alias("n"))


# Default allowed lateness of event time: seven days.
DEFAULT_LATENESS_SECONDS = 7 * 24 * 3600


def drop_late_rows(crashes: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
                   seen_before=None, order_col: str = "record_seq") -> DataFrame:
    """Keep rows with an event time no more than the lateness behind the latest one seen before them.

    "Before" is the arrival order ``order_col`` (unique).  ``seen_before``
    is the latest event time of rows that came before all of ``crashes``
    (from earlier micro-batches), or None.  Rows without an event time are
    dropped.  The running maximum is distributed (see
    :func:`faultscope.operators.ordering.running_max_before`), so the rule
    holds row by row whatever the micro-batch boundaries.
    """
    timed = crashes.filter(F.col("event_time").isNotNull())
    seen = running_max_before(timed, [F.col(order_col).asc()], "event_time", "_seen")
    latest = F.col("_seen")
    if seen_before is not None:
        latest = F.greatest(latest, F.lit(seen_before).cast("timestamp_ntz"))
    limit = latest - F.make_dt_interval(secs=F.lit(int(lateness_seconds)))
    on_time = latest.isNull() | (F.col("event_time") >= limit)
    return seen.filter(on_time).drop("_seen")


def hourly_rate_within_lateness(crashes: DataFrame,
                                lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Crashes per event hour, leaving out rows later than the allowed lateness (batch form)."""
    return hourly_crash_rate(drop_late_rows(crashes.select("record_seq", "event_time"), lateness_seconds))


def hourly_rate_by_signature(analysed: DataFrame) -> DataFrame:
    """Crashes per event hour and signature, with the share of the hour."""
    timed = analysed.filter(F.col("event_time").isNotNull())
    counts = timed.groupBy(event_hour(F.col("event_time")).alias("hour"), "signature").agg(
        F.count(F.lit(1)).alias("n")
    )
    # At most one row per signature in each hour, so the hour window stays small.
    hour = Window.partitionBy("hour")
    return counts.select("hour", "signature", "n", (F.col("n") / F.sum("n").over(hour)).alias("share"))


def filter_options(graded: DataFrame) -> DataFrame:
    """Distinct non-empty fault types and severities, positioned in code-point order."""
    values = graded.select(
        F.explode(F.array(
            F.struct(F.lit("fault_type").alias("field"), F.col("fault_type").alias("value")),
            F.struct(F.lit("severity").alias("field"), F.col("severity").alias("value")),
        )).alias("o")
    ).select("o.field", "o.value")
    distinct = values.filter(F.col("value").isNotNull() & (F.col("value") != F.lit(""))).distinct()
    ranked = positions(distinct, [F.col("field").asc(), F.col("value").asc()], "pos", within=["field"])
    return ranked.select("field", (F.col("pos") - F.lit(1)).cast("int").alias("pos"), "value")


def filter_condition(fault_type: str = ALL, severity: str = ALL) -> Column:
    """Exact, case-sensitive match on each parameter that is not ``All``."""
    cond = F.lit(True)
    if fault_type != ALL:
        cond = cond & (F.col("fault_type") == F.lit(fault_type))
    if severity != ALL:
        cond = cond & (F.col("severity") == F.lit(severity))
    return cond


def filter_crashes(graded: DataFrame, fault_type: str = ALL, severity: str = ALL) -> DataFrame:
    """Crashes matching the optional fault type and severity."""
    return graded.filter(filter_condition(fault_type, severity))


# Separator of column texts in the search: a match cannot span two columns.
_SEARCH_SEPARATOR = "\u0000"


def _column_text(field) -> Column:
    """A column's usual text: doubles in plain digits, other types cast to text."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return text.double_text(F.col(field.name))
    return F.col(field.name).cast("string")


def search_condition(df: DataFrame, term: str) -> Column:
    """Case-insensitive literal substring test over the full text of every column.

    The column texts are joined with a separator no term contains, so one
    lower-casing and one substring test cover the row; null columns are
    skipped and never match.
    """
    if term == "":
        return F.lit(True)
    needle = F.lit(term.lower())
    texts = [_column_text(f) for f in df.schema.fields]
    if _SEARCH_SEPARATOR in term:
        cond = F.lit(False)
        for value in texts:
            cond = cond | F.coalesce(F.contains(F.lower(value), needle), F.lit(False))
        return cond
    return F.contains(F.lower(F.concat_ws(_SEARCH_SEPARATOR, *texts)), needle)


def search_crashes(crashes: DataFrame, term: str) -> DataFrame:
    """Crashes whose any column contains ``term``, ignoring case."""
    return crashes.filter(search_condition(crashes, term))


def filter_coverage(graded: DataFrame, fault_type: str = ALL, severity: str = ALL,
                    term: str = "") -> DataFrame:
    """Rows passing the filter and the search, beside the total."""
    # The matched signature is no column that a user sees, so it is not searched.
    passing = filter_condition(fault_type, severity) & search_condition(graded.drop("signature"), term)
    return graded.agg(F.count_if(passing).alias("passing"), F.count(F.lit(1)).alias("total"))


def crash_timeline(graded: DataFrame) -> DataFrame:
    """Crashes with an event time, oldest first, with their position."""
    timed = graded.filter(F.col("event_time").isNotNull()).select(
        "record_seq", "event_time", "fault_type", "severity", "probable_cause"
    )
    ranked = positions(timed, [F.col("event_time").asc(), F.col("record_seq").asc()])
    return ranked.select("position", "record_seq", "event_time", "fault_type", "severity", "probable_cause")


def latest_crashes(graded: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` latest crashes by event time (undated ones last), newest first."""
    top = graded.select("record_seq", "event_time", "fault_type", "severity").orderBy(
        F.col("event_time").desc_nulls_last(), F.col("record_seq").desc()
    ).limit(k)
    # At most k rows remain, so one ordered window over them is bounded.
    order = Window.orderBy(F.col("event_time").desc_nulls_last(), F.col("record_seq").desc())
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      "record_seq", "event_time", "fault_type", "severity")


def triage_digest(graded: DataFrame, top: int = 5, first: int = 20) -> DataFrame:
    """One-row text digest: row count, largest fault types and the first crashes."""
    spark = graded.sparkSession
    counts = fault_counts(graded)
    top_rows = counts.orderBy(F.col("n").desc(), F.col("fault_type").asc()).limit(top)
    top_text = top_rows.agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), "fault_type", "n"))),
                lambda r: F.concat(r.getField("fault_type"), F.lit("("), r.getField("n").cast("string"), F.lit(")")),
            ),
            ", ",
        )
    )
    first_rows = graded.select("record_seq", "timestamp", "fault_type", "severity", "probable_cause") \
        .orderBy("record_seq").limit(first)
    line = F.concat(
        F.lit("["), F.col("timestamp"), F.lit("] "), F.col("fault_type"),
        F.lit(" | severity "), F.col("severity"), F.lit(" | cause "), F.col("probable_cause"),
    )
    lines = first_rows.agg(
        F.sort_array(F.collect_list(F.struct("record_seq", line.alias("line")))).alias("rows")
    ).select(F.array_join(F.transform("rows", lambda r: r.getField("line")), "\n").alias("text"),
             F.size("rows").alias("n"))
    return spark.range(1).select(
        F.coalesce(counts.agg(F.sum("n")).scalar(), F.lit(0)).alias("total"),
        F.coalesce(top_text.scalar(), F.lit("")).alias("top_types"),
        lines.select("n").scalar().cast("int").alias("n_lines"),
        F.coalesce(lines.select("text").scalar(), F.lit("")).alias("first_rows"),
    )


def fleet_triage_summary(analysed: DataFrame) -> DataFrame:
    """Counts and mean confidence per fault type, signature, severity and solution."""
    return analysed.groupBy("fault_type", "signature", "severity", "solution").agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence")
    )


# Columns whose equal values mark an upload as a re-send of an earlier one.
UPLOAD_CONTENT = (
    "timestamp", "fault_type", "file", "line", "cpu_usage", "mem_usage", "probable_cause", "severity",
    "solution_hint", "confidence", "backtrace", "solution", "ml_prediction",
)


def repeated_uploads(raw: DataFrame, content: tuple[str, ...] = UPLOAD_CONTENT) -> DataFrame:
    """Per host: uploads, distinct contents and re-sent uploads (same content under a new sequence).

    Every upload after the first of the same host and content counts as a
    re-send; no row is dropped from the counts.  Contents are told apart by
    their SHA-256, so that long backtraces are not shuffled, and partial
    aggregation pre-combines a host that sends a large share of all uploads.
    """
    digest = F.sha2(F.to_json(F.struct(*content)), 256)
    per_content = raw.groupBy("host", digest.alias("content")).agg(F.count(F.lit(1)).alias("n"))
    return per_content.groupBy("host").agg(
        F.sum("n").cast("long").alias("uploads"),
        F.count(F.lit(1)).alias("distinct_contents"),
        F.sum(F.col("n") - F.lit(1)).cast("long").alias("resent"),
    )


def crash_bursts(analysed: DataFrame, hours: int = 24, factor: float = 3.0, min_count: int = 5) -> DataFrame:
    """Event hours where a signature's crash count is well above its trailing mean.

    The trailing mean covers the ``hours`` clock hours before each hour
    (hours without crashes count as zero).  A burst has at least
    ``min_count`` crashes and more than ``factor`` times that mean.  The
    window runs over hourly counts per signature, which stay small however
    many crashes a signature has.
    """
    counts = analysed.filter(F.col("event_time").isNotNull()).groupBy(
        "signature", event_hour(F.col("event_time")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    hour_index = F.floor(F.unix_seconds(F.col("hour").cast("timestamp")) / F.lit(3600)).cast("long")
    trailing = Window.partitionBy("signature").orderBy(hour_index).rangeBetween(-hours, -1)
    with_mean = counts.select(
        "signature", "hour", "n",
        (F.coalesce(F.sum("n").over(trailing), F.lit(0)) / F.lit(float(hours))).alias("trailing_mean"),
    )
    burst = (F.col("n") >= F.lit(min_count)) & (F.col("n") > F.lit(factor) * F.col("trailing_mean"))
    return with_mean.filter(burst)
