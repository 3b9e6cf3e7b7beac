"""Analysed crash reports as CSV and as JSON report documents.

The CSV report has a header, doubled quotes, newlines kept inside quoted
fields and surrounding spaces kept, so it reads back unchanged.  JSON
reports are documents ``{"crash_analysis_report": {generated_at,
total_crashes, crashes}}``; rows are split into shards by their record
sequence and their size in bytes, so no document (and no task building one)
grows with the whole table or with the length of backtraces.  The files of
both reports are compressed with gzip, as their texts repeat a lot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultscope import catalogs
from faultscope.functions import text as TX
from faultscope.sources.crash_csv import CSV_OPTIONS, CSV_WRITE_OPTIONS

REPORT_COLUMNS = ("record_seq",) + catalogs.CRASH_COLUMNS

# All report columns are written and read as text, then typed leniently.
_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_COLUMNS])

# Largest number of crashes in one JSON report document.
DEFAULT_SHARD_ROWS = 10_000
# Largest size of one JSON report document, unless a single crash is larger.
DEFAULT_DOCUMENT_BYTES = 64 << 20
# JSON report documents in one file, which one task reads.
_FILE_DOCUMENTS = 16
# Room for the fields around the list of crashes.
_ENVELOPE_BYTES = 200


def write_report_csv(analysed: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the headed CSV report (record_seq first)."""
    out = analysed.select(*[F.col(c).cast("string").alias(c) for c in REPORT_COLUMNS])
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path, compression="gzip")


def typed_report(text_rows: DataFrame) -> DataFrame:
    """Type report text columns as crash rows are typed on ingestion."""
    return text_rows.select(
        F.col("record_seq").try_cast("long").alias("record_seq"),
        TX.text_or_empty("timestamp").alias("timestamp"),
        TX.text_or_empty("fault_type").alias("fault_type"),
        TX.text_or_empty("file").alias("file"),
        TX.leading_int("line").alias("line"),
        TX.leading_double("cpu_usage").alias("cpu_usage"),
        TX.leading_double("mem_usage").alias("mem_usage"),
        TX.text_or_empty("probable_cause").alias("probable_cause"),
        TX.text_or_empty("severity").alias("severity"),
        TX.text_or_empty("solution_hint").alias("solution_hint"),
        TX.leading_double("confidence").alias("confidence"),
        TX.text_or_empty("backtrace").alias("backtrace"),
        TX.text_or_empty("solution").alias("solution"),
        TX.text_or_empty("ml_prediction").alias("ml_prediction"),
    )


def empty_report(spark: SparkSession) -> DataFrame:
    """A typed report with no rows."""
    return typed_report(spark.createDataFrame([], _TEXT_SCHEMA))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of a CSV report; a missing or unreadable path gives no rows."""
    try:
        text_rows = spark.read.schema(_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(path)
    except AnalysisException:
        return empty_report(spark)
    return typed_report(text_rows)


def report_documents(analysed: DataFrame, generated_at: str, shard_rows: int = DEFAULT_SHARD_ROWS,
                     max_bytes: int = DEFAULT_DOCUMENT_BYTES) -> DataFrame:
    """JSON report documents (column ``document``) of at most ``max_bytes`` and ``shard_rows`` record sequences.

    A range of ``record_seq`` makes one document, or several where its
    crashes are long.  A crash that takes more than half of ``max_bytes``
    gets a document of its own, the only kind that can be larger.
    """
    crash = F.struct(
        "record_seq",
        *[F.col(c).alias("proposed_solution" if c == "solution" else c) for c in catalogs.CRASH_COLUMNS],
    )
    half = (max_bytes - _ENVELOPE_BYTES) // 2
    rows = analysed.select(F.floor(F.col("record_seq") / F.lit(int(shard_rows))).alias("range"), crash.alias("c"))
    rows = rows.withColumn("bytes", F.octet_length(F.to_json("c")) + 1)
    # A range holds at most shard_rows crashes, which bounds these windows.
    ordered = Window.partitionBy("range").orderBy("c.record_seq")
    short = F.when(F.col("bytes") <= half, F.col("bytes")).otherwise(0)
    before = F.sum(short).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - short
    alone = F.when(F.col("bytes") > half, F.row_number().over(ordered))
    pieces = rows.select("range", F.floor(before / half).alias("piece"), alone.alias("alone"), "c")
    shards = pieces.groupBy("range", "piece", "alone").agg(F.sort_array(F.collect_list("c")).alias("crashes"))
    report = F.struct(
        F.lit(generated_at).alias("generated_at"),
        F.size("crashes").cast("long").alias("total_crashes"),
        F.col("crashes"),
    )
    return shards.select(F.to_json(F.struct(report.alias("crash_analysis_report"))).alias("document"))


def write_report_json(analysed: DataFrame, path: str, generated_at: str, shard_rows: int = DEFAULT_SHARD_ROWS,
                      max_bytes: int = DEFAULT_DOCUMENT_BYTES) -> DataFrame:
    """Write one JSON document per line under ``path``; return one row per document, numbered from 0."""
    documents = report_documents(analysed, generated_at, shard_rows, max_bytes)
    documents.write.mode("overwrite").option("maxRecordsPerFile", _FILE_DOCUMENTS).text(path, compression="gzip")
    spark = analysed.sparkSession
    written = spark.read.text(path).select(F.get_json_object("value", "$.crash_analysis_report").alias("r"))
    return written.select(
        F.get_json_object("r", "$.crashes[0].record_seq").cast("long").alias("first_record_seq"),
        F.get_json_object("r", "$.generated_at").alias("generated_at"),
        F.get_json_object("r", "$.total_crashes").cast("long").alias("total_crashes"),
    ).select(
        # One short row per document, not per crash.
        (F.row_number().over(Window.orderBy("first_record_seq", "total_crashes")) - 1).alias("shard"),
        "generated_at", "total_crashes", "first_record_seq",
    )


_CRASH_JSON_FIELDS = [T.StructField("record_seq", T.LongType())] + [
    T.StructField(
        "proposed_solution" if c == "solution" else c,
        T.IntegerType() if c == "line" else
        T.DoubleType() if c in ("cpu_usage", "mem_usage", "confidence") else T.StringType(),
    )
    for c in catalogs.CRASH_COLUMNS
]
REPORT_JSON_SCHEMA = T.StructType([
    T.StructField("crash_analysis_report", T.StructType([
        T.StructField("generated_at", T.StringType()),
        T.StructField("total_crashes", T.LongType()),
        T.StructField("crashes", T.ArrayType(T.StructType(_CRASH_JSON_FIELDS))),
    ]))
])


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per listed crash of every report document, with its document's time."""
    docs = spark.read.schema(REPORT_JSON_SCHEMA).json(path)
    rows = docs.select(
        F.col("crash_analysis_report.generated_at").alias("generated_at"),
        F.explode("crash_analysis_report.crashes").alias("c"),
    )
    return rows.select("c.*", "generated_at").withColumnRenamed("proposed_solution", "solution")
