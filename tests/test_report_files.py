"""Files of the crash reports: small on disk, and short enough for one task each."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from faultscope.sources import reports


def analysed(spark, rows):
    """Made-up analysed crashes whose backtraces span lines."""
    text = ["timestamp", "fault_type", "file", "probable_cause", "severity", "solution_hint", "solution", "ml_prediction"]
    return spark.range(0, rows, 1, 2).select(
        F.col("id").alias("record_seq"), *(F.lit(f"some {c}, as ever").alias(c) for c in text), F.lit(7).alias("line"),
        *(F.lit(0.5).alias(c) for c in ("cpu_usage", "mem_usage", "confidence")),
        F.format_string("#0 main\n#1 \"f%d\"", "id").alias("backtrace"))


def size(path):
    return sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path))


def test_reports_are_compressed(spark, scratch_dir):
    crashes = analysed(spark, 5_000)
    csv_path, json_path = os.path.join(scratch_dir, "csv"), os.path.join(scratch_dir, "json")
    reports.write_report_csv(crashes, csv_path)
    reports.write_report_json(crashes, json_path, "1780272000")
    text = crashes.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    assert size(csv_path) < text / 5 and size(json_path) < text / 5
    for back in (reports.read_report_csv(spark, csv_path), reports.read_report_json(spark, json_path)):
        assert back.count() == back.join(crashes, ["record_seq", "backtrace"]).count() == 5_000


def test_no_report_file_grows_with_the_report(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    reports.write_report_csv(analysed(spark, 90_000), path)
    back = reports.read_report_csv(spark, path)
    rows = back.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in rows) <= 20_000 and sum(r["count"] for r in rows) == 90_000
    assert back.where(F.col("backtrace") != F.format_string("#0 main\n#1 \"f%d\"", "record_seq")).isEmpty()
