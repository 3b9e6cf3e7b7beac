"""JSON report documents of bounded size, snapshot exports that can be repeated, and the triage digest."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from faultscope.operators import investigate
from faultscope.plans import crash_log
from faultscope.sources import reports


def test_documents_keep_to_their_size_however_long_crashes_are(spark, small_tables, scratch_dir):
    # Every 20th crash gets a backtrace that is long on its own.
    long = F.when(F.col("record_seq") % 20 == 0, F.repeat(F.lit("#0 x"), 2000)).otherwise(F.lit("#0 y"))
    rows = crash_log.analysed_crashes(spark, small_tables).withColumn("backtrace", long)
    path = os.path.join(scratch_dir, "report")
    summary = reports.write_report_json(rows, path, "1780272000", shard_rows=50, max_bytes=6000).collect()
    documents = [r.value for r in spark.read.text(path).collect()]
    assert len(documents) == len(summary) > rows.count() / 50
    assert sorted(r.shard for r in summary) == list(range(len(summary)))
    for document in documents:
        listed = json.loads(document)["crash_analysis_report"]
        assert len(document.encode()) <= 6000 or listed["total_crashes"] == 1
        assert listed["total_crashes"] == len(listed["crashes"]) <= 50
    back = sorted((r.record_seq, r.backtrace) for r in reports.read_report_json(spark, path).collect())
    assert back == sorted((r.record_seq, r.backtrace) for r in rows.collect())


def test_digest_names_the_largest_types_and_the_first_crashes(spark):
    rows = [(i, f"t{i}", "ab"[i % 3 == 0], "HIGH", "cause") for i in range(1, 8)]
    graded = spark.createDataFrame(rows, "record_seq long, timestamp string, fault_type string, severity string, probable_cause string")
    digest, = investigate.triage_digest(graded, top=5, first=2).collect()
    assert (digest.total, digest.top_types, digest.n_lines) == (7, "a(5), b(2)", 2)
    assert digest.first_rows == "[t1] a | severity HIGH | cause cause\n[t2] a | severity HIGH | cause cause"
    empty, = investigate.triage_digest(graded.limit(0)).collect()
    assert tuple(empty) == (0, "", 0, "")
