"""End-to-end batch jobs that write their results: stores, reports and side outputs.

The query jobs in the other plan modules return DataFrames.  These jobs
run the same steps and also write what a triage run leaves behind, at
paths the caller chooses:

* :func:`ingest_to_store` types the uploaded crash lines and appends them to
  a crash store; a rerun stores no record sequence twice.
* :func:`analyze_and_publish` triages the crashes and writes the CSV report,
  the JSON report documents and the analysed crash store.
* :func:`ingest_cores` turns parsed debugger transcripts into crash rows and
  appends them to the same crash store (a rerun adds no core path twice),
  keeps unparsed transcripts with their parse error in a side table, and
  returns logged and core crashes together.
* :func:`fault_log_to_store` stores fault-injection log lines as crash rows.
* :func:`triage_all_sources` is the nightly run: it triages logged,
  fault-injection and core-dump crashes by the same rules, keeps them in one
  store and reports on all of them.
* :func:`retriage_history` judges the stored crashes anew when the fleet
  team's own rules change.
* :func:`ingest_crash_csv` reads crash CSV files by header name, with the
  fallback header names, and appends the typed rows to a store.
* :func:`train_and_save` keeps the trained cause model as a table for later
  scoring.

Input tables are never modified.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions import risk, text
from faultscope.operators import cores, ingest, similarity, team_rules, triage
from faultscope.operators import snapshots as devices_op
from faultscope.plans.core_dumps import parsed_transcripts
from faultscope.plans.crash_log import crash_rows
from faultscope.session import materialize
from faultscope.sources import crash_csv, reports, store
from faultscope.sources.tables import read_table


def ingest_to_store(spark: SparkSession, folder: str, store_path: str, key: str = "ingest") -> DataFrame:
    """Typed crash rows of the uploaded lines, appended to the store at ``store_path``."""
    rows = crash_rows(spark, folder).select(*ingest.CRASH_ROW_COLUMNS)
    store.append_batch(rows, store_path, key, stage=store.UPLOADED)
    return rows


def analyze_and_publish(spark: SparkSession, folder: str, report_csv: str, report_json: str, store_path: str,
                        generated_at: str, key: str = "analyze") -> DataFrame:
    """Analysed crashes, written as CSV report, JSON report documents and to the crash store."""
    analysed = materialize(triage.analyze(crash_rows(spark, folder)))
    reports.write_report_csv(analysed, report_csv)
    reports.write_report_json(analysed, report_json, generated_at)
    store.append_batch(analysed, store_path, key)
    return analysed


def _append_new_paths(rows: DataFrame, path: str) -> int:
    """Append rows whose ``core_path`` is not yet in the table at ``path``; return how many."""
    spark = rows.sparkSession
    try:
        known = spark.read.parquet(path).select("core_path")
        rows = rows.join(known, "core_path", "left_anti")
    except AnalysisException:
        pass
    fresh = materialize(rows)
    added = fresh.count()
    if added:
        fresh.write.mode("append").parquet(path)
    return added


def ingest_cores(spark: SparkSession, folder: str, store_path: str, failures_path: str,
                 key: str = "cores") -> DataFrame:
    """Logged crashes plus one crash row per parsed transcript; core rows are stored once each.

    Core rows go to the crash store at ``store_path`` and unparsed
    transcripts with their parse error to ``failures_path``; both skip core
    paths they already hold, so a rerun adds nothing twice.
    """
    parsed = materialize(parsed_transcripts(spark, folder))
    core_rows = cores.cores_to_crashes(parsed)
    store.append_batch(core_rows.withColumnRenamed("core_path", "record_key"), store_path, key, source="core")
    _append_new_paths(cores.parse_failures(parsed), failures_path)
    return cores.union_crash_sources(crash_rows(spark, folder), core_rows)


def fault_log_crash_rows(faults: DataFrame) -> DataFrame:
    """Fault-injection log lines as crash rows with the standard crash columns.

    ``record_seq`` is the log sequence; the category gives fault type,
    severity label, cause (its description) and hint.  Fields the log does
    not carry take the crash row defaults: empty text and zero numbers.
    """
    crashes = devices_op.fault_log_to_crashes(faults)
    return crashes.select(
        F.col("log_seq").alias("record_seq"), "host", "timestamp",
        text.event_time(F.col("timestamp")).alias("event_time"),
        "fault_type", F.lit("").alias("file"), F.lit(0).alias("line"),
        F.lit(0.0).alias("cpu_usage"), F.lit(0.0).alias("mem_usage"),
        F.col("description").alias("probable_cause"), risk.severity_label(F.col("severity")).alias("severity"),
        F.col("hint").alias("solution_hint"), F.lit(0.0).alias("confidence"), F.lit("").alias("backtrace"),
        F.lit("").alias("solution"), F.lit("").alias("ml_prediction"),
    )


def fault_log_to_store(spark: SparkSession, folder: str, store_path: str, key: str = "fault-log") -> DataFrame:
    """Crash rows of the fault-injection log, appended to the store at ``store_path`` (once per log line)."""
    rows = fault_log_crash_rows(read_table(spark, folder, "fault_log"))
    store.append_batch(rows, store_path, key, source="fault_log")
    return rows


def triage_all_sources(spark: SparkSession, folder: str, store_path: str, report_csv: str, report_json: str,
                       failures_path: str, generated_at: str, key: str = "nightly") -> DataFrame:
    """Triage the crashes of every source into the store at ``store_path`` and report on its whole history.

    Each source's new crashes are numbered after those stored before: the
    crash log by its sequence, then the fault-injection log, then cores by
    path.  A rerun adds nothing twice, and finishes a run that stopped.
    Reports number crashes by their id in the store.  Unparsed transcripts
    go to ``failures_path``.  Returns the analysed history.
    """
    parsed = materialize(parsed_transcripts(spark, folder))
    sources = {
        "log": crash_rows(spark, folder),
        "fault_log": fault_log_crash_rows(read_table(spark, folder, "fault_log")),
        "core": cores.cores_to_crashes(parsed).withColumnRenamed("core_path", "record_key"),
    }
    for source, rows in sources.items():
        store.append_batch(triage.analyze(rows), store_path, key, source)
    _append_new_paths(cores.parse_failures(parsed), failures_path)
    history = store.read_store(spark, store_path).where(F.col("stage") == store.ANALYSED)
    report = history.withColumn("record_seq", F.col("id")).withColumnRenamed("proposed_solution", "solution")
    reports.write_report_csv(report, report_csv)
    reports.write_report_json(report, report_json, generated_at)
    return history


def retriage_history(spark: SparkSession, rules: DataFrame, store_path: str, replaced_path: str) -> DataFrame:
    """Bring the stored history in line with the fleet team's present ``rules``.

    Every analysed crash is judged anew: by the first rule that matches it,
    else by the built-in signatures.  Returns the crashes that have a rule,
    with their diagnosis before and after.  Replaced diagnoses are kept at
    ``replaced_path`` (see :func:`faultscope.sources.store.replace_diagnoses`).
    """
    history = store.read_store(spark, store_path).where(F.col("stage") == store.ANALYSED)
    # Both kinds of triage add columns of these names, so what is stored steps aside.
    stored = {c: f"stored_{c}" for c in ("signature", "solution_hint", "ml_prediction", *store.DIAGNOSIS)}
    crashes = history.withColumnsRenamed(stored)
    added = {c: "solution" if c == "proposed_solution" else c for c in store.DIAGNOSIS}
    ruled = team_rules.triage_with_rules(crashes, rules, keep=crashes.columns)
    judged = triage.analyze(ruled.withColumnsRenamed({c: f"rule_{c}" for c in added.values()}))
    new = (F.when(F.col("rule_id").isNotNull(), F.col(f"rule_{c}")).otherwise(F.col(c)).alias(name) for name, c in added.items())
    judged = judged.select("rule_id", *(F.col(stored.get(c, c)).alias(c) for c in history.columns), F.struct(*new).alias("new"))
    shown = materialize(judged.where("rule_id is not null").select(
        "id", "record_seq", "rule_id", F.col("severity").alias("old_severity"), "new.severity",
        F.col("confidence").alias("old_confidence"), "new.confidence"))
    store.replace_diagnoses(spark, store_path, judged, replaced_path)
    return shown


# Upload columns a crash CSV may lack; they are empty when the files do not carry them.
_UPLOAD_COLUMNS = {"host": "string", "received_at": "timestamp"}


def ingest_crash_csv(spark: SparkSession, paths: list[str], store_path: str, key: str = "csv") -> DataFrame:
    """Typed crash rows of crash CSV files (one header layout per path), appended to the store.

    Columns bind by header name with the known fallback names; blank
    records are dropped.  The files must carry ``record_seq``, which makes
    a rerun store no line twice.
    """
    raw = crash_csv.read_crash_csv(spark, paths, keep=("record_seq", *_UPLOAD_COLUMNS))
    for name, kind in _UPLOAD_COLUMNS.items():
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast(kind))
    raw = raw.withColumn("record_seq", F.col("record_seq").cast("long")).withColumn(
        "received_at", F.col("received_at").cast("timestamp"))
    rows = ingest.normalize_crashes(raw).select(*ingest.CRASH_ROW_COLUMNS)
    store.append_batch(rows, store_path, key, stage=store.UPLOADED)
    return rows


def train_and_save(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Train the cause model from the labelled examples and keep it as a table at ``model_path``."""
    model = similarity.train_cause_model(read_table(spark, folder, "training_examples"))
    similarity.save_model(model, model_path)
    return similarity.load_model(spark, model_path)
