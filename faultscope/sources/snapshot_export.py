"""Exporting triaged snapshots as nested JSON lines and as flat CSV.

Only snapshots that pass validation are exported.  Both writers append the
snapshots that their folder does not hold yet, so exports accumulate and a
repeated or resumed one adds nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from faultscope.operators.snapshots import snapshot_flat


def _new(export: DataFrame, path: str, layout: str) -> DataFrame:
    """Rows of ``export`` whose ``snapshot_id`` is not in the folder ``path`` yet."""
    reader = export.sparkSession.read.format(layout).option("header", "true")
    # The CSV reader needs all columns in order; only the first is used.
    columns = snapshot_flat(export).schema if layout == "csv" else "snapshot_id long"
    try:
        exported = reader.schema(columns).load(path).select("snapshot_id")
    except AnalysisException:
        return export
    return export.join(exported, "snapshot_id", "left_anti")


def write_snapshot_json(export: DataFrame, path: str) -> None:
    """Append one JSON object per new snapshot with nested ``system_metrics`` and ``analysis``."""
    _new(export, path, "json").write.mode("append").json(path)


def write_snapshot_csv(export: DataFrame, path: str) -> None:
    """Append flat rows of new snapshots (no call stack) to a headed CSV folder."""
    snapshot_flat(_new(export, path, "csv")).write.mode("append").option("header", "true").csv(path)


def export_snapshots(export: DataFrame, json_path: str, csv_path: str) -> None:
    """Append the exported snapshots to both the JSON Lines and the CSV folder.

    ``export`` is evaluated once for both writers.
    """
    kept = export.persist()
    try:
        write_snapshot_json(kept, json_path)
        write_snapshot_csv(kept, csv_path)
    finally:
        kept.unpersist()


def read_snapshot_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Snapshots read back from a JSON Lines export folder with the export's schema."""
    return spark.read.schema(schema).json(path)
