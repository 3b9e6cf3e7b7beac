"""Spark session settings the jobs rely on, and lineage cutting.

Jobs run on any session.  ``configure`` applies the settings they expect
(UTC session time zone, adaptive execution with skew-join splitting) and
``materialize`` cuts a long lineage by checkpointing into the shared folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall-clock times and adaptive execution.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume to a running session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    checkpoint_dir = checkpoint_folder(spark)
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def new_checkpoint_folder(spark: SparkSession) -> str:
    """A folder for checkpoints that all machines of the session can read.

    That is the one named by ``spark.checkpoint.dir``, else one beside the
    tables of the warehouse, or a temporary one if there is only this machine.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="faultscope-")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    A session without a checkpoint folder gets one.  Set
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` to let Spark delete
    checkpoints that are no longer used.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(new_checkpoint_folder(df.sparkSession))
    return df.checkpoint(eager=True)
