"""Reading the uploaded crash tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` under a folder
given by the caller.  Reads are lazy, so Catalyst pushes filters and column
pruning down to the Parquet scan of every job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy DataFrame over table ``name`` in ``folder``.

    Zoneless times in the table are UTC wall-clock times; they are read as
    Spark timestamps (instants) under the UTC session time zone every job
    sets (see :mod:`faultscope.session`).
    """
    return as_instants(spark.read.parquet(table_path(folder, name)))


def as_instants(df: DataFrame) -> DataFrame:
    """Zoneless timestamp columns of ``df`` as timestamps, read in the (UTC) session time zone."""
    zoneless = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not zoneless:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in zoneless else F.col(c) for c in df.columns])
