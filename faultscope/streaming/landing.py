"""Landing folders as streaming sources, and how stream jobs are started.

Devices and collectors drop files into a landing folder; the file source
picks up new files oldest first (by modification time), a bounded number
per micro-batch, so arrival order is kept from one micro-batch to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Run until every file present at start is processed, then stop.  Long-running
# deployments pass {"processingTime": "1 minute"} or similar instead.
CATCH_UP = {"availableNow": True}


def landing_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1,
                   fmt: str = "parquet") -> DataFrame:
    """Streaming DataFrame over the files arriving in ``path``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .format(fmt)
        .option("maxFilesPerTrigger", int(files_per_batch))
        .load(path)
    )


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch, batch_id)`` run once per micro-batch."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or CATCH_UP)).start()
