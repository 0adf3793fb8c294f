"""Starting, finishing and reading back the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from telemark.session import write_once


def landing_stream(spark: SparkSession, pattern: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files matching ``pattern`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def run_available(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything, then stop."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def append_files(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Exactly-once append of a stream to a Parquet table (file sink)."""
    writer = stream.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def update_log(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's updated aggregate rows under its batch id.

    A replayed batch whose folder is already committed is skipped, so the
    log holds every batch once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{out_dir}/batch_id={batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_values(spark: SparkSession, out_dir: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """Current rows of an update log: per key, the row of its latest batch."""
    log = spark.read.option("basePath", out_dir).parquet(f"{out_dir}/batch_id=*")
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, "_v.*")
