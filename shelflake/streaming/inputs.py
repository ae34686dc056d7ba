"""Streaming sources and helpers for running streaming jobs.

By default, a job processes all available data and stops, which suits scheduled runs. If ``every`` is set to a
trigger interval such as "20 seconds", the job polls for new data until it is stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelflake.session import scratch_path, settings
from shelflake.sources.storage import open_folder

DELIVERY_SCHEMA = (
    "upload_id long, file_name string, arrived_at timestamp, content string"
)


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read a single Parquet file or an optionally partitioned Parquet directory as a stream."""
    parent, _, name = open_folder(spark, path).uri.rpartition("/")
    # The file source requires a directory or a glob pattern, so a single file is passed as a glob.
    source_path = (
        f"{parent}/{name}"
        if open_folder(spark, parent).size(name) is None
        else f"{parent}/{{{name}}}"
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", str(checkpoint))
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def run_batches(
    writer: DataStreamWriter, batch_handler: Callable[[DataFrame], None]
) -> None:
    """Call ``batch_handler`` for each micro-batch. An interrupted batch is replayed on restart."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Streaming sessions disable adaptive query execution, but each micro-batch is a regular batch workload.
        with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": True}):
            batch_handler(batch_df)

    writer.foreachBatch(process_batch).start().awaitTermination()


def run_on_trigger(
    spark: SparkSession, action: Callable[[], object], every: str | None
) -> None:
    """Call ``action`` once, or on each trigger of a streaming query that can be monitored and stopped as usual."""
    if every is None:
        action()
        return
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    run_batches(
        stream_writer(rate_stream, scratch_path(spark, "ticks"), every),
        lambda _: action(),
    )
