"""Aggregate tables maintained incrementally from a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.operators.marts import PRODUCT_GRAIN, sales_summary
from shelflake.sources.catalog import create_partitioned_table
from shelflake.sources.tables import upsert_rows
from shelflake.streaming.inputs import run_batches, stream_writer


def maintain_aggregate(
    aggregates: DataFrame,
    keys: Sequence[str],
    table: str,
    checkpoint: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Upsert the updated rows of a streaming aggregation into a table.

    The stream emits full totals rather than deltas, so replaying a batch is idempotent.
    """
    spark = aggregates.sparkSession
    create_partitioned_table(spark, table, aggregates.schema, partition_by)
    writer = stream_writer(aggregates, checkpoint, every).outputMode("update")
    run_batches(writer, lambda batch_df: upsert_rows(batch_df, table, keys))
    spark.catalog.refreshTable(table)


def stream_product_mart(
    sales: DataFrame,
    table: str,
    checkpoint: str,
    buckets: int = 16,
    every: str | None = None,
) -> None:
    """Maintain the product mart for all retail chains from an append-only stream of silver rows.

    There is no watermark, because late and undated rows must be included; the state holds one row per mart row.
    The table is partitioned by ``bucket``, a hash of the grouping keys, and only changed buckets are rewritten.
    A stream over silver treats rewritten files as new rows, so use ``merge_into_mart`` instead if the source
    table is ever corrected or compacted.
    """
    keys = ["retail_chain", *PRODUCT_GRAIN]
    aggregates = sales_summary(sales, *keys).withColumn(
        "bucket", F.pmod(F.hash(*keys), F.lit(buckets))
    )
    maintain_aggregate(aggregates, keys, table, checkpoint, every, ["bucket"])
