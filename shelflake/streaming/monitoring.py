"""Monitoring for the delivery stream: volume metrics, deduplication and data quality alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.keys import is_csv_name
from shelflake.operators.normalize import STRICT_RULES, LoadRules
from shelflake.operators.quality import DELIVERY_ID, delivery_alerts
from shelflake.schema import LARGE_FILE_BYTES
from shelflake.session import repartition_if_few_splits
from shelflake.sources.catalog import create_partitioned_table
from shelflake.sources.tables import append_new
from shelflake.streaming.inputs import run_batches, stream_writer
from shelflake.streaming.marts import maintain_aggregate


def stream_weekly_deliveries(
    deliveries: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> None:
    """Maintain weekly file and byte counts. Weeks start on Monday 00:00 UTC regardless of the session time zone.

    There is no watermark, so late-arriving deliveries are still counted; the state holds one row per week.
    """
    utc_date = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(arrived_at) / (24 * 60 * 60))))"
    )
    size_bytes = F.octet_length("content")
    weekly_totals = deliveries.groupBy(
        F.trunc(utc_date, "week").alias("week_start")
    ).agg(
        F.count("*").alias("delivery_count"),
        F.count_if(is_csv_name("file_name")).alias("csv_count"),
        F.sum(size_bytes).alias("total_bytes"),
        F.count_if(size_bytes > LARGE_FILE_BYTES).alias("large_count"),
    )
    maintain_aggregate(weekly_totals, ["week_start"], table, checkpoint, every)


def stream_delivery_dedup(
    deliveries: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> None:
    """Append each version of a ``.csv`` file once, deduplicating by file name and content hash.

    Duplicates can arrive arbitrarily late, so the state retains the name and hash of every version, but no content.
    """
    versions = deliveries.filter(is_csv_name("file_name")).selectExpr(
        "file_name",
        "sha2(content, 256) AS sha256",
        "bigint(octet_length(content)) AS size_bytes",
        "upload_id",
    )
    create_partitioned_table(deliveries.sparkSession, table, versions.schema)
    stream_writer(
        versions.dropDuplicates(["file_name", "sha256"]), checkpoint, every
    ).toTable(table).awaitTermination()
    deliveries.sparkSession.catalog.refreshTable(table)


def stream_quality_alerts(
    deliveries: DataFrame,
    table: str,
    checkpoint: str,
    rules: LoadRules = STRICT_RULES,
    every: str | None = None,
) -> None:
    """Append one alert for each delivery that is misnamed, unreadable, empty or would lose many values on load."""

    def append_alerts(batch_df: DataFrame) -> None:
        append_new(
            delivery_alerts(repartition_if_few_splits(batch_df), rules),
            table,
            DELIVERY_ID,
        )

    spark = deliveries.sparkSession
    create_partitioned_table(spark, table, delivery_alerts(deliveries, rules).schema)
    run_batches(stream_writer(deliveries, checkpoint, every), append_alerts)
    spark.catalog.refreshTable(table)
