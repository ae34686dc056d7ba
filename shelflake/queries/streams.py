"""Streaming queries, each run until all available snapshot rows have been processed."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.queries.snapshot import Snapshot
from shelflake.queries.sql_parts import (
    INVALID_NUMBER_PREDICATE,
    DELIVERIES_CTES,
    SUMMARY,
    date,
    loaded_csv_ctes,
)
from shelflake.schema import SILVER_SCHEMA
from shelflake.streaming import ingest, marts, monitoring
from shelflake.streaming.inputs import parquet_stream


def _sink_table_and_checkpoint(snapshot: Snapshot, table: str) -> tuple[str, str]:
    return snapshot.name(table), f"{snapshot.folder}/checkpoints/{table}"


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries into an empty silver table as they arrive and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    ingest.ingest_on_arrival(
        snapshot.delivery_stream(),
        *_sink_table_and_checkpoint(snapshot, "sales"),
        snapshot.rules(),
    )
    return snapshot.stored("sales")


INGEST_ON_ARRIVAL_SQL = (
    f"WITH {DELIVERIES_CTES}, {loaded_csv_ctes('winners')} SELECT * FROM loaded"
)


def stream_product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver rows into a product mart covering all chains and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    sales_stream = parquet_stream(spark, snapshot.path("silver_sales"), SILVER_SCHEMA)
    marts.stream_product_mart(
        sales_stream, *_sink_table_and_checkpoint(snapshot, "product_mart")
    )
    return snapshot.stored("product_mart").drop("bucket")


STREAM_PRODUCT_MART_SQL = f"SELECT retail_chain, brand, grammage, flavor, {SUMMARY} FROM silver_sales GROUP BY ALL"


def stream_weekly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and bytes received per week."""
    snapshot = Snapshot(spark, data_dir)
    monitoring.stream_weekly_deliveries(
        snapshot.delivery_stream(),
        *_sink_table_and_checkpoint(snapshot, "weekly_deliveries"),
    )
    return snapshot.stored("weekly_deliveries")


STREAM_WEEKLY_DELIVERIES_SQL = """
SELECT date_trunc('week', make_timestamp(epoch_us(arrived_at)))::DATE AS week_start, count(*) AS delivery_count,
    count(*) FILTER (ends_with(file_name, '.csv')) AS csv_count, sum(strlen(content))::BIGINT AS total_bytes,
    count(*) FILTER (strlen(content) > 1000000) AS large_count
FROM landing_files GROUP BY ALL"""


def stream_delivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivery stream to one row per file version."""
    snapshot = Snapshot(spark, data_dir)
    monitoring.stream_delivery_dedup(
        snapshot.delivery_stream(),
        *_sink_table_and_checkpoint(snapshot, "file_versions"),
    )
    return snapshot.stored("file_versions")


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each delivery with an invalid name or header, no rows, or many unparseable values."""
    snapshot = Snapshot(spark, data_dir)
    monitoring.stream_quality_alerts(
        snapshot.delivery_stream(),
        *_sink_table_and_checkpoint(snapshot, "alerts"),
        snapshot.rules(),
    )
    return snapshot.stored("alerts").drop("arrived_at")


STREAM_QUALITY_ALERTS_SQL = f"""
WITH {DELIVERIES_CTES}, {loaded_csv_ctes("(SELECT upload_id::VARCHAR AS object_key, content FROM landing_files)")},
sizes AS (SELECT object_key::BIGINT AS upload_id, count(*) - 1 AS size FROM lines GROUP BY ALL),
losses AS (
    SELECT object_key::BIGINT AS upload_id, count(*) AS lost FROM texts
    WHERE {INVALID_NUMBER_PREDICATE} OR (period IS NOT NULL AND {date("period")} IS NULL) GROUP BY ALL),
judged AS (
    SELECT upload_id, file_name,
        CASE WHEN delivery_key IS NULL THEN 'bad_name' WHEN upload_id::VARCHAR IN (FROM rejected) THEN 'bad_header'
            WHEN coalesce(size, 0) = 0 THEN 'no_rows' WHEN lost * 10 > size THEN 'lost_values' END AS alert,
        coalesce(size, 0) AS line_count
    FROM deliveries LEFT JOIN sizes USING (upload_id) LEFT JOIN losses USING (upload_id) WHERE is_csv)
SELECT * FROM judged WHERE alert IS NOT NULL"""
