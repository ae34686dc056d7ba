"""Streaming ingestion from a landing folder where senders correct files by overwriting them.

Spark's file source reads each path only once and skips empty files, so it would miss these corrections. These jobs
instead detect changes by listing each file's path, size and modification time.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.functions.sales import sum_columns
from shelflake.operators.normalize import STRICT_RULES, LoadRules
from shelflake.plans.corrections import file_totals
from shelflake.plans.incremental import incremental_load
from shelflake.plans.landing import land_bronze, read_deliveries
from shelflake.schema import PARTITION_COLUMNS
from shelflake.session import materialize
from shelflake.sources.storage import open_folder
from shelflake.sources.tables import materialize_table
from shelflake.streaming.inputs import parquet_stream, run_on_trigger

MONTHLY_TOTALS = "monthly_totals"


def folder_deliveries(spark: SparkSession, landing_dir: str, log_dir: str) -> DataFrame:
    """Log files added or overwritten since the last call to ``log_dir`` and return the log as a delivery stream.

    The log stores only metadata. Content is read lazily by the jobs that use it, is null if the file has since been
    deleted, and must fit in a row. An overwrite is treated as newer even if its modification time is earlier.
    """
    listing = read_deliveries(spark, landing_dir)
    landing_folder = open_folder(spark, landing_dir)
    listing.limit(0).write.parquet(log_dir, "ignore")
    log_df = spark.read.schema(listing.schema).parquet(log_dir)
    latest = log_df.groupBy("source_key").agg(
        F.expr("max(struct(arrived_at, size_bytes, modified_ns)) AS seen")
    )
    changed_files = materialize(
        listing.join(latest, "source_key", "left")
        .filter(
            "seen IS NULL OR size_bytes != seen.size_bytes OR modified_ns != seen.modified_ns"
        )
        .withColumn(
            "arrived_at",
            F.expr("greatest(arrived_at, seen.arrived_at + INTERVAL 1 MICROSECOND)"),
        )
        .select(listing.columns)
    )
    if not changed_files.isEmpty():
        changed_files.write.parquet(log_dir, "append")

    def read_file(key: str) -> bytes | None:
        return (
            None
            if landing_folder.size(key) is None
            else b"".join(landing_folder.chunks(key))
        )

    @F.arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array([read_file(key)], pa.binary())
            for keys in batches
            for key in keys.to_pylist()
        )

    content = read_contents("source_key").cast("string").alias("content")
    return parquet_stream(spark, log_dir, listing.schema).select(
        "upload_id", "file_name", "arrived_at", content
    )


def stream_folder_to_gold(
    spark: SparkSession,
    landing_dir: str,
    bronze_root: str,
    namespace: str,
    rules: LoadRules = STRICT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Keep bronze, ``<namespace>.sales`` and the gold table ``monthly_totals`` in sync with the landing folder.

    Only new and overwritten files are copied and parsed. The returned gold table is aggregated from the per-file
    totals maintained by the load, so it excludes superseded versions. Each step tracks its own progress, so an
    interrupted job resumes where it left off.
    """
    sales_table = f"{namespace}.sales"
    gold_table = f"{namespace}.{MONTHLY_TOTALS}"
    metrics = [
        *sum_columns("row_count"),
        F.count("*").alias("file_count"),
        *sum_columns("total_sales_units", "total_sales_rub"),
    ]

    def run_pipeline() -> None:
        land_bronze(spark, landing_dir, bronze_root, f"{namespace}.landing")
        incremental_load(spark, bronze_root, sales_table, rules)
        materialize_table(
            file_totals(spark, sales_table).groupBy(*PARTITION_COLUMNS).agg(*metrics),
            gold_table,
        )

    run_on_trigger(spark, run_pipeline, every)
    return spark.table(gold_table)
