"""Streaming ingestion of deliveries into the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflake.joins import with_measured_join_hint
from shelflake.operators.landing import (
    ARRIVAL_ORDER,
    get_latest_deliveries,
    find_invalid_file_names,
)
from shelflake.operators.normalize import (
    STRICT_RULES,
    LoadRules,
    match_headers,
    silver_rows,
)
from shelflake.plans.corrections import Correction, apply_indexed_correction
from shelflake.plans.reporting import log_rejections, build_file_name_rejections
from shelflake.plans.silver import create_silver_table
from shelflake.session import Staged, materialize
from shelflake.sources.catalog import create_partitioned_table
from shelflake.sources.csv import CsvContents
from shelflake.sources.tables import append_new, read_for_update
from shelflake.streaming.inputs import run_batches, stream_writer

_VERSIONS = "object_key string, arrived_at timestamp, upload_id long"


def load_deliveries(
    deliveries: DataFrame, table: str, rules: LoadRules = STRICT_RULES
) -> None:
    """Load a batch of deliveries, keeping the rows of the latest delivery per key across all batches.

    ``<table>_deliveries`` tracks the loaded versions, so older deliveries read out of order are skipped. It is
    written last, so an interrupted batch is reloaded in full, replacing any partially written rows.
    """
    versions_table = f"{table}_deliveries"
    version = F.struct(*ARRIVAL_ORDER)
    staged = Staged(
        deliveries.filter("content IS NOT NULL").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    loaded = (
        read_for_update(deliveries.sparkSession, versions_table)
        .groupBy("object_key")
        .agg(F.max(version).alias("loaded"))
    )
    # Select the latest deliveries using metadata, then join back to fetch content for those rows only.
    candidates = get_latest_deliveries(staged.rows, "row").join(
        loaded, "object_key", "left"
    )
    new_versions = materialize(
        candidates.filter(F.isnull("loaded") | (version > F.col("loaded")))
    )
    source = CsvContents(
        staged.rows.join(
            with_measured_join_hint(new_versions.select("row", "object_key")), "row"
        )
    )
    layouts = match_headers(source.files, rules)

    bad_headers = layouts.selectExpr(
        "upload_id", "file_name", "inline_outer(problems)"
    ).filter("reason IS NOT NULL")
    rejections = materialize(
        build_file_name_rejections(find_invalid_file_names(staged.rows))
        .union(bad_headers)
        .hint("rebalance")
    )
    append_new(rejections, f"{versions_table}_rejections", rejections.columns)
    log_rejections(rejections, f"{versions_table}_rejections")

    if not new_versions.isEmpty():
        replaced_files = new_versions.selectExpr("object_key AS source_file")
        apply_indexed_correction(
            Correction(replaced_files, silver_rows(source, layouts, rules)), table
        )
        append_new(
            new_versions.select("object_key", *ARRIVAL_ORDER),
            versions_table,
            ["object_key", *ARRIVAL_ORDER],
        )
    staged.discard()


def ingest_on_arrival(
    deliveries: DataFrame,
    table: str,
    checkpoint: str,
    rules: LoadRules = STRICT_RULES,
    every: str | None = None,
) -> None:
    """Ingest a stream of deliveries into a silver table. A redelivered file replaces its previous rows.

    If the latest delivery for a key is empty or has rejected headers, that key is left with no rows.
    """
    spark = deliveries.sparkSession
    create_silver_table(spark, table, rules)
    create_partitioned_table(
        spark, f"{table}_deliveries", StructType.fromDDL(_VERSIONS)
    )
    run_batches(
        stream_writer(deliveries, checkpoint, every),
        lambda batch_df: load_deliveries(batch_df, table, rules),
    )
    spark.catalog.refreshTable(table)
