"""Ingest delivered files from the landing folder into the bronze store.

A delivery is located either directly in the landing folder or in a subfolder ``<upload id>@<arrival time in epoch
microseconds>``. The second form allows the same file name to be delivered several times between runs. Either form may
be nested in a ``<yyyy-MM-dd>`` folder, so that a long history can be listed in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.operators.landing import get_latest_deliveries, find_invalid_file_names
from shelflake.plans.reporting import build_file_name_rejections, report_rejections
from shelflake.session import materialize
from shelflake.sources.files import (
    compute_checksums,
    copy_files,
    flat_map_files,
    list_files,
)
from shelflake.sources.storage import open_folder
from shelflake.sources.tables import materialize_table, read_for_update

_DELIVERY_PATH_PATTERN = r"\A(?:\d{4}-\d\d-\d\d/)?(?:(-?\d+)@(-?\d+)/)?([^/]+)\z"
_PATH_TRAVERSAL_PATTERN = r"(?<![^/])\.\.?(?![^/])"
# Metadata columns that identify a version of a delivered file without reading its content.
FILE_VERSION_COLUMNS = ["source_key", "size_bytes", "modified_ns"]


def delivery_path() -> Column:
    """Build a logged delivery's path within the landing folder from its upload_id, arrived_at and file_name."""
    return F.expr(
        "concat(upload_id, '@', unix_micros(timestamp(arrived_at)), '/', file_name)"
    )


def read_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the deliveries in the landing folder with ``FILE_VERSION_COLUMNS``, upload_id, arrived_at and file_name."""
    upload_id, arrival_micros, file_name = (
        F.regexp_extract("object_key", _DELIVERY_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    arrived_at = F.timestamp_micros(
        F.coalesce(arrival_micros.try_cast("long"), F.expr("modified_ns DIV 1000"))
    )
    deliveries = list_files(spark, landing_dir, fan_out_levels=1).select(
        F.col("object_key").alias("source_key"),
        "size_bytes",
        "modified_ns",
        upload_id.try_cast("long").alias("upload_id"),
        arrived_at.alias("arrived_at"),
        file_name.alias("file_name"),
    )
    return materialize(deliveries.filter("file_name != ''"))


def store_deliveries(
    deliveries: DataFrame, landing_dir: str, bronze_root: str, manifest_table: str
) -> DataFrame:
    """Copy already listed deliveries to bronze. See ``land_bronze`` for details."""
    spark = deliveries.sparkSession
    landing = open_folder(spark, landing_dir)
    bronze = open_folder(spark, bronze_root)
    latest = get_latest_deliveries(deliveries, *FILE_VERSION_COLUMNS, "file_name")
    is_unsafe = F.col("object_key").rlike(_PATH_TRAVERSAL_PATTERN)
    rejections = build_file_name_rejections(find_invalid_file_names(deliveries)).union(
        build_file_name_rejections(latest.filter(is_unsafe), "unsafe_key")
    )
    report_rejections(rejections, f"{manifest_table}_rejections")

    # Check for existing objects before copying, or a retried task would report its own earlier output as "replaced".
    accepted = latest.filter(~is_unsafe).select(
        "object_key", "upload_id", *FILE_VERSION_COLUMNS
    )
    schema = f"{accepted.schema.toDDL()}, stored_bytes long"
    accepted = files_to_copy = materialize(
        flat_map_files(
            accepted, lambda key, *rest: [(key, *rest, bronze.size(key))], schema
        )
    )
    if spark.catalog.tableExists(manifest_table):
        landed = read_for_update(spark, manifest_table).withColumn(
            "stored_bytes", F.col("size_bytes")
        )
        files_to_copy = accepted.join(landed, landed.columns, "left_anti")
    copy_files(landing, bronze, files_to_copy)
    materialize_table(accepted.select(FILE_VERSION_COLUMNS), manifest_table)
    return accepted.selectExpr(
        "object_key",
        "upload_id",
        "if(stored_bytes IS NULL, 'created', 'replaced') AS action",
    )


def land_bronze(
    spark: SparkSession, landing_dir: str, bronze_root: str, manifest_table: str
) -> DataFrame:
    """Copy the latest delivery of each ``sender_month_year.csv`` unchanged to ``year/month/sender`` in bronze.

    Objects are replaced atomically, so an interrupted run leaves no partial writes. Deliveries recorded in
    ``manifest_table`` are not read again unless their bronze object is missing or differs in size. Invalid ``.csv``
    names go to ``<manifest_table>_rejections``. Returns object_key, upload_id and action (created or replaced) per
    stored file.
    """
    return store_deliveries(
        read_deliveries(spark, landing_dir), landing_dir, bronze_root, manifest_table
    )


def bronze_inventory(
    spark: SparkSession, bronze_root: str, landed: DataFrame
) -> DataFrame:
    """Return the size, SHA-256 and ``land_bronze`` action of every bronze object. The action defaults to "kept"."""
    objects = compute_checksums(
        open_folder(spark, bronze_root), list_files(spark, bronze_root)
    )
    return objects.join(landed, "object_key", "left").fillna({"action": "kept"})
