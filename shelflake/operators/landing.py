"""Landing zone operators: map deliveries to bronze keys, select the latest version and diff redeliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.keys import delivery_key, is_csv_name
from shelflake.functions.sales import not_null_condition
from shelflake.functions.text import data_lines, first_line
from shelflake.joins import with_measured_join_hint, join_group_aggregates
from shelflake.operators.ranking import with_previous
from shelflake.schema import LARGE_FILE_BYTES
from shelflake.session import materialize

ARRIVAL_ORDER = ("arrived_at", "upload_id")


def find_invalid_file_names(deliveries: DataFrame) -> DataFrame:
    """Return the ``.csv`` deliveries whose names do not match ``sender_month_year.csv``."""
    return deliveries.filter(
        is_csv_name("file_name") & F.isnull(delivery_key("file_name"))
    )


def get_latest_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return arrived_at, upload_id and ``columns`` from the latest delivery for each object_key."""
    keyed = deliveries.withColumn("object_key", delivery_key("file_name")).filter(
        not_null_condition("object_key")
    )
    latest = F.max(F.struct(*ARRIVAL_ORDER, *columns)).alias("latest")
    return keyed.groupBy("object_key").agg(latest).select("object_key", "latest.*")


def landing_keys(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's bronze key and status: ignored, rejected, superseded or current."""
    latest = get_latest_deliveries(deliveries).withColumn("is_current", F.lit(True))
    status = (
        F.when(~is_csv_name("file_name"), "ignored")
        .when(F.isnull("object_key"), "rejected")
        .when(F.col("is_current"), "current")
        .otherwise("superseded")
    )
    keyed = deliveries.withColumn("object_key", delivery_key("file_name"))
    flagged = join_group_aggregates(
        keyed, latest, ["object_key", *ARRIVAL_ORDER], "left"
    )
    return flagged.select(
        "upload_id", "file_name", "object_key", status.alias("status")
    )


def classify_file_sizes(
    manifest: DataFrame, threshold: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Classify each file as ``large`` if its size is strictly above ``threshold``, otherwise ``small``."""
    size_class = F.when(F.col("size_bytes") > threshold, "large").otherwise("small")
    return manifest.select("object_key", "size_bytes", size_class.alias("size_class"))


def redelivery_diff(deliveries: DataFrame) -> DataFrame:
    """Count the data lines kept, added and removed between consecutive deliveries of the same file name.

    Whole lines are compared, ignoring order and counting duplicates. Only their hashes are shuffled.
    """
    csv_files = deliveries.filter(is_csv_name("file_name"))
    versions = csv_files.select(
        "file_name", *ARRIVAL_ORDER, F.sha2(first_line("content"), 256).alias("header")
    )
    version_pairs = materialize(
        with_previous(
            materialize(versions), ["file_name"], ARRIVAL_ORDER, ["upload_id", "header"]
        )
        .filter(not_null_condition("previous"))
        .selectExpr(
            "upload_id",
            "file_name",
            "previous.upload_id AS previous_upload_id",
            "header IS DISTINCT FROM previous.header AS header_changed",
        )
    )
    pair_uploads = version_pairs.selectExpr(
        "upload_id AS pair",
        "stack(2, upload_id, true, previous_upload_id, false) AS (upload_id, is_new)",
    )
    line_counts = (
        csv_files.join(with_measured_join_hint(pair_uploads), "upload_id")
        .select("pair", "is_new", F.explode(data_lines("content")).alias("line"))
        .groupBy("pair", F.expr("unhex(md5(line))"))
        .agg(F.expr("count_if(is_new) AS new"), F.expr("count_if(NOT is_new) AS old"))
        .groupBy(F.expr("pair AS upload_id"))
        .agg(
            F.expr("sum(least(old, new)) AS kept"),
            F.expr("sum(new) AS new"),
            F.expr("sum(old) AS old"),
        )
    )
    return version_pairs.join(line_counts, "upload_id", "left").selectExpr(
        "upload_id",
        "file_name",
        "previous_upload_id",
        "coalesce(kept, 0) AS lines_kept",
        "coalesce(new - kept, 0) AS lines_added",
        "coalesce(old - kept, 0) AS lines_removed",
        "header_changed",
    )
