"""Queries on file deliveries and bronze storage."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import landing
from shelflake.plans import landing as jobs
from shelflake.queries.snapshot import Snapshot
from shelflake.queries.sql_parts import DELIVERIES_CTES, LANDED_CTES, parsed_csv_ctes
from shelflake.session import repartition_if_few_splits
from shelflake.sources import files


def landing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's bronze object key and a status indicating whether it would be stored."""
    return landing.landing_keys(Snapshot(spark, data_dir).read("landing_files"))


LANDING_KEYS_SQL = f"""
WITH {DELIVERIES_CTES}
SELECT upload_id, file_name, delivery_key AS object_key,
    CASE WHEN NOT is_csv THEN 'ignored' WHEN delivery_key IS NULL THEN 'rejected'
        WHEN upload_id IN (SELECT upload_id FROM winners) THEN 'current' ELSE 'superseded' END AS status
FROM deliveries"""


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deliveries into bronze, overwriting objects with the same key, and return the updated inventory."""
    snapshot = Snapshot(spark, data_dir)
    bronze_root = snapshot.restore_files()
    landed = jobs.land_bronze(
        spark, snapshot.restore_landing(), bronze_root, snapshot.name("landing")
    )
    return jobs.bronze_inventory(spark, bronze_root, landed)


LAND_BRONZE_SQL = f"""
WITH {LANDED_CTES}
SELECT object_key, strlen(content) AS size_bytes, sha256(content) AS sha256, upload_id,
    CASE WHEN upload_id IS NULL THEN 'kept' WHEN old_content IS NULL THEN 'created' ELSE 'replaced' END AS action
FROM landed"""


def bronze_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key, URI and size of every bronze object."""
    return files.bronze_manifest(spark, Snapshot(spark, data_dir).restore_files())


def classify_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every bronze object with its size, classified as large or small."""
    return landing.classify_file_sizes(bronze_manifest(spark, data_dir))


CLASSIFY_FILE_SIZES_SQL = """
SELECT object_key, strlen(content) AS size_bytes, if(size_bytes > 1000000, 'large', 'small') AS size_class
FROM bronze_objects"""


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed lines between consecutive deliveries of each file."""
    return landing.redelivery_diff(
        repartition_if_few_splits(Snapshot(spark, data_dir).read("landing_files"))
    )


REDELIVERY_DIFF_SQL = f"""
WITH {parsed_csv_ctes("(SELECT upload_id AS object_key, content FROM landing_files)")},
pairs AS (
    SELECT upload_id, file_name,
        lag(upload_id) OVER (PARTITION BY file_name ORDER BY arrived_at, upload_id) AS previous_upload_id
    FROM landing_files WHERE ends_with(file_name, '.csv') QUALIFY previous_upload_id IS NOT NULL),
copies AS (SELECT object_key, line, row_number() OVER (PARTITION BY object_key, line) AS copy FROM lines WHERE n > 1),
kept AS (
    SELECT upload_id, count(*) AS kept
    FROM pairs JOIN copies new ON new.object_key = upload_id
        JOIN copies old ON old.object_key = previous_upload_id AND old.line = new.line AND old.copy = new.copy
    GROUP BY ALL),
files AS (SELECT object_key, count(*) - 1 AS size, arg_min(line, n) AS header FROM lines GROUP BY ALL)
SELECT pairs.*, coalesce(kept, 0) AS lines_kept, coalesce(new.size, 0) - lines_kept AS lines_added,
    coalesce(old.size, 0) - lines_kept AS lines_removed, new.header IS DISTINCT FROM old.header AS header_changed
FROM pairs LEFT JOIN kept USING (upload_id)
    LEFT JOIN files new ON new.object_key = pairs.upload_id
    LEFT JOIN files old ON old.object_key = previous_upload_id"""
