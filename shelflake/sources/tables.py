"""Fault-tolerant writes to catalog tables, so failed or interrupted jobs can be rerun without data loss.

Plain Parquet writes are not atomic. An existing table is therefore replaced through a staging table (``successor``),
and a marker is set in the table properties before any step that could leave partitions inconsistent. Every writer
handles pending markers first: see ``recover_interrupted_write``. Concurrent writes to a table are not supported.
"""

import secrets
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from shelflake.functions.text import quote_name, sql_literal
from shelflake.joins import join_group_aggregates, prepare_lookup
from shelflake.session import (
    Staged,
    in_own_session,
    materialize,
    settings,
    run_concurrently,
    with_tuning_defaults,
)
from shelflake.sources.catalog import (
    create_namespace,
    create_partitioned_table,
    finish_swap,
    is_transactional,
    listed,
    partition_columns,
    successor,
    sync_partitions,
    table_properties,
    table_scan,
    full_table_scan,
)
from shelflake.sources.partitions import checked, filter_partitions, partition_batches

# Optional rewrite column that flags changed rows. Partitions with no changed rows are skipped.
CHANGED = "_changed"
# Optional rewrite column indicating that rows are already clustered by partition and need no shuffle.
ARRANGED = "_arranged"

# Use one task per staged file. A task sorts its rows only if they span many partitions.
_FILE_BY_FILE = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
    "spark.sql.maxConcurrentOutputFileWriters": 4,
}

_PENDING_REWRITE = "shelflake.pending_rewrite"
_PENDING_APPEND = "shelflake.pending_append"
_UNTOUCHED = "shelflake.untouched"


def _set_marker_property(spark: SparkSession, name: str, note: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{note}' = {sql_literal(value)})")


def _clear_marker_properties(spark: SparkSession, name: str) -> None:
    marker_keys = ", ".join(
        map(sql_literal, (_PENDING_REWRITE, _PENDING_APPEND, _UNTOUCHED))
    )
    spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ({marker_keys})")


def mark_unmodified(spark: SparkSession, name: str) -> None:
    """Mark the table as unmodified. The next write through this module clears the marker."""
    _set_marker_property(spark, name, _UNTOUCHED, "true")


def mark_modified(spark: SparkSession, name: str) -> None:
    """Recover any interrupted write, then clear the unmodified marker ahead of a change."""
    recover_interrupted_write(spark, name)
    _clear_marker_properties(spark, name)


def is_unmodified(spark: SparkSession, name: str) -> bool:
    """Return whether the table is still marked unmodified, meaning data derived when it was marked is still valid."""
    recover_interrupted_write(spark, name)
    return _UNTOUCHED in table_properties(spark, name)


def _insert(rows: DataFrame, name: str, overwrite: str | None = None) -> None:
    """Insert by column name. ``overwrite`` is "static" for the whole table or "dynamic" for the affected partitions."""
    spark = rows.sparkSession
    partition_by = partition_columns(spark, name)
    rows, is_clustered = checked(rows, partition_by), ARRANGED in rows.columns
    if partition_by and not is_clustered:
        # Use one writer task per small partition and split skewed partitions across several.
        rows = rows.hint("rebalance", *partition_by)
    rows = rows.selectExpr(*map(quote_name, spark.table(name).columns))
    # With the default attempt ID, this write would also commit stale task output from a killed job.
    conf = {
        "mapreduce.job.application.attempt.id": secrets.randbits(30),
        **(_FILE_BY_FILE if is_clustered else {}),
    }
    if partition_by:
        # Per-file overhead dominates for small partitions, so avoid coalescing them all into one task.
        conf["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
    with with_tuning_defaults(spark), settings(spark, conf):
        if overwrite and partition_by:
            # Spark reads this mode only from the session, where another thread's value could overwrite the whole table.
            with in_own_session(
                rows, {"spark.sql.sources.partitionOverwriteMode": overwrite}
            ) as isolated_df:
                isolated_df.write.insertInto(name, overwrite=True)
            spark.catalog.refreshTable(name)
        else:
            rows.write.insertInto(name, overwrite is not None)


def recover_interrupted_write(spark: SparkSession, name: str) -> None:
    """Complete an interrupted write to the table. This operation is idempotent.

    A pending rewrite is republished from its staged rows. For a pending append, partitions that have files but are
    missing from the catalog are registered, so that a job replacing those rows can find them.
    """
    finish_swap(spark, name)
    properties = table_properties(spark, name)
    if _PENDING_REWRITE in properties:
        _publish_staged_rows(spark.read.parquet(properties[_PENDING_REWRITE]), name)
    if _PENDING_APPEND in properties:
        sync_partitions(spark, name)
        _clear_marker_properties(spark, name)


def partitioned_append(rows: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name."""
    spark = rows.sparkSession
    recover_interrupted_write(spark, name)
    _set_marker_property(spark, name, _PENDING_APPEND, "true")
    _insert(rows, name)
    _clear_marker_properties(spark, name)


def overwrite_partitions(rows: DataFrame, name: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    mark_modified(rows.sparkSession, name)
    _insert(rows, name, "dynamic")


def truncate_table(spark: SparkSession, name: str) -> None:
    """Delete all rows without dropping the table."""
    mark_modified(spark, name)
    spark.sql(f"TRUNCATE TABLE {name}")


def _matches_schema_and_partitioning(
    spark: SparkSession, name: str, rows: DataFrame, partition_by: Sequence[str]
) -> bool:
    return dict(spark.table(name).dtypes) == dict(rows.dtypes) and partition_columns(
        spark, name
    ) == list(partition_by)


def materialize_table(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace the table with ``rows`` and return the stored table.

    Existing data is retained until the new data is fully written, so ``rows`` may be derived from the table itself.
    """
    spark = rows.sparkSession
    finish_swap(spark, name)
    if not spark.catalog.tableExists(name):
        create_partitioned_table(spark, name, rows.schema, partition_by)
        _insert(rows, name)
    elif is_transactional(spark, name) and _matches_schema_and_partitioning(
        spark, name, rows, partition_by
    ):
        _clear_marker_properties(spark, name)
        _insert(rows, name, "static")
    else:
        with successor(spark, name, rows.schema, partition_by) as staging_table:
            _insert(rows, staging_table)
    return spark.table(name).selectExpr(*map(quote_name, rows.columns))


def materialize_tables(
    spark: SparkSession, namespace: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run ``materialize_table`` concurrently for several unpartitioned tables in a namespace."""
    create_namespace(spark, namespace)
    writes = [
        partial(materialize_table, rows, f"{namespace}.{name}")
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def read_for_update(
    spark: SparkSession, name: str, batch: Sequence[Row] | None = None
) -> DataFrame:
    """Recover any interrupted write, then read the current rows of the table or a batch of its partitions."""
    recover_interrupted_write(spark, name)
    spark.catalog.refreshTable(name)
    return (
        full_table_scan(spark, name)
        if batch is None
        else listed(filter_partitions(table_scan(spark, name), batch))
    )


def _publish_staged_rows(rows: DataFrame, name: str) -> None:
    spark = rows.sparkSession
    if CHANGED in rows.columns and (partition_by := partition_columns(spark, name)):
        changed_partitions = prepare_lookup(
            rows.filter(CHANGED).select(*partition_by).distinct()
        )
        rows = join_group_aggregates(
            rows, changed_partitions, partition_by, "left_semi"
        )
    _insert(rows, name, "dynamic")
    _clear_marker_properties(spark, name)


def publish(staged: Staged, name: str) -> None:
    """Overwrite the partitions present in the staged rows. An unpartitioned table is fully overwritten.

    The staging path is first recorded in the table properties. If the job is interrupted while partitions are
    being swapped, the next writer finds this marker and completes the write.
    """
    _set_marker_property(staged.rows.sparkSession, name, _PENDING_REWRITE, staged.path)
    _publish_staged_rows(staged.rows, name)


def rewrite(rows: DataFrame, name: str) -> None:
    """Overwrite the partitions present in ``rows``, where ``rows`` is derived from ``read_for_update``."""
    if is_transactional(rows.sparkSession, name):
        overwrite_partitions(rows, name)
        return
    staged = Staged(rows, "rewrite")
    publish(staged, name)
    staged.discard()


def append_new(rows: DataFrame, name: str, keys: Sequence[str]) -> None:
    """Idempotently append the rows whose keys are not yet in the table, creating the table if needed."""
    spark = rows.sparkSession
    finish_swap(spark, name)
    if spark.catalog.tableExists(name):
        rows = join_group_aggregates(
            rows, read_for_update(spark, name).select(*keys), keys, "left_anti"
        )
        _clear_marker_properties(spark, name)
    else:
        create_partitioned_table(spark, name, rows.schema)
    _insert(rows, name)


def upsert_rows(rows: DataFrame, name: str, keys: Sequence[str]) -> None:
    """Upsert rows into the table by ``keys``. Each key must always map to the same partition."""

    def merge(updates: DataFrame, existing: DataFrame) -> None:
        rewrite(
            join_group_aggregates(
                existing, updates.select(*keys), keys, "left_anti"
            ).unionByName(updates),
            name,
        )

    spark, rows = rows.sparkSession, materialize(rows)
    if partition_by := partition_columns(spark, name):
        for batch in partition_batches(rows.select(*partition_by)):
            merge(filter_partitions(rows, batch), read_for_update(spark, name, batch))
    else:
        merge(rows, read_for_update(spark, name))
