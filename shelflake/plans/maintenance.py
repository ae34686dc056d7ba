"""Table maintenance: deduplication and compaction that rewrite only the affected partitions, and format migration."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelflake.functions.keys import row_digest
from shelflake.functions.text import quote_name
from shelflake.joins import join_group_aggregates
from shelflake.operators.repeats import count_distinct_rows
from shelflake.session import (
    TASK_BYTES,
    Staged,
    materialize,
    settings,
    with_small_splits,
)
from shelflake.sources.catalog import (
    is_transactional,
    listed,
    partition_columns,
    successor,
    table_detail,
    table_scan,
    full_table_scan,
)
from shelflake.sources.partitions import (
    filter_partitions,
    partition_batches,
    partition_values,
)
from shelflake.sources.tables import (
    ARRANGED,
    CHANGED,
    partitioned_append,
    publish,
    read_for_update,
    rewrite,
)

TARGET_FILE_BYTES = 128 << 20
# Compact a partition when its file count exceeds this multiple of the target count for its size.
_FILE_SURPLUS = 1.25
# Maximum number of scans in one query plan. Each partition group is a separate scan.
_SCANS_PER_REWRITE = 100


class RowMismatchError(RuntimeError):
    """Raised when a table copy differs from its source, e.g. if its format treats empty strings as null."""


def dedupe_silver(spark: SparkSession, table: str) -> DataFrame:
    """Remove exact duplicate rows, such as those left by rerunning an append load.

    Only potential duplicates are shuffled, and only partitions with duplicates are published. Returns the
    deduplicated table with ``copies``, the number of times each row originally occurred.
    """
    deduplicated = count_distinct_rows(
        read_for_update(spark, table), partition_columns(spark, table)
    )
    with with_small_splits(spark):
        staged = Staged(
            deduplicated.withColumns(
                {CHANGED: F.col("copies") > 1, ARRANGED: F.lit(True)}
            ),
            "rewrite",
        )
    publish(staged, table)
    return staged.rows.drop(CHANGED, ARRANGED)


def _checksum(rows: DataFrame) -> tuple:
    """Return the row count and sums of row digests, used to compare multisets of rows without shuffling them."""
    digests = rows.select(row_digest(*rows.columns).alias("digest")).select("digest.*")
    return tuple(
        digests.selectExpr(
            "count(*)", *(f"sum({column}::decimal(28))" for column in digests.columns)
        ).first()
    )


def migrate_table_format(spark: SparkSession, table: str, provider: str) -> None:
    """Migrate a table to another format, such as ``orc``, preserving its name, columns and partitioning.

    The copy is swapped in only after it is read back and verified against the source, including duplicates. If it
    differs or the format is unavailable, the job fails and the table is unchanged. This is a no-op if the table
    already uses that format.
    """
    rows = read_for_update(spark, table)
    if table_detail(spark, table, "Provider").lower() == provider.lower():
        return
    with successor(
        spark, table, rows.schema, partition_columns(spark, table), provider
    ) as new_table:
        partitioned_append(rows, new_table)
        if _checksum(full_table_scan(spark, new_table)) != _checksum(rows):
            raise RowMismatchError(
                f"{provider} does not give back the rows of {table} unchanged; see {new_table}."
            )


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per partition, without reading any data column."""
    partition_by = partition_columns(spark, table)
    files = (
        read_for_update(spark, table)
        .select(*partition_by, "_metadata.file_name", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(*partition_by).agg(
        F.expr("count(*) AS files"), F.expr("sum(file_size) AS bytes")
    )


def _plan_compaction_groups(
    batch: Sequence[Row], sizes: Mapping[tuple, Row], share: float
) -> list[tuple[list[Row], int]]:
    """Group partitions for compaction and return (partitions, task count) pairs.

    Small partitions are bin-packed into tasks of up to ``share`` bytes. Larger ones get one task per output file.
    """
    groups, current_bin, bin_bytes = [], [], 0
    for partition in batch:
        size = sizes[tuple(partition_values(partition).values())]
        if size.bytes > share:
            groups.append(([partition], size.wanted))
            continue
        if not current_bin or bin_bytes + size.bytes > share:
            current_bin, bin_bytes = [], 0
            groups.append((current_bin, 1))
        current_bin.append(partition)
        bin_bytes += size.bytes
    return groups


def _compact_partitions(
    partition_stats: DataFrame, table: str, batch: Sequence[Row], target_bytes: int
) -> None:
    """Compact a batch of partitions, each to the target file count in the ``wanted`` column of ``partition_stats``.

    Each task reads the input files for the file it writes, which avoids a shuffle.
    """
    spark = partition_stats.sparkSession
    partition_by = partition_columns(spark, table)
    sizes = {
        row[:-2]: row
        for row in partition_stats.select(*partition_by, "bytes", "wanted").collect()
    }
    bytes_per_core = (
        sum(size.bytes for size in sizes.values())
        / spark.sparkContext.defaultParallelism
    )
    groups = _plan_compaction_groups(
        batch, sizes, min(bytes_per_core, target_bytes, TASK_BYTES)
    )
    conf_overrides = {
        # Use several splits per output file, so that a large partition's files are roughly equal in size.
        "spark.sql.files.maxPartitionBytes": math.ceil(target_bytes / 8),
        # Spark would otherwise run a union of single-partition DataFrames as one task.
        "spark.sql.unionOutputPartitioning": False,
    }
    for start in range(0, len(groups), _SCANS_PER_REWRITE):
        group_batch = groups[start : start + _SCANS_PER_REWRITE]
        table_df = table_scan(spark, table)
        listed(
            filter_partitions(
                table_df, [partition for group, _ in group_batch for partition in group]
            )
        )
        compacted = reduce(
            DataFrame.union,
            (
                filter_partitions(table_df, group).coalesce(task_count)
                for group, task_count in group_batch
            ),
        )
        with settings(spark, conf_overrides):
            rewrite(compacted.withColumn(ARRANGED, F.lit(True)), table)


def compact_silver(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small data files towards ``target_bytes`` and return files_before and files_after per partition.

    Large partitions are rewritten with one task per output file. Compacted files compress better, which can
    allow further compaction, so this repeats until a second run would be a no-op.
    """
    if is_transactional(spark, table):
        raise ValueError(
            f"{table} has a transactional format; use that format's own compaction."
        )
    partition_by = partition_columns(spark, table)
    stats_before = stats_after = materialize(partition_files(spark, table))
    while True:
        with_targets = stats_after.withColumn(
            "wanted", F.expr(f"ceil(bytes / {target_bytes})")
        )
        fragmented = with_targets.filter(f"files > {_FILE_SURPLUS} * wanted")
        if fragmented.isEmpty():
            break
        for batch in partition_batches(fragmented.select(*partition_by)):
            _compact_partitions(
                filter_partitions(fragmented, batch), table, batch, target_bytes
            )
        stats_after = materialize(partition_files(spark, table))
    return join_group_aggregates(
        stats_before.selectExpr(*partition_by, "files AS files_before"),
        stats_after.selectExpr(*partition_by, "files AS files_after"),
        partition_by,
    )
