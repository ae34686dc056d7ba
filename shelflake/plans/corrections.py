"""Merge new and corrected source files into tables, replacing the rows from earlier versions of those files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.functions.sales import sum_columns
from shelflake.joins import (
    with_measured_join_hint,
    join_group_aggregates,
    prepare_lookup,
    split_by_bloom_filter,
)
from shelflake.operators.marts import (
    MONTHLY_GRAIN,
    SUMMARY_COLUMNS,
    monthly_product_mart,
    sales_summary,
)
from shelflake.operators.normalize import STRICT_RULES, LoadRules, silver_rows
from shelflake.plans.silver import check_headers, create_silver_table
from shelflake.schema import PARTITION_COLUMNS
from shelflake.session import (
    Staged,
    materialize,
    materialize_with_metrics,
    with_small_splits,
)
from shelflake.sources.csv import CsvFolder
from shelflake.sources.partitions import (
    checked,
    drop_partitions,
    filter_partitions,
    partition_batches,
)
from shelflake.sources.tables import (
    ARRANGED,
    append_new,
    is_unmodified,
    mark_modified,
    mark_unmodified,
    materialize_table,
    overwrite_partitions,
    partitioned_append,
    read_for_update,
    rewrite,
)

_FILE_PARTITION_COLUMNS = ("source_file", *PARTITION_COLUMNS)


@dataclass(frozen=True)
class Correction:
    """Replacement ``rows`` for all existing rows from ``files``, a DataFrame with the single column source_file."""

    files: DataFrame
    rows: DataFrame


def read_correction(
    spark: SparkSession, bronze_root: str, table: str, rules: LoadRules = STRICT_RULES
) -> Correction:
    """Read all accepted files under ``bronze_root``, including empty ones, and report rejections for ``table``."""
    source = CsvFolder(spark, bronze_root)
    layouts = check_headers(source, table, rules)
    files = materialize(
        layouts.filter("accepted").selectExpr("object_key AS source_file")
    )
    return Correction(files, silver_rows(source, layouts, rules))


def _exclude_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Filter out rows from ``files``, keeping the rest clustered by partition. Only Bloom filter hits are joined."""
    file_hash = F.xxhash64("source_file")
    candidates, unmatched = split_by_bloom_filter(
        df, file_hash, files.select(file_hash)
    )
    false_positives = candidates.join(files, "source_file", "left_anti").hint(
        "rebalance", *PARTITION_COLUMNS
    )
    return unmatched.unionByName(false_positives).withColumn(ARRANGED, F.lit(True))


def delete_file_rows(files: DataFrame, table: str, file_partitions: DataFrame) -> None:
    """Delete the rows of the given source files. ``file_partitions`` maps source files to their partitions.

    Partitions that contain only rows to delete are dropped without being read. In the other affected partitions,
    the remaining rows are rewritten with their existing distribution, avoiding a shuffle.
    """
    spark = files.sparkSession
    mark_modified(spark, table)
    files_to_delete = prepare_lookup(files.withColumn("doomed", F.lit(True)))
    affected = (
        file_partitions.select(*_FILE_PARTITION_COLUMNS)
        .distinct()
        .join(files_to_delete, "source_file", "left")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("count(doomed) AS doomed"),
            F.expr("count_if(doomed IS NULL) AS others"),
        )
        .filter("doomed > 0")
    )
    affected, (rewrite_count, drop_count) = materialize_with_metrics(
        affected, "count_if(others > 0)", "count_if(others = 0)"
    )
    if rewrite_count:
        for batch in partition_batches(
            affected.filter("others > 0").select(*PARTITION_COLUMNS)
        ):
            with with_small_splits(spark):
                rewrite(
                    _exclude_files(
                        read_for_update(spark, table, batch), files_to_delete
                    ),
                    table,
                )
    if drop_count:
        drop_partitions(affected.filter("others = 0").select(*PARTITION_COLUMNS), table)


def apply_correction(correction: Correction, table: str) -> None:
    """Replace the corrected files' rows in a silver table. Locating the old rows scans a single column.

    The new rows are fully parsed and staged before any old row is deleted. They are then appended, so adding a file
    does not rewrite a large partition. If the append is interrupted, a retry treats the partially written rows as
    old rows of the same files and deletes them.
    """
    staged = Staged(checked(correction.rows, PARTITION_COLUMNS))
    delete_file_rows(
        correction.files,
        table,
        read_for_update(staged.rows.sparkSession, table).select(
            *_FILE_PARTITION_COLUMNS
        ),
    )
    partitioned_append(staged.rows, table)
    staged.discard()


def apply_indexed_correction(correction: Correction, table: str) -> None:
    """Apply a correction to a frequently corrected table, at a cost proportional to the size of the change.

    Unlike ``apply_correction``, this maintains ``file_totals`` as an index to locate the old rows, so unaffected
    partitions are not even listed. An empty table has no data to lose, so the initial, largest load skips staging.
    """
    spark = correction.files.sparkSession
    totals = file_totals(spark, table)
    if totals.isEmpty():
        partitioned_append(correction.rows, table)
        _write_totals(
            sales_summary(read_for_update(spark, table), *_FILE_PARTITION_COLUMNS),
            table,
        )
        return
    staged = Staged(checked(correction.rows, PARTITION_COLUMNS))
    delete_file_rows(correction.files, table, totals)
    partitioned_append(staged.rows, table)
    unchanged_totals = totals.join(correction.files, "source_file", "left_anti")
    _write_totals(
        sales_summary(staged.rows, *_FILE_PARTITION_COLUMNS).unionByName(
            unchanged_totals
        ),
        table,
    )
    staged.discard()


def _write_totals(totals: DataFrame, table: str) -> None:
    materialize_table(totals, f"{table}_files")
    mark_unmodified(totals.sparkSession, table)


def file_totals(spark: SparkSession, table: str) -> DataFrame:
    """Return the row count, units and revenue per source file and partition of a silver table.

    Totals are read from ``<table>_files`` if the last write was a successful indexed correction, and otherwise
    recomputed from the table. Drop ``<table>_files`` after modifying the table outside this library.
    """
    if is_unmodified(spark, table) and spark.catalog.tableExists(f"{table}_files"):
        return read_for_update(spark, f"{table}_files")
    return materialize(
        sales_summary(read_for_update(spark, table), *_FILE_PARTITION_COLUMNS)
    )


def merge_corrected_files(
    spark: SparkSession,
    bronze_root: str,
    table: str,
    rules: LoadRules = STRICT_RULES,
    mart: str | None = None,
) -> None:
    """Merge the files under ``bronze_root`` into the table, and into its monthly product ``mart`` if given.

    Each accepted file replaces its previously loaded rows; rejected files leave existing rows unchanged.
    """
    create_silver_table(spark, table, rules)
    correction = read_correction(spark, bronze_root, table, rules)
    if mart:
        merge_into_mart(read_for_update(spark, table), correction, mart)
    apply_correction(correction, table)


def _normalize_partition_values(sales: DataFrame) -> DataFrame:
    # Empty strings and nulls map to the same partition, so normalize them to null before grouping.
    return sales.withColumn("retail_chain", F.expr("nullif(retail_chain, '')"))


def build_monthly_mart(sales: DataFrame, mart: str) -> None:
    """Write the monthly product mart for all chains, with the same partitioning as silver."""
    materialize_table(
        monthly_product_mart(_normalize_partition_values(sales)),
        mart,
        PARTITION_COLUMNS,
    )


def merge_into_mart(sales: DataFrame, correction: Correction, mart: str) -> None:
    """Merge a correction into the monthly product mart of ``sales`` before it is applied to silver.

    Only the chain-month partitions affected by the old or new version of a file are recomputed. They are rebuilt
    from rows rather than adjusted by deltas, so the merge is idempotent. They are first recorded in
    ``<mart>_placements``, so a rerun finds them even if silver or the files have since changed.
    """
    spark = sales.sparkSession
    if not spark.catalog.tableExists(mart):
        build_monthly_mart(sales, mart)
    sales = _normalize_partition_values(sales)
    files = with_measured_join_hint(correction.files)
    placements_table = f"{mart}_placements"
    new_totals = materialize(
        sales_summary(correction.rows, "source_file", *MONTHLY_GRAIN)
    )
    old_partitions = (
        sales.select(*_FILE_PARTITION_COLUMNS).distinct().join(files, "source_file")
    )
    append_new(
        old_partitions.unionByName(
            new_totals.select(*_FILE_PARTITION_COLUMNS)
        ).distinct(),
        placements_table,
        _FILE_PARTITION_COLUMNS,
    )

    affected = (
        spark.table(placements_table)
        .join(files, "source_file")
        .select(*PARTITION_COLUMNS)
    )
    for batch in partition_batches(affected):
        unchanged_sales = filter_partitions(sales, batch).join(
            files, "source_file", "left_anti"
        )
        subtotals = monthly_product_mart(unchanged_sales).unionByName(
            filter_partitions(new_totals, batch).drop("source_file")
        )
        merged_totals = materialize(
            subtotals.groupBy(*MONTHLY_GRAIN).agg(*sum_columns(*SUMMARY_COLUMNS))
        )
        overwrite_partitions(merged_totals, mart)
        remaining = merged_totals.select(*PARTITION_COLUMNS).distinct()
        drop_partitions(
            join_group_aggregates(
                filter_partitions(affected, batch),
                remaining,
                PARTITION_COLUMNS,
                "left_anti",
            ),
            mart,
        )
