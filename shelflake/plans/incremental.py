"""Incremental load of the bronze files that changed since the last run.

The ledger ``<table>_ledger`` has one row for every file ever seen: its size and modification time, fingerprint, header
line, parse signature under the load rules, and the run and type of its last change. It is replaced atomically at the
end of a run. A ``pending`` entry is appended before a file's rows are modified, so files left incomplete by an
interrupted run are reprocessed. The ledger does not track rows deleted by other jobs.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflake.functions.text import csv_headers
from shelflake.operators.marts import sales_summary
from shelflake.operators.normalize import (
    STRICT_RULES,
    LoadRules,
    match_headers,
    rejected_headers,
    silver_rows,
)
from shelflake.plans.corrections import Correction, apply_indexed_correction
from shelflake.plans.reporting import log_rejections
from shelflake.plans.silver import NoInputError, create_silver_table
from shelflake.session import materialize_with_metrics, with_small_splits
from shelflake.sources.catalog import create_partitioned_table, full_table_scan
from shelflake.sources.csv import CsvFolder
from shelflake.sources.files import add_fingerprints, list_files
from shelflake.sources.storage import open_folder
from shelflake.sources.tables import (
    append_new,
    materialize_table,
    partitioned_append,
    read_for_update,
)

FILES_PER_BATCH = 100_000

_ENTRY = ("stamp", "fingerprint", "first_line", "reading", "last_run", "change")
_LEDGER = """object_key string, stamp string, fingerprint string, first_line string, reading string, last_run int,
    change string, pending boolean"""


def _with_parse_signature(
    files: DataFrame, header_column: str, rules: LoadRules
) -> DataFrame:
    layouts = match_headers(
        files.withColumn("headers", csv_headers(header_column)), rules
    )
    return layouts.select(*files.columns, rules.reading.alias("reading"))


def _compare(
    spark: SparkSession, bronze_root: str, ledger: str, rules: LoadRules, verify: bool
) -> DataFrame:
    """Return one row per file in the bronze listing or the ledger, with ledger columns prefixed ``old_``.

    ``stale`` flags files whose rows may be wrong even if the content is unchanged. ``suspect`` flags files that must
    be read to check for changes.
    """
    entries = read_for_update(spark, ledger).withColumnsRenamed(
        {name: f"old_{name}" for name in _ENTRY}
    )
    listing = list_files(spark, bronze_root).selectExpr(
        "*", "concat(size_bytes, '@', modified_ns) AS stamp"
    )
    combined = entries.unionByName(
        listing.drop("modified_ns"), allowMissingColumns=True
    )
    files = combined.groupBy("object_key").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    return _with_parse_signature(files, "old_first_line", rules).selectExpr(
        "* EXCEPT (pending, reading)",
        "ifnull(pending OR old_stamp IS NOT NULL AND reading != old_reading, false) AS stale",
        f"stale OR stamp IS DISTINCT FROM old_stamp OR {verify} AND stamp IS NOT NULL AS suspect",
    )


def _reload_batch(
    batch: DataFrame, bronze_root: str, table: str, rules: LoadRules
) -> None:
    """Replace the rows of a batch of files."""
    source = CsvFolder(
        batch.sparkSession,
        bronze_root,
        batch.filter("stamp IS NOT NULL AND reading != 'rejected'"),
    )
    rows = silver_rows(source, match_headers(source.files, rules), rules)
    with with_small_splits(batch.sparkSession):
        apply_indexed_correction(
            Correction(batch.selectExpr("object_key AS source_file"), rows), table
        )


def _report_rejections(
    rejected: DataFrame, table: str, rules: LoadRules, run: int
) -> None:
    layouts = match_headers(
        rejected.withColumn("headers", csv_headers("first_line")), rules
    )
    rejections = rejected_headers(layouts).withColumn("run", F.lit(run))
    append_new(rejections, table, ["source_file", "run"])
    log_rejections(rejections, table)


def incremental_load(
    spark: SparkSession,
    bronze_root: str,
    table: str,
    rules: LoadRules = STRICT_RULES,
    run: int | None = None,
    verify: bool = False,
) -> int:
    """Incrementally update the table to match a full rebuild, and return the number of files processed.

    Files are hashed only if their size or modification time changed, unless ``verify`` is set. A file is reloaded if
    its content changed or ``rules`` parse it differently than at its last load. Rows from empty, rejected or removed
    files are deleted. Rejections are appended to ``<table>_ledger_rejections``. ``run`` identifies the run in the
    ledger and defaults to the next number. If ``bronze_root`` is missing, the job fails without making changes.
    """
    folder = open_folder(spark, bronze_root)
    ledger = f"{table}_ledger"
    if not folder.exists():
        raise NoInputError(f"There is no folder {bronze_root}.")
    create_silver_table(spark, table, rules)
    create_partitioned_table(spark, ledger, StructType.fromDDL(_LEDGER))
    files = _compare(spark, bronze_root, ledger, rules, verify)
    files, (candidate_count, last_run) = materialize_with_metrics(
        files, "count_if(suspect)", "max(old_last_run)"
    )
    if not candidate_count:
        return 0

    run = last_run + 1 if run is None else run
    candidates = _with_parse_signature(
        add_fingerprints(folder, files.filter("suspect")), "first_line", rules
    )
    candidates = candidates.selectExpr(
        "*", "NOT fingerprint <=> old_fingerprint AS differs", "stale OR differs AS due"
    )
    candidates, (reload_count, rejected_count) = materialize_with_metrics(
        candidates, "count_if(due)", "count_if(due AND reading = 'rejected')"
    )
    files_to_reload = candidates.filter("due")
    if rejected_count:
        _report_rejections(
            files_to_reload.filter("reading = 'rejected'"),
            f"{ledger}_rejections",
            rules,
            run,
        )
    if reload_count:
        null_columns = (f"NULL AS {name}" for name in _ENTRY)
        partitioned_append(
            files_to_reload.selectExpr("object_key", *null_columns, "true AS pending"),
            ledger,
        )
    batch_count = math.ceil(reload_count / FILES_PER_BATCH)
    for batch_id in range(batch_count):
        _reload_batch(
            files_to_reload.filter(
                f"pmod(xxhash64(object_key), {batch_count}) = {batch_id}"
            ),
            bronze_root,
            table,
            rules,
        )

    change_expr = "CASE WHEN stamp IS NULL THEN 'removed' WHEN old_stamp IS NULL THEN 'new' ELSE 'changed' END"
    updated_entries = candidates.selectExpr(
        "*",
        f"if(differs, {run}, old_last_run) AS last_run",
        f"if(differs, {change_expr}, old_change) AS change",
    ).select("object_key", *_ENTRY)
    unchanged_entries = files.filter("NOT suspect").select(
        "object_key", *(f"old_{name}" for name in _ENTRY)
    )
    materialize_table(
        updated_entries.union(unchanged_entries).withColumn("pending", F.lit(False)),
        ledger,
    )
    return reload_count


def _with_stored_row_counts(files: DataFrame, table: str) -> DataFrame:
    stored_totals = sales_summary(
        full_table_scan(files.sparkSession, table), "source_file"
    )
    return files.join(stored_totals, "source_file", "left").fillna({"row_count": 0})


def load_status(spark: SparkSession, table: str) -> DataFrame:
    """Return each bronze file with the last run that detected it as new or changed, and its totals in the table."""
    files = spark.table(f"{table}_ledger").filter("stamp IS NOT NULL")
    return _with_stored_row_counts(
        files.selectExpr("object_key AS source_file", "last_run"), table
    )


def run_changes(spark: SparkSession, table: str, run: int) -> DataFrame:
    """Return each file's ``change`` in ``run``, which must be the latest run, and its current totals in the table.

    The change is new, changed, removed or unchanged. Files removed in earlier runs are excluded.
    """
    files = spark.table(f"{table}_ledger").filter(
        f"stamp IS NOT NULL OR last_run = {run}"
    )
    changes = files.selectExpr(
        "object_key AS source_file",
        f"if(last_run = {run}, change, 'unchanged') AS change",
    )
    return _with_stored_row_counts(changes, table)
