"""Full loads of raw files into the silver table.

Each load validates all headers before writing any rows, and records rejected files in ``<table>_rejections``.
A failed load leaves the table's rows unchanged.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.operators.normalize import (
    STRICT_RULES,
    LoadRules,
    Source,
    fill_missing_columns,
    match_headers,
    rejected_headers,
    silver_rows,
)
from shelflake.operators.quality import validate_lines
from shelflake.plans.reporting import report_rejections
from shelflake.schema import PARTITION_COLUMNS
from shelflake.session import Staged, small_tasks, estimate_task_count
from shelflake.sources.catalog import add_missing_columns, create_partitioned_table
from shelflake.sources.csv import CsvFolder
from shelflake.sources.jsonl import JsonFolder
from shelflake.sources.tables import materialize_table, partitioned_append

log = logging.getLogger(__name__)


class NoInputError(RuntimeError):
    """Raised when an input folder has no files, which more likely indicates a wrong path than an empty dataset."""


def filled(source: CsvFolder | JsonFolder) -> CsvFolder | JsonFolder:
    """Return ``source``, or raise ``NoInputError`` if it has no files. Call this before overwriting any output."""
    if source.files.isEmpty():
        raise NoInputError(f"There are no files under {source.folder.uri}.")
    return source


def create_silver_table(
    spark: SparkSession, table: str, rules: LoadRules = STRICT_RULES
) -> None:
    """Create the silver table, partitioned by chain, year and month, or add the columns that are new in ``rules``."""
    create_partitioned_table(spark, table, rules.schema, PARTITION_COLUMNS)
    add_missing_columns(spark, table, rules.schema)


def check_headers(source: Source, table: str, rules: LoadRules) -> DataFrame:
    """Match the headers of every file, report rejections, and return the layouts."""
    layouts = match_headers(source.files, rules)
    report_rejections(rejected_headers(layouts), f"{table}_rejections")
    return layouts


def quarantine_broken_lines(source: JsonFolder, table: str) -> None:
    """Overwrite ``<table>_quarantine`` with the lines that are not valid JSON objects."""
    malformed = source.broken_lines.selectExpr(
        "object_key AS source_file", "line", "'bad_json' AS outcome", "copies"
    )
    materialize_table(malformed, f"{table}_quarantine")


def refresh_silver(
    spark: SparkSession, bronze_root: str, table: str, rules: LoadRules = STRICT_RULES
) -> None:
    """Rebuild the table from every CSV file under ``bronze_root``, in one scan and one write.

    A chain name too long for a partition value fails the load with an error identifying the file;
    ``quarantine_load`` quarantines such rows instead.
    """
    source = filled(CsvFolder(spark, bronze_root))
    materialize_table(
        silver_rows(source, check_headers(source, table, rules), rules),
        table,
        PARTITION_COLUMNS,
    )


def append_silver(
    spark: SparkSession, bronze_root: str, table: str, rules: LoadRules = STRICT_RULES
) -> list[str]:
    """Append the rows of every file to the table. Not idempotent: a rerun duplicates the rows.

    The table schema is first evolved to include any new columns from accepted files, and their names are returned.
    Existing rows are not rewritten, and read as null in the new columns.
    """
    source = CsvFolder(spark, bronze_root)
    layouts = check_headers(source, table, rules)
    create_partitioned_table(spark, table, rules.schema, PARTITION_COLUMNS)
    source_columns = {
        name
        for (name,) in layouts.filter("accepted")
        .select(F.explode("columns"))
        .distinct()
        .collect()
    }
    if added := add_missing_columns(
        spark, table, (field for field in rules.schema if field.name in source_columns)
    ):
        log.warning("%s has gained the columns %s.", table, ", ".join(added))
    partitioned_append(
        fill_missing_columns(
            silver_rows(source, layouts, rules), spark.table(table).schema
        ),
        table,
    )
    return added


def quarantine_load(
    spark: SparkSession, bronze_root: str, table: str, rules: LoadRules = STRICT_RULES
) -> None:
    """Rebuild the table from valid lines, and write invalid ones to ``<table>_quarantine`` with file and reason."""
    source = filled(CsvFolder(spark, bronze_root))
    lines = validate_lines(source, check_headers(source, table, rules), rules)
    # Stage a single read for both tables, so each line goes to exactly one even if its file changes during the load.
    with small_tasks(spark, estimate_task_count(size_bytes=source.size_bytes)):
        staged = Staged(
            lines.withColumn("line", F.expr("if(outcome = 'loaded', NULL, line)")),
            "lines",
        )
    invalid = staged.rows.filter("outcome != 'loaded'").select(
        "source_file", "line", "outcome"
    )
    materialize_table(invalid.hint("rebalance"), f"{table}_quarantine")
    materialize_table(
        staged.rows.filter("outcome = 'loaded'").drop("line", "outcome"),
        table,
        PARTITION_COLUMNS,
    )
    staged.discard()


def load_json(
    spark: SparkSession, folder: str, table: str, rules: LoadRules = STRICT_RULES
) -> None:
    """Rebuild the table from JSON Lines exports. Lines that are not JSON objects go to ``<table>_quarantine``."""
    source = filled(JsonFolder(spark, folder))
    layouts = check_headers(source, table, rules)
    quarantine_broken_lines(source, table)
    materialize_table(silver_rows(source, layouts, rules), table, PARTITION_COLUMNS)
