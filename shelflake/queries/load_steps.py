"""Intermediate results of each load step, for debugging changed or missing values. Nothing is written."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import normalize
from shelflake.queries.loading import JSON_SCAN_SQL, REFRESH_SILVER_SQL
from shelflake.queries.snapshot import Snapshot
from shelflake.queries.sql_parts import (
    key_month,
    key_year,
    loaded_csv_ctes,
    parsed_csv_ctes,
)
from shelflake.schema import MEASURES
from shelflake.sources import csv
from shelflake.sources.jsonl import JsonFolder


def _read_normalized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    source = snapshot.bronze()
    rules = snapshot.rules()
    return normalize.normalize_headers(
        source, normalize.match_headers(source.files, rules), rules
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze data line split into string fields, along with its file's headers."""
    return csv.csv_scan(csv.CsvFolder(spark, Snapshot(spark, data_dir).restore_files()))


CSV_SCAN_SQL = f"""
WITH {parsed_csv_ctes()}
SELECT object_key, list(header ORDER BY position) AS headers, list(value ORDER BY position) AS fields
FROM cells GROUP BY object_key, n"""


def add_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw data line with its source file."""
    source = Snapshot(spark, data_dir).bronze()
    return normalize.add_source_file(source.lines(source.files)).select(
        "source_file", "line"
    )


ADD_SOURCE_FILE_SQL = f"WITH {parsed_csv_ctes()} SELECT object_key AS source_file, line FROM lines WHERE n > 1"


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of accepted files with silver column names and raw string values."""
    return _read_normalized_rows(spark, data_dir).drop("has_period", "year", "month")


NORMALIZE_HEADERS_SQL = f"""
WITH {loaded_csv_ctes()} SELECT object_key AS source_file, * EXCLUDE (object_key, n, dated) FROM texts"""


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's measures cast to numeric types."""
    return normalize.cast_to_schema(_read_normalized_rows(spark, data_dir)).select(
        "source_file", "id", *MEASURES
    )


CAST_TO_SCHEMA_SQL = f"WITH {loaded_csv_ctes()} SELECT source_file, id, {', '.join(MEASURES)} FROM loaded"


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's period parsed as a date."""
    return normalize.parse_period(_read_normalized_rows(spark, data_dir)).select(
        "source_file", "id", "period"
    )


PARSE_PERIOD_SQL = (
    f"WITH {loaded_csv_ctes()} SELECT source_file, id, period FROM loaded"
)


def year_month_from_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year and month of each row in files that have a period column."""
    rows_with_period = normalize.parse_period(
        _read_normalized_rows(spark, data_dir).filter("has_period")
    )
    return normalize.year_month_from_period(rows_with_period).select(
        "source_file", "id", "period", "year", "month"
    )


YEAR_MONTH_FROM_PERIOD_SQL = f"""
WITH {loaded_csv_ctes()} SELECT source_file, id, period, year, month FROM loaded
WHERE source_file IN (SELECT object_key FROM texts WHERE dated)"""


def year_month_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from each bronze object key, the fallback for files without a period column."""
    keys = Snapshot(spark, data_dir).read("bronze_objects").select("object_key")
    return normalize.year_month_from_path(keys, "object_key")


YEAR_MONTH_FROM_PATH_SQL = f"""
SELECT object_key, {key_year("object_key")} AS year, {key_month("object_key")} AS month FROM bronze_objects"""


def fill_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a load would write: all 24 columns, with nulls for those missing from the source file."""
    return normalize.fill_missing_columns(
        normalize.parse_typed_columns(_read_normalized_rows(spark, data_dir))
    )


FILL_MISSING_COLUMNS_SQL = REFRESH_SILVER_SQL


def union_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of all CSV layouts and JSON exports into one DataFrame."""
    snapshot = Snapshot(spark, data_dir)
    rules = snapshot.rules()
    sources = snapshot.bronze(), JsonFolder(
        spark, snapshot.restore_files("json_exports")
    )
    return normalize.union_layouts(
        normalize.silver_rows(
            source, normalize.match_headers(source.files, rules), rules
        )
        for source in sources
    )


UNION_LAYOUTS_SQL = f"({REFRESH_SILVER_SQL}) UNION ALL ({JSON_SCAN_SQL})"
