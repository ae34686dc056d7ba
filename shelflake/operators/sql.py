"""Ad hoc SQL queries over loaded tables or directly over raw files."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelflake.functions.text import quote_name, sql_literal
from shelflake.schema import HEADER_ALIASES
from shelflake.session import settings
from shelflake.sources.csv import CsvFolder, max_column_count
from shelflake.sources.jsonl import JsonFolder

_READERS = {"csv": CsvFolder, "json": JsonFolder}
_RAW_COLUMNS = ("object_key", "file_format", "headers", "fields")


def adhoc_sql(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement with ``views`` registered as temporary views.

    ``:name`` parameters are bound, never interpolated. The views exist only while the statement is analysed, and
    any temporary views they shadow are restored afterwards.
    """
    catalog = spark.catalog
    shadowed_views = {
        name: spark.table(name)
        for name in views
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    }
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement, args=dict(parameters or {}))
    finally:
        for name in views:
            catalog.dropTempView(name)
        for name, df in shadowed_views.items():
            df.createTempView(name)


def _header_column(header: str, all_headers: set[str]) -> str:
    name = header
    while name in _RAW_COLUMNS or name != header and name in all_headers:
        name += "_"
    return f"get(fields, int(array_position(headers, {sql_literal(header)})) - 1) AS {quote_name(name)}"


def raw_lake_sql(
    spark: SparkSession,
    folders: Mapping[str, str],
    statement: str,
    parameters: Mapping[str, object] | None = None,
    expected_headers: Iterable[str] = tuple(HEADER_ALIASES),
) -> DataFrame:
    """Query raw files in place, without loading them. ``folders`` maps each folder to its format, csv or json.

    The files are exposed as the view ``bronze``, with one row per data line: object_key, file_format, the arrays
    ``headers`` and ``fields``, and a string column for each distinct header across all files. A header that collides
    with one of those four names gets a trailing underscore. Column names are case-sensitive, because headers are.

    A column is null for files without that header and takes the first occurrence if the header is duplicated.
    ``expected_headers`` can be referenced even when no file has them. Unused columns add no per-row cost.
    """
    sources = [
        (file_format, _READERS[file_format](spark, root))
        for root, file_format in folders.items()
    ]
    record_dfs = [
        source.records(source.files, max_column_count(source), "headers").selectExpr(
            "object_key", f"'{file_format}' AS file_format", "headers", "fields"
        )
        for file_format, source in sources
    ]
    headers_df = reduce(
        DataFrame.union,
        (source.files.selectExpr("explode(headers)") for _, source in sources),
    )
    headers = {header for (header,) in headers_df.distinct().collect()}
    headers |= {header for header in expected_headers if header in statement}
    with settings(spark, {"spark.sql.caseSensitive": True}):
        view = reduce(DataFrame.union, record_dfs).selectExpr(
            "* EXCEPT (fields)",
            "slice(fields, 1, array_size(headers)) AS fields",
            *(_header_column(header, headers) for header in sorted(headers)),
        )
        return adhoc_sql(spark, statement, {"bronze": view}, parameters)


def raw_sql(
    spark: SparkSession,
    root: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``raw_lake_sql`` over a single folder of CSV files."""
    return raw_lake_sql(spark, {root: "csv"}, statement, parameters)
