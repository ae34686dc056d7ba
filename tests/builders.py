"""Test data builders and failure injection helpers. All chains, products, addresses and figures are synthetic."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelflake.operators.master_data import PRODUCT_ATTRIBUTES
from shelflake.schema import HEADER_ALIASES, LOCATION, SILVER_SCHEMA
from shelflake.sources import tables
from shelflake.sources.catalog import partition_columns
from shelflake.sources.partitions import drop_partitions

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


_OBJECT_SCHEMA = pa.schema(
    [
        *_string_fields("object_key"),
        ("modified_at", _TIMESTAMP_TYPE),
        *_string_fields("content"),
    ]
)
SCHEMAS = {
    "silver_sales": to_arrow_schema(SILVER_SCHEMA),
    "bronze_objects": _OBJECT_SCHEMA,
    "json_exports": _OBJECT_SCHEMA,
    "landing_files": pa.schema(
        [
            ("upload_id", pa.int64()),
            *_string_fields("file_name"),
            ("arrived_at", _TIMESTAMP_TYPE),
            *_string_fields("content"),
        ]
    ),
    "bronze_deletions": pa.schema(
        [
            ("deletion_id", pa.int64()),
            *_string_fields("object_key"),
            ("deleted_at", _TIMESTAMP_TYPE),
        ]
    ),
    "header_aliases": pa.schema(_string_fields("header", "column_name")),
    "product_catalog": pa.schema(
        [
            ("product_id", pa.int64()),
            *_string_fields("uni_product_name", *PRODUCT_ATTRIBUTES),
        ]
    ),
    "store_directory": pa.schema(
        [
            ("store_id", pa.int64()),
            *_string_fields("retail_chain", *LOCATION, "trade_point"),
        ]
    ),
}


def sale(**overrides: object) -> dict[str, object]:
    """Build a silver sales row. Columns without a default or an override are null."""
    defaults = {
        "retail_chain": "A",
        "year": 2024,
        "month": 1,
        "source_file": "2024/january/a",
    }
    return {**defaults, "sales_units": 1.0, "sales_rub": 10.0, **overrides}


def sales_frame(spark: SparkSession, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Create a DataFrame from rows using the silver sales schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS["silver_sales"])
    )


def write_table(path: Path, table: str, rows: Iterable[Mapping[str, object]]) -> None:
    """Atomically write rows to a single Parquet file with the schema of a snapshot table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), temp_path)
    temp_path.rename(path)


def write_snapshot(data_dir: Path, **tables: Iterable[Mapping[str, object]]) -> Path:
    """Write a snapshot. Header aliases default to the standard set; other omitted tables are empty."""
    aliases = [
        {"header": header, "column_name": column}
        for header, column in HEADER_ALIASES.items()
    ]
    tables = {"header_aliases": aliases, **tables}
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return data_dir


def put_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files under ``root`` byte for byte and return the root path."""
    root.mkdir(parents=True, exist_ok=True)
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def make_csv_export(*lines: str) -> str:
    """Build CSV content with a header followed by the given ``period,chain,revenue`` lines."""
    return "".join(f"{line}\n" for line in ("Period,Retail,Sales RUB", *lines))


def data_files(spark: SparkSession, table: str) -> set[str]:
    """Return a table's data file paths. File names change on every rewrite."""
    spark.catalog.refreshTable(table)
    return set(spark.table(table).inputFiles())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(
    module: object, function: str, damage: Callable[..., None] | None = None
) -> Iterator[None]:
    """Inject and expect a crash at ``function``. If given, ``damage`` runs first to simulate partial execution."""

    def crash(*args, **kwargs):
        if damage:
            damage(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(module, function, crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def stopped_while_swapping(table: str) -> Iterator[None]:
    """Inject and expect a crash mid-overwrite, after old rows are deleted but before new rows are written."""
    original_insert = tables._insert

    def failing_insert(df, table_name, overwrite=None):
        if table_name != table or overwrite is None:
            return original_insert(df, table_name, overwrite)
        spark = df.sparkSession
        if partition_by := partition_columns(spark, table_name):
            drop_partitions(df.select(*partition_by), table_name)
        else:
            spark.sql(f"TRUNCATE TABLE {table_name}")
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(tables, "_insert", failing_insert), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def stopped_at_statement(spark: SparkSession, pattern: str) -> Iterator[None]:
    """Inject and expect a crash just before the first SQL statement matching ``pattern``."""
    original_sql = spark.sql

    def failing_sql(statement, *args, **kwargs):
        if re.search(pattern, statement):
            raise SimulatedCrash("stopped by the test")
        return original_sql(statement, *args, **kwargs)

    with mock.patch.object(spark, "sql", failing_sql), pytest.raises(SimulatedCrash):
        yield
