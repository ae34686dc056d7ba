"""Create, read and inspect catalog tables. Names may be qualified: ``catalog.namespace.table``."""

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shelflake.functions.text import quote_name, sql_literal
from shelflake.session import settings
from shelflake.sources.files import batched_listing

# Spark moves partition columns to the end of a table; this property stores the declared order.
_COLUMN_ORDER_PROPERTY = "shelflake.column_order"
# Library- and catalog-managed properties specific to one physical table. A replacement table must not inherit them.
_INTERNAL_PROPERTY_PATTERN = re.compile(
    r"shelflake\.|transient_|current-snapshot-id\Z|format\Z"
)
_TRANSACTIONAL_PROVIDERS = ("iceberg", "delta")
# Name suffixes for the old table and its replacement during a swap.
_OLD, _NEW = "__shelflake_old", "__shelflake_new"


def _strip_catalog(name: str) -> str:
    return ".".join(name.split(".")[-2:])


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quote_name(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist."""
    location_clause = f" LOCATION {sql_literal(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}{location_clause}")


def format_setting_key(catalog: str) -> str:
    """Return the config key for a catalog's default table format."""
    return f"spark.shelflake.format.{catalog}"


def default_provider(spark: SparkSession, name: str) -> str:
    """Return the format configured for the table's catalog, defaulting to Parquet."""
    first, *rest = name.split(".")
    return spark.conf.get(
        format_setting_key(first if len(rest) > 1 else spark.catalog.currentCatalog()),
        "parquet",
    )


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    provider: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a table in the ``provider`` format, and its namespace, if missing. Existing tables are never altered."""
    if "." in name:
        create_namespace(spark, name.rpartition(".")[0])
    finish_swap(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
        if partition_by
        else ""
    )
    props = {**(properties or {}), _COLUMN_ORDER_PROPERTY: json.dumps(schema.names)}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(schema)}) "
        f"USING {quote_name(provider or default_provider(spark, name))} {partition_clause} "
        f"TBLPROPERTIES ({', '.join(f'{sql_literal(key)} = {sql_literal(value)}' for key, value in props.items())})"
    )


@contextmanager
def successor(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    provider: str | None = None,
) -> Iterator[str]:
    """Yield the name of an empty staging table to populate and validate, then swap it in as ``name`` on success.

    The old table stays unchanged and readable until the swap, and is dropped only once ``name`` points to the new
    table. The new table inherits its properties and, unless ``provider`` is given, its format.
    """
    finish_swap(spark, name)
    staging_table, properties = name + _NEW, {}
    if exists := spark.catalog.tableExists(name):
        provider = provider or table_detail(spark, name, "Provider")
        properties = {
            key: value
            for key, value in table_properties(spark, name).items()
            if not _INTERNAL_PROPERTY_PATTERN.match(key)
        }
    spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
    create_partitioned_table(
        spark, staging_table, schema, partition_by, provider, properties
    )
    yield staging_table
    if exists:
        spark.sql(f"ALTER TABLE {name} RENAME TO {_strip_catalog(name + _OLD)}")
    else:
        create_partitioned_table(spark, name + _OLD, schema, provider=provider)
    finish_swap(spark, name)


def finish_swap(spark: SparkSession, name: str) -> None:
    """Finish any pending table swap started by ``successor``. A swap starts only once the new table is complete."""
    if not spark.catalog.tableExists(name + _OLD):
        return
    if not spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name + _NEW} RENAME TO {_strip_catalog(name)}")
    sync_partitions(spark, name)
    spark.sql(f"DROP TABLE {name + _OLD}")


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Sync a non-transactional table's partition metadata with its partition directories."""
    if partition_columns(spark, name) and not is_transactional(spark, name):
        with settings(spark, {"spark.sql.hive.gatherFastStats": False}):
            spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")


def add_missing_columns(
    spark: SparkSession, name: str, fields: Iterable[StructField]
) -> list[str]:
    """Add missing columns and return their names. No data is rewritten; the new columns are null in existing rows."""
    existing_columns = spark.table(name).columns
    if missing_fields := [
        field for field in fields if field.name not in existing_columns
    ]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(missing_fields)})")
    return [field.name for field in missing_fields]


def register_parquet(spark: SparkSession, name: str, path: str) -> None:
    """Register existing Parquet files as an external table. Dropping the table does not delete the files."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {sql_literal(path)}"
    )


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def table_detail(spark: SparkSession, name: str, key: str) -> str:
    """Return one value from ``DESCRIBE TABLE EXTENDED``, such as ``Provider`` or ``Location``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {row.col_name: row.data_type for row in rows}.get(key, "")


def is_transactional(spark: SparkSession, name: str) -> bool:
    """Return whether the table's format commits each write atomically."""
    return table_detail(spark, name, "Provider").lower() in _TRANSACTIONAL_PROVIDERS


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return a table's partition columns, outermost first."""
    col_names = [row.col_name for row in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    return (
        col_names[col_names.index("# col_name") + 1 :]
        if "# col_name" in col_names
        else []
    )


def declared_columns(spark: SparkSession, name: str) -> list[str]:
    """Return a table's columns in declared order, followed by any that were added later."""
    declared_order = json.loads(
        table_properties(spark, name).get(_COLUMN_ORDER_PROPERTY, "[]")
    )
    existing_columns = spark.table(name).columns
    return [
        column
        for column in dict.fromkeys(declared_order + existing_columns)
        if column in existing_columns
    ]


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table with its columns in declared order."""
    return spark.table(name).selectExpr(*map(quote_name, declared_columns(spark, name)))


def listed(df: DataFrame) -> DataFrame:
    """Eagerly cache a table scan's partition listing, using a few tasks instead of one per partition."""
    with batched_listing(df.sparkSession):
        df.isEmpty()
    return df


def full_table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Return a ``table_scan`` with its partitions listed up front, for callers that read all of them."""
    return (
        listed(table_scan(spark, name))
        if partition_columns(spark, name)
        else table_scan(spark, name)
    )


def show_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """List the table names in a namespace, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary")
    return tables.selectExpr("tableName AS table_name")


def show_catalogs(spark: SparkSession) -> DataFrame:
    """List every catalog available to the session with its implementation class.

    ``SHOW CATALOGS`` alone omits a configured catalog until it has been used.
    """
    prefix = "spark.sql.catalog."
    options = {
        key[len(prefix) :]: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    names = {name for (name,) in spark.sql("SHOW CATALOGS").collect()}
    names |= {key for key in options if "." not in key}
    rows = [(name, options.get(name, "builtin")) for name in sorted(names)]
    return spark.createDataFrame(rows, "catalog string, implementation string")


def describe_schema(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per table column: position, name, type and partition position. Positions are 1-based."""
    types = dict(spark.table(name).dtypes)
    partition_positions = {
        column: position
        for position, column in enumerate(partition_columns(spark, name), 1)
    }
    rows = [
        (position, column, types[column], partition_positions.get(column))
        for position, column in enumerate(declared_columns(spark, name), 1)
    ]
    return spark.createDataFrame(
        rows, "position int, name string, type string, partition_position int"
    )
