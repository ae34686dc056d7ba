"""JDBC access to the serving database used by dashboards."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from shelflake.functions.text import quote_name

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass(frozen=True)
class Database:
    """Connection settings for a SQL database: URL, credentials and maximum concurrent connections.

    ``options`` holds additional Spark JDBC options, such as ``createTableOptions``. ``name_quote`` is the
    database's identifier quote character.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    name_quote: str = '"'

    def jdbc_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader, writer and catalog."""
        connection_options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
        }
        provided_options = {
            key: value for key, value in connection_options.items() if value is not None
        }
        return {
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.options,
            **provided_options,
        }


def jdbc_scan(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a table over JDBC, optionally range-partitioned on the integer column ``split_by``.

    The first and last ranges are unbounded and the first includes nulls, so every row is read exactly once.
    """

    def read(**options) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**database.jdbc_options(), **options)
            .load()
        )

    if split_by is not None:
        column = database.name_quote + split_by + database.name_quote
        lower, upper = read(
            dbtable=f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
        ).first()
        if lower is not None:
            partition_options = {
                "lowerBound": lower,
                "upperBound": upper,
                "numPartitions": database.connections,
            }
            return read(dbtable=table, partitionColumn=split_by, **partition_options)
    return read(dbtable=table)


def jdbc_scan_by_hash(
    spark: SparkSession, database: Database, table: str, hash_column: str
) -> DataFrame:
    """Read all rows of a table in parallel, range-partitioned on a column of lowercase hexadecimal hashes."""
    column = database.name_quote + hash_column + database.name_quote
    num_partitions = min(database.connections, 256)
    bounds = [
        f"'{256 * index // num_partitions:02x}'" for index in range(num_partitions)
    ]
    ranges = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    catch_all = (
        f"{column} >= {bounds[-1]} OR {column} < {bounds[0]} OR {column} IS NULL"
    )
    return spark.read.jdbc(
        database.url,
        table,
        predicates=[*ranges, catch_all],
        properties=database.jdbc_options(),
    )


def jdbc_replace(
    df: DataFrame,
    database: Database,
    table: str,
    max_attempts: int = 3,
    column_types: str | None = None,
) -> None:
    """Overwrite a database table with ``df``. ``column_types`` overrides the types of selected columns.

    Tasks commit independently, so a task that fails just after committing is retried and duplicates
    its rows. The row count is therefore validated after the write, which is retried on a mismatch.
    """
    expected_count = df.count()
    writer = df.write.format("jdbc").options(
        **database.jdbc_options(), numPartitions=database.connections
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for _ in range(max_attempts):
        writer.save(mode="overwrite", dbtable=table)
        (actual_count,) = jdbc_scan(
            df.sparkSession, database, f"(SELECT COUNT(*) AS n FROM {table}) counted"
        ).first()
        if actual_count == expected_count:
            return
    raise RuntimeError(
        f"{table} does not hold the {expected_count} rows that were written to it"
    )


def jdbc_rename(
    spark: SparkSession, database: Database, renames: Mapping[str, str]
) -> None:
    """Rename database tables, replacing any existing tables with the target names. Spark handles the SQL dialect."""
    # A catalog cannot be unregistered, so register it in a separate session.
    session = spark.newSession()
    attach_database(session, "served", database)
    # The catalog quotes identifiers, so names must match the database's case folding.
    existing_tables = {
        row.tableName for row in session.sql("SHOW TABLES IN served").collect()
    }
    for pair in renames.items():
        old_name, new_name = (
            quote_name(name if pair[0] in existing_tables else name.upper())
            for name in pair
        )
        session.sql(f"DROP TABLE IF EXISTS served.{new_name}")
        session.sql(f"ALTER TABLE served.{old_name} RENAME TO {new_name}")


def attach_database(spark: SparkSession, catalog: str, database: Database) -> None:
    """Register the database as a Spark catalog, queryable as ``catalog.schema.table`` alongside the lake's tables."""
    spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
    for key, value in database.jdbc_options().items():
        spark.conf.set(f"spark.sql.catalog.{catalog}.{key}", value)
