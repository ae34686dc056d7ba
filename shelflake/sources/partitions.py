"""Helpers for validating partition values and for filtering and dropping partitions in bounded batches."""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelflake.functions.keys import surrogate_key
from shelflake.functions.text import quote_name, sql_literal
from shelflake.sources.catalog import is_transactional

PARTITIONS_PER_BATCH = 1000

_PARTITIONS_PER_STATEMENT = 200
_FOLDER_NAME_BYTES = 255
# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def is_valid_partition_value(column: str) -> Column:
    """Return whether ``<column>=<value>`` is a valid partition directory name. Null values are valid."""
    value = F.col(quote_name(column))
    max_bytes = _FOLDER_NAME_BYTES - len(f"{column}=".encode())
    size = F.octet_length(value)
    within_limit = (3 * size <= max_bytes) | (
        size + 2 * F.regexp_count(value, F.lit(_ESCAPED)) <= max_bytes
    )
    return value.isNull() | within_limit & ~value.contains("\0")


def checked(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return ``rows`` with a lazy check that raises a descriptive error on any invalid partition value."""
    error_context = (
        F.concat(F.lit("in "), "source_file")
        if "source_file" in rows.columns
        else F.lit(None)
    )

    def validate(column: str) -> Column:
        value = F.col(quote_name(column))
        message = F.concat_ws(
            " ",
            F.lit(f"No folder can be named after the {column}"),
            value.substr(1, 40),
            error_context,
        )
        return F.when(is_valid_partition_value(column), value).otherwise(
            F.raise_error(message)
        )

    return rows.withColumns(
        {
            column: validate(column)
            for column in partition_by
            if dict(rows.dtypes)[column] == "string"
        }
    )


def partition_batches(
    partitions: DataFrame, size: int | None = None
) -> Iterator[list[Row]]:
    """Lazily yield batches of distinct partition values for ``filter_partitions``.

    Processing one batch at a time keeps driver memory and query plan size independent of the table size.
    ``partitions`` must not be read from a table that the job modifies during iteration.
    """
    distinct_partitions = partitions.distinct().withColumn(
        "_partition", surrogate_key(*partitions.columns)
    )
    rows = distinct_partitions.toLocalIterator()
    while batch := list(islice(rows, size or PARTITIONS_PER_BATCH)):
        yield batch


def partition_values(partition: Row) -> dict[str, object]:
    """Return the column-to-value mapping for one partition in a batch."""
    return {
        column: value
        for column, value in partition.asDict().items()
        if column != "_partition"
    }


def filter_partitions(table: DataFrame, batch: Sequence[Row]) -> DataFrame:
    """Filter a table to a batch of partitions. Unlike a join, these filters prune partitions before file listing."""
    columns = list(partition_values(batch[0]))
    for column in columns:
        values = {partition[column] for partition in batch}
        null_clause = f" OR {quote_name(column)} IS NULL" if None in values else ""
        table = table.filter(
            f"{quote_name(column)} IN ({', '.join(map(sql_literal, values))}){null_clause}"
        )
    keys = ", ".join(sql_literal(partition["_partition"]) for partition in batch)
    return (
        table.withColumn("_partition", surrogate_key(*columns))
        .filter(f"_partition IN ({keys})")
        .drop("_partition")
    )


def drop_partitions(partitions: DataFrame, table_name: str) -> None:
    """Drop the table partitions that match the given partition values."""
    spark = partitions.sparkSession
    for batch in partition_batches(partitions, _PARTITIONS_PER_STATEMENT):
        spark.sql(
            build_drop_partitions_sql(
                table_name, batch, is_transactional(spark, table_name)
            )
        )


def build_drop_partitions_sql(
    table_name: str, batch: Sequence[Row], transactional: bool
) -> str:
    """Build the SQL statement that drops a batch of partitions."""
    partitions = map(partition_values, batch)
    specs = [
        [(quote_name(column), sql_literal(value)) for column, value in values.items()]
        for values in partitions
    ]
    if transactional:
        return f"DELETE FROM {table_name} WHERE " + " OR ".join(
            " AND ".join(map(" <=> ".join, spec)) for spec in specs
        )
    clauses = (f"PARTITION ({', '.join(map(' = '.join, spec))})" for spec in specs)
    return f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(clauses)}"
