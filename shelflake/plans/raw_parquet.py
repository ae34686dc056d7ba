"""Convert raw CSV or JSON Lines files to Parquet, with source headers as column names and all values as strings.

Files with the same headers in the same order share a layout. Each layout becomes one Parquet dataset in the
``layout=<id>`` partition of a catalog table, and ``<table>_layouts`` lists the headers of every layout seen so far.
A Spark write has a single schema, so one scan stages all records by layout and each layout is then written separately.
The table is replaced only after all writes complete.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelflake.functions.sales import row_count
from shelflake.joins import with_measured_join_hint
from shelflake.plans.silver import filled, quarantine_broken_lines
from shelflake.session import Staged, materialize, settings, run_concurrently
from shelflake.sources.catalog import successor, table_detail, table_scan
from shelflake.sources.csv import CsvFolder, max_column_count
from shelflake.sources.files import batched_listing
from shelflake.sources.jsonl import JsonFolder
from shelflake.sources.tables import append_new

_LAYOUTS_PER_BATCH = 1000
_FIELD_ID = "parquet.field.id"


def _unique_column_names(headers: Sequence[str]) -> list[str]:
    """Return unique column names by appending the position to conflicting headers, as Spark's CSV reader does."""
    names = list(headers)
    while True:
        counts = Counter(name.lower() for name in [*names, "object_key", "layout", ""])
        if max(counts.values()) == 1:
            return names
        names = [
            f"{name}{position}" if counts[name.lower()] > 1 else name
            for position, name in enumerate(names)
        ]


def _write_layout(
    lines: DataFrame, location: str, layout: str, headers: Sequence[str]
) -> None:
    values = [
        F.col("object_key"),
        *(F.get("fields", position) for position in range(len(headers))),
    ]
    fields = enumerate(zip(values, ["object_key", *_unique_column_names(headers)]), 1)
    columns = [
        value.alias(name, metadata={_FIELD_ID: field_id})
        for field_id, (value, name) in fields
    ]
    lines.filter(F.col("layout") == layout).select(columns).write.parquet(
        f"{location}/layout={layout}"
    )


def _convert_to_parquet(source: CsvFolder | JsonFolder, table: str) -> None:
    spark = source.files.sparkSession
    files = source.files.filter("headers IS NOT NULL").withColumn(
        "layout", F.expr("md5(to_json(headers))")
    )
    layouts = materialize(files.select("layout", "headers").distinct())
    append_new(layouts, f"{table}_layouts", ["layout"])
    with batched_listing(spark):
        records = source.records(files, max_column_count(source), "layout")
        staged = Staged(records.hint("rebalance", "layout"), "lines", ["layout"])
    with successor(
        spark, table, files.select("object_key", "layout").schema, ["layout"], "parquet"
    ) as new_table:
        write = partial(
            _write_layout, staged.rows, table_detail(spark, new_table, "Location")
        )
        layout_iter = layouts.toLocalIterator()
        while batch := list(islice(layout_iter, _LAYOUTS_PER_BATCH)):
            run_concurrently(spark, [partial(write, *layout) for layout in batch])
    staged.discard()


def csv_to_parquet(spark: SparkSession, bronze_root: str, table: str) -> None:
    """Convert all CSV files under ``bronze_root`` to Parquet, regardless of headers, and overwrite the table."""
    _convert_to_parquet(filled(CsvFolder(spark, bronze_root)), table)


def json_to_parquet(spark: SparkSession, folder: str, table: str) -> None:
    """Convert all JSON Lines files under ``folder`` to Parquet and overwrite the table.

    A file's headers are the keys of its valid lines, sorted by code point. Lines that are not a JSON object go to
    ``<table>_quarantine``.
    """
    source = filled(JsonFolder(spark, folder))
    _convert_to_parquet(source, table)
    quarantine_broken_lines(source, table)


def read_layout(spark: SparkSession, table: str, layout: str) -> DataFrame:
    """Read one layout's Parquet dataset, with object_key and the layout's headers as columns."""
    return spark.read.parquet(
        f"{table_detail(spark, table, 'Location')}/layout={layout}"
    )


def describe_converted(spark: SparkSession, table: str) -> DataFrame:
    """Profile each column of each converted file: position, header, row count, non-null count and total length.

    Column positions are stored as Parquet field IDs, so a single scan reads every layout.
    """
    headers = table_scan(spark, f"{table}_layouts").selectExpr(
        "layout", "posexplode(headers) AS (position, header)"
    )
    value_columns = [
        f"_{position}"
        for position in range((headers.selectExpr("max(position)").first()[0] or 0) + 1)
    ]
    fields = enumerate(["object_key", *value_columns], 1)
    schema = StructType(
        [StructField(name, StringType(), metadata={_FIELD_ID: i}) for i, name in fields]
    )
    with settings(
        spark, {"spark.sql.parquet.fieldId.read.enabled": True}
    ), batched_listing(spark):
        rows = spark.read.schema(schema.add("layout", StringType())).parquet(
            table_detail(spark, table, "Location")
        )
        stats_expr = ", ".join(
            f"struct(count({name}), coalesce(sum(length({name})), 0))"
            for name in value_columns
        )
        file_stats = rows.groupBy("object_key", "layout").agg(
            row_count(), F.expr(f"array({stats_expr}) AS figures")
        )
        file_stats = materialize(file_stats)
    return file_stats.join(with_measured_join_hint(headers), "layout").selectExpr(
        "object_key",
        "position",
        "header",
        "row_count",
        "figures[position].col1 AS filled_count",
        "figures[position].col2 AS total_chars",
    )


def describe_converted_json(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``describe_converted`` profile with each file's malformed line count.

    Positions are omitted because JSON keys are unordered.
    """
    quarantined = table_scan(spark, f"{table}_quarantine").withColumnRenamed(
        "source_file", "object_key"
    )
    malformed_counts = quarantined.groupBy("object_key").agg(
        F.expr("sum(copies) AS broken")
    )
    return (
        describe_converted(spark, table)
        .join(malformed_counts, "object_key", "left")
        .selectExpr(
            "object_key",
            "header",
            "row_count",
            "ifnull(broken, 0) AS broken_count",
            "filled_count",
            "total_chars",
        )
    )
