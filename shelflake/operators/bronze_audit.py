"""Data quality checks on bronze files, for validating them before a load or troubleshooting afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.keys import extract_sender_from_key
from shelflake.functions.sales import not_null_condition, sum_columns
from shelflake.joins import join_group_aggregates
from shelflake.operators.normalize import (
    STRICT_RULES,
    LoadRules,
    Source,
    match_headers,
    normalize_headers,
    union_layouts,
    year_month_from_path,
)
from shelflake.operators.ranking import with_previous
from shelflake.session import materialize
from shelflake.sources.csv import CsvSource


def header_audit(source: Source, rules: LoadRules = STRICT_RULES) -> DataFrame:
    """Report each distinct header, the column it maps to, and suggested fixes to the alias list.

    ``suggested_column`` is set for unmapped headers that differ from an alias only in case or surrounding spaces.
    ``clash_count`` counts the files in which another header maps to the same column.
    """
    layouts = match_headers(
        source.files.groupBy("headers").agg(F.expr("count(*) AS object_count")), rules
    )
    has_conflict = (
        "array_size(columns) - array_size(array_remove(columns, column_name)) > 1"
    )
    suggestion = F.when(
        F.isnull("column_name"), F.get(rules.loose_matches("header"), 0)
    )
    return (
        layouts.selectExpr(
            "explode(array_distinct(headers)) AS header", "columns", "object_count"
        )
        .withColumn("column_name", rules.column_for("header"))
        .groupBy("header", "column_name")
        .agg(
            *sum_columns("object_count"),
            F.expr(f"sum(if({has_conflict}, object_count, 0)) AS clash_count"),
        )
        .select(
            "header",
            "object_count",
            "column_name",
            suggestion.alias("suggested_column"),
            "clash_count",
        )
    )


def schema_drift(source: Source, rules: LoadRules = STRICT_RULES) -> DataFrame:
    """Report the silver columns that each sender ``added`` or ``dropped`` between consecutive loadable files."""
    layouts = match_headers(
        materialize(source.files.select("object_key", "headers")), rules
    )
    files = (
        year_month_from_path(
            layouts.filter("accepted AND headers IS NOT NULL"), "object_key", rules
        )
        .filter(not_null_condition("year", "month"))
        .select(
            extract_sender_from_key("object_key").alias("sender"),
            "year",
            "month",
            "object_key",
            "columns",
        )
    )
    file_pairs = with_previous(
        files, ["sender"], ["year", "month", "object_key"], ["object_key", "columns"]
    )
    changes = """stack(2,
        'added', array_except(columns, previous.columns),
        'dropped', array_except(previous.columns, columns)) AS (change, names)"""
    return file_pairs.selectExpr(
        "sender", "object_key", "previous.object_key AS previous_key", changes
    ).selectExpr(
        "sender",
        "object_key",
        "previous_key",
        "explode(names) AS column_name",
        "change",
    )


def cast_loss_report(source: Source, rules: LoadRules = STRICT_RULES) -> DataFrame:
    """Count non-null values and values cast to null per file and date or numeric column, with an example failure."""
    cast_columns = ["period", *rules.number_columns]
    layouts = match_headers(source.files, rules).withColumn(
        "checked", F.array_intersect("columns", F.lit(cast_columns))
    )
    cast_checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.isnotnull(name).alias("filled"),
            F.when(rules.is_lost(name), F.col(name)).alias("lost"),
        )
        for name in cast_columns
    ]
    return (
        normalize_headers(source, layouts, rules, "checked")
        .select("source_file", "checked", F.inline(F.array(*cast_checks)))
        .filter("array_contains(checked, column_name)")
        .groupBy("source_file", "column_name", "lost")
        .agg(F.expr("count_if(filled) AS filled"))
        .groupBy("source_file", "column_name")
        .agg(
            F.expr("sum(filled) AS filled_count"),
            F.expr("sum(if(lost IS NULL, 0, filled)) AS lost_count"),
            F.expr("min(lost) AS example"),
        )
    )


def load_reconciliation(source: CsvSource, sales: DataFrame) -> DataFrame:
    """Reconcile each file's data line count with its silver row count: no_object, equal, not_loaded or differs."""
    counts = union_layouts(
        [
            source.files.selectExpr(
                "object_key AS source_file", "0 AS bronze_lines", "0 AS silver_rows"
            ),
            source.lines(source.files).selectExpr(
                "object_key AS source_file", "1 AS bronze_lines"
            ),
            sales.selectExpr("source_file", "1 AS silver_rows"),
        ]
    )
    status = """CASE
        WHEN bronze_lines IS NULL THEN 'no_object'
        WHEN bronze_lines = silver_rows THEN 'equal'
        WHEN silver_rows = 0 THEN 'not_loaded'
        ELSE 'differs' END"""
    counts_by_file = counts.groupBy("source_file").agg(
        *sum_columns("bronze_lines", "silver_rows")
    )
    return counts_by_file.withColumn("status", F.expr(status))


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Find non-empty files that are byte-for-byte duplicates of an earlier file, which a load would double-count.

    ``objects`` must have object_key, modified_at, size_bytes and a content ``fingerprint``.
    """
    objects = materialize(objects.filter("size_bytes > 0"))
    fingerprint_groups = objects.groupBy("fingerprint").agg(
        F.expr("min(struct(modified_at, object_key)).object_key AS original_key"),
        F.expr("count(*) AS copy_count"),
    )
    return (
        join_group_aggregates(
            objects, fingerprint_groups.filter("copy_count > 1"), ["fingerprint"]
        )
        .filter("object_key != original_key")
        .select("object_key", "original_key", "copy_count", "size_bytes")
    )
