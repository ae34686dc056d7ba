"""Declarative data quality checks and line-level validation of raw files."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.keys import delivery_key, is_csv_name
from shelflake.functions.sales import not_null_condition, row_count
from shelflake.functions.text import csv_field_count
from shelflake.operators.normalize import (
    LINE_CONTEXT,
    STRICT_RULES,
    LoadRules,
    locate_columns,
    match_headers,
    name_fields,
    parse_typed_columns,
)
from shelflake.schema import OUTLET_KEY_COLUMNS
from shelflake.sources.csv import CsvContents, CsvSource, split_lines
from shelflake.sources.partitions import is_valid_partition_value

log = logging.getLogger(__name__)

DELIVERY_ID = ("upload_id", "file_name", "arrived_at")


@dataclass(frozen=True, eq=False)
class RowCheck:
    """A check evaluated independently for each row."""

    rule: str
    columns: tuple[str, ...]
    fails: Column

    def failures(self, df: DataFrame) -> DataFrame:
        """Count the rows that fail the check."""
        return df.select(F.count_if(self.fails))


@dataclass(frozen=True, eq=False)
class Unique:
    """A uniqueness check on ``columns``. Keys containing nulls are ignored."""

    columns: tuple[str, ...]
    rule = "unique"

    def failures(self, df: DataFrame) -> DataFrame:
        """Count the keys that occur more than once."""
        return _value_counts(df, self.columns).selectExpr("count_if(row_count > 1)")


@dataclass(frozen=True, eq=False)
class Relationship:
    """A referential integrity check: every non-null key must exist in the same columns of ``parent``."""

    columns: tuple[str, ...]
    parent: DataFrame
    rule = "relationship"

    def failures(self, df: DataFrame) -> DataFrame:
        """Count the rows with no matching parent key."""
        parent_keys = self.parent.select(*self.columns).distinct()
        orphan_keys = _value_counts(df, self.columns).join(
            parent_keys, list(self.columns), "left_anti"
        )
        return orphan_keys.selectExpr("coalesce(sum(row_count), 0)")


Check = RowCheck | Unique | Relationship


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(not_null_condition(*columns)).groupBy(*columns).agg(row_count())


def not_null(column: str) -> RowCheck:
    """Build a check that the column is not null."""
    return RowCheck("not_null", (column,), F.isnull(column))


def non_negative(column: str) -> RowCheck:
    """Build a check that the column is not negative."""
    return RowCheck("non_negative", (column,), F.col(column) < 0)


def accepted_values(column: str, values: Iterable[object]) -> RowCheck:
    """Build a check that the column is null or one of ``values``."""
    return RowCheck("accepted_values", (column,), ~F.col(column).isin(*values))


def silver_checks(products: DataFrame, outlets: DataFrame) -> list[Check]:
    """Return the standard checks for the sales table, given the product and outlet reference tables."""
    return [
        *map(
            not_null,
            ("id", "retail_chain", "year", "month", "sales_units", "sales_rub"),
        ),
        *map(non_negative, ("sales_units", "sales_rub")),
        accepted_values("month", range(1, 13)),
        Unique(("source_file", "id")),
        Relationship(("uni_product_name",), products),
        Relationship(OUTLET_KEY_COLUMNS, outlets),
    ]


def quality_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with rule, column_name and failures. All row-level checks share a single scan.

    A check that fails analysis, e.g. on a missing column, reports null failures without blocking the others.
    """

    def build_result(check: Check, failures: Column) -> Column:
        labels = [
            F.lit(check.rule).alias("rule"),
            F.lit(",".join(check.columns)).alias("column_name"),
        ]
        return F.struct(*labels, failures.cast("long").alias("failures")).alias(
            "result"
        )

    if not checks:
        raise ValueError("There are no checks to run.")
    row_check_exprs, result_dfs = [], []
    for check in checks:
        try:
            failures = check.failures(df).toDF("failures")
        except AnalysisException as error:
            log.warning(
                "The %s check on %s cannot run: %s",
                check.rule,
                check.columns,
                error.getCondition(),
            )
            result_dfs.append(
                df.sparkSession.range(1).select(build_result(check, F.lit(None)))
            )
            continue
        if isinstance(check, RowCheck):
            row_check_exprs.append(build_result(check, F.count_if(check.fails)))
        else:
            result_dfs.append(failures.select(build_result(check, F.col("failures"))))
    if row_check_exprs:
        result_dfs.append(
            df.agg(F.array(*row_check_exprs).alias("results")).selectExpr(
                "explode(results) AS result"
            )
        )
    return reduce(DataFrame.union, result_dfs).select("result.*")


def validate_lines(
    source: CsvSource, layouts: DataFrame, rules: LoadRules = STRICT_RULES
) -> DataFrame:
    """Return every data line of every file as a silver row, with its raw ``line`` and validation ``outcome``.

    The outcome is the first match among bad_header, field_count, no_chain, no_month, bad_number and
    bad_chain (the chain is not a valid partition value). Valid lines have the outcome loaded.
    """
    files = locate_columns(layouts, rules).withColumn("width", F.array_size("headers"))
    lines = source.lines(files, *LINE_CONTEXT, "accepted", "width")
    raw_records = name_fields(split_lines(lines, len(rules.input_columns)), rules)
    flagged = raw_records.withColumns(
        {
            "field_count": csv_field_count("line"),
            "bad_number": reduce(or_, map(rules.is_lost, rules.number_columns)),
            "bad_chain": ~is_valid_partition_value("retail_chain"),
        }
    )
    outcome_sql = """CASE
        WHEN NOT accepted THEN 'bad_header'
        WHEN field_count != width THEN 'field_count'
        WHEN retail_chain IS NULL THEN 'no_chain'
        WHEN year IS NULL OR month IS NULL THEN 'no_month'
        WHEN bad_number THEN 'bad_number'
        WHEN bad_chain THEN 'bad_chain'
        ELSE 'loaded' END AS outcome"""
    return parse_typed_columns(flagged, rules).selectExpr(
        *rules.schema.names, "line", outcome_sql
    )


def delivery_alerts(
    deliveries: DataFrame, rules: LoadRules = STRICT_RULES, max_error_rate: float = 0.1
) -> DataFrame:
    """Return the ``.csv`` deliveries that trigger an alert, with their data line counts.

    The alert is the first match among bad_name, bad_header, no_rows and lost_values. The last means that
    the fraction of lines with an unparseable date or number exceeds ``max_error_rate``.
    """
    source = CsvContents(
        deliveries.filter(is_csv_name("file_name")).withColumn(
            "object_key", delivery_key("file_name")
        )
    )
    files = locate_columns(match_headers(source.files, rules), rules)
    group_keys = [*DELIVERY_ID, "accepted"]
    lines = name_fields(
        source.records(files, len(rules.input_columns), *group_keys, "positions"), rules
    )
    has_parse_error = reduce(or_, map(rules.is_lost, ["period", *rules.number_columns]))
    counts = (
        lines.select("object_key", *group_keys, has_parse_error.alias("lost"))
        .unionByName(files.select("object_key", *group_keys), allowMissingColumns=True)
        .groupBy("object_key", *group_keys)
        .agg(
            F.expr("count(lost) AS line_count"), F.expr("count_if(lost) AS lost_count")
        )
    )
    alert_sql = f"""CASE
        WHEN object_key IS NULL THEN 'bad_name'
        WHEN NOT accepted THEN 'bad_header'
        WHEN line_count = 0 THEN 'no_rows'
        WHEN lost_count / line_count > {max_error_rate}D THEN 'lost_values' END AS alert"""
    return counts.selectExpr(*DELIVERY_ID, alert_sql, "line_count").filter(
        not_null_condition("alert")
    )
