"""Normalize source files with varying headers to the silver schema.

Headers are matched once per file to find the position of each silver column. Values are then
selected by position, so a single projection handles every file layout.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from shelflake.functions.keys import extract_month_from_key, extract_year_from_key
from shelflake.functions.parsing import parse_date, parse_number
from shelflake.functions.text import normalize_header, map_literal, quote_name
from shelflake.schema import (
    DERIVED_COLUMNS,
    HEADER_ALIASES,
    MONTH_NUMBERS,
    SILVER_SCHEMA,
)
from shelflake.sources.csv import CsvSource
from shelflake.sources.jsonl import JsonFolder

Source = CsvSource | JsonFolder

# File-level metadata columns needed to parse each line.
LINE_CONTEXT = ("positions", "has_period", "year", "month")


@dataclass(frozen=True)
class LoadRules:
    """Rules for converting source files to silver rows. To add a column, extend ``schema`` and ``aliases``.

    A ``lenient`` load ignores case and surrounding spaces in headers, and also parses numbers like
    ``1 200,5`` and dates like ``01.10.2025``.
    """

    aliases: Mapping[str, str] = field(default_factory=lambda: HEADER_ALIASES)
    months: Mapping[str, int] = field(default_factory=lambda: MONTH_NUMBERS)
    schema: StructType = field(default_factory=lambda: SILVER_SCHEMA)
    lenient: bool = False

    @property
    def input_columns(self) -> list[str]:
        """The silver columns that can be read from a source file."""
        return [name for name in self.schema.names if name not in DERIVED_COLUMNS]

    @property
    def number_columns(self) -> list[str]:
        """The input columns that are parsed as doubles."""
        return [
            name
            for name in self.input_columns
            if self.schema[name].dataType == DoubleType()
        ]

    @property
    def reading(self) -> Column:
        """A fingerprint of the rules for a matched file. It changes whenever the same bytes would parse differently."""
        type_map = map_literal(
            {column.name: column.dataType.simpleString() for column in self.schema},
            "string",
        )
        typed_columns = F.transform(
            "columns",
            lambda name: F.concat_ws(" ", name, F.try_element_at(type_map, name)),
        )
        parts = F.concat_ws(
            ",",
            typed_columns,
            extract_month_from_key("object_key", self.months),
            F.lit(self.lenient),
        )
        return F.when(F.col("accepted"), F.md5(parts)).otherwise("rejected")

    def parse(self, column: str) -> Column:
        """Parse a string column as a date if it is ``period``, and as a number otherwise."""
        return (parse_date if column == "period" else parse_number)(
            column, self.lenient
        )

    def is_lost(self, column: str) -> Column:
        """Return whether a raw date or numeric value is non-null but fails to parse."""
        return F.isnotnull(column) & F.isnull(self.parse(column))

    def loose_matches(self, header: Column | str) -> Column:
        """Return the sorted columns with an alias matching the header, ignoring case and surrounding spaces."""
        columns_by_alias = defaultdict(set)
        for alias, column in self.aliases.items():
            columns_by_alias[alias.strip(" ").lower()].add(column)
        matches = {
            alias: sorted(columns) for alias, columns in columns_by_alias.items()
        }
        return F.try_element_at(
            map_literal(matches, "array<string>"), normalize_header(header)
        )

    def column_for(self, header: Column | str) -> Column:
        """Return the silver column that a header maps to, or null if the header is unknown or ambiguous."""
        if not self.lenient:
            return F.try_element_at(map_literal(self.aliases, "string"), header)
        matches = self.loose_matches(header)
        return F.when(F.array_size(matches) == 1, F.get(matches, 0))


STRICT_RULES = LoadRules()


def match_headers(files: DataFrame, rules: LoadRules = STRICT_RULES) -> DataFrame:
    """Resolve each file's column layout from its ``headers``.

    Adds ``columns`` (the silver column for each header), ``problems`` (unknown headers and headers that
    map to the same column) and ``accepted``. Any problem rejects the entire file, since guessing
    could put values into the wrong column. Empty files are accepted.
    """
    problems_sql = """
        array_compact(zip_with(coalesce(headers, array()), columns, (header, target) -> CASE
            WHEN target IS NULL THEN named_struct('header', header, 'reason', 'unknown_header')
            WHEN array_size(columns) - array_size(array_remove(columns, target)) > 1
                THEN named_struct('header', header, 'reason', 'duplicate_column')
        END))"""
    return (
        files.withColumn(
            "columns",
            F.transform(F.expr("coalesce(headers, array())"), rules.column_for),
        )
        .withColumn("problems", F.expr(problems_sql))
        .withColumn(
            "accepted",
            F.expr(
                "array_size(array_distinct(array_compact(columns))) = array_size(columns)"
            ),
        )
    )


def rejected_headers(layouts: DataFrame) -> DataFrame:
    """Return source_file, header and reason for each header that caused a file to be rejected."""
    return layouts.selectExpr(
        "object_key AS source_file", "inline_outer(problems)"
    ).filter("reason IS NOT NULL")


def add_source_file(df: DataFrame) -> DataFrame:
    """Add ``source_file``, using the object key rather than the full URI so the bronze store can be relocated."""
    return df.withColumn("source_file", F.col("object_key"))


def year_month_from_path(
    df: DataFrame, key: str = "source_file", rules: LoadRules = STRICT_RULES
) -> DataFrame:
    """Extract ``year`` and ``month`` from an object key; each is null if missing from the key."""
    return df.withColumns(
        {
            "year": extract_year_from_key(key),
            "month": extract_month_from_key(key, rules.months),
        }
    )


def locate_columns(layouts: DataFrame, rules: LoadRules = STRICT_RULES) -> DataFrame:
    """Add the ``LINE_CONTEXT`` columns to matched files."""
    positions_sql = ", ".join(
        f"int(array_position(columns, '{name}')) - 1" for name in rules.input_columns
    )
    return year_month_from_path(layouts, "object_key", rules).selectExpr(
        "*",
        f"array({positions_sql}) AS positions",
        "array_position(columns, 'period') > 0 AS has_period",
    )


def name_fields(records: DataFrame, rules: LoadRules = STRICT_RULES) -> DataFrame:
    """Extract each input column from ``fields`` as a string; columns missing from the file are null."""
    exprs = [
        f"get(fields, positions[{i}]) AS {quote_name(name)}"
        for i, name in enumerate(rules.input_columns)
    ]
    return add_source_file(records).selectExpr("*", *exprs)


def normalize_headers(
    source: Source,
    layouts: DataFrame,
    rules: LoadRules = STRICT_RULES,
    *extra_columns: str,
) -> DataFrame:
    """Return the records of all accepted files with silver column names and unparsed string values.

    ``year`` and ``month`` come from the object key, and ``has_period`` flags files with a ``period`` column.
    """
    accepted_files = locate_columns(layouts.filter("accepted"), rules)
    records = source.records(
        accepted_files, len(rules.input_columns), *LINE_CONTEXT, *extra_columns
    )
    return name_fields(records, rules).drop("object_key", "fields", "positions")


def cast_to_schema(df: DataFrame, rules: LoadRules = STRICT_RULES) -> DataFrame:
    """Cast string columns to their silver types. Unparseable values become null and strings are not trimmed."""
    typed_columns = {
        name: (
            rules.parse(name)
            if name in rules.number_columns
            else F.col(name).try_cast(data_type)
        )
        for name in rules.input_columns
        if name in df.columns
        and (data_type := rules.schema[name].dataType) != StringType()
    }
    return df.withColumns(typed_columns)


def parse_period(df: DataFrame, rules: LoadRules = STRICT_RULES) -> DataFrame:
    """Normalize ``period`` to a ``yyyy-MM-dd`` string, or null if it is not a valid date."""
    return df.withColumn("period", rules.parse("period").cast("string"))


def year_month_from_period(df: DataFrame) -> DataFrame:
    """Derive each row's ``year`` and ``month`` from the parsed ``period``, for files that have that column.

    In those files, an invalid date gives a null year and month rather than falling back to the object key.
    """
    return df.withColumns(
        {
            part: F.expr(f"if(has_period, {part}(date(period)), {part})")
            for part in ("year", "month")
        }
    )


def fill_missing_columns(
    df: DataFrame, schema: StructType = SILVER_SCHEMA
) -> DataFrame:
    """Select exactly the schema's columns in order, filling missing ones with typed nulls."""
    existing = set(df.columns)
    missing = {
        column.name: F.lit(None).cast(column.dataType)
        for column in schema
        if column.name not in existing
    }
    return df.withColumns(missing).selectExpr(*map(quote_name, schema.names))


def union_layouts(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def parse_typed_columns(df: DataFrame, rules: LoadRules = STRICT_RULES) -> DataFrame:
    """Parse the numeric and date columns of normalized rows, preserving any other columns."""
    return year_month_from_period(parse_period(cast_to_schema(df, rules), rules))


def silver_rows(
    source: Source, layouts: DataFrame, rules: LoadRules = STRICT_RULES
) -> DataFrame:
    """Return one silver row per data line of the accepted files, without deduplicating."""
    return fill_missing_columns(
        parse_typed_columns(normalize_headers(source, layouts, rules), rules),
        rules.schema,
    )
