"""Expressions for parsing file names and object keys, and for computing hash keys from row values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflake.functions.text import map_literal, quote_name
from shelflake.schema import MONTH_NUMBERS

_DELIVERY_NAME = r"\A([^_]+)_([^_]+)_([^_]+)\.csv\z"
_YEAR_SEGMENT = r"(?<![^/])(\d{4})(?![^/])"


def is_csv_name(file_name: str) -> Column:
    """Check whether a file name ends in lowercase ``.csv``, which makes the file eligible for loading."""
    return F.endswith(file_name, F.lit(".csv"))


def delivery_key(file_name: str) -> Column:
    """Map ``sender_month_year.csv`` to the object key ``year/month/sender``, and any other name to null."""
    return F.when(
        F.regexp_like(file_name, F.lit(_DELIVERY_NAME)),
        F.regexp_replace(file_name, _DELIVERY_NAME, "$3/$2/$1"),
    )


def extract_year_from_key(key: str) -> Column:
    """Extract the year from the object key's last segment of exactly four digits."""
    return F.try_element_at(
        F.regexp_extract_all(key, F.lit(_YEAR_SEGMENT)), F.lit(-1)
    ).cast("int")


def extract_month_from_key(
    key: str, months: Mapping[str, int] = MONTH_NUMBERS
) -> Column:
    """Extract the month number from the object key's last month-name segment, ignoring case."""
    letters = "".join(sorted(set("".join(months))))
    month_map = map_literal(months, "int")
    segments = F.split(F.translate(key, letters.upper(), letters), "/")
    matched_months = F.array_compact(
        F.transform(segments, lambda segment: F.try_element_at(month_map, segment))
    )
    return F.try_element_at(matched_months, F.lit(-1))


def extract_sender_from_key(key: str) -> Column:
    """Extract the sender from the object key's last segment."""
    return F.substring_index(key, "/", -1)


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic, non-null surrogate key from the given columns.

    Values are length-prefixed and nulls use a sentinel, so different rows never produce the same
    hash input. Any job can compute the key independently, with no lookup or global sort.
    """
    cast_exprs = [f"CAST({quote_name(column)} AS STRING)" for column in columns]
    hash_inputs = [
        f"coalesce(concat(octet_length({expr}), ':', {expr}), 'N')"
        for expr in cast_exprs
    ]
    return F.expr(f"md5(concat({', '.join(hash_inputs)}))")


def row_digest(*columns: str) -> Column:
    """Compute a 128-bit row hash for use within one job. Much cheaper than ``surrogate_key``, but do not store it."""
    # xxhash64 skips nulls, so pair each value with a null flag.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quote_name, columns)
    )
    return F.expr(f"struct(xxhash64(1, {hash_inputs}), xxhash64(2, {hash_inputs}))")
