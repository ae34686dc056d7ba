"""Predicates, aggregates and date arithmetic for the sales table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rows with a meaningful unit price: excludes returns and zero or null measures.
IS_PRICED = "sales_units > 0 AND sales_rub > 0"
# Rows whose year and month form a valid date.
HAS_VALID_YEAR_MONTH = "year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12"


def not_null_condition(*columns: str) -> str:
    """Build a not-null predicate for all given columns. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def row_count() -> Column:
    """Count the rows in a group."""
    return F.expr("count(*) AS row_count")


def totals(*measures: str) -> list[Column]:
    """Sum each measure as ``total_<measure>``, defaulting to units and revenue."""
    return [
        F.expr(f"sum({name}) AS total_{name}")
        for name in measures or ("sales_units", "sales_rub")
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column under its original name, for combining partial aggregates."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def product() -> Column:
    """Return the product name for reporting: the unified name, falling back to the retailer's."""
    return F.expr("coalesce(uni_product_name, product_name) AS product")


def month_index() -> Column:
    """Convert ``year`` and ``month`` to a sequential month index."""
    return F.expr("year * 12L + month - 1 AS month_index")


def year_and_month() -> list[Column]:
    """Convert ``month_index`` back to ``year`` and ``month``."""
    return [
        F.expr("int(month_index DIV 12) AS year"),
        F.expr("int(month_index % 12 + 1) AS month"),
    ]


def month_start_date() -> Column:
    """Return the first day of the row's month, or null if the year or month is invalid."""
    return F.expr(
        f"CASE WHEN {HAS_VALID_YEAR_MONTH} THEN make_date(year, month, 1) END"
    )
