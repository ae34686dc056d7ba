"""Upsert the product and outlet master tables from sales data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelflake.operators.master_data import observed_outlets, observed_products, upsert
from shelflake.schema import OUTLET_KEY_COLUMNS
from shelflake.session import materialize
from shelflake.sources.tables import read_for_update, rewrite


def _upsert_master_table(
    updates: DataFrame, table: str, id_column: str, keys: Sequence[str]
) -> DataFrame:
    existing = read_for_update(updates.sparkSession, table)
    merged = materialize(upsert(existing, updates, id_column, keys))
    if not merged.filter("action != 'unchanged'").isEmpty():
        rewrite(merged.select(*existing.columns), table)
    return merged.select(id_column, f"old_{id_column}", *updates.columns, "action")


def product_catalog_upsert(sales: DataFrame, table: str) -> DataFrame:
    """Upsert products from ``sales`` into the product catalog and return the catalog with each row's action."""
    return _upsert_master_table(
        observed_products(sales), table, "product_id", ["uni_product_name"]
    )


def store_directory_upsert(sales: DataFrame, table: str) -> DataFrame:
    """Upsert outlets with their latest location into the store directory and return it with each row's action."""
    return _upsert_master_table(
        observed_outlets(sales), table, "store_id", OUTLET_KEY_COLUMNS
    )
