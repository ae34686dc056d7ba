"""Data Vault model for sales: hubs for business keys, a link between them, and satellites for history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.keys import surrogate_key
from shelflake.functions.sales import product, row_count, totals
from shelflake.operators.master_data import PRODUCT_ATTRIBUTES, attribute_history
from shelflake.schema import LOCATION, MEASURES, OUTLET_KEY_COLUMNS


@dataclass(frozen=True)
class Hub:
    """A business entity with its business key columns and descriptive attributes."""

    name: str
    business_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the hash key column."""
        return f"{self.name}_key"

    def key_column(self) -> Column:
        """Return the hash key column, computed from the business key."""
        return surrogate_key(*self.business_key).alias(self.key)


PRODUCT = Hub("product", ("product",), (*PRODUCT_ATTRIBUTES, "supplier"))
STORE = Hub("outlet", OUTLET_KEY_COLUMNS, LOCATION)
SUPPLIER = Hub("supplier", ("supplier",))
HUBS = (PRODUCT, STORE, SUPPLIER)
SALE = Hub("sale", tuple(column for hub in HUBS for column in hub.business_key))


def aggregate_sale_measures(sales: DataFrame) -> DataFrame:
    """Aggregate measures by product, outlet, supplier, month and source file, as input for the hubs and the link."""
    grain = [
        *SALE.business_key,
        "year",
        "month",
        F.expr("source_file AS record_source"),
    ]
    sale_measures = (
        sales.select("*", product())
        .groupBy(*grain)
        .agg(row_count(), *totals(*MEASURES))
    )
    # Round so that floating-point differences from summation order are not detected as changes.
    rounded_totals = {
        f"total_{name}": F.round(f"total_{name}", 9 if name == "sales_tons" else 4)
        for name in MEASURES
    }
    return sale_measures.withColumns(rounded_totals)


def build_hub(sale_measures: DataFrame, hub: Hub) -> DataFrame:
    """Return one row per business key with a record source. Null keys are included, so no sale is orphaned."""
    business_keys = sale_measures.groupBy(*hub.business_key).agg(
        F.expr("min(record_source) AS record_source")
    )
    return business_keys.select(hub.key_column(), "*")


def build_link(sale_measures: DataFrame) -> DataFrame:
    """Return one row per combination of product, outlet and supplier that has sales."""
    return build_hub(sale_measures, SALE).select(
        SALE.key, *[hub.key_column() for hub in HUBS], "record_source"
    )


def build_attribute_satellite(sales: DataFrame, hub: Hub) -> DataFrame:
    """Return the hub's attribute history, with a row for each month in which the attributes changed."""
    history = attribute_history(
        sales.select("*", product()), hub.business_key, hub.attributes
    )
    return history.select(hub.key_column(), "valid_from", *hub.attributes)


def build_supplier_satellite(sale_measures: DataFrame) -> DataFrame:
    """Count the distinct products sold per supplier and month."""
    counts = sale_measures.groupBy("supplier", "year", "month").agg(
        F.expr("count(DISTINCT product) AS product_count")
    )
    return counts.select(SUPPLIER.key_column(), "year", "month", "product_count")


def build_sale_satellite(sale_measures: DataFrame) -> DataFrame:
    """Return the measures of each link row per month and source file."""
    return sale_measures.select(SALE.key_column(), "*").drop(*SALE.business_key)
