"""Product and outlet master data derived from sales, and the corresponding catalogs in the serving database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.sales import (
    HAS_VALID_YEAR_MONTH,
    month_start_date,
    not_null_condition,
    row_count,
    sum_columns,
)
from shelflake.joins import prepare_lookup
from shelflake.operators.graph import find_linked_groups
from shelflake.operators.marts import SUMMARY_COLUMNS, sales_summary
from shelflake.operators.ranking import most_common, with_row_number
from shelflake.schema import LOCATION, OUTLET_KEY_COLUMNS
from shelflake.session import materialize

PRODUCT_ATTRIBUTES = ("category", "category_2", "brand", "grammage", "flavor")


def observed_products(sales: DataFrame) -> DataFrame:
    """Return each unified product name with the most frequent non-null value of each attribute."""
    valid_sales = sales.filter(not_null_condition("uni_product_name"))
    value_counts = (
        valid_sales.groupBy("uni_product_name", *PRODUCT_ATTRIBUTES)
        .agg(row_count())
        .unpivot(
            ["uni_product_name", "row_count"],
            list(PRODUCT_ATTRIBUTES),
            "attribute",
            "value",
        )
    )
    modes = most_common(
        value_counts,
        ["uni_product_name", "attribute"],
        ["value"],
        "if(value IS NULL, 0, row_count)",
    )
    pivot_exprs = [
        F.expr(f"max(if(attribute = '{name}', value, NULL)) AS {name}")
        for name in PRODUCT_ATTRIBUTES
    ]
    return modes.groupBy("uni_product_name").agg(*pivot_exprs)


def observed_outlets(sales: DataFrame) -> DataFrame:
    """Return each outlet with the most frequent location in its latest month."""
    valid_sales = sales.filter(not_null_condition(*OUTLET_KEY_COLUMNS, "year", "month"))
    location_counts = valid_sales.groupBy(
        *OUTLET_KEY_COLUMNS, "year", "month", *LOCATION
    ).agg(row_count())
    latest_location = F.expr(
        f"min(struct(-bigint(year), -bigint(month), -row_count, {', '.join(LOCATION)})) AS best"
    )
    return (
        location_counts.groupBy(*OUTLET_KEY_COLUMNS)
        .agg(latest_location)
        .select(*OUTLET_KEY_COLUMNS, *[f"best.{name}" for name in LOCATION])
    )


def upsert(
    target: DataFrame, source: DataFrame, id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source``, which must have one row per key, into ``target`` and return the result.

    Existing rows keep their id and are updated with non-null source values. New keys are inserted with
    sequential ids after the current maximum. Adds ``old_<id>`` and ``action``: inserted, updated or unchanged.
    """
    keys = list(keys)
    source = materialize(source)
    value_columns = [name for name in source.columns if name not in keys]
    update_exprs = {
        name: F.expr(f"coalesce(observed.{name}, {name})") for name in value_columns
    }
    is_unchanged = " AND ".join(
        f"coalesce(observed.{name}, {name}) <=> {name}" for name in value_columns
    )
    existing = (
        target.join(
            source.select(*keys, F.struct(*value_columns).alias("observed")),
            keys,
            "left",
        )
        .selectExpr(
            "*",
            f"{id_column} AS old_{id_column}",
            f"if({is_unchanged}, 'unchanged', 'updated') AS action",
        )
        .withColumns(update_exprs)
        .drop("observed")
    )
    max_id = target.select(F.zeroifnull(F.max(id_column))).scalar()
    inserted = with_row_number(source.join(target, keys, "left_anti"), [], keys).select(
        (max_id + F.col("position")).alias(id_column),
        *source.columns,
        F.lit("inserted").alias("action"),
    )
    return existing.unionByName(inserted, allowMissingColumns=True)


def attribute_history(
    sales: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key and month (``valid_from``) in which its most frequent attributes first appear or change."""
    valid_sales = (
        sales.filter(not_null_condition(*keys))
        .filter(HAS_VALID_YEAR_MONTH)
        .withColumn("valid_from", month_start_date())
    )
    monthly_modes = most_common(valid_sales, [*keys, "valid_from"], attributes)
    current_state = F.struct(*attributes)
    previous_state = F.lag(current_state).over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return (
        monthly_modes.withColumn("unchanged", current_state.eqNullSafe(previous_state))
        .filter("NOT unchanged")
        .drop("unchanged")
    )


def outlet_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 outlet dimension with a new numbered version for each location change."""
    outlet_window = Window.partitionBy(*OUTLET_KEY_COLUMNS).orderBy("valid_from")
    return attribute_history(sales, OUTLET_KEY_COLUMNS, LOCATION).select(
        *OUTLET_KEY_COLUMNS,
        F.row_number().over(outlet_window).alias("version"),
        *LOCATION,
        "valid_from",
        F.lead("valid_from").over(outlet_window).alias("valid_to"),
    )


def cross_catalog_sales(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate yearly sales by product catalog category and outlet catalog region.

    Duplicate catalog entries resolve to the lowest id. Unmatched sales are grouped under null.
    """
    categories = products.groupBy("uni_product_name").agg(
        F.expr("min_by(category, product_id) AS listed_category")
    )
    regions = stores.groupBy(*OUTLET_KEY_COLUMNS).agg(
        F.expr("min_by(region, store_id) AS listed_region")
    )
    sales_with_category = sales.join(
        prepare_lookup(categories), "uni_product_name", "left"
    )
    # The outlet catalog grows with the data, so pre-aggregate sales by outlet before joining it.
    return (
        sales_summary(
            sales_with_category, "year", "listed_category", *OUTLET_KEY_COLUMNS
        )
        .join(regions, list(OUTLET_KEY_COLUMNS), "left")
        .groupBy("year", "listed_category", "listed_region")
        .agg(*sum_columns(*SUMMARY_COLUMNS))
    )


def product_identity_groups(sales: DataFrame) -> DataFrame:
    """Group unified names that are linked by a shared retailer product name within a chain.

    A group with multiple names indicates a renamed product or an incorrect mapping.
    """
    records = sales.filter(not_null_condition("uni_product_name")).withColumnRenamed(
        "uni_product_name", "node"
    )
    groups = find_linked_groups(records, ["retail_chain", "product_name"])
    return groups.selectExpr(
        "node AS uni_product_name", "root AS group_name", "group_size"
    )


def outlet_identity_groups(sales: DataFrame) -> DataFrame:
    """Group a chain's outlet codes into physical stores by linking codes that share an address."""
    records = sales.filter(not_null_condition(*OUTLET_KEY_COLUMNS)).withColumn(
        "node", F.struct(*OUTLET_KEY_COLUMNS)
    )
    groups = find_linked_groups(records, ["retail_chain", "region", "city", "address"])
    return groups.selectExpr("node.*", "root.trade_point AS group_code", "group_size")
