"""Product and outlet master data queries: upserts, change history and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import master_data
from shelflake.plans import master_data as jobs
from shelflake.queries.snapshot import Snapshot
from shelflake.queries.sql_parts import SUMMARY
from shelflake.schema import LOCATION

_LOCATION_COLUMNS = ", ".join(LOCATION)
_LOCATION_FREQUENCY_ORDER = (
    f"count(*) DESC, {' NULLS FIRST, '.join(LOCATION)} NULLS FIRST"
)


def _upsert_sql(
    table: str, id_column: str, join_keys: str, value_columns: tuple[str, ...]
) -> str:
    merge_exprs = [f"coalesce(o.{name}, t.{name})" for name in value_columns]
    is_changed = " OR ".join(
        f"{expr} IS DISTINCT FROM t.{name}"
        for expr, name in zip(merge_exprs, value_columns)
    )
    return f"""
    SELECT (SELECT coalesce(max({id_column}), 0) FROM {table}) + row_number() OVER (ORDER BY {join_keys}) AS {id_column},
        NULL::BIGINT AS old_{id_column}, {join_keys}, {", ".join(value_columns)}, 'inserted' AS action
    FROM observed ANTI JOIN {table} USING ({join_keys})
    UNION ALL
    SELECT {id_column}, {id_column}, {join_keys}, {", ".join(merge_exprs)}, if({is_changed}, 'updated', 'unchanged')
    FROM {table} t LEFT JOIN observed o USING ({join_keys})"""


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the products in silver into a copy of the product catalog."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.store(snapshot.read("product_catalog"), "product_catalog")
    return jobs.product_catalog_upsert(snapshot.sales, snapshot.name("product_catalog"))


_MOST_FREQUENT_VALUE = """(
    SELECT {0} FROM silver_sales s WHERE s.uni_product_name = names.uni_product_name AND {0} IS NOT NULL
    GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1) AS {0}"""

PRODUCT_CATALOG_UPSERT_SQL = f"""
WITH names AS (SELECT DISTINCT uni_product_name FROM silver_sales WHERE uni_product_name IS NOT NULL),
observed AS (SELECT *, {", ".join(map(_MOST_FREQUENT_VALUE.format, master_data.PRODUCT_ATTRIBUTES))} FROM names)
{_upsert_sql("product_catalog", "product_id", "uni_product_name", master_data.PRODUCT_ATTRIBUTES)}"""


def store_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each outlet's latest location into a copy of the store directory."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.store(snapshot.read("store_directory"), "store_directory")
    return jobs.store_directory_upsert(snapshot.sales, snapshot.name("store_directory"))


STORE_DIRECTORY_UPSERT_SQL = f"""
WITH observed AS (
    SELECT retail_chain, trade_point, {_LOCATION_COLUMNS} FROM silver_sales
    WHERE retail_chain || trade_point IS NOT NULL AND year + month IS NOT NULL
    GROUP BY retail_chain, trade_point, year, month, {_LOCATION_COLUMNS}
    QUALIFY row_number() OVER (
        PARTITION BY retail_chain, trade_point ORDER BY year DESC, month DESC, {_LOCATION_FREQUENCY_ORDER}) = 1)
{_upsert_sql("store_directory", "store_id", "retail_chain, trade_point", LOCATION)}"""


def outlet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize SCD Type 2 outlet history, with a new version for each location change."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.store(master_data.outlet_history(snapshot.sales), "outlet_history")


OUTLET_HISTORY_SQL = f"""
WITH monthly AS (
    SELECT retail_chain, trade_point, {_LOCATION_COLUMNS}, make_date(year, month, 1) AS valid_from FROM silver_sales
    WHERE retail_chain || trade_point IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
    GROUP BY retail_chain, trade_point, year, month, {_LOCATION_COLUMNS}
    QUALIFY row_number() OVER (PARTITION BY retail_chain, trade_point, year, month ORDER BY {_LOCATION_FREQUENCY_ORDER}) = 1),
starts AS (
    FROM monthly QUALIFY [{_LOCATION_COLUMNS}] IS DISTINCT FROM
        lag([{_LOCATION_COLUMNS}]) OVER (PARTITION BY retail_chain, trade_point ORDER BY valid_from))
SELECT retail_chain, trade_point, row_number() OVER w::INT AS version, {_LOCATION_COLUMNS}, valid_from,
    lead(valid_from) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY retail_chain, trade_point ORDER BY valid_from)"""


def cross_catalog_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by product catalog category and store directory region."""
    snapshot = Snapshot(spark, data_dir)
    dimension_dfs = snapshot.read("product_catalog"), snapshot.read("store_directory")
    return master_data.cross_catalog_sales(snapshot.sales, *dimension_dfs)


CROSS_CATALOG_SALES_SQL = f"""
SELECT year, p.category AS listed_category, d.region AS listed_region, {SUMMARY}
FROM silver_sales
    LEFT JOIN (SELECT DISTINCT ON (uni_product_name) * FROM product_catalog ORDER BY product_id) p
        USING (uni_product_name)
    LEFT JOIN (SELECT DISTINCT ON (retail_chain, trade_point) * FROM store_directory ORDER BY store_id) d
        USING (retail_chain, trade_point)
GROUP BY ALL"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unified product names into connected components linked by shared retailer product names."""
    return master_data.product_identity_groups(Snapshot(spark, data_dir).sales)


PRODUCT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT retail_chain, product_name, uni_product_name AS name FROM silver_sales WHERE name IS NOT NULL),
links AS (SELECT DISTINCT a.name AS a, b.name AS b FROM seen a JOIN seen b USING (retail_chain, product_name)),
reach AS (SELECT name, name AS other FROM seen UNION SELECT name, b FROM reach JOIN links ON other = a)
SELECT name AS uni_product_name, min(other) AS group_name, count(DISTINCT other) AS group_size
FROM reach GROUP BY ALL"""


def outlet_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outlet codes that refer to the same physical store."""
    return master_data.outlet_identity_groups(Snapshot(spark, data_dir).sales)


OUTLET_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT retail_chain, trade_point, region, city, address FROM silver_sales
    WHERE retail_chain || trade_point IS NOT NULL),
links AS (
    SELECT DISTINCT retail_chain, a.trade_point AS other, b.trade_point AS next
    FROM seen a JOIN seen b USING (retail_chain, region, city, address)),
reach AS (
    SELECT retail_chain, trade_point, trade_point AS other FROM seen
    UNION SELECT retail_chain, trade_point, next FROM reach JOIN links USING (retail_chain, other))
SELECT retail_chain, trade_point, min(other) AS group_code, count(DISTINCT other) AS group_size
FROM reach GROUP BY ALL"""
