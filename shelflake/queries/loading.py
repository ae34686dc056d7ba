"""Load queries covering raw file ingestion, the silver layer and the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.functions.sales import row_count, totals
from shelflake.operators import marts
from shelflake.operators.normalize import union_layouts
from shelflake.plans import (
    corrections,
    incremental,
    landing,
    maintenance,
    raw_parquet,
    silver,
    weekly,
)
from shelflake.plans.warehouse import PRODUCT_MART, STORE_MART
from shelflake.queries.snapshot import Snapshot
from shelflake.queries.sql_parts import (
    INVALID_NUMBER_PREDICATE,
    LANDED_CTES,
    PARSED_JSON_CTES,
    SUMMARY,
    TOTALS,
    loaded_csv_ctes,
    parsed_csv_ctes,
    typed_rows_ctes,
)
from shelflake.schema import PARTITION_COLUMNS, SILVER_SCHEMA
from shelflake.sources.catalog import table_detail


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline from landing through bronze and silver; return both marts, labelled by ``mart``."""
    snapshot = Snapshot(spark, data_dir)
    tables = weekly.weekly_refresh(
        spark,
        snapshot.restore_landing(),
        snapshot.restore_files(),
        snapshot.namespace,
        rules=snapshot.rules(),
    )
    if not tables:
        empty_df = spark.createDataFrame([], SILVER_SCHEMA)
        tables = {
            PRODUCT_MART: marts.mart_product_sales(empty_df),
            STORE_MART: marts.mart_store_sales(empty_df),
        }
    marts_by_label = {"product": tables[PRODUCT_MART], "store": tables[STORE_MART]}
    union_df = union_layouts(
        df.withColumn("mart", F.lit(label)) for label, df in marts_by_label.items()
    )
    return union_df.select(
        "mart",
        *marts.PRODUCT_GRAIN,
        *marts.STORE_GRAIN,
        "total_sales_units",
        "total_sales_rub",
    )


WEEKLY_REFRESH_SQL = f"""
WITH {LANDED_CTES}, {loaded_csv_ctes("landed")}
SELECT if(grouping(brand) = 0, 'product', 'store') AS mart, brand, grammage, flavor, branch, region, city, address,
    {TOTALS}
FROM loaded WHERE retail_chain = 'Пятёрочка'
GROUP BY GROUPING SETS ((brand, grammage, flavor), (branch, region, city, address))"""


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table from all bronze files and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    silver.refresh_silver(
        spark, snapshot.restore_files(), snapshot.name("sales"), snapshot.rules()
    )
    return snapshot.stored("sales")


REFRESH_SILVER_SQL = f"WITH {loaded_csv_ctes()} SELECT * FROM loaded"


def lenient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver with lenient parsing that accepts header variants, decimal commas and dot-separated dates."""
    snapshot = Snapshot(spark, data_dir)
    silver.refresh_silver(
        spark,
        snapshot.restore_files(),
        snapshot.name("sales"),
        snapshot.rules(lenient=True),
    )
    return snapshot.stored("sales")


LENIENT_LOAD_SQL = f"WITH {loaded_csv_ctes(lenient=True)} SELECT * FROM loaded"


def append_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all bronze files to the existing silver table, and summarise its partitions."""
    snapshot = Snapshot(spark, data_dir)
    silver.append_silver(
        spark, snapshot.restore_files(), snapshot.restore_silver(), snapshot.rules()
    )
    file_count = F.expr("count(DISTINCT source_file) AS file_count")
    return (
        snapshot.stored("sales")
        .groupBy(*PARTITION_COLUMNS)
        .agg(row_count(), file_count, *totals())
    )


APPEND_SILVER_SQL = f"""
WITH {loaded_csv_ctes()}
SELECT nullif(retail_chain, '') AS retail_chain, year, month, count(*) AS row_count,
    count(DISTINCT source_file) AS file_count, {TOTALS}
FROM (FROM silver_sales UNION ALL FROM loaded) GROUP BY ALL"""


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows, quarantine the rest, and return line counts by source file and outcome."""
    snapshot = Snapshot(spark, data_dir)
    silver.quarantine_load(
        spark, snapshot.restore_files(), snapshot.name("sales"), snapshot.rules()
    )
    loaded_df = snapshot.stored("sales").selectExpr(
        "source_file", "'loaded' AS outcome"
    )
    outcomes_df = loaded_df.union(
        snapshot.stored("sales_quarantine").select("source_file", "outcome")
    )
    return outcomes_df.groupBy("source_file", "outcome").agg(
        F.expr("count(*) AS line_count")
    )


QUARANTINE_LOAD_SQL = f"""
WITH {loaded_csv_ctes()},
widths AS (SELECT object_key, count(*) AS width FROM headers GROUP BY ALL)
SELECT lines.object_key AS source_file,
    CASE WHEN texts.n IS NULL THEN 'bad_header' WHEN len(fields) != width THEN 'field_count'
        WHEN typed.retail_chain IS NULL THEN 'no_chain' WHEN year IS NULL OR month IS NULL THEN 'no_month'
        WHEN {INVALID_NUMBER_PREDICATE} THEN 'bad_number' ELSE 'loaded' END AS outcome,
    count(*) AS line_count
FROM lines JOIN widths USING (object_key)
    LEFT JOIN texts ON texts.object_key = lines.object_key AND texts.n = lines.n
    LEFT JOIN typed ON typed.source_file = lines.object_key AND typed.n = lines.n
WHERE lines.n > 1 GROUP BY ALL"""


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines exports into a table with the silver schema and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    silver.load_json(
        spark,
        snapshot.restore_files("json_exports"),
        snapshot.name("sales"),
        snapshot.rules(),
    )
    return snapshot.stored("sales")


JSON_SCAN_SQL = f"""
WITH {PARSED_JSON_CTES}, headers AS (FROM json_headers), cells AS (FROM json_cells), {typed_rows_ctes()} SELECT * FROM loaded"""


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the bronze files to Parquet, preserving source headers, and return column statistics."""
    snapshot = Snapshot(spark, data_dir)
    raw_parquet.csv_to_parquet(spark, snapshot.restore_files(), snapshot.name("raw"))
    return raw_parquet.describe_converted(spark, snapshot.name("raw"))


CSV_TO_PARQUET_SQL = f"""
WITH {parsed_csv_ctes()}
SELECT object_key, position, header, count(*) AS row_count, count(value) AS filled_count,
    coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM cells GROUP BY ALL"""


def json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON Lines exports to Parquet, preserving source keys, and return column statistics."""
    snapshot = Snapshot(spark, data_dir)
    raw_parquet.json_to_parquet(
        spark, snapshot.restore_files("json_exports"), snapshot.name("raw")
    )
    return raw_parquet.describe_converted_json(spark, snapshot.name("raw"))


JSON_TO_PARQUET_SQL = f"""
WITH {PARSED_JSON_CTES},
sizes AS (SELECT object_key, count(*) AS size FROM json_lines GROUP BY ALL)
SELECT object_key, header, count(*) AS row_count, size - count(*) AS broken_count, count(value) AS filled_count,
    coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM json_cells JOIN sizes USING (object_key) WHERE header IS NOT NULL GROUP BY object_key, header, size"""


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads (existing bronze, new deliveries, no new data) and return the load status."""
    snapshot = Snapshot(spark, data_dir)
    bronze_dir = snapshot.restore_files()
    table = snapshot.name("sales")
    rules = snapshot.rules()
    incremental.incremental_load(spark, bronze_dir, table, rules, run=1)
    landing.land_bronze(
        spark, snapshot.restore_landing(), bronze_dir, snapshot.name("landing")
    )
    for run in (2, 3):
        incremental.incremental_load(spark, bronze_dir, table, rules, run=run)
    return incremental.load_status(spark, table)


INCREMENTAL_LOAD_SQL = f"""
WITH {LANDED_CTES}, {loaded_csv_ctes("landed")},
runs AS (SELECT object_key AS source_file, if(content = old_content, 1, 2) AS last_run FROM landed)
SELECT source_file, last_run, count(loaded.source_file) AS row_count, {TOTALS}
FROM runs LEFT JOIN loaded USING (source_file) GROUP BY ALL"""


def merge_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze files into the existing silver table, and summarise it by file and partition."""
    snapshot = Snapshot(spark, data_dir)
    corrections.merge_corrected_files(
        spark, snapshot.restore_files(), snapshot.restore_silver(), snapshot.rules()
    )
    return marts.sales_summary(
        snapshot.stored("sales"), "source_file", *PARTITION_COLUMNS
    )


_MERGED_CTES = f"""
WITH {loaded_csv_ctes()},
merged AS (
    SELECT * REPLACE (nullif(retail_chain, '') AS retail_chain) FROM silver_sales
    WHERE source_file NOT IN (SELECT object_key FROM bronze_objects EXCEPT FROM rejected)
    UNION ALL FROM loaded)"""

MERGE_CORRECTED_FILES_SQL = f"""{_MERGED_CTES}
SELECT source_file, retail_chain, year, month, {SUMMARY} FROM merged GROUP BY ALL"""


def incremental_mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly product mart, merge the bronze files into it, and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    mart_table = snapshot.name("monthly_mart")
    corrections.build_monthly_mart(snapshot.sales, mart_table)
    correction = corrections.read_correction(
        spark, snapshot.restore_files(), mart_table, snapshot.rules()
    )
    corrections.merge_into_mart(snapshot.sales, correction, mart_table)
    return snapshot.stored("monthly_mart")


INCREMENTAL_MART_MERGE_SQL = f"""{_MERGED_CTES}
SELECT retail_chain, year, month, brand, grammage, flavor, {SUMMARY} FROM merged GROUP BY ALL"""


def dedupe_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the silver table and return each row with its original occurrence count."""
    return maintenance.dedupe_silver(spark, Snapshot(spark, data_dir).restore_silver())


DEDUPE_SILVER_SQL = """
SELECT * REPLACE (nullif(retail_chain, '') AS retail_chain), count(*) AS copies FROM silver_sales GROUP BY ALL"""


def migrate_table_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of silver from Parquet to ORC and return its rows with the format reported by the catalog."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.restore_silver()
    maintenance.migrate_table_format(spark, table, "orc")
    return snapshot.stored("sales").withColumn(
        "table_format", F.lit(table_detail(spark, table, "Provider").lower())
    )


MIGRATE_TABLE_FORMAT_SQL = """
SELECT * REPLACE (nullif(retail_chain, '') AS retail_chain), 'orc' AS table_format FROM silver_sales"""
