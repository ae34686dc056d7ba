"""Data-quality reports on the raw files and on silver."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import bronze_audit, quality, silver_audit
from shelflake.queries.snapshot import Snapshot
from shelflake.queries.sql_parts import (
    SALES_WITH_PACK_WEIGHT,
    date,
    key_month,
    key_year,
    loaded_csv_ctes,
    number,
    parsed_csv_ctes,
)
from shelflake.schema import MEASURES, SILVER_COLUMNS


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header variant in bronze with its column mapping."""
    snapshot = Snapshot(spark, data_dir)
    return bronze_audit.header_audit(snapshot.bronze(), snapshot.rules())


HEADER_AUDIT_SQL = f"""
WITH {loaded_csv_ctes()},
uses AS (SELECT *, count(column_name) OVER (PARTITION BY object_key, column_name) > 1 AS clashes FROM mapped)
SELECT header, count(DISTINCT object_key) AS object_count, column_name,
    (SELECT min(a.column_name) FROM header_aliases a
     WHERE uses.column_name IS NULL AND lower(trim(a.header, ' ')) = lower(trim(uses.header, ' '))) AS suggested_column,
    count(DISTINCT object_key) FILTER (clashes) AS clash_count
FROM uses GROUP BY header, column_name"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that each sender added or dropped between consecutive monthly files."""
    snapshot = Snapshot(spark, data_dir)
    return bronze_audit.schema_drift(snapshot.bronze(), snapshot.rules())


SCHEMA_DRIFT_SQL = f"""
WITH {loaded_csv_ctes()},
files AS (
    SELECT string_split(object_key, '/')[-1] AS sender, object_key, list(column_name) AS now,
        {key_year("object_key")} * 12 + {key_month("object_key")} AS filed
    FROM mapped ANTI JOIN rejected USING (object_key) GROUP BY object_key),
pairs AS (
    SELECT *, lag(object_key) OVER w AS previous_key, lag(now) OVER w AS before FROM files WHERE filed IS NOT NULL
    WINDOW w AS (PARTITION BY sender ORDER BY filed, object_key))
SELECT sender, object_key, previous_key, column_name, if(list_contains(now, column_name), 'added', 'dropped') AS change
FROM (SELECT *, unnest(list_distinct(now || before)) AS column_name FROM pairs)
WHERE list_contains(now, column_name) != list_contains(before, column_name)"""


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the load silently casts to null, per file and column."""
    snapshot = Snapshot(spark, data_dir)
    return bronze_audit.cast_loss_report(snapshot.bronze(), snapshot.rules())


CAST_LOSS_REPORT_SQL = f"""
WITH {loaded_csv_ctes()},
checked AS (
    SELECT *, if(column_name = 'period', {date("value")} IS NULL, {number("value")} IS NULL) AS lost
    FROM cells JOIN mapped USING (object_key, position) ANTI JOIN rejected USING (object_key)
    WHERE column_name IN {("period", *MEASURES)})
SELECT object_key AS source_file, column_name, count(value) AS filled_count,
    count(value) FILTER (lost) AS lost_count, min(value) FILTER (lost) AS example
FROM checked GROUP BY ALL"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bronze file's line count with its row count in silver."""
    snapshot = Snapshot(spark, data_dir)
    return bronze_audit.load_reconciliation(snapshot.bronze(), snapshot.sales)


LOAD_RECONCILIATION_SQL = f"""
WITH {parsed_csv_ctes()},
bronze AS (
    SELECT object_key AS source_file, count(*) FILTER (n > 1) AS bronze_lines
    FROM bronze_objects LEFT JOIN lines USING (object_key) GROUP BY ALL),
silver AS (SELECT source_file, count(*) AS n FROM silver_sales GROUP BY ALL)
SELECT source_file, bronze_lines, coalesce(n, 0) AS silver_rows,
    CASE WHEN bronze_lines IS NULL THEN 'no_object' WHEN bronze_lines = silver_rows THEN 'equal'
        WHEN silver_rows = 0 THEN 'not_loaded' ELSE 'differs' END AS status
FROM bronze FULL JOIN silver USING (source_file)"""


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze files that are byte-for-byte duplicates under different keys."""
    objects = Snapshot(spark, data_dir).read("bronze_objects")
    metadata_exprs = [
        "bigint(octet_length(content)) AS size_bytes",
        "sha2(content, 256) AS fingerprint",
    ]
    return bronze_audit.find_duplicate_objects(
        objects.selectExpr("object_key", "modified_at", *metadata_exprs)
    )


DUPLICATE_OBJECTS_SQL = """
SELECT object_key, first(object_key) OVER (PARTITION BY content ORDER BY modified_at, object_key) AS original_key,
    count(*) OVER (PARTITION BY content) AS copy_count, strlen(content) AS size_bytes
FROM bronze_objects WHERE content != '' QUALIFY object_key != original_key"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard data-quality checks on silver, and store the failure count for each."""
    snapshot = Snapshot(spark, data_dir)
    checks = quality.silver_checks(
        snapshot.read("product_catalog"), snapshot.read("store_directory")
    )
    return snapshot.store(
        quality.quality_report(snapshot.sales, checks), "quality_report"
    )


_QUALITY_RULES = [
    *[
        ("not_null", name, f"{name} IS NULL")
        for name in ("id", "retail_chain", "year", "month", *MEASURES[:2])
    ],
    *[("non_negative", name, f"{name} < 0") for name in MEASURES[:2]],
    ("accepted_values", "month", "month NOT BETWEEN 1 AND 12"),
]

QUALITY_REPORT_SQL = """
SELECT 'unique' AS rule, 'source_file,id' AS column_name, count(*) AS failures
FROM (SELECT 1 FROM silver_sales WHERE id IS NOT NULL GROUP BY source_file, id HAVING count(*) > 1)
UNION ALL SELECT 'relationship', 'uni_product_name', count(uni_product_name)
FROM silver_sales ANTI JOIN product_catalog USING (uni_product_name)
UNION ALL SELECT 'relationship', 'retail_chain,trade_point', count(retail_chain || trade_point)
FROM silver_sales ANTI JOIN store_directory USING (retail_chain, trade_point)
""" + "\n".join(
    f"UNION ALL SELECT '{rule}', '{column}', count(*) FROM silver_sales WHERE {failure_condition}"
    for rule, column, failure_condition in _QUALITY_RULES
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every silver column: null count, distinct count, maximum string length and numeric range."""
    return silver_audit.column_profile(Snapshot(spark, data_dir).sales)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, max(length(text))::INT AS max_length,
        min(number)::DOUBLE AS min_value, max(number)::DOUBLE AS max_value
    FROM (SELECT {name}, if(typeof({name}) = 'VARCHAR', {name}::VARCHAR, NULL) AS text,
        if(text IS NULL, {name}, NULL) AS number FROM silver_sales)"""
    for name in SILVER_COLUMNS
)


def misfiled_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales whose month differs from the month in their source file's path."""
    return silver_audit.misfiled_periods(Snapshot(spark, data_dir).sales)


MISFILED_PERIODS_SQL = f"""
SELECT source_file, year, month,
    12 * ({key_year("source_file")} - year) + {key_month("source_file")} - month AS months_late,
    count(*) AS row_count, sum(sales_rub) AS total_sales_rub
FROM silver_sales WHERE months_late != 0 GROUP BY ALL"""


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months with no file between each sender's first and last delivery."""
    snapshot = Snapshot(spark, data_dir)
    return silver_audit.find_missing_deliveries(
        snapshot.sales, snapshot.read("bronze_objects")
    )


MISSING_DELIVERIES_SQL = f"""
WITH filed AS (
    SELECT string_split(key, '/')[-1] AS sender, {key_year("key")} * 12 + {key_month("key")} - 1 AS m
    FROM (SELECT source_file AS key FROM silver_sales UNION SELECT object_key FROM bronze_objects))
SELECT sender, (m // 12)::INT AS year, (m % 12 + 1)::INT AS month
FROM (SELECT sender, unnest(range(min(m), max(m))) AS m FROM filed GROUP BY sender EXCEPT FROM filed)"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a sender's row count is far below or above its trailing median."""
    return silver_audit.volume_anomalies(Snapshot(spark, data_dir).sales)


VOLUME_ANOMALIES_SQL = f"""
WITH monthly AS (
    SELECT string_split(source_file, '/')[-1] AS sender, {key_year("source_file")} AS year,
        {key_month("source_file")} AS month, count(*) AS row_count
    FROM silver_sales GROUP BY 1, 2, 3)
SELECT *, median(row_count) OVER w AS usual_count,
    CASE WHEN row_count < usual_count / 2 THEN 'low' WHEN row_count > usual_count * 1.5 THEN 'high' END AS direction
FROM monthly WHERE year + month IS NOT NULL
WINDOW w AS (PARTITION BY sender ORDER BY year, month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w >= 3 AND direction IS NOT NULL"""


def tonnage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported tonnage with units times pack weight, and count the mismatches per file."""
    return silver_audit.tonnage_check(Snapshot(spark, data_dir).sales)


TONNAGE_CHECK_SQL = f"""
SELECT source_file, count(*) AS rows_checked,
    count(*) FILTER (abs(sales_tons - expected) > 0.05 * expected) AS rows_off,
    sum(sales_tons) AS reported_tons, sum(expected) AS expected_tons
FROM (SELECT *, sales_units * weight / 1000000 AS expected FROM ({SALES_WITH_PACK_WEIGHT}))
WHERE weight > 0 AND sales_units > 0 AND sales_tons IS NOT NULL GROUP BY ALL"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of the same chain, supplier, brand or flavour, with the most frequent spelling."""
    return silver_audit.spelling_variants(Snapshot(spark, data_dir).sales)


SPELLING_VARIANTS_SQL = """
WITH spellings AS (
    SELECT column_name, spelling, count(*) AS row_count,
        trim(regexp_replace(replace(lower(nfc_normalize(spelling)), 'ё', 'е'), ' +', ' ', 'g'), ' ') AS folded
    FROM (UNPIVOT silver_sales ON retail_chain, supplier, brand, flavor INTO NAME column_name VALUE spelling)
    GROUP BY column_name, spelling)
SELECT column_name, spelling,
    first(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling) AS usual_spelling,
    row_count
FROM spellings QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1"""
