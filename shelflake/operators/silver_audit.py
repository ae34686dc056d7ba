"""Audit silver sales for late-arriving rows, missing or truncated files, unit errors and spelling variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelflake.functions.keys import (
    extract_month_from_key,
    extract_sender_from_key,
    extract_year_from_key,
)
from shelflake.functions.parsing import evaluate_once, parse_pack_grams
from shelflake.functions.sales import (
    month_index,
    not_null_condition,
    row_count,
    sum_columns,
    totals,
    year_and_month,
)
from shelflake.functions.text import normalize_spelling, quote_name


def _with_file_month(df: DataFrame) -> DataFrame:
    """Add ``filed``, a struct of the year and month in ``source_file``, and drop rows where either is missing."""
    file_month = F.struct(
        extract_year_from_key("source_file").alias("year"),
        extract_month_from_key("source_file").alias("month"),
    )
    return df.withColumn("filed", evaluate_once(file_month)).filter(
        not_null_condition("filed.year", "filed.month")
    )


def _sender_months(files: DataFrame) -> DataFrame:
    return _with_file_month(files).select(
        "*", "filed.*", extract_sender_from_key("source_file").alias("sender")
    )


def misfiled_periods(sales: DataFrame) -> DataFrame:
    """Summarize sales dated outside their source file's month; ``months_late`` is negative for early arrivals."""
    dated_sales = sales.filter(not_null_condition("year", "month"))
    monthly_totals = dated_sales.groupBy("source_file", "year", "month").agg(
        row_count(), *totals("sales_rub")
    )
    delay_sql = "12 * (bigint(filed.year) - year) + filed.month - month"
    mismatched = _with_file_month(monthly_totals).filter(f"{delay_sql} != 0")
    return mismatched.selectExpr(
        "source_file",
        "year",
        "month",
        f"try_cast({delay_sql} AS int) AS months_late",
        "row_count",
        "total_sales_rub",
    )


def find_missing_deliveries(sales: DataFrame, bronze_objects: DataFrame) -> DataFrame:
    """Find months between each sender's first and last delivery that have no file in silver or bronze."""
    object_keys = (
        sales.select("source_file")
        .union(bronze_objects.select("object_key"))
        .distinct()
    )
    next_month_index = F.lead("month_index").over(
        Window.partitionBy("sender").orderBy("month_index")
    )
    return (
        _sender_months(object_keys)
        .select("sender", month_index())
        .distinct()
        .withColumn("following", next_month_index)
        .filter("following > month_index + 1")
        .selectExpr(
            "sender", "explode(sequence(month_index + 1, following - 1)) AS month_index"
        )
        .select("sender", *year_and_month())
    )


def volume_anomalies(
    sales: DataFrame,
    low: float = 0.5,
    high: float = 1.5,
    history: int = 6,
    min_history: int = 3,
) -> DataFrame:
    """Find months where a sender's row count deviates from the rolling median of its previous ``history`` months.

    A ``low`` month suggests a truncated file, and a ``high`` month suggests a duplicate load.
    """
    file_counts = sales.groupBy("source_file").agg(row_count())
    monthly_counts = (
        _sender_months(file_counts)
        .groupBy("sender", "year", "month")
        .agg(*sum_columns("row_count"))
    )
    trailing_window = (
        Window.partitionBy("sender").orderBy("year", "month").rowsBetween(-history, -1)
    )
    median_sql = "(get(earlier, int((array_size(earlier) - 1) / 2)) + get(earlier, int(array_size(earlier) / 2))) / 2"
    count = F.col("row_count")
    baseline = F.col("usual_count")
    return (
        monthly_counts.withColumn(
            "earlier", F.sort_array(F.collect_list("row_count").over(trailing_window))
        )
        .filter(F.array_size("earlier") >= min_history)
        .withColumn("usual_count", F.expr(median_sql))
        .withColumn(
            "direction",
            F.when(count < baseline * low, "low").when(count > baseline * high, "high"),
        )
        .filter(not_null_condition("direction"))
        .drop("earlier")
    )


def tonnage_check(sales: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Reconcile reported tonnage with units times pack weight per file, counting rows outside ``tolerance``."""
    valid_sales = (
        sales.filter(
            "sales_units > 0 AND sales_tons IS NOT NULL AND grammage IS NOT NULL"
        )
        .withColumn("grams", evaluate_once(parse_pack_grams("grammage")))
        .filter("grams > 0")
        .withColumn("expected", F.expr("sales_units * grams / 1000000"))
    )
    return valid_sales.groupBy("source_file").agg(
        F.expr("count(*) AS rows_checked"),
        F.count_if(
            F.expr("abs(sales_tons - expected)") > F.col("expected") * tolerance
        ).alias("rows_off"),
        F.expr("sum(sales_tons) AS reported_tons"),
        F.expr("sum(expected) AS expected_tons"),
    )


def spelling_variants(
    sales: DataFrame,
    columns: Sequence[str] = ("retail_chain", "supplier", "brand", "flavor"),
) -> DataFrame:
    """Find spelling variants that split a value across groups in the marts, each with the most frequent spelling."""
    values = sales.unpivot([], list(columns), "column_name", "spelling").filter(
        not_null_condition("spelling")
    )
    spelling_counts = values.groupBy("column_name", "spelling").agg(row_count())
    window = Window.partitionBy("column_name", "folded")
    most_frequent = F.expr("min_by(spelling, struct(-row_count, spelling))").over(
        window
    )
    return (
        spelling_counts.withColumn("folded", normalize_spelling("spelling"))
        .withColumns(
            {"usual_spelling": most_frequent, "variants": F.count("*").over(window)}
        )
        .filter("variants > 1")
        .select("column_name", "spelling", "usual_spelling", "row_count")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile every column in one scan: null count, exact distinct count, maximum string length and numeric range."""
    stack_exprs = [
        (
            f"{position}, string(NULL), double({quote_name(field.name)})"
            if isinstance(field.dataType, NumericType)
            else f"{position}, string({quote_name(field.name)}), double(NULL)"
        )
        for position, field in enumerate(df.schema)
    ]
    value_counts = (
        df.selectExpr(
            f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (position, text, number)"
        )
        .groupBy("position", "text", "number")
        .agg(row_count())
    )
    # Add a zero-count placeholder row per column so every column is profiled even if the table is empty.
    positions = df.sparkSession.range(len(stack_exprs), numPartitions=1)
    profile = (
        value_counts.union(
            positions.selectExpr("int(id)", "string(NULL)", "double(NULL)", "0L")
        )
        .groupBy("position")
        .agg(
            *sum_columns("row_count"),
            F.expr(
                "sum(if(text IS NULL AND number IS NULL, row_count, 0)) AS null_count"
            ),
            F.expr("count(text) + count(number) AS distinct_count"),
            F.expr("max(length(text)) AS max_length"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
    )
    return profile.select(
        F.get(F.lit(df.columns), "position").alias("column_name"), *profile.columns[1:]
    )
