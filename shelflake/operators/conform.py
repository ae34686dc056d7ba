"""Sales cleansing for reporting: deduplicate rows, standardize spellings, convert weights to grams, impute categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.parsing import parse_rounded_grams
from shelflake.functions.sales import not_null_condition
from shelflake.joins import with_measured_join_hint, prepare_lookup
from shelflake.operators.repeats import count_distinct_rows
from shelflake.operators.silver_audit import spelling_variants
from shelflake.session import materialize

_SPELLING_COLUMNS = ("retail_chain", "supplier", "brand", "flavor")
_IMPUTED_COLUMNS = ("category", "category_2")


def conform_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate and clean sales rows, adding ``changed_count``, the number of values corrected in each row.

    Chain, supplier, brand and flavor get their canonical spelling, parseable pack weights become whole grams, and
    missing categories are imputed from the lowest-id catalog entry with the same unified name. Rows that become
    identical only after cleaning are all retained, so the corrections do not change measure totals.
    """
    deduplicated = count_distinct_rows(sales).drop("copies")
    variants = materialize(
        spelling_variants(sales, _SPELLING_COLUMNS).filter("spelling != usual_spelling")
    )
    for column in _SPELLING_COLUMNS:
        column_variants = variants.filter(F.col("column_name") == column)
        deduplicated = deduplicated.join(
            with_measured_join_hint(
                column_variants.selectExpr(
                    f"spelling AS {column}", f"usual_spelling _{column}"
                )
            ),
            column,
            "left",
        )
    products_by_name = products.filter(not_null_condition("uni_product_name")).groupBy(
        "uni_product_name"
    )
    category_lookup = products_by_name.agg(
        F.min_by(F.struct(*_IMPUTED_COLUMNS), "product_id").alias("_listed")
    )

    corrections = {
        **{column: F.coalesce(f"_{column}", column) for column in _SPELLING_COLUMNS},
        **{
            column: F.coalesce(column, f"_listed.{column}")
            for column in _IMPUTED_COLUMNS
        },
        "grammage": F.coalesce(
            parse_rounded_grams("grammage").cast("string"), "grammage"
        ),
    }
    changed_count = sum(
        (~cleaned.eqNullSafe(F.col(column))).cast("int")
        for column, cleaned in corrections.items()
    )
    cleaned = deduplicated.join(
        prepare_lookup(category_lookup), "uni_product_name", "left"
    ).withColumns({**corrections, "changed_count": changed_count})
    return cleaned.select(*sales.columns, "changed_count")
