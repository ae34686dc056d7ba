"""Product category classification by weighted voting over the words in the retailer's product name.

A word's vote for a category is the share of names containing that word that belong to the category, raised to a
power. One highly predictive word therefore outweighs several weakly predictive ones, such as a flavour.

The model is a table of counts, so excluding a name from training is a subtraction. This gives leave-one-out
predictions from a single fit: each name is predicted from every label except its own.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.sales import not_null_condition
from shelflake.functions.text import tokenize_product_name
from shelflake.joins import prepare_lookup
from shelflake.operators.ranking import most_common
from shelflake.session import materialize, task_slots

_VOTE_EXPONENT = 4
# Retailers abbreviate words to about this many letters, so each word's prefix is also used as a feature.
_STEM_LENGTH = 4
# The +1 in the denominator smooths the vote, so rare words carry less weight than frequent ones.
_VOTE = f"pow((in_category - int(category <=> known)) / (in_all - int(known IS NOT NULL) + 1), {_VOTE_EXPONENT})"


def category_classifier(sales: DataFrame) -> DataFrame:
    """Return each product name's ``known_category`` (its most frequent category) and ``predicted_category``.

    The prediction can impute a null known category; a mismatch suggests that the reported category is wrong.
    """
    labelled = most_common(
        sales.filter(not_null_condition("product_name")),
        ["product_name"],
        ["category"],
        "if(category IS NULL, 0, 1)",
    )
    features = f"array_distinct(words || transform(words, word -> left(word, {_STEM_LENGTH}) || '.'))"
    products = materialize(
        labelled.repartition(task_slots(sales.sparkSession))
        .withColumn(
            "words",
            F.filter(
                tokenize_product_name("product_name"), lambda word: word.rlike(r"\D\D")
            ),
        )
        .selectExpr(
            "md5(product_name) AS id",
            "product_name",
            "category AS known",
            f"{features} AS features",
        )
    )
    product_features = products.selectExpr(
        "id", "known", "explode(features) AS feature"
    )
    feature_counts = (
        product_features.filter(not_null_condition("known"))
        .groupBy("feature", F.expr("known AS category"))
        .agg(F.expr("count(*) AS in_category"))
        .withColumn("in_all", F.sum("in_category").over(Window.partitionBy("feature")))
    )
    category_counts = materialize(
        products.filter(not_null_condition("known"))
        .groupBy(F.expr("known AS category"))
        .count()
    )
    n_labelled = category_counts.select(F.sum("count")).scalar()
    # With no votes, fall back to the most frequent category. Under leave-one-out, that is one of the top two.
    top_categories = [
        row.category
        for row in category_counts.orderBy(F.desc("count"), "category").take(2)
    ]
    fallbacks = products.select(
        "id",
        "known",
        F.explode(F.lit(top_categories).cast("array<string>")),
        F.lit(0.0),
    )
    predictions = (
        product_features.join(prepare_lookup(feature_counts), "feature")
        .selectExpr("id", "known", "category", f"{_VOTE} AS vote")
        .union(fallbacks)
        .groupBy("id", "known", "category")
        .agg(F.expr("sum(vote) AS votes"))
        .join(
            prepare_lookup(
                category_counts.select(
                    "category",
                    F.col("count").alias("in_category"),
                    n_labelled.alias("in_all"),
                )
            ),
            "category",
        )
        .groupBy("id")
        .agg(
            F.expr(
                f"min(struct(-rint(1e12 * (votes + {_VOTE})), category)).category AS predicted"
            )
        )
    )
    default_category = (
        sales.select("category").distinct().select(F.min("category")).scalar()
    )
    return products.join(predictions, "id", "left").select(
        "product_name",
        F.col("known").alias("known_category"),
        F.coalesce("predicted", default_category).alias("predicted_category"),
    )
