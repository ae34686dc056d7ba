"""Fuzzy matching of retailer product names to the unified names in the product catalog.

Names are transliterated to Latin and compared token by token, tolerating abbreviations and single typos, with rare
tokens weighted higher. All steps are equi-joins on tokens or token variants, avoiding a cross join with the catalog.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.parsing import evaluate_once
from shelflake.functions.sales import not_null_condition, row_count
from shelflake.functions.text import tokenize_product_name
from shelflake.joins import prepare_lookup
from shelflake.operators.ranking import most_common
from shelflake.session import materialize, task_slots

_ABBREVIATION_CREDIT = 0.8
_TYPO_CREDIT = 0.6
# Tokens that contain digits must match exactly.
_IS_WORD = "word NOT RLIKE '[0-9]'"
# Variants of a token with at most one character deleted. Two tokens one typo apart share a variant.
_TYPO_FORMS = f"""if({_IS_WORD} AND length(word) >= 4,
    transform(sequence(0, length(word)), i -> '~' || left(word, i) || substr(word, i + 2)), array())"""
_SHORT_FORMS = f"""if({_IS_WORD} AND length(word) > 2,
    transform(sequence(2, length(word)), n -> left(word, n)), array(word))"""


def _weighted_words(catalog_names: DataFrame) -> DataFrame:
    """Explode catalog names into tokens with their IDF weight, plus each name's total and cumulative weight."""
    tokens = materialize(
        catalog_names.select(
            "uni_product_name",
            F.explode(tokenize_product_name("uni_product_name")).alias("word"),
        )
    )
    name_count = catalog_names.select(F.count("*")).scalar()
    weights = (
        tokens.groupBy("word")
        .count()
        .select("word", F.log1p(name_count / F.col("count")).alias("weight"))
    )
    name_window = Window.partitionBy("uni_product_name")
    cumulative_window = name_window.orderBy("weight", "word").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return tokens.join(weights, "word").withColumns(
        {
            "total": F.sum("weight").over(name_window),
            "remaining": F.sum("weight").over(cumulative_window),
        }
    )


def _find_word_matches(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the candidate catalog tokens (``meant``) for each input token, with a match score (``credit``)."""
    # A typo adds at most one character, so longer tokens cannot match anything in the vocabulary.
    matchable = tokens.filter(
        F.length("word") <= vocabulary.select(F.max(F.length("word"))).scalar() + 1
    )
    input_variants = matchable.selectExpr(
        "word", f"explode(array(word) || {_TYPO_FORMS}) AS form"
    )
    catalog_variants = vocabulary.selectExpr(
        "word AS meant", f"explode({_SHORT_FORMS} || {_TYPO_FORMS}) AS form"
    )
    score = f"CASE WHEN word = meant THEN 1 WHEN word = form THEN {_ABBREVIATION_CREDIT}D ELSE {_TYPO_CREDIT}D END"
    return (
        input_variants.join(catalog_variants, "form")
        .groupBy("word", "meant")
        .agg(F.expr(f"max({score}) AS credit"))
    )


def unified_name_matching(
    sales: DataFrame, products: DataFrame, min_coverage: float = 0.4
) -> DataFrame:
    """Return each product name with its most frequently reported catalog name (``known_name``) and a ``suggested_name``.

    The suggestion is the catalog name with the highest matched token weight, or null if none reaches ``min_coverage``
    of its total weight. Any such match must include one of the catalog name's rarest tokens, so only those are
    indexed (prefix filtering), with no loss of recall. Ties go to the name that more other product names map to.
    """
    catalog_names = (
        products.filter(not_null_condition("uni_product_name"))
        .select("uni_product_name")
        .distinct()
    )
    pair_counts = (
        sales.filter(not_null_condition("product_name"))
        .groupBy("product_name", "uni_product_name")
        .agg(row_count())
    )
    known_name_counts = pair_counts.join(
        catalog_names.withColumn("known_name", F.col("uni_product_name")),
        "uni_product_name",
        "left",
    )
    names = materialize(
        most_common(
            known_name_counts,
            ["product_name"],
            ["known_name"],
            "if(known_name IS NULL, 0, row_count)",
        )
        .repartition(task_slots(sales.sparkSession))
        .select(
            F.md5("product_name").alias("id"),
            "*",
            tokenize_product_name("product_name").alias("words"),
        )
    )
    catalog_tokens = materialize(_weighted_words(catalog_names))

    tokens = names.selectExpr("id", "known_name", "explode(words) AS word")
    token_matches = _find_word_matches(
        tokens.select("word").distinct(), catalog_tokens.select("word").distinct()
    )
    token_scores = (
        tokens.join(prepare_lookup(token_matches), "word")
        .repartition(task_slots(sales.sparkSession), "id")
        .groupBy("id", "known_name", "meant")
        .agg(F.expr("max(credit) AS credit"))
        .groupBy("id", "known_name")
        .agg(F.expr("map_from_entries(collect_list(struct(meant, credit))) AS credits"))
    )
    usage_counts = names.groupBy(F.expr("known_name AS uni_product_name")).agg(
        F.expr("count(*) AS uses")
    )
    inverted_index = (
        catalog_tokens.groupBy("uni_product_name", "total")
        .agg(
            F.expr("collect_list(struct(word, weight)) AS terms"),
            F.expr(
                f"collect_list(if(remaining >= {min_coverage} * total, word, NULL)) AS rarest"
            ),
        )
        .join(usage_counts, "uni_product_name", "left")
        .selectExpr("* EXCEPT (rarest)", "explode(rarest) AS word")
    )
    matched_weight = "aggregate(terms, 0D, (sum, term) -> sum + term.weight * ifnull(try_element_at(credits, term.word), 0))"
    other_usage_count = "ifnull(uses, 0) - int(known_name <=> uni_product_name)"
    sort_key = f"struct(-rint(covered * 1e6), -({other_usage_count}), rint(total * 1e6), uni_product_name)"
    best_matches = (
        token_scores.withColumn("word", F.expr("explode(map_keys(credits))"))
        .join(prepare_lookup(inverted_index), "word")
        .withColumn("covered", evaluate_once(F.expr(matched_weight)))
        .filter(f"covered >= {min_coverage} * total")
        .groupBy("id")
        .agg(F.expr(f"min({sort_key}).uni_product_name AS suggested_name"))
    )
    return names.join(best_matches, "id", "left").select(
        "product_name", "known_name", "suggested_name"
    )
