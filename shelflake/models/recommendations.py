"""Recommendations of products that an outlet does not sell yet but its peers do.

Peers are found by MinHash clustering (Das et al., "Google News Personalization", WWW 2007). Each outlet is hashed to
one small bucket per band, and two outlets collide more often the more their assortments overlap. Counting products
per bucket therefore weights each peer by its similarity without a pairwise join of outlets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.joins import join_group_aggregates
from shelflake.operators.normalize import union_layouts
from shelflake.operators.ranking import with_row_number
from shelflake.operators.similarity import (
    minhash_buckets,
    outlet_products,
    outlet_assortments,
)
from shelflake.schema import OUTLET_KEY_COLUMNS
from shelflake.session import (
    materialize,
    materialize_with_metrics,
    small_tasks,
    estimate_task_count,
)

_BANDS = 64
_ROWS_PER_BAND = 3
# Minimum share of a bucket's outlets that must sell a product for it to be a candidate.
_TYPICAL_SHARE = 0.1
# A vote record holds only a few numbers, so this many are about the size of one sales row.
_VOTES_PER_ROW = 4
# Approximate fan-out of a task's input when a bucket's candidate products are joined to its outlets.
_OFFERS_GROWTH = 4


def _compute_peer_scores(assortments: DataFrame, num_tasks: int) -> DataFrame:
    """Score each candidate item an outlet lacks, per bucket, by the share of the bucket's outlets that sell it."""
    members = materialize(
        minhash_buckets(assortments, _BANDS, _ROWS_PER_BAND, num_tasks)
    )
    bucket_sizes = (
        members.groupBy("bucket").agg(F.expr("count(*) AS size")).filter("size > 1")
    )
    members = materialize(join_group_aggregates(members, bucket_sizes, ["bucket"]))
    frequent_items = (
        members.selectExpr("bucket", "size", "explode(items) AS item")
        .groupBy("bucket", "size", "item")
        .agg(F.expr("count(*) / size AS votes"))
        .filter(f"votes >= {_TYPICAL_SHARE} AND votes < 1")
        .drop("size")
    )
    candidates = join_group_aggregates(members, frequent_items, ["bucket"])
    return candidates.filter("NOT array_contains(items, item)").select(
        *OUTLET_KEY_COLUMNS, "item", "votes"
    )


def _recommend_best_sellers(assortments: DataFrame, count: int) -> DataFrame:
    """Return the most widely sold items that each outlet lacks, ranked within its chain or overall.

    An outlet with n products lacks at least ``count`` of the top n + ``count``, so only those ranks are joined.
    """
    scoped = assortments.withColumn(
        "scope", F.expr("explode(array(retail_chain, NULL))")
    )
    outlet_counts = (
        scoped.selectExpr("scope", "explode(items) AS item")
        .groupBy("scope", "item")
        .count()
    )
    ranked_items = with_row_number(
        outlet_counts, ["scope"], [F.desc("count"), "item"]
    ).select("scope", "position", "item")
    candidate_ranks = scoped.withColumn(
        "position", F.expr(f"explode(sequence(1L, array_size(items) + {count}L))")
    )
    return (
        join_group_aggregates(candidate_ranks, ranked_items, ["scope", "position"])
        .filter("NOT array_contains(items, item)")
        .selectExpr(
            *OUTLET_KEY_COLUMNS,
            "item",
            "if(scope IS NULL, NULL, position) AS chain_rank",
            "position AS any_rank",
        )
    )


def _select_top_items(assortments: DataFrame, count: int, num_tasks: int) -> DataFrame:
    """Return the top ``count`` candidate items for each outlet, with their rank."""
    sort_order = [
        F.round("votes", 9).desc_nulls_last(),
        F.asc_nulls_last("chain_rank"),
        F.asc_nulls_last("any_rank"),
    ]
    return (
        union_layouts(
            [
                _compute_peer_scores(assortments, num_tasks),
                _recommend_best_sellers(assortments, count),
            ]
        )
        .groupBy(*OUTLET_KEY_COLUMNS, "item")
        .agg(
            F.expr("sum(votes) AS votes"),
            *[F.min(rank).alias(rank) for rank in ("chain_rank", "any_rank")],
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*OUTLET_KEY_COLUMNS).orderBy(*sort_order, "item")
            ),
        )
        .filter(F.col("rank") <= count)
    )


def assortment_recommendations(sales: DataFrame, count: int = 5) -> DataFrame:
    """Recommend ``count`` products that each outlet does not sell yet, or fewer if there are not enough candidates.

    Products are ranked from 1 by peer score, then popularity in the outlet's chain, then overall popularity.
    """
    spark = sales.sparkSession
    with small_tasks(spark, estimate_task_count(sales.count())):
        products, (pair_count,) = materialize_with_metrics(
            outlet_products(sales), "count(*)"
        )
    # Each outlet-product pair emits one vote per band, so derive the task count from votes rather than input size.
    num_tasks = estimate_task_count(pair_count * _BANDS // _VOTES_PER_ROW)
    with small_tasks(spark, num_tasks, _OFFERS_GROWTH):
        top_items = materialize(
            _select_top_items(
                materialize(outlet_assortments(products)), count, num_tasks
            )
        )
    item_names = (
        products.select("uni_product_name")
        .distinct()
        .withColumn("item", F.xxhash64("uni_product_name"))
    )
    return join_group_aggregates(top_items, item_names, ["item"]).select(
        *OUTLET_KEY_COLUMNS, "rank", "uni_product_name"
    )
