"""Segments of outlets that sell a similar mix of categories, by k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflake.functions.sales import not_null_condition, totals
from shelflake.joins import join_group_aggregates, prepare_lookup
from shelflake.operators.ranking import with_row_number
from shelflake.schema import OUTLET_KEY_COLUMNS
from shelflake.session import materialize, run_concurrently


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add ``features``, the profile's shares as a sparse vector with one dimension for each category there is."""
    parts = profiles.selectExpr("profile", "outlets", "inline(shares)")
    dimensions = with_row_number(parts.select("category").distinct(), [], ["category"])
    entries = F.expr(
        "sort_array(collect_list(struct(int(position - 1) AS index, category, share))) AS entries"
    )
    placed = (
        parts.join(prepare_lookup(dimensions), "category")
        .groupBy("profile", "outlets", "group_size")
        .agg(entries)
    )
    # SQL has no constructor for a sparse vector, but can parse one from the fields that it is stored as.
    stored = F.expr(
        "struct(0 AS type, group_size AS size, entries.index AS indices, entries.share AS values) AS v"
    )
    return placed.select(
        "profile",
        F.expr(
            "transform(entries, entry -> struct(entry.category, entry.share)) AS shares"
        ),
        "outlets",
        F.from_json(F.to_json(F.struct(stored)), StructType().add("v", VectorUDT()))[
            "v"
        ].alias("features"),
    )


def _with_distances(assigned: DataFrame) -> DataFrame:
    """Add each profile's Euclidean ``distance`` from the mean profile of its segment's outlets."""
    parts = assigned.selectExpr("profile", "segment", "outlets", "inline(shares)")
    sizes = assigned.groupBy("segment").agg(F.expr("sum(outlets) AS size"))
    totals_by_category = parts.groupBy("segment", "category").agg(
        F.expr("sum(outlets * share) AS total")
    )
    means = totals_by_category.join(sizes, "segment").selectExpr(
        "segment", "category", "total / size AS mean"
    )
    means = materialize(means)
    norms = means.groupBy("segment").agg(
        F.expr("sum(mean * mean) AS norm"), F.expr("count(*) AS categories")
    )
    # A category that the profile lacks contributes its squared mean: the norm less the categories it has.
    lacking = "if(count(*) = categories, 0, greatest(norm - sum(mean * mean), 0))"
    return (
        parts.join(
            prepare_lookup(means.join(norms, "segment")), ["segment", "category"]
        )
        .groupBy("profile", "segment", "norm", "categories")
        .agg(F.expr(f"sqrt(sum(pow(share - mean, 2)) + {lacking}) AS distance"))
        .select("profile", "segment", "distance")
    )


def _cluster(profiles: DataFrame, segments: int, seed: int, restarts: int) -> DataFrame:
    """Add ``segment`` from the best of several k-means runs, giving any unused segment the worst-fitting profile."""
    count = profiles.count()
    if count < 2:
        return profiles.withColumn("segment", F.lit(0))
    points = materialize(_with_features(profiles))
    kmeans = partial(
        KMeans,
        k=segments,
        predictionCol="segment",
        weightCol="outlets",
        maxIter=100,
        tol=1e-3,
    )
    runs = [
        partial(kmeans(seed=seed + restart).fit, points) for restart in range(restarts)
    ]
    best = min(
        run_concurrently(profiles.sparkSession, runs),
        key=lambda model: round(model.summary.trainingCost, 9),
    )
    assigned = materialize(best.transform(points).drop("features"))
    used = {segment for (segment,) in assigned.select("segment").distinct().collect()}
    for unused in sorted(set(range(segments)) - used)[: count - len(used)]:
        (farthest,) = (
            _with_distances(assigned).selectExpr("max_by(profile, distance)").first()
        )
        moved = F.when(F.col("profile") == farthest, unused).otherwise(F.col("segment"))
        assigned = materialize(assigned.withColumn("segment", moved))
    return assigned


def outlet_segments(
    sales: DataFrame, segments: int = 5, seed: int = 0, restarts: int = 3
) -> DataFrame:
    """Each outlet's revenue, ``segment`` and ``distance`` from its segment's mean.

    An outlet's profile is each category's share of its revenue. Equal profiles are clustered once, with a weight.
    """
    usable = sales.filter(not_null_condition(*OUTLET_KEY_COLUMNS, "category")).filter(
        "sales_rub > 0"
    )
    share = "nanvl(round(part.rub / total_sales_rub, 12), 0)"
    shares = f"transform(parts, part -> named_struct('category', part.category, 'share', {share}))"
    outlets = materialize(
        usable.groupBy(*OUTLET_KEY_COLUMNS, "category")
        .agg(F.expr("sum(sales_rub) AS sales_rub"))
        .groupBy(*OUTLET_KEY_COLUMNS)
        .agg(
            *totals("sales_rub"),
            F.expr(
                "sort_array(collect_list(struct(category, sales_rub AS rub))) AS parts"
            ),
        )
        .selectExpr(*OUTLET_KEY_COLUMNS, "total_sales_rub", f"{shares} AS shares")
        .withColumn("profile", F.expr("md5(to_json(shares))"))
    )
    profiles = materialize(
        outlets.groupBy("profile", "shares").agg(F.expr("double(count(*)) AS outlets"))
    )
    placed = _with_distances(_cluster(profiles, segments, seed, restarts))
    return join_group_aggregates(outlets, placed, ["profile"]).select(
        *OUTLET_KEY_COLUMNS, "total_sales_rub", "segment", "distance"
    )
