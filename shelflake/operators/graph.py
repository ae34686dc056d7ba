"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Long paths shrink
geometrically, and each step is an aggregation and a join, so adjacency lists are never collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.sales import not_null_condition
from shelflake.joins import join_group_aggregates
from shelflake.session import iterate_until, materialize


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(parent) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "parent")
    joined = join_group_aggregates(edges, min_neighbours, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_group_aggregates(edges, _find_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("node", "true AS is_child").union(
        edges.selectExpr("parent", "false")
    )
    node_states = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return node_states.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges (node, parent) with ``parent < node``.

    The minimum node itself has no output row.
    """
    return iterate_until(
        edges.distinct(),
        lambda current: _small_star(_large_star(current)),
        _is_star_forest,
    )


def find_linked_groups(records: DataFrame, link_columns: Sequence[str]) -> DataFrame:
    """Group the ``node`` values that are linked, directly or transitively, by a shared key in ``link_columns``.

    Returns node, root (the minimum node of its group) and group_size. Keys that contain a null create no edges.
    Each node is connected only to its key's minimum node, so a key with n nodes needs O(n) edges, not O(n^2).
    """
    records = materialize(records.select("node", *link_columns).distinct())
    linkable = records.filter(not_null_condition(*link_columns))
    key_groups = linkable.groupBy(*link_columns).agg(
        F.expr("min(node) AS parent"), F.expr("count(*) AS nodes")
    )
    edges = join_group_aggregates(
        linkable, key_groups.filter("nodes > 1"), link_columns
    ).filter("node != parent")
    components = connected_components(edges.select("node", "parent"))
    group_sizes = (
        components.groupBy("parent")
        .agg(F.expr("count(*) + 1 AS group_size"))
        .withColumnRenamed("parent", "root")
    )
    nodes = records.select("node").distinct().join(components, "node", "left")
    members = join_group_aggregates(
        nodes.selectExpr("node", "coalesce(parent, node) AS root"),
        group_sizes,
        ["root"],
        "left",
    )
    return members.selectExpr("node", "root", "coalesce(group_size, 1) AS group_size")
