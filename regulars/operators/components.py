"""Connected components of the graph of organisations linked by invitations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.values import is_set
from regulars.operators.skew import HotKeys, lookup_join
from regulars.sources.storage import Scratch, materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges `(a, b)` with `a < b`, dropping self-loops and nulls."""
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel(
    df: DataFrame, n_rows: int, column: str, node_labels: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its `label` from `node_labels`, leaving unmatched nodes unchanged."""
    lookup = node_labels.select(
        F.col("node").alias(column), F.col("label").alias("_new")
    )
    joined = HotKeys.find(df, column, n_rows=n_rows).join(df, lookup, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `(node, label)` for the nodes of edges `(a, b)`, with one arbitrary label per connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each node is labelled with the lowest-hashing node among itself and its neighbours. This shrinks the graph
    by a constant factor per iteration regardless of diameter, and high-degree nodes only cost a min aggregation.
    """
    edges, metrics = scratch.store_measured(
        _normalize_edges(edges), n_edges=F.count("*")
    )
    iterations = []
    while n_edges := metrics["n_edges"]:
        rank_a, rank_b = (
            F.xxhash64(endpoint, F.lit(len(iterations))) for endpoint in "ab"
        )
        node_labels = scratch.store(
            edges.select(
                F.explode(F.array("a", "b")).alias("node"),
                F.when(rank_a < rank_b, F.col("a"))
                .otherwise(F.col("b"))
                .alias("label"),
                F.least(rank_a, rank_b).alias("rank"),
            )
            .groupBy("node")
            .agg(F.min_by("label", "rank").alias("label"))
        )
        iterations.append((node_labels, 2 * n_edges))
        contracted = _relabel(
            _relabel(edges, n_edges, "a", node_labels), n_edges, "b", node_labels
        )
        edges, metrics = scratch.store_measured(
            _normalize_edges(contracted), n_edges=F.count("*")
        )

    # Each label is a node of its own component, so labels never collide. Resolve them in reverse order
    # so that each iteration's table is only joined to smaller ones.
    resolved_labels = edges.toDF("node", "label")
    for node_labels, n_nodes in reversed(iterations):
        resolved_labels = _relabel(node_labels, n_nodes, "label", resolved_labels)
    return resolved_labels


def org_invite_components(users: DataFrame) -> DataFrame:
    """Return each organisation's component, identified by its lowest `org_id`, with organisation and user counts."""
    members = users.filter(F.col("org_id").isNotNull())
    invitations = members.filter(is_set("invited_by_user_id")).select(
        F.col("invited_by_user_id").alias("user_id"), F.col("org_id").alias("a")
    )
    edges = lookup_join(
        invitations, members.select("user_id", F.col("org_id").alias("b")), ["user_id"]
    )
    with Scratch(users.sparkSession) as scratch:
        labels = connected_components(edges, scratch).withColumnRenamed(
            "node", "org_id"
        )
        orgs, metrics = scratch.store_measured(
            members.groupBy("org_id").count().join(labels, "org_id", "left"),
            n_rows=F.count("*"),
        )
        orgs = orgs.withColumn("label", F.coalesce("label", "org_id"))
        components = orgs.groupBy("label").agg(
            F.min("org_id").alias("component_id"),
            F.count("*").alias("n_orgs"),
            F.sum("count").alias("n_users"),
        )
        return materialize(
            HotKeys.find(orgs, "label", **metrics)
            .join(orgs, components)
            .drop("label", "count")
        )
