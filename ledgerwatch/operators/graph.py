"""Connected components, and the clusters of the user-address fund-flow graph.

Components are found with alternating star contractions: every node is linked
to the smallest node it knows of, first through its parents' parents, then
through its own parents, until only stars around the smallest nodes remain.
The number of rounds grows with the logarithm of the longest chain.  Each
round is a minimum per node and a join back, so the edges of a node linked to
very many others are never gathered in one task, and is written to the shared
work folder, so that plans stay short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators import measures as m
from ledgerwatch.session import stored


def _smallest_parent(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("smallest"))


def _contract(links: DataFrame) -> DataFrame:
    """One round: link children to grandparents, then parents to their smallest sibling."""
    up = _smallest_parent(links).withColumnRenamed("child", "parent")
    raised = (
        links.join(up, "parent", "left")
        .select("child", F.coalesce("smallest", "parent").alias("parent"))
        .distinct()
    )
    pairs = raised.join(_smallest_parent(raised), "child")
    return (
        pairs.select(
            F.explode(
                F.array(
                    F.struct(F.col("child"), F.col("smallest").alias("parent")),
                    F.struct(F.col("parent").alias("child"), F.col("smallest").alias("parent")),
                )
            ).alias("link")
        )
        .select("link.*")
        .filter("child > parent")
        .distinct()
    )


def _is_stars(links: DataFrame) -> bool:
    """Whether every child has one parent, and no parent has a parent."""
    both = links.select(F.col("child").alias("node"), F.lit(1).alias("up")).unionAll(
        links.select(F.col("parent").alias("node"), F.lit(0).alias("up")).distinct()
    )
    return both.groupBy("node").count().filter("count > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Edges with a null end are ignored; an edge from a node to itself makes the
    node a component of its own.
    """
    edges = stored(edges.select("a", "b").dropna().distinct(), "components")
    links = edges.filter("a <> b").select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    while not _is_stars(links):
        links = stored(_contract(links), "components")
    nodes = edges.select(F.col("a").alias("node")).unionAll(edges.select("b")).distinct()
    return nodes.join(links, nodes["node"] == links["child"], "left").select(
        "node", F.coalesce("parent", "node").alias("component")
    )


def user_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest user id) of every user in ``edges(user_id, to_address)``."""
    first = edges.groupBy("to_address").agg(F.min("user_id").alias("b"))
    links = edges.join(first, "to_address").select(F.col("user_id").alias("a"), "b")
    return connected_components(links).toDF("user_id", "label")


def address_clusters(transfers: DataFrame) -> DataFrame:
    """Per user with an edge: cluster id and the user and address counts of its cluster.

    Nearly all addresses have one user and link nobody, so only the others are
    searched for components; a user without any is a cluster of its own.
    """
    shared = stored(m.shared_address_edges(m.paid_addresses(transfers), 2), "clusters")
    labels = user_components(shared)
    # Each user counts all its addresses; what several users counted is taken back at one of them.
    counted_again = shared.groupBy("to_address").agg(F.min("user_id").alias("user_id"), (1 - F.count(F.lit(1))).alias("n"))
    counted = m.address_edges(transfers).select("user_id", F.lit(1).alias("n")).unionByName(counted_again.select("user_id", "n"))
    users = stored(
        counted.groupBy("user_id")
        .agg(F.sum("n").alias("n"))
        .join(labels, "user_id", "left")
        .select("user_id", F.coalesce("label", "user_id").alias("cluster_id"), "n"),
        "clusters",
    )
    sizes = users.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_addresses"))
    return users.join(sizes, "cluster_id").select("user_id", "cluster_id", "n_users", "n_addresses")


def cluster_summary(transfers: DataFrame, clusters: DataFrame, scores: DataFrame) -> DataFrame:
    """Per cluster: size, money withdrawn along its edges, flagged users and risk."""
    rows = m.user_rows(
        transfers, m.is_withdrawal() & F.col("to_address").isNotNull(), ["amount_usd"]
    )
    per_user_flow = rows.groupBy("user_id").agg(F.sum("amount_usd").alias("flow"))
    users = clusters.join(per_user_flow, "user_id", "left").join(
        scores.select("user_id", "risk_score"), "user_id", "left"
    )
    return users.groupBy("cluster_id").agg(
        F.first("n_users").alias("n_users"),
        F.first("n_addresses").alias("n_addresses"),
        F.coalesce(F.sum("flow"), F.lit(0)).cast("decimal(38,2)").alias("withdrawn_usd"),
        F.count("risk_score").alias("n_flagged_users"),
        F.coalesce(F.sum("risk_score"), F.lit(0)).cast("long").alias("risk_total"),
    )
