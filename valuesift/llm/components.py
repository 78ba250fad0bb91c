"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from valuesift.operators.joins import lookup_join
from valuesift.sources.scratch import (
    MaterializedRows,
    materialize,
    materialize_and_measure,
)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _find_leaders(edges: DataFrame, seed: int) -> MaterializedRows:
    """Pick each ``node``'s ``leader``: the lowest-hash node among itself and its neighbours."""

    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_node("a") < hash_node("b"), col("a"))
        .otherwise(col("b"))
        .alias("leader"),
    )
    leader = min_by("leader", hash_node("leader"))
    return materialize_and_measure(
        endpoints.groupBy("node").agg(leader.alias("leader"))
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: MaterializedRows
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    lookup = MaterializedRows(leaders.rows.toDF(node_col, "followed"), leaders.is_small)
    joined = lookup_join(df, lookup, [node_col], "left")
    return joined.withColumn(node_col, coalesce("followed", node_col)).drop("followed")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the ``leader`` of its connected component.

    Nodes are 64-bit integers, and the leader is one of them. Each iteration contracts every node
    into a neighbour chosen by a reseeded hash, which shrinks any graph, including a long path, by
    a constant factor on average (Lacki, Mirrokni and Wlodarczyk, 2018). Neighbours are aggregated
    rather than collected into lists, so high-degree nodes are safe. Self-loops are ignored.
    """
    edges, leader_maps = _deduplicate_edges(edges), []
    while not edges.isEmpty():
        leader_maps.append(_find_leaders(edges, seed=len(leader_maps)))
        edges = _deduplicate_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leader_maps[-1]), "b", leader_maps[-1]
            )
        )
    if not leader_maps:
        return edges.toDF("node", "leader")
    leaders = leader_maps.pop()
    while leader_maps:
        leaders = materialize_and_measure(
            _replace_with_leaders(leader_maps.pop().rows, "leader", leaders)
        )
    return leaders.rows


def distinct_nodes(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its minimum ``key`` (``first_key``) and row count (``n_members``)."""
    aggregations = F.min("key").alias("first_key"), count("*").alias("n_members")
    return materialize(members.groupBy("node").agg(*aggregations))


def with_component_min_key(
    members: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add ``first_key``, the minimum key in the connected component of each member's node.

    Most nodes have one member and no edges, and are excluded from the lookup side of every join.
    """
    connected_nodes = materialize(connected_components(edges).join(nodes, "node"))
    component_min_keys = connected_nodes.groupBy("leader").agg(
        F.min("first_key").alias("first_key")
    )
    min_key_lookup = (
        lookup_join(
            connected_nodes.select("node", "leader"), component_min_keys, ["leader"]
        )
        .select("node", "first_key")
        .union(nodes.filter(col("n_members") > 1).select("node", "first_key"))
        .groupBy("node")
        .agg(F.min("first_key").alias("first_key"))
    )
    joined = lookup_join(members, min_key_lookup, ["node"], "left")
    return joined.withColumn("first_key", coalesce("first_key", "key"))
