"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Every node merges into the member of its neighbourhood with the lowest hash, and the smaller graph
is contracted again under a new hash. The node count falls by a constant factor each step, regardless
of topology: a chain of n nodes takes O(log n) steps, where label propagation would take n. Fully
contracted components drop out, and no step builds a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestle.operators.joins import lookup
from pestle.storage import Scratch, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as two columns of node ids.

    Returns ``node`` and ``component`` for every node that is connected to another. The component label
    is the id of one of its nodes and is deterministic across runs.
    """
    with Scratch(edge_list.sparkSession) as scratch:
        edges = scratch.store(_simplify_graph(edge_list.toDF("a", "b")), "edges")
        leader_maps = []
        while not leader_maps or not edges.isEmpty():
            leader_maps.append(
                scratch.store(_choose_leaders(edges, step=len(leader_maps)), "leaders")
            )
            edges = scratch.replace(edges, _contract(edges, leader_maps[-1]), "edges")

        # Compose the mappings in reverse, starting from the smallest, to keep every join as small as possible.
        components = leader_maps.pop()
        for leader_map in reversed(leader_maps):
            components = leader_map.join(
                lookup(components, "leader", final="leader"), "leader", "left"
            ).select("node", F.coalesce("final", "leader").alias("leader"))
        return materialize(
            components.withColumnRenamed("leader", "component"), "components"
        )


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest hash among itself and its neighbours."""
    ranked_endpoints = [
        F.struct(F.xxhash64(F.lit(step), c).alias("rank"), F.col(c).alias("id"))
        for c in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*ranked_endpoints).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("leader"))
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.join(lookup(leaders, endpoint, leader="leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _simplify_graph(edges)


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops and edges with a null endpoint."""
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()
