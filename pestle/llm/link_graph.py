"""Propagate trust and distrust scores over the host link graph.

Trust propagates from trusted seeds along outgoing links, since good sites rarely link to bad ones (TrustRank;
Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates backwards from blocked seeds to the
hosts that link to them (Anti-Trust Rank; Krishnan and Raj, 2006). Both are forms of personalised PageRank.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.functions.columns import sum_or_zero
from pestle.operators.frames import union_by_name
from pestle.operators.joins import summarise
from pestle.storage import Scratch, materialize


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    steps: int = 20,
    tolerance: float = 1e-4
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every host reachable from a seed.

    ``links`` has columns ``host`` and ``target``; ``seeds`` has ``host`` and the boolean ``trusted``.
    Each seed starts with a mass of 1, so scores are comparable across graph sizes; normalising them to
    sum to 1 gives the standard PageRank vector. Each iteration scales a host's newly received mass by
    ``damping`` and splits it evenly among its neighbours. Propagation stops after ``steps`` iterations,
    or once the total propagated mass falls to ``tolerance`` or below.

    Links and seeds are deduplicated. Nulls and self-loops are ignored.
    """
    edges = (
        links.select("host", "target")
        .filter(F.col("host") != F.col("target"))
        .distinct()
    )
    # Propagate both scores together, using a forward and a reversed copy of the graph.
    edge_pair = F.array(
        F.struct(
            _node_key(True, "host").alias("node"),
            _node_key(True, "target").alias("next"),
        ),
        F.struct(
            _node_key(False, "target").alias("node"),
            _node_key(False, "host").alias("next"),
        ),
    )
    seed_nodes = seeds.select("trusted", "host").dropna().distinct()
    with Scratch(links.sparkSession) as scratch:
        all_edges = scratch.store(edges, "host-links").select(F.inline(edge_pair))
        transitions = scratch.store(
            all_edges.join(
                summarise(all_edges, "node", F.count("*").alias("degree")), "node"
            ),
            "flows",
        )
        score_deltas = [
            scratch.store(
                seed_nodes.select(
                    F.struct("*").alias("node"), F.lit(1.0).alias("mass")
                ),
                "wave",
            )
        ]
        while (
            len(score_deltas) <= steps
            and score_deltas[-1].agg(sum_or_zero("mass")).first()[0] > tolerance
        ):
            by_destination = transitions.join(score_deltas[-1], "node").groupBy(
                F.col("next").alias("node")
            )
            incoming_mass = F.sum(damping * F.col("mass") / F.col("degree"))
            score_deltas.append(
                scratch.store(by_destination.agg(incoming_mass.alias("mass")), "wave")
            )

        trusted = F.col("node.trusted")
        totals = sum_or_zero("mass", trusted).alias("trust"), sum_or_zero(
            "mass", ~trusted
        ).alias("distrust")
        return materialize(
            union_by_name(score_deltas).groupBy("node.host").agg(*totals), "host-scores"
        )


def _node_key(trusted: bool, host_column: str) -> Column:
    return F.struct(F.lit(trusted).alias("trusted"), F.col(host_column).alias("host"))
