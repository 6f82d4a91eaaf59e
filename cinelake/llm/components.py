"""Connected components of a link table, as repeated joins over its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.lineage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (``node``, ``root``).

    ``links`` has two columns of one type; direction, repeats and self-links do
    not matter.  A node without a link to another node gets no row, and an empty
    table gives an empty result.

    Each round replaces a node's links by links to the smallest node it sees,
    first for its larger neighbours, then for its smaller ones, until every
    component is a star around its smallest node.  That takes a number of
    rounds that is logarithmic in the size of the largest component.  Only
    per-node minima are aggregated, so a node with very many links is reduced
    before the shuffle and split by adaptive execution in the join.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = materialize(edges.filter("node <> root").distinct())
    state = _state(edges)
    while state[0]:
        edges = materialize(_link_smaller(_link_larger(edges)))
        previous, state = state, _state(edges)
        if state == previous:
            break
    return edges


def _state(edges: DataFrame) -> tuple:
    """Row count and content checksum, to see whether a round changed anything."""
    mixed = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    nearest = both.groupBy("node").agg(F.min("root").alias("low"))
    larger = edges.select(F.col("root").alias("node"), F.col("node").alias("far"))
    moved = larger.join(nearest, "node").select(
        F.col("far").alias("node"), F.least("node", "low").alias("root")
    )
    return moved.distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    nearest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(nearest, "node").select(
        F.col("root").alias("node"), F.col("low").alias("root")
    )
    own = nearest.select("node", F.col("low").alias("root"))
    return moved.union(own).filter("node <> root").distinct()
