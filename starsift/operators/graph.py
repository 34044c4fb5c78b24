"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"). Edges are kept as (hi, lo) with hi > lo.
A large-star step hangs a node's larger neighbours on the smallest node it
knows; a small-star step does the same with its smaller neighbours. The edge
set shrinks to one star per component, whose centre is its smallest node, in a
number of rounds that grows with the logarithm of the longest path. The loop on
the driver runs over rounds only and ends when nothing is left to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import salted_join
from starsift.session import discard, materialize, renamed


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over distinct (hi, lo) edges."""
    # most nodes of a large component share a centre, so both joins spread a node's edges
    smallest = edges.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("to"))
    large = salted_join(edges, smallest, ["lo"], "hi", "left").select("hi", F.coalesce("to", "lo").alias("lo")).distinct()
    lowest = large.groupBy("hi").agg(F.min("lo").alias("to"))
    moved = salted_join(large, lowest, ["hi"], "lo")
    return moved.select(F.when(F.col("lo") == F.col("to"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("to").alias("lo")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node hangs on one centre and no centre hangs on another node."""
    end = lambda node, up: F.struct(F.col(node).alias("node"), F.lit(up).alias("up"), F.lit(1 - up).alias("down"))
    ends = F.array(end("hi", 1), end("lo", 0))
    nodes = edges.select(F.inline(ends)).groupBy("node").agg((F.sum("up") + F.max("down")).alias("n"))
    return nodes.where("n > 1").isEmpty()


def component_stars(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to a smaller one in its component.

    The component is its smallest node, which has no row of its own. ``edges``
    has ``src`` and ``dst``; loops and edges with a null end are ignored. The rows
    are stored and can be given to ``discard``.
    """
    pair = edges.where(F.col("src") != F.col("dst"))
    stars = materialize(pair.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct())
    while not _is_star_forest(stars):
        done, stars = stars, materialize(_round(stars))
        discard(done)
    return renamed(stars, {"hi": "node", "lo": "component"})


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = the smallest node id in the node's component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (both
    directions are used). String ids are compared in byte order.
    """
    return (
        nodes.select("node")
        .distinct()
        .join(component_stars(edges), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
