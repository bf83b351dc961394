"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that ``links`` (a, b) names.

    ``component`` is the smallest node that can be reached. Each round first ties the
    larger neighbours of every node, then its smaller ones, to its smallest neighbour.
    Chains shorten by half and more, so rounds grow with the logarithm of the longest
    chain. Minima are combined before the shuffle and written before they are joined,
    so that a node with very many links can be split over tasks. Links with a null end
    and links of a node to itself say nothing and are ignored.
    """
    tree = materialize(_downward(links.select("a", "b")), "links")
    before = None
    while (now := _state(tree)) != before:
        before = now
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tree = _downward(_tie(both.where("b > a"), _least(both)))
        least = _least(tree)
        tree = materialize(_downward(_tie(tree, least).unionByName(least.toDF("a", "b"))), "links")
    roots = tree.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node a to the smaller node b."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _least(links: DataFrame) -> DataFrame:
    """The smallest among each node a and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return materialize(least.select("a", F.least("a", "m").alias("m")), "least")


def _tie(links: DataFrame, least: DataFrame) -> DataFrame:
    """Link every neighbour b to the smallest neighbour of its a."""
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
