"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (long columns ``a``, ``b``) the smallest node it can reach.

    Returns ``node, root``. Edges may repeat, come in either direction or join a node to itself.
    Each round hangs every node's neighbours under the smallest of them, first the larger
    neighbours, then the smaller ones, so the number of rounds grows with the logarithm of the
    graph's diameter and the edges never become more than they were. The rounds' results go to
    the session's checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.union(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
