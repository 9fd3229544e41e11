"""Connected components of a graph too large for one machine, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.operators.ordering import checkpointed


def _to_least(links: DataFrame) -> DataFrame:
    """Add to links (a, b) the least neighbour of a, as ``least``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours to its least one, then ties itself and its smaller neighbours to
    the least of those. Every component ends as a star, after a number of
    rounds that grows with the logarithm of its size. Nothing is collected but
    one checksum a round.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = checkpointed(links.filter("a != b").select(larger, smaller).distinct())
    before = None
    while True:
        after = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(pmod(xxhash64(b, a), 1000003))")).first()
        if after == before or not after[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = after
        around = _to_least(links.union(links.select("b", "a")))
        large = around.filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = _to_least(large)
        links = checkpointed(small.select("a", F.col("least").alias("b")).union(small.filter("b != least").select("b", "least")).distinct())
