"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weave.session import work_dir


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every node ``u``. Checkpointed, so that joins with it can split a node
    that holds a large part of all links."""
    return links.groupBy("u").agg(F.min("v").alias("least")).checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node in ``links`` (columns u, v).

    Alternates two steps until nothing changes: link every larger neighbour of a node to its smallest one,
    then link its smaller neighbours and itself to the smallest. Each component ends as a star. The number
    of rounds grows with the logarithm of its size, and the links never become more than at the start.
    """
    work_dir(links.sparkSession)
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = (
            both.join(_nearest(both), "u").filter("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct().checkpoint()
        )
        near = links.join(_nearest(links), "u")
        links = (
            near.select("u", F.col("least").alias("v"))
            .unionByName(near.filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v")))
            .distinct().checkpoint()
        )
        before, state = state, links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
