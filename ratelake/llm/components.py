"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in ``links`` (``a``, ``b``).

    Each pass hangs the neighbours of a node on its smallest neighbour, first the larger ones, then the
    smaller. Passes grow with the logarithm of the longest chain. Minima are combined before the shuffle and
    the joins can be split, so a node with very many links does not gather them in one task.
    """
    edges = scratch.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0"
    )
    before, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before, step = now, step + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = scratch.write(
            small.union(least).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
            f"links-{step}",
        )
        scratch.drop(f"links-{step - 1}")
