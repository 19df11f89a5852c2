"""Connected components of a graph held in a table."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetpulse.llm.common import packed


class Groups:
    """Groups of the nodes joined so far, each known by its smallest node."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def of(self, node: int) -> int:
        while (above := self.above.setdefault(node, node)) != node:
            self.above[node] = self.above[above]
            node = above
        return node

    def join(self, one: int, other: int) -> None:
        one, other = self.of(one), self.of(other)
        self.above[max(one, other)] = min(one, other)


def in_stars(links: DataFrame) -> DataFrame:
    """Each partition's nodes as ``a``, with the smallest node its own links lead to as ``b``."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = Groups()
        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
                groups.join(a, b)
        yield pd.DataFrame({"a": list(groups.above), "b": [groups.of(node) for node in groups.above]}, dtype="int64")

    return links.select("a", "b").mapInPandas(reduce, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """Return node and component, the smallest node that it can reach.

    ``edges`` has the long columns a and b. Every task first joins what its own
    edges join. A graph that then fits one partition is done in one more step,
    without a shuffle; larger ones take rounds over all partitions.
    """
    links = packed(in_stars(edges.where("a <> b")))
    whole = links.rdd.getNumPartitions() == 1
    found = packed(in_stars(links)) if whole else in_rounds(links.where("a <> b"))
    return found.select(F.col("a").alias("node"), F.col("b").alias("component"))


def in_rounds(links: DataFrame) -> DataFrame:
    """Link every node, and each smallest one too, to the smallest that it can reach.

    Every round hands each node's neighbours to its smallest neighbour, first
    those above the node and then those below it, which halves long chains.
    Rounds end when each edge joins a node to its component; a node with many
    neighbours is only ever reduced to a minimum, never gathered.
    """
    total = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        below = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = below.groupBy("a").agg(F.min("b").alias("least"))
        small = below.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = packed(small.where("a <> b").unionByName(lowest.select("a", F.col("least").alias("b"))).distinct())
        now = tuple(links.agg(F.count("*"), F.sum("b"), F.sum("a")).first())
        if now == total:
            break
        total = now
    return links.groupBy("a").agg(F.min("b").alias("b")).unionByName(links.select(F.col("b").alias("a"), "b").distinct())
