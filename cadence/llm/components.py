"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import shared_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that links (a, b) reach from each linked node.

    Alternates two steps until nothing changes. First every larger neighbour of
    a node is tied to the node's smallest neighbour, then every node keeps one
    tie to its smallest neighbour and ties its other smaller ones to that. The
    number of links never grows, and a node with very many links costs partial
    minima and a join whose large side adaptive execution can split. Links to
    itself and nulls are ignored; no links give no rows.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.col("b").cast("decimal(38,0)")).alias("low"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == seen:
            break
        seen = state
        pairs = _both_ways(links)
        lowest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = pairs.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
        links = small.where("a <> b").distinct().checkpoint()
    tied = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tied.union(links.select("b", "b")).distinct()
