"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns a and b of one orderable type, without nulls. Returns node and
    component (the smallest node reachable) for every node that has a link to another."""
    members = larger_members(links)
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def larger_members(links: DataFrame) -> DataFrame:
    """As ``connected_components``, without the rows of the smallest nodes themselves.

    Each round hangs the larger neighbours of every node under its smallest neighbour, then the
    smaller ones, which halves the depth of the trees; the number of links never grows. Rounds
    end when every node hangs right under the smallest of its component, which links to a common
    partner mostly do from the start. Each round is checkpointed, so a lost executor costs one round.
    """
    edges = _downward(links).checkpoint()
    node = Window.partitionBy("a")
    while not _all_direct(edges):
        both = _each(edges, _edge("a", "b"), _edge("b", "a"))
        large = both.withColumn("m", F.least("a", F.min("b").over(node))).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = large.withColumn("m", F.min("b").over(node))
        edges = _each(small, _edge("b", "m"), _edge("a", "m")).where("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _edge(a: str, b: str) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))


def _each(rows: DataFrame, *made: Column) -> DataFrame:
    """All the given structs of every row, as rows."""
    return rows.select(F.inline(F.array(*made)))


def _all_direct(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just one, which itself has none."""
    ends = _each(edges, F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
                 F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    return ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger")) \
        .where("smaller > 1 OR smaller = 1 AND larger = 1").isEmpty()


def _downward(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
