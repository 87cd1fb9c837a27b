"""Connected groups of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.store import shared_folder

#: Links that a task handles in a round, and the least number of tasks.
TASK_LINKS, LEAST_TASKS = 100_000, 8


def connected_groups(links: DataFrame) -> DataFrame:
    """`node` and `group` (its least node) for every node with a link to another one.

    `links` has two columns of one type, in any order and with repeats; null ends are
    ignored. Each round links all greater neighbours of a node, then all lesser ones, to
    the least of them, until nothing changes. The number of rounds grows with the logarithm of the
    groups' diameter, and no group is ever gathered in one place. The number of tasks follows that of
    the links, as each task of a shuffle writes files of its own, however few its rows are.
    """
    shared_folder(links.sparkSession)
    edges = links.toDF("a", "b").where("a <> b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while before != (state := _state(edges)):
        before = state
        tasks = max(LEAST_TASKS, state[0] // TASK_LINKS)
        edges = _lesser_to_least(_greater_to_least(edges.coalesce(tasks)).coalesce(tasks)).coalesce(tasks).checkpoint()
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return nodes.union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _greater_to_least(edges: DataFrame) -> DataFrame:
    """Link the greater neighbours of every node to the least node around it."""
    least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
    moved = edges.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b"))
    return moved.distinct()


def _lesser_to_least(edges: DataFrame) -> DataFrame:
    """Link every node and its lesser neighbours to the least of those."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
