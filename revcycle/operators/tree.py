"""Walking a node tree stored as rows (url, children urls).

The walk expands one level per step with a join of the frontier to the node
table, so every step is distributed; only a one-row summary per level (rows
reached, first cycle, first dangling child) reaches the driver.  Each path is
carried as an array of urls, so a node listed under two parents is reached
twice and a cycle is recognised when a child is already on its own path.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TreeError(ValueError):
    """The tree reachable from the root has a cycle or a child with no node."""


def reachable_paths(nodes: DataFrame, root_url: str) -> DataFrame:
    """One row per path from the root: ``url`` (the node reached), ``depth`` and ``path``.

    ``nodes`` needs columns ``url`` and ``child`` (array of urls; NULL or empty
    for none).  Raises :class:`TreeError` naming the url of a reachable cycle or
    of a reachable child that has no node.
    """
    links = nodes.select("url", "child")
    known = nodes.select(F.col("url").alias("_known"))
    frontier = nodes.where(F.col("url") == F.lit(root_url)).select(
        "url", F.lit(0).alias("depth"), F.array(F.col("url")).alias("path")
    )
    levels = [frontier.persist(StorageLevel.MEMORY_AND_DISK)]
    # A path never repeats a node (a repeat is reported as a cycle), so the walk
    # ends after at most as many levels as there are nodes.
    depth = 0
    while True:
        depth += 1
        step = (
            frontier.join(links, "url")
            .select(F.explode("child").alias("url"), "path")
            .join(known, F.col("url") == F.col("_known"), "left")
            .select(
                "url",
                F.lit(depth).alias("depth"),
                F.concat(F.col("path"), F.array(F.col("url"))).alias("path"),
                F.array_contains(F.col("path"), F.col("url")).alias("_cycle"),
                F.col("_known").isNull().alias("_missing"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        summary = step.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.when(F.col("_cycle"), F.col("url"))).alias("cycle"),
            F.min(F.when(F.col("_missing"), F.col("url"))).alias("missing"),
        ).first()
        if summary["cycle"] is not None:
            raise TreeError(f"cycle in the tree at {summary['cycle']}")
        if summary["missing"] is not None:
            raise TreeError(f"child with no node: {summary['missing']}")
        if summary["n"] == 0:
            step.unpersist()
            break
        frontier = step.drop("_cycle", "_missing")
        levels.append(frontier)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out
