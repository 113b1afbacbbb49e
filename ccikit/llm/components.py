"""Connected components of a link table, by alternating star operations.

Each operation hangs the neighbours of a node on the smallest of them, so the links
turn into stars around the smallest member within a logarithmic number of passes. A
pass only aggregates per node and joins that result back; the aggregate is stored
first, so both sides of the join are plain shuffles and Spark can split a hub that
holds a large part of all links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For positions 0 to n - 1 joined by links (a, b), the smallest position each one reaches."""
    found = np.arange(n)
    while True:
        low = np.minimum(found[a], found[b])
        new = found.copy()
        for ends in (a, b, found[a], found[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, found):
            return found
        found = new


def _is_settled(links: DataFrame) -> bool:
    """Whether every node hangs on one centre and no centre hangs on another."""
    roles = (links.select(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
             .unionAll(links.select("low", F.lit(0), F.lit(1))))
    return (roles.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
            .where("hangs > 1 OR (hangs = 1 AND holds = 1)").isEmpty())


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """(node, component): for each linked node but the smallest of its component, that smallest.

    ``links`` has two BIGINT columns; direction, repeats and self-links do not matter,
    and a link with a null end is no link. Nodes missing from the result are the smallest
    of their component or have no link.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = workspace.store(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                            .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    while not _is_settled(links):
        # Larger neighbours move to the smallest member of each neighbourhood.
        both = (links.select(F.col("high").alias("node"), F.col("low").alias("other"))
                .unionAll(links.select("low", "high")))
        centres = workspace.store(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("centre")),
                                  "centres")
        links = workspace.store(both.where("other > node").join(centres, "node")
                                .select(F.col("other").alias("high"), F.col("centre").alias("low")).distinct(), "links")
        # Smaller neighbours move to the smallest of them.
        centres = workspace.store(links.groupBy("high").agg(F.min("low").alias("centre")), "centres")
        links = workspace.store(links.join(centres, "high").where("low <> centre")
                                .select(F.col("low").alias("high"), F.col("centre").alias("low"))
                                .unionAll(centres.select("high", "centre")).distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
