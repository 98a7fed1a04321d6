"""Comparing all rows of a group in blocks, and joining the links into components.

A group may hold a large part of all rows, so it is never handed to one task:
``block_pairs`` splits it into blocks and sends each pair of blocks to a task of
its own.  Tasks return only the links that hold their rows together, at most
one per row, and ``connected_components`` joins them across tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorcast.sources.storage import checkpoint_root


def block_pairs(rows: DataFrame, group: str, key: str, block_rows: int) -> DataFrame:
    """Copy each row to every pair of blocks of its group that contains its block.

    Adds ``_left``, ``_right`` (the pair's blocks) and ``_block`` (the row's own).
    Groups of one row are left out.  Keys should be distinct within a group.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(key), blocks).cast("int")
    dealt = rows.join(sizes, group).withColumns({"_blocks": blocks, "_block": own})
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumns({"_left": F.least("_block", "_other"), "_right": F.greatest("_block", "_other")}).drop("_n", "_blocks", "_other")


def joining_links(linked: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From a symmetric matrix of links, one link (key, smallest key of its component) per other row."""
    order = np.argsort(keys, kind="stable")
    linked = linked[np.ix_(order, order)]
    np.fill_diagonal(linked, True)
    label = np.arange(len(keys))
    while True:
        lower = np.where(linked, label, len(keys)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    rest = label != np.arange(len(keys))
    return keys[order][rest], keys[order][label[rest]]


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of the links ``(a, b)``, as ``(node, component)``.

    A component is named by its smallest node.  Each pass hangs the larger
    neighbours of a node under its smallest one, then the smaller neighbours,
    until every component is a star (the alternating large-star and small-star
    scheme).  Links stay distributed; each pass is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    measure = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)]
    before = stars.agg(*measure).first()
    while before[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        stars = small.select("l.a", "l.b").where("a <> b").distinct().checkpoint()
        after = stars.agg(*measure).first()
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
