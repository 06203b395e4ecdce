"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.joins import attach_by_key
from textmill.session import ensure_checkpoint_dir, ship_library

# Links that one task joins at a time, in about 100 MB.
JOINED_LINKS = 1 << 20


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a``-``b`` and the smallest node with which the links connect each."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        first = np.minimum(root[a], root[b])
        merged = root.copy()
        np.minimum.at(merged, root[a], first)
        np.minimum.at(merged, root[b], first)
        while (merged[merged] != merged).any():
            merged = merged[merged]
        root = merged[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def joined_in_tasks(links: DataFrame, most: int = JOINED_LINKS) -> DataFrame:
    """``node`` and ``component``: the smallest node with which ``links`` connect it within a stretch.

    A stretch is what a task reads up to ``most`` links, so that a node may
    come out of several. Links in one partition of at most that many are
    connected for good.
    """
    ship_library(links.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def connected() -> pa.RecordBatch:
            ends = [np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in range(2)]
            return pa.RecordBatch.from_arrays(list(map(pa.array, joined(*ends))), ["node", "component"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= most:
                yield connected()
                held.clear()
        if held:
            yield connected()

    return links.select("a", "b").mapInArrow(run, "node bigint, component bigint")


def connected_components(links: DataFrame, most: int = JOINED_LINKS) -> DataFrame:
    """The smallest node each node is connected with: ``node``, ``component``.

    ``links`` has the integer columns ``a`` and ``b``, in any order and with
    repeats. While there are more than ``most`` links, rounds merge every node
    into the first of its neighbours, in a new random order each time, which
    leaves a fixed share of the nodes at most even in long chains. Nodes with a
    large share of all links are handled apart. One task connects the rest.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).distinct().checkpoint()
    rounds: list[DataFrame] = []
    while (count := links.count()) > most:
        if not rounds:
            # Most detours go before anything is shuffled.
            links = joined_in_tasks(links, most).select(F.col("component").alias("a"), F.col("node").alias("b"))

        def ranked(column: str, number: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(column, F.lit(number)).alias("rank"), F.col(column).alias("id"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy("a").agg(F.min(ranked("b")).alias("first"), F.count("*").alias("links")).select(
            F.col("a").alias("node"), F.least(ranked("a"), "first")["id"].alias("parent"), "links").checkpoint()
        rounds.append(parents)
        for end, other in (("a", "b"), ("b", "a")):
            links = attach_by_key(links, parents.withColumnRenamed("node", end), end, "links",
                                  F.xxhash64("a", "b"), 2 * count).select(F.col("parent").alias(end), other)
        links = links.where("a != b").distinct().checkpoint()
    found = joined_in_tasks(links.coalesce(1), most + 1).checkpoint()
    if not rounds:
        return found
    for parents in reversed(rounds):
        sizes = parents.groupBy("parent").agg(F.count("*").alias("nodes"))
        # Written each time: it is read twice below, and the plan would double with each round.
        above = sizes.join(found.withColumnRenamed("node", "parent"), "parent", "left").checkpoint()
        found = attach_by_key(parents.select("node", "parent"), above, "parent", "nodes",
                              F.col("node"), parents.count()).select(
            "node", F.coalesce("component", "parent").alias("component"))
    found = found.checkpoint()
    smallest = found.groupBy("component").agg(F.min("node").alias("smallest"), F.count("*").alias("nodes"))
    return attach_by_key(found, smallest, "component", "nodes", F.col("node"), found.count()).select(
        "node", F.col("smallest").alias("component")).checkpoint()
