"""Partition layouts that later stages can reuse.

``cluster_by_key`` hash-partitions rows by their key once, so that a
per-key aggregate over exploded grams and the join of its result back to the
rows both find the data already distributed by the key: the text crosses the
network once instead of in a join shuffle plus an aggregate shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Splits of a file input that hold about 1 GB.
SMALL_SPLITS = 8


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key`` (partition count from the session; AQE may coalesce)."""
    return df.repartition(key)


def spread_if_small(df: DataFrame, key: str) -> DataFrame:
    """Deal a small input out over all cores when it comes in fewer splits than there are.

    Only inputs of under ``SMALL_SPLITS`` splits, about 1 GB, are shuffled for
    it; larger ones have work for every core sooner or later.
    """
    splits, cores = df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if splits < min(cores, SMALL_SPLITS) else df
