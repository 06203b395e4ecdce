"""Joins of rows to one-row-per-key tables in which few keys may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of all rows. At most
# 1 / HOT_SHARE keys can, which bounds the table of hot keys that is broadcast.
HOT_SHARE = 0.001


def attach_by_key(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: Column,
                  total: int) -> DataFrame:
    """``rows`` left-joined with ``groups``, which has one row per ``key``.

    ``size`` is the column of ``groups`` that counts the key's rows among the
    ``total`` rows. Hot keys are attached from a broadcast table of at most
    ``1 / HOT_SHARE`` rows; their rows pass the shuffle of the others dealt
    out by ``spread``. The result also has ``join_key``, by which it is
    partitioned: the key, or ``spread`` for rows of hot keys.
    """
    if dict(groups.dtypes)[key] == "bigint":
        # A dealt-out number may equal some key: no harm, as hot values go first.
        own, dealt = F.col(key).cast("bigint"), F.xxhash64(spread)
    else:
        own, dealt = F.col(key).cast("string"), F.concat(F.lit("hot "), spread.cast("string"))
    added = [c for c in groups.columns if c != key]
    is_hot = F.col(size) > F.lit(total * HOT_SHARE)
    hot = groups.where(is_hot).select(
        F.col(key).alias("hot_key"), F.struct(*added).alias("hot_values"))
    cold = groups.where(~is_hot).select(
        own.alias("join_key"), F.struct(*added).alias("cold_values"))
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("hot_key"), "left").withColumn(
        "join_key", F.when(F.col("hot_key").isNull(), own).otherwise(dealt))
    values = F.coalesce("hot_values", "cold_values")
    return (marked.join(cold, "join_key", "left")
            .select("join_key", *[F.col(f"`{c}`") for c in rows.columns],
                    *[values[c].alias(c) for c in added]))
