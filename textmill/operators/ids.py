"""Contiguous ids in a key order, without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned on the order key (the sampled
boundaries split even a long run of equal leading keys, since the key is a
total order), sorted within partitions and checkpointed, so each partition's
contents and in-partition positions are fixed. The per-partition counts, one
small row per partition, give each partition's offset; the id is that offset
plus the in-partition position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_POSITION_BITS = 33


def assign_contiguous_ids(df: DataFrame, order_cols: Sequence[str], id_col: str = "row_id",
                          num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 0, 1, 2, ... following ``order_cols`` ascending.

    ``order_cols`` must be a unique key, or ties are numbered arbitrarily.
    The result is checkpointed into the session's checkpoint folder.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = {r["_pid"]: r["_n"] for r in
              ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()}
    offsets, running = [], 0
    for pid in range(n):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    in_partition = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), _POSITION_BITS)
    return (ranged.withColumn(id_col, offset + in_partition)
                  .drop("_pid", "_pos"))
