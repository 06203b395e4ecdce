"""Plain-text inputs: delimited multi-line records and line files.

These are the text layouts the jobs exchange with other tools. Parquet is the
normal storage; these readers turn text files into the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_DELIMITER = "@endline\n"


def read_delimited_records(spark: SparkSession, path: str,
                           delimiter: str = RECORD_DELIMITER) -> DataFrame:
    """Records ended by ``delimiter``; a record may span several lines.

    Returns ``record_id bigint, record string``. Ids are unique and grow in
    file order within a file split; they are not contiguous.
    """
    df = spark.read.option("lineSep", delimiter).text(path)
    return df.select(F.monotonically_increasing_id().alias("record_id"),
                     F.col("value").alias("record"))


def read_lines(spark: SparkSession, path: str,
               min_partitions: int | None = None) -> DataFrame:
    """Lines of text files as ``line_id bigint, file_name string, line string``."""
    df = spark.read.text(path)
    df = df.select(F.monotonically_increasing_id().alias("line_id"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("value").alias("line"))
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df
