"""Approximate gram statistics: frequent grams and distinct-gram counts.

Frequent grams (document frequency of at least ``support * N`` lines) are
found in two passes. A Bernoulli sample of lines, sized by a Chernoff bound
so that every frequent gram reaches half its expected sample count with
probability ``1 - failure``, yields a bounded candidate set; the candidates
alone are then counted exactly over all lines, behind a broadcast semi-join.
Only candidates are ever counted exactly, and the candidate set is bounded
by ``2 / support`` times the mean number of distinct grams per line.

Distinct grams per label use the DataSketches HLL aggregate
(``hll_sketch_agg``), whose fixed-size sketches are merged map-side, so a
label holding a third of all lines costs one sketch per task. At
``lg_config_k = 18`` the relative standard error is about 0.2%, so a 2%
bound sits near ten standard errors; Spark's HyperLogLog++ at comparable
precision needs a 64K-register buffer that runs far slower.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.operators.features import distinct_line_grams
from textmill.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from textmill.session import ensure_checkpoint_dir

DEFAULT_SUPPORT = 0.01
DEFAULT_FLOOR = 0.005
DEFAULT_FAILURE = 0.01
# log2 of the number of HLL buckets of the distinct-count sketch.
DEFAULT_LG_CONFIG_K = 18


def sample_fraction(n_lines: int, n_pairs: int, support: float, failure: float) -> float:
    """Line-sampling rate that keeps every gram of df >= support*N above half
    its expected sample count, for all such grams at once, w.p. 1 - failure."""
    if n_lines == 0:
        return 1.0
    frequent_bound = max(n_pairs / (support * n_lines), 1.0)
    needed = 8.0 * math.log(frequent_bound / failure) / (support * n_lines)
    return min(1.0, needed)


def approx_document_frequency(parsed: DataFrame, text_col: str = "text",
                              support: float = DEFAULT_SUPPORT, floor: float = DEFAULT_FLOOR,
                              failure: float = DEFAULT_FAILURE, seed: int = 17,
                              broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``term, df_est`` for grams with df >= ``floor * N``; all grams with
    df >= ``support * N`` are included (w.p. 1 - failure) and df_est is exact."""
    grams = distinct_line_grams(F.col(text_col))
    sizes = parsed.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size(grams)).alias("m")).collect()[0]
    n_lines, n_pairs = int(sizes["n"]), int(sizes["m"] or 0)
    spark = parsed.sparkSession
    ensure_checkpoint_dir(spark)
    if n_lines == 0:
        return spark.createDataFrame([], "term string, df_est bigint")
    fraction = sample_fraction(n_lines, n_pairs, support, failure)
    sample = parsed if fraction >= 1.0 else parsed.sample(False, fraction, seed)
    threshold = 0.5 * fraction * support * n_lines
    candidates = (sample.select(F.explode(grams).alias("term"))
                        .groupBy("term").agg(F.count(F.lit(1)).alias("c"))
                        .where(F.col("c") >= threshold).select("term")).checkpoint()
    pairs = parsed.select(F.explode(grams).alias("term"))
    exact = (pairs.join(broadcast_if_small(candidates, broadcast_bytes), "term", "left_semi")
                  .groupBy("term").agg(F.count(F.lit(1)).alias("df_est")))
    return exact.where(F.col("df_est") >= floor * n_lines)


def approx_distinct_grams(parsed: DataFrame, text_col: str = "text",
                          lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """``label, grams_est``: estimated distinct grams over each label's lines."""
    exploded = parsed.select("label", F.explode_outer(distinct_line_grams(F.col(text_col))).alias("g"))
    sketch = F.hll_sketch_agg("g", lg_config_k)
    return (exploded.groupBy("label")
                    .agg(F.hll_sketch_estimate(sketch).cast("double").alias("grams_est")))
