from pyspark.sql import functions as F

from textmill.operators.joins import broadcast_if_small, table_bytes


def test_wide_rows_are_not_broadcast(spark):
    rows = spark.range(100).select("id", F.array_repeat(F.lit(1.0), 1000).alias("weights"))
    assert table_bytes(rows) > 100 * 8000
    assert "Hint broadcast" in broadcast_if_small(rows, 1_000_000)._jdf.queryExecution().logical().toString()
    assert broadcast_if_small(rows, 100_000) is rows
