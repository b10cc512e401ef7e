"""The skew-safe join equals a plain join, on both its broadcast and salted paths."""

import pytest
from pyspark.sql import functions as F

from cinegraft.operators.joins import skew_safe_join


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_matches_plain_join(spark, how, broadcast_bytes):
    # a third of the rows share one key; some keys have no partner
    big = spark.range(0, 30_000).select(
        F.col("id").alias("rid"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("k"))
    small = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    got = skew_safe_join(big, small, ["k"], how, broadcast_bytes=broadcast_bytes, salts=8, hot_share=0.01)
    want = big.join(small, ["k"], how)
    cols = ["rid", "k", "v"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(
        tuple(r) for r in want.select(*cols).collect())
