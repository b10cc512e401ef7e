"""Joins that stay balanced when one key holds a large share of the rows.

``skew_safe_join`` stores the small side, so that it is computed once, and broadcasts it only when its size is
under a limit.  Beyond it, keys that are hot on the large side are salted:
their large-side rows are spread over ``salts`` sub-keys and the matching
small-side rows are replicated once per sub-key, so no task receives a whole
hot key.  Cold keys keep salt 0 and are not replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegraft.session import scratch_path, stored_bytes

BROADCAST_BYTES = 32 << 20  # as stored; several times that in memory


def skew_safe_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                   broadcast_bytes: int = BROADCAST_BYTES, salts: int = 32,
                   hot_share: float = 0.001) -> DataFrame:
    """Join ``big`` to ``small`` on equal ``keys`` (inner or left outer).

    ``small`` must hold at most one row per key where the result should not
    multiply; the operator does not rely on it.
    """
    keys = list(keys)
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    path = scratch_path(small.sparkSession, "join-side")
    small.write.parquet(path)
    small = small.sparkSession.read.parquet(path)
    if stored_bytes(small.sparkSession, path) <= broadcast_bytes:
        return big.join(F.broadcast(small), keys, how)

    total = big.count()
    threshold = max(int(total * hot_share), 10_000)
    # at most total/threshold <= 1/hot_share keys can be hot: a bounded broadcast
    hot = (
        big.groupBy(*keys).count().where(F.col("count") > threshold)
        .select(*keys, F.lit(salts).alias("_salts"))
    )
    hash_cols = [F.col(c) for c in big.columns]
    big_salted = (
        big.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.when(F.col("_salts").isNotNull(),
                                    F.pmod(F.xxhash64(*hash_cols), F.col("_salts"))).otherwise(F.lit(0)))
        .drop("_salts")
    )
    small_salted = (
        small.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )
    return big_salted.join(small_salted, keys + ["_salt"], how).drop("_salt")
