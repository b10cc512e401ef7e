"""Order-dependent operators: first/last row per key and gap-free numbering.

``keep_first`` is an aggregate (``min`` over a struct whose leading fields are
the order), not a window, so Spark combines map-side and a key holding a third
of all rows still reduces in parallel.  ``assign_ids`` numbers rows without a
single-partition window: rows are range-partitioned on the order, each
partition is numbered locally, and partition offsets (one row per partition)
are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegraft.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence, last: bool = False) -> DataFrame:
    """One row per key: the first by ``order`` (the last with ``last=True``).

    ``order`` must make rows of a key distinct where it matters; remaining ties
    are broken by the other columns' values, so the result is deterministic.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordered = [c.alias(f"_o{i}") for i, c in enumerate(_cols(order))]
    packed = F.struct(*ordered, *[F.col(c) for c in payload])
    agg = F.max(packed) if last else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in payload]
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the last by ``order`` (a later row overwrites an earlier one)."""
    return keep_first(df, keys, order, last=True)


def assign_ids(df: DataFrame, order: Sequence, id_col: str = "seq", start: int = 1,
               partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order`` (a total order).

    The range-partitioned, locally sorted rows are checkpointed so the numbering
    is stable across the two passes (partition counts, then offsets).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # one row per partition: a bounded table, so a global window and a broadcast are safe
    offsets = (
        ranged.groupBy(part.alias("_part")).count()
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .drop("count")
    )
    return (
        ranged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(id_col, F.col("_offset") + local + F.lit(start))
        .drop("_mid", "_part", "_offset")
    )
