"""Equal-width histograms as tables of bin edges and counts.

Each series gets ``lo = min`` and ``hi = max`` of its values (widened by 0.5 on
each side when they are equal), ``bins`` bins of width ``(hi - lo) / bins``, bin
``i`` covering ``[lo + i w, lo + (i+1) w)`` and the last bin closed on the right.
A value's bin is estimated by division and then corrected against the exact
edges, so values lying on an edge land where the edge formula says.

Two passes: one aggregate for the ranges (one row per series), one grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(values: DataFrame, value_col: str, series: Sequence[str] = (), bins: int = 20,
              edges_by: Sequence[str] | None = None, expected: DataFrame | None = None) -> DataFrame:
    """Bin ``value_col`` per ``series`` key; ``edges_by`` (a prefix of ``series``) lets
    several series share edges.  Returns ``series..., bin, lo, hi, count`` with empty
    bins included; a series without values gives no rows, unless ``expected`` lists its key
    and the edges that it shares come from other series."""
    series = list(series)
    edges_by = series if edges_by is None else list(edges_by)
    v = values.select(*series, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v") & (F.abs("_v") != F.lit(float("inf")))
    )
    rng = v.groupBy(*edges_by).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    same = F.col("_min") == F.col("_max")
    rng = rng.select(
        *edges_by,
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))

    # one row per edge group: tiny, broadcast
    joined = v.join(F.broadcast(rng), edges_by) if edges_by else v.crossJoin(F.broadcast(rng))
    est = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")), F.lit(0)), F.lit(bins - 1))
    joined = joined.withColumn("_b", est.cast("int"))
    low_edge = F.col("_lo") + F.col("_b") * F.col("_w")
    high_edge = F.col("_lo") + (F.col("_b") + 1) * F.col("_w")
    corrected = (
        F.when((F.col("_v") < low_edge) & (F.col("_b") > 0), F.col("_b") - 1)
        .when((F.col("_v") >= high_edge) & (F.col("_b") < bins - 1), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    counts = joined.withColumn("bin", corrected).groupBy(*series, "bin").count()

    present = (v if expected is None else expected).select(*series).distinct()
    frame = present.join(F.broadcast(rng), edges_by) if edges_by else present.crossJoin(F.broadcast(rng))
    frame = frame.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (
        frame.join(counts, series + ["bin"], "left")
        .select(
            *series,
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
            F.when(F.col("bin") == bins - 1, F.col("_hi"))
            .otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )
