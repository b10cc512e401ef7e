"""Schema helpers: aligning two tables' columns, assembling feature vectors,
and union with source precedence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_schemas(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables over the sorted union of their column names; a column one side
    lacks is NULL there.  Rows are not combined."""
    names = sorted(set(a.columns) | set(b.columns))
    types = {f.name: f.dataType for f in a.schema.fields} | {f.name: f.dataType for f in b.schema.fields}

    def widened(df):
        return df.select(*[
            (F.col(f"`{n}`") if n in df.columns else F.lit(None).cast(types[n])).alias(n) for n in names
        ])

    return widened(a), widened(b)


def assemble_features(df: DataFrame, id_col: str, label: str, cols: Sequence[str]) -> DataFrame:
    """``(id, label, features array<double>)`` from numeric columns."""
    return df.select(F.col(id_col), F.col(label).alias("label"),
                     F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def concat_ordered(*dfs: DataFrame, rank_col: str = "source_rank") -> DataFrame:
    """Union all that records each input's precedence (1, 2, ...) in ``rank_col``,
    so an order by (rank, ...) keeps earlier sources first."""
    out = None
    for i, df in enumerate(dfs, start=1):
        part = df.withColumn(rank_col, F.lit(i))
        out = part if out is None else out.unionByName(part)
    return out
