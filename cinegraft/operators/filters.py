"""Row filters and column selection used when cleaning feeds."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, wanted: Sequence[str], required: bool = True) -> DataFrame:
    """Keep ``wanted`` columns in that order; an absent one is an error when
    ``required``, otherwise it is skipped."""
    absent = [c for c in wanted if c not in df.columns]
    if absent and required:
        raise ValueError(f"missing columns {absent}; found {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in wanted if c in df.columns])


def keep_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is present (NaN counts as absent for floating columns)."""
    c = F.col(col)
    dtype = df.schema[col].dataType.simpleString()
    cond = c.isNotNull() & ~F.isnan(c) if dtype in ("double", "float") else c.isNotNull()
    return df.where(cond)


def keep_present(df: DataFrame, cols: Sequence[str], sentinels: Sequence[str] = ("", "\\N")) -> DataFrame:
    """Rows where every column in ``cols`` is neither NULL nor a sentinel value."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.col(c).isin(list(sentinels))
    return df.where(cond)


def keep_matching(df: DataFrame, equals: Mapping[str, object] | None = None,
                  ranges: Mapping[str, tuple[object, object]] | None = None) -> DataFrame:
    """Rows equal to every ``equals`` value and inside every inclusive ``ranges`` bound."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, (lo, hi) in (ranges or {}).items():
        cond = cond & F.col(c).between(lo, hi)
    return df.where(cond)


def keep_tagged(df: DataFrame, col: str, tag: str, sep: str = ",") -> DataFrame:
    """Rows whose ``sep``-separated list in ``col`` holds ``tag`` exactly (case-sensitive, untrimmed)."""
    return df.where(F.array_contains(F.split(F.col(col), re.escape(sep), -1), tag))
