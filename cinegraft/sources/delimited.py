"""Delimited text: ragged adjacency lines and header-alias column resolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegraft.functions.text import strip_ws

# One comma-separated field: quoted sections (with doubled quotes inside), other
# characters except comma and quote, or a stray quote.  Applied to "," + line.
CSV_FIELD = r',((?:"(?:[^"]|"")*+"|[^,"]++|")*+)'


def _unquote(field: Column) -> Column:
    """A field wrapped in double quotes loses them; doubled quotes become one."""
    inner = F.regexp_extract(field, r'^"((?:[^"]|"")*)"$', 1)
    return F.when(field.rlike(r'^"(?:[^"]|"")*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def adjacency_fields(line: Column) -> Column:
    """Fields of one adjacency line: split at commas outside double quotes,
    trimmed, unquoted, trimmed again; empty fields dropped."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    cleaned = F.transform(raw, lambda f: strip_ws(_unquote(strip_ws(f))))
    return F.filter(cleaned, lambda f: f != "")


def resolve_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Project ``df`` onto canonical role names.

    Each role lists header aliases; headers compare trimmed and lower-cased and
    the first alias present wins.  A role without any present alias is an error,
    raised before any data is read.
    """
    by_key = {}
    for name in df.columns:
        by_key.setdefault(name.strip().lower(), name)
    chosen = []
    missing = []
    for role, names in aliases.items():
        found = next((by_key[a] for a in names if a in by_key), None)
        if found is None:
            missing.append(role)
        else:
            chosen.append(F.col(f"`{found}`").alias(role))
    if missing:
        raise ValueError(f"columns not recognised for {missing}; found {df.columns}")
    return df.select(*chosen)
