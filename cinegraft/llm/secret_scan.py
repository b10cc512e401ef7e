"""Finding secrets in texts, and telling live ones from examples that many owners copy.

Three patterns are always reported.  Beyond these, long tokens that mix letters and digits are candidates.
Their hashes are counted over the whole corpus by distinct repositories and owners: a token that many owners
have is an example from documentation, while one that stays with few owners looks live and is reported too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegraft.llm.tables import prepare_python, stored

#: the kinds that are always reported, in the order in which spans with one start are listed
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "token")

#: a candidate: 20 or more characters of an encoded key
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")


def find_spans(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str, str]]]:
    """``(start, end, kind)`` of the fixed kinds, and ``(start, end, kind, token)`` of all candidates.

    Values of the fixed kinds are candidates too, so that their owners are known.
    """
    fixed, candidates = [], []
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 12:
            fixed.append((m.start(), m.end(), "assign"))
            candidates.append((m.start(), m.end(), "assign", m[2]))
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            fixed.append((m.start(), m.end(), kind))
            candidates.append((m.start(), m.end(), kind, m[0]))
    taken = sorted(fixed)
    for m in TOKEN.finditer(text):
        value = m[0]
        mixed = any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value)
        if mixed and not any(a < m.end() and m.start() < b for a, b, _ in taken):
            candidates.append((m.start(), m.end(), "token", value))
    return sorted(fixed, key=_order), sorted(candidates, key=_order)


def _order(span: tuple) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            fixed, candidates = find_spans(text or "")
            found = [{"start": a, "end": b, "kind": k, "secret": hashlib.sha256(v.encode()).digest()} for a, b, k, v in candidates]
            rows.append((*(sum(k == kind for _, _, k in fixed) for kind in KINDS[:3]), found))
        yield pd.concat([batch.drop(columns="text").reset_index(drop=True), pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "found"])], axis=1)


def scan_secrets(files: DataFrame, few_owners: int = 2, few_repositories: int = 50) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, spans`` of each row of ``files`` (``doc_id, repository, owner, text``).

    ``spans`` lists ``start, end, kind, owners, repositories, live`` by start: all spans of the fixed kinds, and
    those of kind ``token`` that are ``live``: at most ``few_owners`` owners have them, in at most ``few_repositories`` repositories.  ``start`` and ``end`` count code points.  A null
    text counts as empty; a null owner or repository counts as none.  Rows that repeat each get their result, and count once.
    """
    prepare_python(files.sparkSession)
    scanned = stored(
        files.select(F.col("doc_id").cast("long"), F.col("repository").cast("string"), F.col("owner").cast("string"), "text").mapInPandas(
            _scan,
            "doc_id long, repository string, owner string, n_assign long, n_access long, n_hex long,"
            " found array<struct<start: long, end: long, kind: string, secret: binary>>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "secrets",
    )
    spans = scanned.select("row", "owner", "repository", F.explode("found").alias("span")).select("row", "owner", "repository", "span.*")
    # two steps each, so that a secret in very many files is counted in parallel
    owners = spans.groupBy("secret", "owner").agg(F.lit(1).alias("one")).groupBy("secret").agg(F.count("owner").alias("owners"))
    repositories = spans.groupBy("secret", "repository").agg(F.lit(1).alias("one")).groupBy("secret").agg(F.count("repository").alias("repositories"))
    seen = owners.join(repositories, "secret").withColumn(
        "live", (F.col("owners") <= few_owners) & (F.col("repositories") <= few_repositories)
    )
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = (
        spans.join(seen, "secret").filter("live or kind <> 'token'").groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind", "owners", "repositories", "live"))).alias("spans"))
    )
    return scanned.join(listed, "row", "left").select("doc_id", "n_assign", "n_access", "n_hex", F.coalesce("spans", F.array()).alias("spans"))
