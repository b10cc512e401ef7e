"""Quality rules: text statistics, and documents that are outliers among those of their language and source.

Location and scatter of the statistics are minimum-covariance-determinant estimates.  Starting from medians, each
step keeps the three quarters of a group's documents that lie nearest and estimates anew from them, so that junk
doesn't shape the measure that judges it.  Spark runs every step for all groups at once, as aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegraft.llm.tables import prepare_python, stored
from cinegraft.llm.word_arrays import IS_SPACE, in_chunks, mix, windows, words_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # further bytes of a UTF-8 character

#: the statistics that are compared, and the least standard deviation that each is taken to have
FEATURES: dict[str, tuple[str, float]] = {
    "size": ("log(n_words)", 0.5),
    "word_length": ("log(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / n_words)", 0.08),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.12),
}
_MEDIAN = 4.351  # of the chi-square distribution with as many degrees of freedom as there are features


def _repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, and ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``.

    A null text has no words.  ``n_repeat_words`` counts the words in any run of three that the text has twice or more.
    """
    prepare_python(docs.sparkSession)
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts):
                words = words_of(texts[part])
                hashes, at = windows(words, 3)
                _, which, often = np.unique(hashes ^ mix(words.text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
                repeated = np.zeros(len(words.hash) + 1, dtype=bool)
                for k in range(3):
                    repeated[at[often[which] > 1] + k] = True
                lines = [_repeated_lines(t or "") for t in texts[part]]
                yield batch.iloc[part].drop(columns="text").assign(**dict(zip(names, (
                    words.counts, words.per_text(~(IS_SPACE | _CONTINUES)[words.data]), words.per_text(SYMBOLS[words.data]),
                    [n for n, _ in lines], [d for _, d in lines],
                    np.diff(np.concatenate([[0], np.cumsum(repeated)])[words.first]),
                ))))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInPandas(measure, schema + "".join(f", {n} long" for n in names))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center``, ``inverse`` being that of the scatter."""
    n = len(FEATURES)
    off = [F.col("x")[i] - F.col("center")[i] for i in range(n)]
    return sum((F.col("inverse")[i * n + j] * off[i] * off[j] for i in range(n) for j in range(n)), F.lit(0.0))


def _inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centers and inverse scatter matrices from means and means of products."""
    n = len(FEATURES)
    least = np.diag([sd**2 for _, sd in FEATURES.values()])
    for batch in batches:
        if len(batch):
            center = np.array(batch["center"].tolist(), dtype=float)
            products = np.array(batch["products"].tolist(), dtype=float).reshape(-1, n, n)
            scatter = products - center[:, :, None] * center[:, None, :] + least
            yield batch[["grp"]].assign(center=list(center), inverse=list(np.linalg.inv(scatter).reshape(-1, n * n)))


def robust_distances(rows: DataFrame, steps: int = 5, share: float = 0.75) -> DataFrame:
    """``rows`` (``grp, x``) and ``distance``, scaled so that a group's median is that of a normal distribution."""
    n = len(FEATURES)
    medians = F.array(*[F.percentile_approx(F.col("x")[i], 0.5) for i in range(n)])
    start = np.linalg.inv(np.diag([(2 * sd) ** 2 for _, sd in FEATURES.values()])).reshape(-1)
    fit = stored(rows.groupBy("grp").agg(medians.alias("center")).withColumn("inverse", F.array(*[F.lit(float(v)) for v in start])), "centers")
    products = F.array(*[F.avg(F.col("x")[i] * F.col("x")[j]) for i in range(n) for j in range(n)])
    for _ in range(steps):
        measured = rows.join(fit, "grp").select("grp", "x", _distance().alias("d"))
        nearest = measured.groupBy("grp").agg(F.percentile_approx("d", share).alias("most"))
        means = measured.join(nearest, "grp").filter("d <= most").groupBy("grp").agg(
            F.array(*[F.avg(F.col("x")[i]) for i in range(n)]).alias("center"), products.alias("products")
        )
        fit = stored(means.mapInPandas(_inverted, "grp string, center array<double>, inverse array<double>"), "centers")
    measured = rows.join(fit, "grp").withColumn("d", _distance()).drop("center", "inverse")
    middle = stored(measured.groupBy("grp").agg(F.percentile_approx("d", 0.5).alias("middle")), "middles")
    return measured.join(middle, "grp").withColumn("distance", F.col("d") * _MEDIAN / F.greatest("middle", F.lit(_MEDIAN / 4))).drop("d", "middle")


def judge_quality(docs: DataFrame, most: float = 150.0, least_group: int = 50) -> DataFrame:
    """``doc_id, lang, source``, the text statistics, ``base_failed, distance, kept`` of each row of ``docs``.

    A document fails the base rules with under 50 words, or if more than half of its words are repeated.  Others are kept
    up to a distance of ``most``.  Sources with under ``least_group`` documents in a language are judged together.
    Null languages and sources are groups of their own.
    """
    measured = stored(
        text_statistics(docs.select("doc_id", "lang", "source", "text"))
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")),
        "statistics",
    )
    sizes = stored(measured.filter("not base_failed").groupBy(F.to_json(F.struct("lang", "source")).alias("own")).count(), "group-sizes")
    rows = stored(
        measured.withColumn("own", F.to_json(F.struct("lang", "source"))).join(sizes, "own", "left")
        .withColumn("grp", F.when(F.col("count") >= least_group, F.col("own")).otherwise(F.to_json(F.struct("lang"))))
        .withColumn("x", F.when(~F.col("base_failed"), F.array(*[F.expr(f"cast({e} as double)") for e, _ in FEATURES.values()])))
        .drop("own", "count"),
        "features",
    )
    judged = robust_distances(rows.filter("not base_failed"))
    return (
        judged.unionByName(rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))).drop("grp", "x")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= most, F.lit(True)))
    )
