"""Mixing sources to target weights by repeating or thinning their documents.

Sources in code-point order (null last) take the given weights in turn and share
``share`` times all words.  No source gets more than ``most`` times its own words; what is above
goes to the others by weight.  A source's rate is its target over its size: each of its documents
is emitted ``floor(rate)`` times, and once more with the fraction as probability, decided by a
seeded hash of the document's id, so that runs agree.

Null texts have size 0.  A source without words has the target 0 and emits nothing.  Rows with the
same id are decided alike; a null id is replaced by a hash of the text where there is one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegraft.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` for each row ``source, size`` group of ``sizes``.

    Targets are ``min(most * size, level * weight)``; the level comes from running sums over the
    sources in the order in which they reach their limit.  The window runs over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _drawn(seed: Column) -> Column:
    """Whether a document gets the copy that the fraction of its source's rate stands for."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id")), 11) / F.lit(float(1 << 53))
    return draw < F.col("rate") - F.floor("rate")


def source_plan(docs: DataFrame, weights: Sequence[float], share: float, most: float, seeds: int) -> DataFrame:
    """``named, source_size, target, rate, seed`` for each source of ``docs`` (``doc_id, source, size``).

    Documents are drawn with each of ``seeds`` seeds in one aggregate, and a source keeps the seed whose words come nearest to its target.
    """
    targets = source_targets(docs, weights, share, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    targets = stored(targets.withColumnRenamed("source", "named"), "source-targets")
    sums = docs.join(targets, F.col("source").eqNullSafe(F.col("named"))).groupBy(F.col("source").alias("drawn")).agg(
        *(F.coalesce(F.sum(F.when(_drawn(F.lit(seed)), F.col("size"))), F.lit(0)).alias(f"words_{seed}") for seed in range(seeds))
    )
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*(F.struct(F.abs(F.col(f"words_{seed}") - wanted).alias("off"), F.lit(seed).alias("seed")) for seed in range(seeds))))
    return stored(targets.join(sums, F.col("named").eqNullSafe(F.col("drawn"))).select(*targets.columns, best["seed"].alias("seed")), "source-plan")


def _planned(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, source`` and others) with their source's plan, and ``copies``."""
    copies = F.floor("rate") + _drawn(F.col("seed")).cast("long")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("named"))).withColumn("copies", copies)


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seeds: int = 64) -> DataFrame:
    """Per row of ``docs`` (``doc_id, source, size``): also ``source_size, target, copies``.  Rows of a source that share an id, or have none, are drawn alike."""
    return _planned(docs, source_plan(docs, weights, share, most, seeds)).drop("named", "rate", "seed")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seeds: int = 64) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the same columns.  A row without an id is drawn by its text."""
    key = F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id")
    sizes = stored(docs.select(key, "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    rows = docs.select(F.struct("*").alias("row"), key, "source")
    return (
        _planned(rows, source_plan(sizes, weights, share, most, seeds))
        .filter("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row.*")
    )
