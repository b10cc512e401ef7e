"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Two small collections of band keys are made for each document, ``bands`` keys of ``rows`` minima
each.  A table stands for a pair of keys, one from either collection, so ``2 * bands * rows`` minima
serve ``bands ** 2`` tables whose keys combine ``2 * rows`` minima.  With 10 bands of 2 rows, a pair of
similarity 0.75 shares a table with a probability above 0.999.

1. Documents with equal shingle sets are one class; only classes go on.
2. Classes that share a table are candidates.  Each is linked to the least class in the table, and
   the connected clusters hold every pair that shares a table.
3. Within a cluster, similarities are computed on full sets: one class against all others, then
   each class that isn't joined to it, so that no link between groups is missed, while a group
   of copies takes one pass.  A large cluster is cut into tiles,
   and each pair of tiles is a group of its own, so that no task holds more than two tiles.
4. The confirmed links' components are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegraft.llm.tables import prepare_python, sized, stored
from cinegraft.llm.word_arrays import in_chunks, mix, shingle_sets, words_of
from cinegraft.operators.components import connected_components

TILE_SHINGLES = 1_000_000


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """128 bits that stand for each set, whatever its order; none for an empty set."""
    total = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
    halves = [mix(t[bounds[1:]] - t[bounds[:-1]]).astype(">u8") for t in total]
    full = np.diff(bounds) > 0
    return [a.tobytes() + b.tobytes() if some else None for a, b, some in zip(*halves, full)]


def _band_keys(hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int, seed: int) -> np.ndarray:
    """``2 * bands`` keys for each non-empty set; every key mixes ``rows`` minima."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    multipliers = np.random.default_rng(seed).integers(1, 1 << 63, (2 * bands, rows), dtype=np.uint64) | np.uint64(1)
    keys = np.zeros((len(starts), 2 * bands), dtype=np.uint64)
    for band in range(2 * bands if len(starts) else 0):
        for multiplier in multipliers[band]:
            value = hashes * multiplier
            value ^= value >> np.uint64(32)
            keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(value, starts))
    return keys.view(np.int64)


def signatures(docs: DataFrame, size: int = 5, bands: int = 10, rows: int = 2, seed: int = 7) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys`` for each row of ``docs`` (``doc_id, text``)."""
    prepare_python(docs.sparkSession)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts):
                hashes, bounds = shingle_sets(words_of(texts[part], lower=True), size)
                n = np.diff(bounds)
                keys: list[np.ndarray | None] = [None] * len(n)
                for i, k in zip(np.flatnonzero(n), _band_keys(hashes, bounds, bands, rows, seed)):
                    keys[i] = k
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].astype("Int64").array, "n_shingles": n, "set_id": _set_ids(hashes, bounds), "keys": keys})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_id binary, keys array<long>"
    )


def candidate_links(classes: DataFrame, bands: int) -> DataFrame:
    """Links ``a, b`` that connect all classes (``set_id, keys``) which share a table.

    A table's key pairs one key of either collection, so only keys that two classes share are
    paired at all.
    """
    halves = classes.select("set_id", F.posexplode("keys").alias("band", "key"))
    shared = halves.groupBy("band", "key").count().filter("count > 1").drop("count")
    kept = halves.join(shared, ["band", "key"], "left_semi").select(
        "set_id", (F.col("band") < bands).alias("left"), F.xxhash64("band", "key").alias("key")
    )
    both = kept.groupBy("set_id").agg(  # at most ``bands`` keys on either side
        F.collect_list(F.when(F.col("left"), F.col("key"))).alias("one"),
        F.collect_list(F.when(~F.col("left"), F.col("key"))).alias("other"),
    )
    tables = stored(
        both.select("set_id", "other", F.explode("one").alias("one"))
        .select("set_id", "one", F.explode("other").alias("other"))
        .select("set_id", F.xxhash64("one", "other").alias("table")),
        "tables",
    )
    least = tables.groupBy("table").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return tables.join(least, "table").select(F.col("set_id").alias("a"), "b").filter("a <> b").distinct()


def _joined(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all links of at least ``percent`` would.

    The most typical set is compared with all others, and those that it links form the main group.
    Every set outside the main group is compared with all others too, so that only pairs inside
    the main group remain, and these need no link.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, member, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.cumsum([0, *sizes[:-1]])
    typical = np.argsort(-np.add.reduceat(often[member], starts) / sizes, kind="stable")
    main = int(typical[0])
    group = np.arange(len(sets))
    marked = np.zeros(len(shingles), dtype=np.int32)
    links = []
    for i in typical:
        if i != main and group[i] == main:
            continue
        own = member[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[member], starts)
        marked[own] = 0
        for j in np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common)):
            if group[j] != group[i]:
                links.append((int(i), int(j)))
                keep, gone = (group[j], group[i]) if group[j] == main else (group[i], group[j])
                group[group == gone] = keep
    return links


def confirmed_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between classes of one cluster whose full sets are similar enough.

    ``members``: ``doc_id, set_id, cluster, tile, tiles`` of the documents that stand for classes.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets: list[np.ndarray] = []
        ids: list[bytes] = []
        seen: set[bytes] = set()
        texts = group["text"].tolist()
        for part in in_chunks(texts):
            hashes, bounds = shingle_sets(words_of(texts[part], lower=True), size)
            for wanted, found, a, b in zip(group["set_id"].iloc[part], _set_ids(hashes, bounds), bounds[:-1], bounds[1:]):
                if found == wanted and wanted not in seen:  # rows can repeat, or share an id
                    seen.add(wanted)
                    ids.append(wanted)
                    sets.append(hashes[a:b])
        return pd.DataFrame([(ids[i], ids[j]) for i, j in _joined(sets, percent)], columns=["a", "b"])

    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: (t != F.col("tile")) | (F.col("tiles") == 1)),
        lambda t: F.struct(F.least(t, "tile").alias("low"), F.greatest(t, "tile").alias("high")),
    )
    return (
        docs.select("doc_id", "text").join(sized(members, 80), "doc_id")
        .select("set_id", "text", "cluster", F.explode(pairs).alias("pair"))
        .groupBy("cluster", "pair").applyInPandas(compare, "a binary, b binary")
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, bands: int = 10, rows: int = 2) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Words are runs outside white space, with A-Z lowered; shingles are ``size`` words.  Documents are
    linked if ``100 * intersection >= percent * union``; ``component_id`` is the least id in reach.
    A text with fewer words has one shingle; a null, empty or blank one has none and is
    linked with nothing.  Rows that repeat an id are one document: each gets its row, and all are kept or none.
    """
    signed = stored(signatures(docs, size, bands, rows), "signatures")
    classes = stored(
        signed.filter("set_id is not null and doc_id is not null").groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("one")).select("set_id", "one.*"),
        "classes",
    )
    clusters = stored(connected_components(candidate_links(classes, bands)), "clusters")
    weights = clusters.join(classes, clusters["node"] == classes["set_id"]).groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / F.lit(TILE_SHINGLES)).cast("int").alias("tiles")
    )
    members = stored(
        clusters.join(classes, clusters["node"] == classes["set_id"]).join(weights, "root").select(
            "doc_id", "set_id", F.col("root").alias("cluster"), "tiles", F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int").alias("tile")
        ),
        "members",
    )
    roots = connected_components(confirmed_links(docs, members, size, percent))
    labelled = classes.select("set_id", "doc_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("root")
    )
    least = labelled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = labelled.join(least, "root").select("set_id", "component_id")
    return signed.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
