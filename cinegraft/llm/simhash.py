"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints that differ in ``MOST_BITS`` = 3 bits or fewer have at least ``LEAST_BYTES`` = 5 of their 8 bytes in common.
An inverted index leads from bytes and their positions to fingerprints.  A list for a single byte would hold a 256th of
them all, so each list stands for four positional bytes.  The 14 sets of four positions in ``LISTS`` are such that any
five positions hold one of them: no pair with five bytes in common is lost.

Within a list, the common bytes of each pair are counted; pairs that have enough are verified by their bits.  A list of
more than ``LONG_LIST`` fingerprints is split by each of the other four bytes, of which a pair must share one as well.  Such
a shorter list has at most 2**24 members, as only three bytes are left to differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegraft.llm.tables import prepare_python, sized, stored
from cinegraft.operators.components import connected_components

MOST_BITS = 3
LEAST_BYTES = 8 - MOST_BITS
#: four of eight positions whose numbers cancel out: any three positions are in exactly one of these sets
LISTS = [four for four in combinations(range(8), 4) if four[0] ^ four[1] ^ four[2] ^ four[3] == 0]
LONG_LIST = 20_000
_CHUNK = 1 << 16


def fingerprint(text: str | None, size: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, repeats included.

    Words are runs outside white space, with A-Z lowered.  Fewer than ``size`` words are one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(size, len(words))
    if not size:
        return 0
    count = len(words) - size + 1
    ones = np.zeros(64, dtype=np.int64)
    for begin in range(0, count, _CHUNK):  # so that a long text takes little more memory than its words
        part = words[begin : begin + _CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(shingle, seed) for shingle in shingles]), dtype=np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, print`` for each row of ``docs`` (``doc_id, text``); the fingerprint is a signed 64-bit number."""
    prepare_python(docs.sparkSession)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "print": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(sign, "doc_id long, print long")


def _mask(positions: tuple[int, ...]) -> int:
    """The bits of some bytes of a fingerprint, as a signed number."""
    bits = sum(0xFF << 8 * p for p in positions)
    return bits - (1 << 64) if bits >> 63 else bits


def _lists(prints: DataFrame, masks: Column) -> DataFrame:
    """``print, mask, bytes``: each fingerprint in the list of its bytes under each mask."""
    return prints.select("print", F.explode(masks).alias("mask")).withColumn("bytes", F.col("print").bitwiseAND(F.col("mask")))


def posting_lists(prints: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """``prints`` (arrays) that share positional bytes; any two that may be similar are together in one of them."""
    listed = _lists(prints, F.array(*(F.lit(_mask(four)) for four in LISTS)))
    long = stored(listed.groupBy("mask", "bytes").count().filter(F.col("count") > long_list).select("mask", "bytes"), "long-lists")
    further = F.array(*(F.lit(_mask((p,))) for p in range(8)))
    longer_masks = F.transform(F.filter(further, lambda m: m.bitwiseAND(F.col("mask")) == 0), lambda m: m.bitwiseOR(F.col("mask")))
    split = listed.join(sized(long, 24), ["mask", "bytes"], "left_semi").select("print", longer_masks.alias("masks"))
    lists = listed.join(sized(long, 24), ["mask", "bytes"], "left_anti").select("mask", "bytes", "print").union(
        _lists(split.select("print", "masks"), F.col("masks")).select("mask", "bytes", "print")
    )
    return lists.groupBy("mask", "bytes").agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1).select("prints")


def _similar(differing: np.ndarray) -> np.ndarray:
    """Whether pairs with these differing bits have enough bytes in common, and then few enough bits that differ."""
    common = (np.ascontiguousarray(differing).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    enough = common >= LEAST_BYTES
    enough[enough] = np.bitwise_count(differing[enough].view(np.uint64)) <= MOST_BITS
    return enough


def joining_pairs(prints: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs of a list that connect what all its similar pairs would.

    Each fingerprint that is reached is compared with those that aren't yet, so a large group of copies is reached in few steps.
    """
    pairs = []
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _similar(left ^ one)
            reached.extend(left[near])
            pairs.extend((int(one), int(other)) for other in left[near])
            left = left[~near]
    return pairs


def similar_prints(prints: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (``print``, each once) which differ in few bits."""
    prepare_python(prints.sparkSession)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["prints"].map(len).to_numpy()
            twos = np.concatenate([np.empty((0, 2), np.int64), *([np.stack(batch["prints"][sizes == 2])] if (sizes == 2).any() else [])])
            twos = twos[_similar(twos[:, 0] ^ twos[:, 1])]  # most lists, so all at once
            more = [pair for some in batch["prints"][sizes > 2] for pair in joining_pairs(some)]
            yield pd.DataFrame(np.concatenate([twos, np.array(more, dtype=np.int64).reshape(-1, 2)]), columns=["a", "b"])

    return posting_lists(prints, long_list).mapInPandas(verify, "a long, b long").distinct()


def simhash_duplicates(docs: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    Documents are linked if their fingerprints differ in at most 3 bits; ``component_id`` is the least id in reach, and
    ``fingerprint`` has 16 hexadecimal digits.  A null, empty or blank text has the fingerprint 0 and is linked like any other.
    Rows that repeat an id each get a row.  A row without an id counts as a text, but never names a component.
    """
    signed = stored(fingerprints(docs), "fingerprints")
    classes = stored(signed.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprint-classes")
    roots = connected_components(similar_prints(classes.select("print"), long_list)).withColumnRenamed("node", "print")
    grouped = stored(classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), "fingerprint-groups")
    labels = grouped.join(grouped.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("print", "component_id")
    return signed.join(labels, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
