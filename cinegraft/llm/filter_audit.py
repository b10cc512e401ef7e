"""How a set of filters interacts: what each removes in every order in which they can run.

Spark reduces all documents to one count for each part of the corpus and each combination of failed filters.  Those
few counts make a decision diagram: a layer for each filter, with a branch for documents that pass and one for those
that fail.  Swapping two neighbouring layers gives the diagram of another order, and such swaps lead through all
orders.  In each, the path on which documents pass every filter tells what every step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegraft.llm.tables import prepare_python, stored
from cinegraft.llm.word_arrays import in_chunks, mix, words_of

#: what fails a document, in the order of the bits of ``failed``
FILTERS = ("few words", "repeated words", "capitals", "symbols", "copy")

_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
_CAPITALS = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_STARTS = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a UTF-8 character

Weights = tuple[int, ...]


def text_failures(docs: DataFrame, least_words: int = 200, distinct_percent: int = 50, capital_percent: int = 3) -> DataFrame:
    """``doc_id, part, failed`` for each row of ``docs`` (``doc_id, part, text``); bit k of ``failed`` stands for ``FILTERS[k]``.

    A null text is empty, and a null part is the empty string.  A document is a copy if a smaller ``doc_id`` has the same text,
    whatever its part; rows that repeat an id aren't copies of each other, and a row without an id is no copy.
    """
    prepare_python(docs.sparkSession)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts):
                words = words_of(texts[part])
                n = words.counts
                different = np.unique(words.hash ^ mix(words.text.astype(np.uint64)), return_index=True)[1]
                failures = (
                    n < least_words,
                    100 * np.bincount(words.text[different], minlength=len(n)) < distinct_percent * n,
                    # the line feed that follows each text in the buffer is no character of it
                    100 * words.per_text(_CAPITALS[words.data]) > capital_percent * (words.per_text(_STARTS[words.data]) - 1),
                    words.per_text(_SYMBOLS[words.data]) > 0,
                )
                yield batch.iloc[part].drop(columns="text").assign(failed=sum(f.astype(np.int32) << k for k, f in enumerate(failures)))

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("part", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = stored(
        texts.withColumn("digest", F.md5("text")).mapInPandas(judge, "doc_id long, part string, digest string, failed int"), "text-failures"
    )
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << FILTERS.index("copy")).otherwise(0)
    return judged.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


class Diagram:
    """Weights of all combinations of failed filters, as a decision diagram with a layer for each filter.

    A node is a pair of places in the next layer: where documents go that pass the layer's filter, and where those go that
    fail it.  Below the last layer lie the weights.  Equal nodes are one.  ``totals`` has the weights below each node.
    """

    def __init__(self, weights: dict[int, Weights], filters: int):
        none = (0,) * len(next(iter(weights.values())))
        below: dict = {}
        # the first layer's filter is the highest bit here, so that neighbours differ in the last one's
        row = [below.setdefault(weights.get(int(f"{k:0{filters}b}"[::-1], 2), none), len(below)) for k in range(1 << filters)]
        self.order = list(range(filters))
        self.totals: list[list[Weights]] = [list(below)]
        self.layers: list[list[tuple[int, int]]] = []
        while len(row) > 1:
            below = {}
            row = [below.setdefault(pair, len(below)) for pair in zip(row[::2], row[1::2])]
            self.layers.insert(0, list(below))
            self.totals.insert(0, self._summed(list(below), self.totals[0]))

    @staticmethod
    def _summed(nodes: list[tuple[int, int]], below: list[Weights]) -> list[Weights]:
        return [tuple(a + b for a, b in zip(below[passed], below[failed])) for passed, failed in nodes]

    def swap(self, layer: int) -> None:
        """Exchange the filters of a layer and the next one; no other layer changes."""
        lower = self.layers[layer + 1]
        made: dict[tuple[int, int], int] = {}
        upper = []
        for passed, failed in self.layers[layer]:
            pairs = zip(lower[passed], lower[failed])
            upper.append(tuple(made.setdefault(pair, len(made)) for pair in pairs))
        self.layers[layer : layer + 2] = [upper, list(made)]
        self.totals[layer + 1] = self._summed(list(made), self.totals[layer + 2])
        self.order[layer : layer + 2] = self.order[layer + 1], self.order[layer]

    def steps(self) -> Iterator[tuple[int, Weights, Weights]]:
        """Each filter with what it keeps and what it removes of the documents that passed all before it."""
        node = 0
        for layer, name in enumerate(self.order):
            passed, failed = self.layers[layer][node]
            yield name, self.totals[layer + 1][passed], self.totals[layer + 1][failed]
            node = passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places whose exchange with the next one, one after the other, leads through all orders of ``n`` things."""
    if n > 1:
        for turn, inner in enumerate(chain(neighbour_swaps(n - 1), [None])):  # the last thing moves through each order of the others
            yield from range(n - 1) if turn % 2 else range(n - 2, -1, -1)
            if inner is not None:
                yield inner if turn % 2 else inner + 1


def audit_orders(failures: DataFrame, names: Sequence[str]) -> DataFrame:
    """What each filter does at its step, for each ``part`` and each order of the filters.

    ``failures``: ``part, failed, good, toxic`` of each document; bit k of ``failed`` stands for the filter ``names[k]``, and null flags
    are false.  Returns ``part, filter_order, step`` (from 1) ``, filter``, and counts of the part's documents: ``kept`` after the step;
    ``removed`` by it; ``redundant``, which fail the filter but were gone; ``unique_fails``, which fail no other filter; ``good_lost`` and
    ``toxic_lost`` among those removed; and ``shapley``, the filter's ``removed`` summed over all orders.  An empty table gives no rows.
    """
    prepare_python(failures.sparkSession)
    filters = len(names)

    def explore(group: pd.DataFrame) -> pd.DataFrame:
        weights = {int(r.failed): (int(r.n), int(r.good), int(r.toxic)) for r in group.itertuples()}
        fails = [sum(w[0] for failed, w in weights.items() if failed >> k & 1) for k in range(filters)]
        alone = [weights.get(1 << k, (0,))[0] for k in range(filters)]
        shapley = [0] * filters
        diagram = Diagram(weights, filters)
        rows = []
        for place in chain([None], neighbour_swaps(filters)):
            if place is not None:
                diagram.swap(place)
            order = "".join(names[k] for k in diagram.order)
            for step, (k, kept, removed) in enumerate(diagram.steps(), 1):
                shapley[k] += removed[0]
                rows.append((group["part"].iloc[0], order, step, k, kept[0], removed[0], fails[k] - removed[0], alone[k], *removed[1:]))
        out = pd.DataFrame(rows, columns=["part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
        out["shapley"] = [shapley[k] for k in out["filter"]]
        out["filter"] = [names[k] for k in out["filter"]]
        return out

    counts = failures.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.coalesce("good", F.lit(False))).alias("good"), F.count_if(F.coalesce("toxic", F.lit(False))).alias("toxic")
    )
    return counts.groupBy("part").applyInPandas(  # at most one row for each combination of filters
        explore,
        "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )
