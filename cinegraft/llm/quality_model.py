"""A quality classifier: perplexity under an interpolated, modified Kneser-Ney word trigram model of trusted text.

Trusted texts are split in two halves by the hash of their text.  Each half trains a model, and every text is judged by the model of
the half that it isn't in.  So trusted texts are judged as if they were new, and all of them are counted.

* The ``VOCABULARY`` most frequent trusted words have numbers of their own.  Other words share one, whose probability is divided among them.
* All counts that a trigram's probability needs hang on its middle word.  So trigrams are shuffled by it, as packed arrays, and the same
  task counts the trusted ones and judges the others.  A frequent middle word is split by the word before; how many words come before each
  pair is then added up over its pieces, in a table that is a few percent of the trigrams.
* What is left has one entry for each word of the vocabulary, and goes to every task.

Documents are rejected if their perplexity is above that of nearly all trusted ones in their language.  A known word that is repeated over
and over isn't surprising, so the share of word pairs that repeat an earlier one in the text has a limit too, found in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegraft.llm.tables import prepare_python, sized, stored
from cinegraft.llm.word_arrays import in_chunks, mix, windows, words_of

VOCABULARY = (1 << 16) - 2  # with the edge and the class of other words, numbers fit 16 bits
SHARD = 3_000_000  # trigrams that one task holds
SLICE = 500_000  # of which it judges so many at once

_EDGE = "\0"  # a word that stands twice before and once after each text
_WORD = np.uint64(0xFFFF)


def _hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text and 32-bit hash of each word, edges included; a text without words has none."""
    words = words_of([f"{_EDGE}\n{_EDGE}\n{t or ''}\n{_EDGE}" for t in texts])
    full = np.repeat(words.counts > 3, words.counts)
    return words.text[full], (words.hash[full] >> np.uint64(32)).astype(np.uint32)


@dataclass
class Vocabulary:
    """Numbers of frequent words, from 1 by falling count; 0 stands for the ``others`` that trusted texts have."""

    hashes: np.ndarray  # sorted
    numbers: np.ndarray
    others: int

    def trigrams(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Text and key of each trigram.  A key holds the middle, the last and the first word, 16 bits each."""
        text, found = _hashes(texts)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        word = np.where(self.hashes[at] == found, self.numbers[at], 0).astype(np.uint64)
        inside = np.flatnonzero(text[:-2] == text[2:])
        return text[inside], word[inside + 1] << np.uint64(32) | word[inside + 2] << np.uint64(16) | word[inside]


@dataclass
class Shards:
    """Which task gets a trigram: its middle word decides, and for words in several ``pieces`` the first word too."""

    pieces: np.ndarray
    count: int

    def of_piece(self, middle: np.ndarray, piece: np.ndarray) -> np.ndarray:
        return (mix(middle << np.uint64(32) | piece) % np.uint64(self.count)).astype(np.int32)

    def of(self, keys: np.ndarray) -> np.ndarray:
        middle = keys >> np.uint64(32)
        return self.of_piece(middle, mix(keys & _WORD) % self.pieces[middle])


def _packed(values: np.ndarray) -> bytes:
    """Compressed values: all first bytes, then all second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 3)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _found(table: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key in a sorted table; 0 where it has none."""
    if not len(table):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return np.where(table[at] == wanted, values[at], 0)


def _vocabulary(trusted: DataFrame) -> Vocabulary:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, n = np.unique(_hashes(batch["text"].tolist())[1], return_counts=True)
            yield pd.DataFrame({"word": word.view(np.int32), "n": n})

    counts = stored(trusted.select("text").mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    edge = _hashes(["x"])[1][0]
    most = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).toPandas()["word"].to_numpy(np.int32).view(np.uint32)
    words = np.concatenate([[edge], most[most != edge]]).astype(np.uint32)
    order = np.argsort(words)
    return Vocabulary(words[order], (order + 1).astype(np.uint16), max(counts.count() - len(most), 0) + 1)


def _measured(docs: DataFrame, vocabulary: Vocabulary) -> tuple[DataFrame, Shards]:
    """``doc_id, words, again``: each text's trigrams, and how many of its word pairs it had before.  And the shards that all trigrams need."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts):
                text, keys = vocabulary.trigrams(texts[part])
                total += np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=1 << 16)
                words = words_of(texts[part])
                pairs, at = windows(words, 2)
                order = np.lexsort((pairs, words.text[at]))
                pairs, of = pairs[order], words.text[at][order]
                again = np.bincount(of[1:][(pairs[1:] == pairs[:-1]) & (of[1:] == of[:-1])], minlength=len(texts[part]))
                yield pd.DataFrame({"doc_id": batch["doc_id"].array[part], "words": np.bincount(text, minlength=len(again)), "again": again, "middle": -1})
        middle = np.flatnonzero(total)
        yield pd.DataFrame({"doc_id": 0, "words": total[middle], "again": 0, "middle": middle})

    rows = stored(docs.select("doc_id", "text").mapInPandas(measure, "doc_id long, words long, again long, middle int"), "text-sizes")
    sizes = np.zeros(1 << 16, np.int64)
    for middle, n in rows.filter("middle >= 0").groupBy("middle").agg(F.sum("words")).collect():  # at most one row for each word of the vocabulary
        sizes[middle] = n
    shards = Shards((sizes // (SHARD // 4) + 1).astype(np.uint64), int(sizes.sum() // SHARD) + 1)
    return rows.filter("middle < 0 and words > 0").groupBy("doc_id").agg(F.sum("words").alias("words"), F.sum("again").alias("again")), shards


def _pair_counts(trusted: DataFrame, vocabulary: Vocabulary, shards: Shards) -> DataFrame:
    """``half, kind, a, b, n``: sums over the trigrams of each half of the trusted texts.

    ``count``: how many trigrams occur ``a`` times, up to 5.  ``pair``: how many words come before the words ``a`` and ``b``, for split words ``a``.
    For others, ``next``: how many words ``a`` has after it that follow it in ``b`` contexts, up to 5; ``sum``: all contexts; ``last``: how many words come before ``a``.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, keys = vocabulary.trigrams(batch["text"].tolist())
            half = batch["half"].to_numpy(np.uint64)[text]
            keys, n = np.unique(half << np.uint64(48) | keys, return_counts=True)
            shard = shards.of(keys & np.uint64((1 << 48) - 1))
            for s in np.unique(shard):
                yield pd.DataFrame({"shard": [s], "keys": [_packed(keys[shard == s])], "n": [_packed(n[shard == s].astype(np.uint32))]})

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([_unpacked(k, np.uint64) for k in rows["keys"]])
        times = np.concatenate([_unpacked(n, np.uint32) for n in rows["n"]])
        keys, at = np.unique(keys, return_inverse=True)
        times = np.bincount(at, times).astype(np.int64)
        out = []
        for half in (0, 1):
            mine = keys >> np.uint64(48) == half
            pairs, before = np.unique(keys[mine] >> np.uint64(16) & np.uint64(0xFFFFFFFF), return_counts=True)
            a, b = (pairs >> np.uint64(16)).astype(np.int64), (pairs & _WORD).astype(np.int64)
            split = shards.pieces[a] > 1
            out.append(pd.DataFrame({"half": half, "kind": "count", "a": np.minimum(times[mine], 5), "b": 0, "n": 1}))
            out.append(pd.DataFrame({"half": half, "kind": "pair", "a": a[split], "b": b[split], "n": before[split]}))
            a, b, before = a[~split], b[~split], before[~split]
            out.append(pd.DataFrame({"half": half, "kind": "next", "a": a, "b": np.minimum(before, 5), "n": 1}))
            out.append(pd.DataFrame({"half": half, "kind": "sum", "a": a, "b": 0, "n": before}))
            out.append(pd.DataFrame({"half": half, "kind": "last", "a": b, "b": 0, "n": 1}))
        return pd.concat([o.groupby(["half", "kind", "a", "b"], as_index=False)["n"].sum() for o in out if len(o)])

    packed = trusted.select("half", "text").mapInPandas(pack, "shard int, keys binary, n binary")
    sums = packed.groupBy("shard").applyInPandas(count, "half int, kind string, a int, b int, n long")
    return stored(sums.groupBy("half", "kind", "a", "b").agg(F.sum("n").alias("n")), "pair-counts")


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, given how many n-grams occur 0 to 4 times."""
    share = counts[1] / max(counts[1] + 2 * counts[2], 1)
    return np.array([0, *(np.clip(i - (i + 1) * share * counts[i + 1] / max(counts[i], 1), 0.1 * i, 0.9 * i) for i in (1, 2, 3))])


@dataclass
class Half:
    """What every task knows of one half's model."""

    alone: np.ndarray  # probability of each word without context
    contexts: np.ndarray  # all contexts of the words that follow each word
    left: np.ndarray  # the share of a word's successors that it leaves to ``alone``
    of_pairs: np.ndarray
    of_trigrams: np.ndarray

    def log_probabilities(self, known: np.ndarray, split: tuple[np.ndarray, np.ndarray], pieces: np.ndarray, keys: np.ndarray, others: int) -> np.ndarray:
        """Of each trigram in ``keys``, given all trusted ones of the same shard, and the contexts of pairs whose first word is split."""
        known, times = np.unique(known, return_counts=True)
        pairs, before = np.unique(known >> np.uint64(16), return_counts=True)
        context = np.uint64(0xFFFF0000FFFF)
        contexts, at = np.unique(known & context, return_inverse=True)
        total, left = np.bincount(at, times), np.bincount(at, self.of_trigrams[np.minimum(times, 3)])
        out = np.empty(len(keys))
        for start in range(0, len(keys), SLICE):
            key = keys[start : start + SLICE]
            middle, last = (key >> np.uint64(32)).astype(np.int64), (key >> np.uint64(16) & _WORD).astype(np.int64)
            n = np.where(pieces[middle] > 1, _found(*split, key >> np.uint64(16)), _found(pairs, before, key >> np.uint64(16)))
            p = (n - self.of_pairs[np.minimum(n, 3)]) / np.maximum(self.contexts[middle], 1) + self.left[middle] * self.alone[last]
            n, all_seen = _found(known, times, key), _found(contexts, total, key & context)
            seen = np.maximum(all_seen, 1)
            p = (n - self.of_trigrams[np.minimum(n, 3)]) / seen + np.where(all_seen > 0, _found(contexts, left, key & context) / seen, 1) * p
            out[start : start + SLICE] = np.log(p) - np.where(last == 0, np.log(others), 0)
        return out


def _half(sums: pd.DataFrame, words: int) -> Half:
    """The model of one half from its sums, one row for each word."""
    table = np.zeros((1 << 16, sums.shape[1] - 2))
    table[sums["a"]] = sums.drop(columns=["half", "a"])
    times, contexts, last, after = table[:, 0], table[:, 1], table[:, 2], table[:, 3:]
    of_pairs = discounts(np.array([0, *after.sum(axis=0)]))
    taken = after @ of_pairs[[1, 2, 3, 3, 3]]
    off = discounts(np.bincount(np.minimum(last, 5).astype(np.int64), minlength=6))[np.minimum(last, 3).astype(np.int64)]
    total = last.sum()
    alone = (last - off) / max(total, 1) + (off.sum() / total if total else 1) / words
    return Half(alone, contexts, np.where(contexts > 0, taken / np.maximum(contexts, 1), 1), of_pairs, discounts(times[:6]))


def perplexities(docs: DataFrame) -> DataFrame:
    """``doc_id, perplexity, repeated`` of each id with a word: perplexity per word, and the share of word pairs that it had before.

    ``docs``: ``doc_id, text, trusted``, no id null.  Rows that share an id are judged together.
    """
    prepare_python(docs.sparkSession)
    docs = docs.select("doc_id", "text", "trusted", F.coalesce(F.xxhash64("text").bitwiseAND(1), F.lit(0)).cast("int").alias("half"))
    vocabulary = _vocabulary(docs.filter("trusted"))
    sizes, shards = _measured(docs, vocabulary)
    sums = _pair_counts(docs.filter("trusted"), vocabulary, shards)
    pairs = sums.filter("kind = 'pair'")
    merged = sums.filter("kind != 'pair'").unionByName(
        pairs.select("half", F.explode(F.array(
            F.struct(F.lit("next").alias("kind"), "a", F.least("n", F.lit(5)).cast("int").alias("b"), F.lit(1).cast("long").alias("n")),
            F.struct(F.lit("sum").alias("kind"), "a", F.lit(0).alias("b"), "n"),
            F.struct(F.lit("last").alias("kind"), F.col("b").alias("a"), F.lit(0).alias("b"), F.lit(1).cast("long").alias("n")),
        )).alias("sum")).select("half", "sum.*")
    ).groupBy("half", "a").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind) for kind in ("count", "sum", "last")),
        *(F.coalesce(F.sum(F.when((F.col("kind") == "next") & (F.col("b") == i), F.col("n"))), F.lit(0)).alias(f"next{i}") for i in range(1, 6)),
    ).toPandas()  # at most one row for each half and word of the vocabulary
    halves = [_half(merged[merged["half"] == h], len(vocabulary.hashes) + 1) for h in (0, 1)]

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for middle, rows in batch.groupby("a"):
                piece = np.arange(shards.pieces[middle], dtype=np.uint64)
                for s in np.unique(shards.of_piece(np.uint64(middle), piece)):
                    yield rows.assign(shard=s)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, keys = vocabulary.trigrams(batch["text"].tolist())
            shard = shards.of(keys)
            order = np.lexsort((keys, text, shard))
            text, keys, shard = text[order], keys[order], shard[order]
            ids = batch["doc_id"].to_numpy(np.int64)
            flags = (batch["half"] + 2 * batch["trusted"]).to_numpy(np.uint8)
            for s in np.unique(shard):
                part = slice(*np.searchsorted(shard, [s, s + 1]))
                texts, n = np.unique(text[part], return_counts=True)
                words = [(keys[part] >> np.uint64(k)).astype(np.uint16) for k in (32, 16, 0)]
                yield pd.DataFrame({
                    "shard": [s], "batch": ids[:1], "ids": [_packed(np.diff(ids[texts], prepend=0))], "flags": [_packed(flags[texts])],
                    "n": [_packed(n.astype(np.uint32))], "words": [_packed(np.concatenate(words))],
                })

    def judge(rows: pd.DataFrame, split: pd.DataFrame) -> pd.DataFrame:
        counts = [_unpacked(n, np.uint32) for n in rows["n"]]
        if not counts:
            return pd.DataFrame({"batch": [], "ids": [], "sums": []})
        ends = np.cumsum([len(n) for n in counts])
        text = np.repeat(np.arange(ends[-1], dtype=np.int32), np.concatenate(counts))
        keys = np.zeros(len(text), np.uint64)
        at = 0
        for words in rows["words"]:
            a, b, c = _unpacked(words, np.uint16).reshape(3, -1)
            keys[at : at + len(a)] = a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64) << np.uint64(16) | c
            at += len(a)
        flag, sums = np.concatenate([_unpacked(f, np.uint8) for f in rows["flags"]])[text], np.zeros(ends[-1])
        for half, model in enumerate(halves):
            of = split[split["half"] == half].sort_values(["a", "b"])
            table = of["a"].to_numpy(np.uint64) << np.uint64(16) | of["b"].to_numpy(np.uint64), of["n"].to_numpy(np.int64)
            new = flag % 2 != half
            logs = model.log_probabilities(keys[flag == 2 + half], table, shards.pieces, keys[new], vocabulary.others)
            sums += np.bincount(text[new], logs, minlength=len(sums))
        return pd.DataFrame({"batch": rows["batch"], "ids": rows["ids"], "sums": [_packed(x.astype(np.float32)) for x in np.split(sums, ends[:-1])]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.concatenate([np.cumsum(_unpacked(i, np.int64)) for i in rows["ids"]])
        ids, at = np.unique(ids, return_inverse=True)
        return pd.DataFrame({"doc_id": ids, "value": np.bincount(at, np.concatenate([_unpacked(x, np.float32) for x in rows["sums"]]))})

    packed = docs.mapInPandas(pack, "shard int, batch long, ids binary, flags binary, n binary, words binary")
    split = pairs.select("half", "a", "b", "n").mapInPandas(spread, "half int, a int, b int, n long, shard int")
    values = packed.groupBy("shard").cogroup(split.groupBy("shard")).applyInPandas(judge, "batch long, ids binary, sums binary")
    # the sums of a batch of texts are added up first, and then those of ids that several batches have
    values = values.groupBy("batch").applyInPandas(add, "doc_id long, value double").groupBy("doc_id").agg(F.sum("value").alias("value"))
    return sizes.join(values, "doc_id").select(
        "doc_id", F.exp(-F.col("value") / F.col("words")).alias("perplexity"), (F.col("again") / F.col("words")).alias("repeated")
    )


def classify_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.998) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` of each row of ``docs`` (``doc_id, lang, text``).

    ``trusted`` has the ``doc_id`` of trusted documents, on which the model is trained.  Each language's threshold is the given quantile of its
    trusted documents' perplexities, and so is its limit for repeated word pairs; a language without any, null included, takes the
    highest of all.  Texts without a word are rejected.  If nothing is trusted, there is no threshold, and all other texts are kept.
    Rows that share an id are judged together; those without one, by their text.
    """
    ids = stored(trusted.select("doc_id").filter("doc_id is not null").distinct(), "trusted")
    marked = docs.select("doc_id", "lang", "text").join(sized(ids.withColumn("trusted", F.lit(True)), 16), "doc_id", "left").withColumn(
        "trusted", F.coalesce("trusted", F.lit(False))
    )
    marked = marked.withColumn("id", F.coalesce("doc_id", F.xxhash64("text")))
    found = stored(perplexities(marked.select(F.col("id").alias("doc_id"), "text", "trusted")).withColumnRenamed("doc_id", "id"), "perplexities")
    scored = stored(marked.select("id", "doc_id", "lang", "trusted").join(sized(found, 24), "id", "left").drop("id"), "scored")
    limits = stored(
        scored.filter("trusted and perplexity is not null").groupBy(F.col("lang").alias("of")).agg(
            F.percentile_approx("perplexity", quantile, 10_000).alias("own"), F.percentile_approx("repeated", quantile, 10_000).alias("own_repeated")
        ),
        "thresholds",
    )
    most = limits.agg(F.max("own").alias("most"), F.max("own_repeated").alias("most_repeated"))
    inside = (F.col("perplexity") <= F.col("threshold")) & (F.col("repeated") <= F.coalesce("own_repeated", "most_repeated"))
    return (
        scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").crossJoin(F.broadcast(most))  # one row
        .withColumn("threshold", F.coalesce("own", "most"))
        .withColumn("kept", F.col("perplexity").isNotNull() & F.coalesce(inside, F.lit(True)))
        .select("doc_id", "lang", "perplexity", "threshold", "kept")
    )
