"""Removing lines that repeat an earlier line, exactly or nearly, across all documents.

An exact set-similarity join over the lines' sets of words, in DataFrame functions throughout:

* Words become numbers that sort by rarity.  Counts are kept for ``BUCKETS`` groups of words, by
  hash, so that the table of ranks has a fixed size; any common order gives right results.
* Lines with equal texts are one; the first stands for all.
* Two sets that are similar enough have one of their rarest words in common (prefix filter).
  Lengths, the common word's positions and a 64-bit map of each set rule out most pairs.
* First every line is held against the earliest one with the same rare word.  Lines that this
  doesn't remove are held against all earlier ones.  So many variants of a line don't give all pairs.
* What is left is verified on the full sets.  Words are 32-bit hashes until then, and 64-bit hashes there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegraft.llm.tables import sized, stored, stored_result

BUCKETS = 1 << 16
SPACES = r"[\x20\x09-\x0D]+"


def _words(line: str) -> Column:
    """The words of a line without line feeds, and maybe empty strings; most lines have no white space but single spaces."""
    others = " or ".join(f"contains({line}, '{c}')" for c in ("\\t", "\\u000B", "\\u000C", "\\r"))
    return F.when(F.expr(others), F.split(line, SPACES)).otherwise(F.split(line, " "))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, row, line, text`` of each line that has a word."""
    return docs.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("line", "text")).filter(r"text rlike '[^\\x20\\x09-\\x0D]'")


def _ranks(words: DataFrame) -> Column:
    """A constant array: for each bucket of words, the logarithm of its count in half steps."""
    counts = words.select(F.explode("words").alias("word")).groupBy(F.col("word").bitwiseAND(BUCKETS - 1).alias("bucket")).count()
    steps = dict(counts.select("bucket", F.floor(F.log2("count") * 2).cast("int")).collect())  # at most BUCKETS rows
    return F.split(F.lit(",".join(str(steps.get(b, 0)) for b in range(BUCKETS))), ",").cast("array<bigint>")


def _distinct_words(line: str, number: Callable[[Column | str], Column]) -> Column:
    """The distinct words of a line, as numbers."""
    return F.array_remove(F.array_distinct(F.transform(_words(line), lambda word: number(word))), number(F.lit("")))


def _rarest(ranks: Column, percent: int) -> Column:
    """So many of a line's rarest words that a similar line has one of them among its own, from the rarest on."""
    ranked = F.transform("words", lambda word: F.shiftleft(F.get(ranks, word.bitwiseAND(BUCKETS - 1)), 32) + word)
    size = F.size("words")
    return F.slice(F.sort_array(ranked), F.lit(1), size - F.ceil(percent * size / 100).cast("int") + 1)


def _map() -> Column:
    """64 bits, of which each word turns one: words that two sets share leave no difference between their maps."""
    return F.expr("aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(1L, w))")


def _wide_map() -> Column:
    """The same in 256 bits for lines of over 100 words, whose differences fill 64 bits; null for others."""
    part = "aggregate(words, 0L, (bits, w) -> bits ^ if((w & 192) = {}, shiftleft(1L, w), 0L))"
    return F.when(F.size("words") > 100, F.array(*(F.expr(part.format(64 * k)) for k in range(4))))


def _possible(percent: int) -> str:
    """Whether sizes, the places of the common word and the maps of ``a`` and ``b`` allow the overlap that is needed."""
    need = f"{percent} * (a.n + b.n)"
    return (
        f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)"
        f" and {100 + percent} * (least(a.n - a.place, b.n - b.place) + least(a.place, b.place)) >= {need}"
        f" and {100 + percent} * (a.n + b.n - bit_count(a.map ^ b.map)) >= 2 * {need}"
    )


def _candidates(later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with a rare word in common that may be similar, ``a`` after ``b``."""
    a, b = later.alias("a"), earlier.alias("b")
    return a.join(b, F.expr(f"a.word = b.word and b.id < a.id and {_possible(percent)}")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _still_possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose wide maps, if both sets have one, allow the overlap that is needed."""
    long = sized(sets.filter("wide is not null").select("id", "n", "wide"), 64)
    differ = " + ".join(f"bit_count(x.wide[{k}] ^ y.wide[{k}])" for k in range(4))
    enough = F.expr(f"{100 + percent} * (x.n + y.n - ({differ})) >= {2 * percent} * (x.n + y.n)")
    joined = pairs.join(long.alias("x"), F.col("a") == F.col("x.id"), "left").join(long.alias("y"), F.col("b") == F.col("y.id"), "left")
    return joined.filter(F.coalesce(enough, F.lit(True))).select("a", "b")


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The sets ``a`` of pairs that are similar indeed; only their lines are read again."""
    pairs = stored(_still_possible(pairs.distinct(), sets, percent), "line-pairs")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    places = stored(sets.join(wanted, "id", "left_semi").select("row", "line", "id"), "line-places")
    rows = stored(places.select("row").distinct(), "line-rows")
    words = stored(
        _lines(docs.join(sized(rows, 16), "row", "left_semi")).join(sized(places, 32), ["row", "line"])
        .dropDuplicates(["id"]).select("id", _distinct_words("text", F.xxhash64).alias("words")),
        "line-words",
    )
    common = F.size(F.array_intersect("one", "other"))
    return (
        pairs.join(words.select(F.col("id").alias("a"), F.col("words").alias("one")), "a")
        .join(words.select(F.col("id").alias("b"), F.col("words").alias("other")), "b")
        .filter(100 * common >= percent * (F.size("one") + F.size("other") - common))
        .select(F.col("a").alias("id")).distinct()
    )


def repeated_lines(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``row, removed``: the numbers, from 0, of each document's lines that repeat an earlier line.

    ``docs``: ``doc_id, row, text``, where ``row`` identifies a document.  A line repeats another if
    ``100 * common words >= percent * words of either``; lines are in the order of ``doc_id`` and place.
    """
    lines = stored(
        _lines(docs).select("doc_id", "row", "line", F.xxhash64("text").alias("text_id"), _distinct_words("text", F.hash).alias("words")), "lines"
    )
    rare = _rarest(_ranks(lines.select("words")), percent)
    # sorted by place, so that an id tells which of two sets comes first
    sets = stored(
        lines.select("text_id", F.size("words").alias("n"), _map().alias("map"), F.struct("doc_id", "row", "line", rare.alias("rare"), _wide_map().alias("wide")).alias("at"))
        .groupBy("text_id", "n", "map").agg(F.min("at").alias("at"))
        .repartitionByRange("at").sortWithinPartitions("at")
        .select(F.monotonically_increasing_id().alias("id"), "n", "map", "at.rare", "at.wide", "at.row", "at.line"),
        "line-sets",
    )
    rare = sets.select("id", "n", "map", F.posexplode("rare").alias("place", "word"))
    shared = stored(
        rare.groupBy("word").agg(
            F.count("*").alias("sets"), F.min("id").alias("id"), *(F.min_by(c, "id").alias(c) for c in ("n", "map", "place"))
        ).filter("sets > 1").drop("sets"),
        "shared-words",
    )
    rare = stored(rare.join(sized(shared.select("word"), 16), "word", "left_semi"), "rare-words")
    near_first = _candidates(rare, sized(shared, 40), percent)
    gone = stored(_verified(docs, sets, near_first, percent), "lines-near-first")
    left = rare.join(sized(gone, 16), "id", "left_anti")
    more = _verified(docs, sets, _candidates(left, rare, percent), percent)
    kept = sets.join(gone.union(more), "id", "left_anti").select("row", "line")
    return lines.select("row", "line").distinct().join(kept, ["row", "line"], "left_anti").groupBy("row").agg(F.collect_list("line").alias("removed"))


def remove_repeated_lines(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with shorter texts, and ``removed``: the numbers of the lines that are gone.

    The first of several similar lines stays.  Blank lines stay.  A null text stays null.  Rows with the
    same id and text are one document; other columns are kept as they are.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    removed = stored_result(lambda: repeated_lines(rows.select("doc_id", "row", "text"), percent), "removed-lines")
    # the array of one struct has the text split once, not once for each line
    parts = F.array(F.struct(F.split("text", "\n").alias("lines"), F.col("removed")))
    staying = F.transform(parts, lambda p: F.transform(F.array_except(F.sequence(F.lit(0), F.size(p["lines"]) - 1), p["removed"]), lambda i: F.get(p["lines"], i)))
    shorter = F.array_join(F.get(staying, F.lit(0)), "\n")
    return rows.join(sized(removed, 200), "row", "left").select(
        F.col("doc").withField("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(shorter)).alias("doc"), "removed"
    )
