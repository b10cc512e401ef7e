"""A prefix trie of conversations: which openings they share, and what storing each opening once would save.

A node is an opening, that is, the first turns of one conversation or more.  Hashes of positions and turns, combined by
exclusive or, identify it, so that texts are read once and never shuffled.

Totals over subtrees are rolled up by depth bands of ``height`` levels.  Every node gives its figures to its ancestors within
its own band only.  The top nodes of the bands then pass their totals from band to band, beginning with the deepest, and
each gives its completed total to its ancestors in the band above.  So there is one round for each band, not for each level, and a
node is copied at most ``height`` times, however long conversations are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegraft.llm.mixing import word_count
from cinegraft.llm.tables import prepare_python, stored


def openings(turns: DataFrame, conversations: DataFrame | None, height: int) -> DataFrame:
    """``conv_id, depth, words, above, ends``: each opening of each conversation, from the empty one on.

    ``above`` has the node of the opening last, and before it those of its nearest ancestors, ``height`` at most.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter("conv_id is not null").select(
        "conv_id", F.lit(True).alias("said"), "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(text, role).alias("other"), word_count(text).alias("words")
    )
    ids = said.select("conv_id") if conversations is None else said.select("conv_id").union(conversations.select("conv_id").filter("conv_id is not null"))
    start = ids.distinct().select("conv_id", F.lit(False), F.lit(None), F.lit(0), F.lit(0), F.lit(0))
    # only hashes are sorted; a long conversation can spill
    by_turn = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "one", "other")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    depth = F.col("depth")
    node = F.struct(F.bit_xor(F.xxhash64(depth, "one")).over(so_far).alias("one"), F.bit_xor(F.xxhash64("other", depth)).over(so_far).alias("other"))
    return (
        said.union(start).withColumn("depth", F.row_number().over(by_turn).cast("long") - 1)
        .select("conv_id", "said", "turn", "one", "other", "depth", "words", node.alias("node"), F.lead("depth").over(by_turn).isNull().alias("ends"))
        .select("conv_id", "depth", "words", F.collect_list("node").over(by_turn.rowsBetween(-height, 0)).alias("above"), "ends")
    )


def _given(nodes: DataFrame, ancestors: str) -> DataFrame:
    """``node, leaves, saved, children``: what each node gives to the ones in ``ancestors``, an array that runs downwards.

    The node itself, if it is there, gets the same; only a parent counts it as a child.
    """
    return nodes.select("leaves", "saved", F.explode(F.expr(ancestors)).alias("node"), "parent").select(
        "node", "leaves", "saved", F.when(F.col("node") == F.col("parent"), 1).otherwise(0).alias("children")
    )


def _completed(nodes: DataFrame, height: int) -> DataFrame:
    """The top nodes of all bands but the first, with totals over their whole subtrees, those in deeper bands included."""
    tops = stored(
        nodes.filter(f"depth >= {height}").groupBy(F.expr(f"element_at(above, -1 - cast(depth % {height} as int))").alias("node"))
        .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        .join(nodes.select("node", "depth", "above", "parent"), "node"),
        "band-tops",
    )
    deepest = tops.agg(F.max("depth")).first()[0] or 0
    done = below = tops.filter(F.col("depth") == deepest)
    for depth in range(deepest - height, 0, -height):
        carried = below.groupBy(F.col("above")[0].alias("node")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        below = stored(
            tops.filter(F.col("depth") == depth).join(carried, "node", "left")
            .withColumn("leaves", F.col("leaves") + F.coalesce("more_leaves", F.lit(0)))
            .withColumn("saved", F.col("saved") + F.coalesce("more_saved", F.lit(0))).drop("more_leaves", "more_saved"),
            "band-totals",
        )
        done = done.union(below)
    return done


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 8) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``turns``: ``conv_id, turn, role, text``.  Turns are ordered by ``turn``, null first, and those with the same number in a fixed order of
    their hashes.  A null role or text is empty.  Rows without a ``conv_id`` are left out; repeated rows are repeated turns.
    ``conversations`` (``conv_id``) may name conversations without turns, which have the empty opening only.

    Nodes: ``node, conv_id`` (its smallest member), ``depth, parent_conv_id`` (null at the root), ``n_convs`` (members), ``n_children``,
    and over the subtree, its top included, ``n_leaves`` and ``saved_tokens``, the words of each node's last turn times the members
    after the first.  Ends: ``node, conv_id``, one row for each conversation.  Without conversations both are empty.
    """
    if height < 1:
        raise ValueError("a band has one level at least")
    paths = stored(openings(turns, conversations, height), "openings")
    node = F.element_at("above", -1)
    nodes = stored(
        paths.groupBy(node.alias("node"), "depth").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("above").alias("above"), F.first("words").alias("words"),
            F.count_if("ends").alias("n_ends"),
        ).select(
            "node", "depth", "conv_id", "n_convs", "above", F.try_element_at("above", F.lit(-2)).alias("parent"),
            F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("long").alias("leaves"),  # nobody goes on
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        ),
        "trie-nodes",
    )
    within = _given(nodes, f"slice(above, -1 - cast(depth % {height} as int), 1 + cast(depth % {height} as int))")
    across = _given(_completed(nodes, height), "slice(above, 1, size(above) - 1)")
    totals = within.union(across).groupBy("node").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.sum("children").alias("n_children")
    )
    parents = nodes.filter("leaves = 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    return found, paths.filter("ends").select(node.alias("node"), "conv_id")


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the conversations that end at each node, in ascending order and joined by commas.

    Ranges of 65,536 ids are sorted and joined first.  So a node at which most conversations end takes few rows, and these run
    through its digest one by one.
    """
    prepare_python(ends.sparkSession)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, sha256()
        for batch in batches:
            done = []
            for one, other, ids in zip(batch["one"], batch["other"], batch["ids"]):
                if node == (one, other):
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (one, other), sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["one", "other", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["one", "other", "ends_sha256"])

    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = ends.groupBy("node.one", "node.other", F.shiftright("conv_id", 16).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
    return (
        ranges.repartition("one", "other").sortWithinPartitions("one", "other", "range")
        .mapInPandas(digest, "one long, other long, ends_sha256 string").select(F.struct("one", "other").alias("node"), "ends_sha256")
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, height: int = 8) -> DataFrame:
    """The nodes of ``prefix_trie``, without their hashes, and with the digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations, height)
    return nodes.join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
