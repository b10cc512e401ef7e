"""Packing tokenized documents into few sequences of a fixed capacity.

The linear grouping scheme, run on counts per length instead of on documents:

1. Lengths above ``small`` are sorted and cut into groups of equal cardinality; each group counts
   as its greatest length, which leaves few sizes.
2. Configurations of these sizes are chosen one after another: the greatest size left, filled up
   as far as the sizes left allow, as often as they last.
3. Actual lengths take the places of the rounded ones, which frees some room.
4. Small lengths go where they fit best, and open sequences where none has room.

There are at most ``capacity`` different lengths, so the plan's size doesn't depend on the number of
documents.  Spark counts lengths, numbers the pieces of each length, and looks each one up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegraft.llm.tables import prepare_python, stored
from cinegraft.llm.tokens import BytePairs
from cinegraft.llm.word_arrays import in_chunks

_RANKS = 1 << 44  # more than there are pieces of one length


@dataclass
class Run:
    """``count`` pieces of one length, from rank ``rank`` on, each at ``offset`` of the next sequence from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def _grouped(counts: Mapping[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths from the greatest down as ``[length, count]``, in groups of equal cardinality."""
    total, taken = sum(counts.values()), 0
    out: list[list[list[int]]] = [[]]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = -(-total * len(out) // groups) - taken
            if room <= 0:
                out.append([])
                continue
            part = min(left, room)
            out[-1].append([length, part])
            taken, left = taken + part, left - part
    return [g for g in out if g]


def _fill(room: int, sizes: list[int], supply: list[int]) -> list[int]:
    """How often to use each size so that their sum comes as near to ``room`` as it can."""
    within, reach, steps = (1 << (room + 1)) - 1, 1, []
    for size, n in zip(sizes, supply):
        for _ in range(min(n, room // size)):
            steps.append((size, reach))
            reach |= (reach << size) & within
    uses: dict[int, int] = defaultdict(int)
    best = reach.bit_length() - 1
    for size, before in reversed(steps):
        if not before >> best & 1:
            uses[size] += 1
            best -= size
    return [uses.get(size, 0) for size in sizes]


def plan_sequences(counts: Mapping[int, int], capacity: int, groups: int = 512, small: int | None = None) -> list[Run]:
    """Where the pieces of each length go.  ``counts``: pieces by length, from 1 to ``capacity``."""
    small = capacity // 4 if small is None else small
    runs: list[Run] = []
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, ranks[length], count, sequence, offset))
        ranks[length] += count

    members: dict[int, list[list[int]]] = defaultdict(list)
    for group in _grouped({k: v for k, v in counts.items() if k > small and v}, groups):
        members[group[0][0]] += group
    sizes = sorted(members, reverse=True)
    supply = [sum(n for _, n in members[s]) for s in sizes]
    while any(supply):
        top = next(i for i, n in enumerate(supply) if n)
        supply[top] -= 1
        uses = _fill(capacity - sizes[top], sizes, supply)
        supply[top] += 1
        uses[top] += 1
        times = min(n // u for n, u in zip(supply, uses) if u)
        supply = [n - times * u for n, u in zip(supply, uses)]
        # every place of the configuration takes the next ``times`` lengths of its group
        places = []
        for size, u in zip(sizes, uses):
            for _ in range(u):
                left, got = times, []
                while left:
                    head = members[size][0]
                    part = min(left, head[1])
                    got.append([head[0], part])
                    left, head[1] = left - part, head[1] - part
                    if not head[1]:
                        members[size].pop(0)
                places.append(got)
        while places[0]:
            same, offset = min(p[0][1] for p in places), 0
            for p in places:
                place(p[0][0], same, sequences, offset)
                offset += p[0][0]
                p[0][1] -= same
                if not p[0][1]:
                    p.pop(0)
            gaps[capacity - offset].append((sequences, same))
            sequences += same
    for length in sorted((k for k, v in counts.items() if k <= small and v), reverse=True):
        left = counts[length]
        while left:
            gap = next((g for g in range(length, capacity + 1) if gaps.get(g)), None)
            if gap is None:
                gap, n = capacity, -(-left // (capacity // length))
                gaps[gap].append((sequences, n))
                sequences += n
            first, n = gaps[gap].pop()
            each = min(gap // length, left)
            full = min(n, left // each)
            for k in range(each):
                place(length, full, first, capacity - gap + k * length)
            left -= full * each
            gaps[gap - each * length].append((first, full))
            if full < n:
                gaps[gap].append((first + full, n - full))
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, token_ids`` of each text, its end id included.

    A null text counts as empty and gives one piece with the end id alone.  Only a document that is
    longer than ``capacity`` is cut: its first piece takes what is over, the others are full.
    ``token_ids`` holds little-endian unsigned 32-bit ids.
    """
    prepare_python(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        pairs = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = BytePairs.load(pairs.value)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts):
                rows = []
                for doc, text in zip(batch["doc_id"].iloc[part], texts[part]):
                    ids = np.append(encode(text or ""), end_id).astype("<u4")
                    starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((doc, k, a, b - a, ids[a:b].tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, token_ids binary"
    )


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the task's number and each piece's rank among those of its length in the task."""
    seen: dict[int, int] = defaultdict(int)
    for batch in batches:
        rank = batch.groupby("length").cumcount() + batch["length"].map(lambda n: seen[n])
        for length, n in batch["length"].value_counts().items():
            seen[length] += n
        yield batch.assign(part=TaskContext.get().partitionId(), rank=rank.astype("int64"))


def pack_pieces(pieces: DataFrame, capacity: int = 1024, groups: int = 512) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each sequence holds at most ``capacity`` tokens.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; names ``part`` and ``rank`` are taken.
    """
    prepare_python(pieces.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    rows = stored(pieces.mapInPandas(_numbered, f"{schema}, part int, rank long"), "pieces")
    per_part = rows.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = stored(per_part.withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0))), "first-ranks")
    counts = {r["length"]: r["n"] for r in first.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # a row per length
    runs = sorted(plan_sequences(counts, capacity, groups), key=lambda r: (r.length, r.rank))
    keys, rank, sequence, offset = (
        np.array(x, dtype=np.int64)
        for x in ([r.length * _RANKS + r.rank for r in runs], [r.rank for r in runs], [r.sequence for r in runs], [r.offset for r in runs])
    )

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(keys, batch["length"].to_numpy() * _RANKS + batch["rank"].to_numpy(), side="right") - 1
            yield batch.drop(columns="rank").assign(sequence_id=sequence[at] + batch["rank"].to_numpy() - rank[at], offset=offset[at])

    return (
        rows.join(first.drop("count"), ["length", "part"])
        .select(*pieces.columns, (F.col("rank") + F.col("first")).alias("rank"))
        .mapInPandas(look_up, f"{schema}, sequence_id long, offset long")
    )
