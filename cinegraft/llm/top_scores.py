"""Exact top-k search by inner product on a bit-sliced index.

Vectors are quantised to integers.  A block of rows keeps, for each attribute and each bit, a bitmap of the rows that have
it.  A query's score is a sum of shifted bitmaps, added for all rows at once with the logic of a full adder; the result is
sliced as well.  From its most significant slice down, rows are split into those surely among the best and those still tied, until
``k`` are found.  Rows that tie at the boundary are settled by their id, and scores are computed exactly for these few rows.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegraft.llm.tables import prepare_python, stored


class SlicedBlock:
    """Rows of integer vectors, in the order of their ids, as bitmaps."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        above = self.vectors - self.vectors.min(axis=0)
        self.bits = [int(m).bit_length() for m in above.max(axis=0)]
        self.first = np.cumsum([0, *self.bits])
        planes = [self._packed(above[:, d] >> bit & 1) for d, n in enumerate(self.bits) for bit in range(n)]
        self.all = self._packed(np.ones(len(ids), dtype=np.int64))
        ones = np.array(planes, dtype=np.uint64).reshape(-1, len(self.all))
        self.planes = np.concatenate([ones, ~ones & self.all])  # and their complements, for negative weights

    @staticmethod
    def _packed(flags: np.ndarray) -> np.ndarray:
        packed = np.packbits(flags.astype(np.uint8), bitorder="little")
        return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)

    def _scores(self, weights: np.ndarray) -> list[np.ndarray]:
        """The slices of all rows' scores, less a constant, from the least significant on."""
        wanted: dict[int, list[int]] = defaultdict(list)
        for d in np.flatnonzero(weights):
            weight = abs(int(weights[d]))
            base = int(self.first[d]) + (int(self.first[-1]) if weights[d] < 0 else 0)
            for up in range(weight.bit_length()):
                if weight >> up & 1:
                    for bit in range(self.bits[d]):
                        wanted[up + bit].append(base + bit)
        out, carried, place = [], np.empty((0, len(self.all)), np.uint64), 0
        while place <= max(wanted, default=-1) or len(carried):
            now = np.concatenate([self.planes[wanted.get(place, [])], carried])
            carries = []
            while len(now) > 1:
                if len(now) == 2:
                    carries.append(now[:1] & now[1:])
                    now = now[:1] ^ now[1:]
                    break
                n = len(now) // 3
                a, b, c = now[:n], now[n : 2 * n], now[2 * n : 3 * n]
                half = a ^ b
                carries.append((a & b) | (half & c))
                now = np.concatenate([half ^ c, now[3 * n :]])
            out.append(now[0] if len(now) else np.zeros_like(self.all))
            carried = np.concatenate(carries) if carries else np.empty((0, len(self.all)), np.uint64)
            place += 1
        return out

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def best(self, own: int, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows whose id isn't ``own``."""
        low, high = np.searchsorted(self.ids, [own, own + 1])
        tied = self.all.copy()
        for row in range(low, high):
            tied[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        sure = np.zeros_like(tied)
        for plane in reversed(self._scores(weights)):
            more = sure | (tied & plane)
            n = int(np.bitwise_count(more).sum())
            if n > k:
                tied = tied & plane
            else:
                sure, tied = more, tied & ~plane
                if n == k:
                    break
        rows = self._rows(sure)
        rows = np.concatenate([rows, self._rows(tied)[: k - len(rows)]])
        return self.ids[rows], self.vectors[rows] @ weights


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block: int = 32_768, query_block: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products with all other rows.

    Both inputs have ``vec_id, embedding``.  A component ``x`` counts as ``floor(scale * x)``; scores must fit into 64 bits.  Equal
    scores are ranked by id.  A null vector, or one with a null, infinite or undefined component, takes no part; where lengths differ, missing
    components are 0.  Blocks of queries meet blocks of rows, so that a task holds one of each.
    """
    prepare_python(vectors.sparkSession)

    def whole(df: DataFrame) -> DataFrame:
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.filter(F.col("vec_id").isNotNull() & fine).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))

    rows, asked = stored(whole(vectors), "vectors"), stored(whole(queries), "query-vectors")
    n_blocks, n_asked = max(1, -(-rows.count() // block)), max(1, -(-asked.count() // query_block))

    def spread(df: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_n - 1).cast("long"))).alias(other))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(found) and len(wanted):
            width = max(found["v"].map(len).max(), wanted["v"].map(len).max())
            index = SlicedBlock(found["vec_id"].to_numpy(), _matrix(found["v"], width))
            for own, weights in zip(wanted["vec_id"], _matrix(wanted["v"], width)):
                ids, scores = index.best(own, weights, k)
                parts.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = (
        spread(rows, "rows", n_blocks, "asked", n_asked).groupBy("rows", "asked")
        .cogroup(spread(asked, "asked", n_asked, "rows", n_blocks).groupBy("rows", "asked"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
