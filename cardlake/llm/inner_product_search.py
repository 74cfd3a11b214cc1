"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are sorted by length and cut into buckets. A query has found k products already, so a vector can
only enter its result with a product of at least the smallest of them. Over the lengths of the query and
of a bucket's longest vector this is a local cosine threshold. Above 1 the bucket is skipped. A high
threshold prunes by one coordinate: vectors whose share in the query's largest coordinate lies too far
from the query's can't reach the cosine. Queries that share this coordinate are pruned together. The products
of what is left are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.best_products import HELD_ROWS, LOWEST, Best, exact_products, meet, passing_blocks, within
from cardlake.session import fix_partitions

SCALE = 1024
HIGH_COSINE = 0.8


def scaled_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector, norm, width): components as floor(1024 x), for vectors with only finite components."""
    vector = F.col(vector_col).cast("array<double>")
    usable = vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.filter(F.col(id_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * SCALE)).alias("vector"))
            .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))))
            .withColumn("width", F.size("vector")))


class _Queries:
    """The queries of a task with the best products found so far."""

    def __init__(self, rows: pd.DataFrame, k: int):
        self.ids, self.floors, self.lengths = (rows[c].to_numpy() for c in ("id", "floor", "norm"))
        self.floors = self.floors.astype(np.int64)
        self.vectors, self.best = np.stack(rows["vector"]), Best(len(rows), k)
        self.main = np.abs(self.vectors.astype(float)).argmax(axis=1)
        self.share = self.vectors[np.arange(len(rows)), self.main] / np.maximum(self.lengths, 1e-300)
        sides = 2 * self.main + (self.share < 0)
        order = np.argsort(sides, kind="stable")
        self.sides = np.split(order, np.flatnonzero(np.diff(sides[order])) + 1)

    def meet(self, block: pd.DataFrame) -> None:
        """Look for better products in a bucket of vectors."""
        ids, norms, vectors = block["id"].to_numpy(), block["norm"].to_numpy(), np.stack(block["vector"])
        floors = np.maximum(self.floors, self.best.scores[:, -1])
        reach = self.lengths * norms.max() * (1 + 1e-9)
        cosine = np.where(floors > 0, floors / np.maximum(reach, 1e-300), -1.0)
        high = (cosine >= HIGH_COSINE) & (cosine <= 1)
        wide = np.flatnonzero(cosine < HIGH_COSINE)
        for low in range(0, len(wide), HELD_ROWS):
            self._compare(wide[low:low + HELD_ROWS], floors, ids, vectors)
        if high.any():
            shares = vectors / np.maximum(norms, 1e-300)[:, None]
            angle = np.sqrt(np.maximum(0.0, (1 - self.share ** 2) * (1 - np.minimum(1.0, cosine) ** 2))) + 1e-9
            # the share of a vector within the angle of the query; the bounds widen to 1 where the angle passes the axis
            least = np.where(-self.share >= cosine, -1.0, self.share * cosine - angle)
            most = np.where(self.share >= cosine, 1.0, self.share * cosine + angle)
            for side in self.sides:
                side = side[high[side]]
                if len(side):
                    of_each = shares[:, self.main[side[0]]]
                    near = np.flatnonzero((of_each >= least[side].min() - 1e-9) & (of_each <= most[side].max() + 1e-9))
                    for low in range(0, len(side) if len(near) else 0, HELD_ROWS):
                        self._compare(side[low:low + HELD_ROWS], floors, ids[near], vectors[near])

    def _compare(self, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        row, column, score = within(exact_products(self.vectors[queries], vectors), floors[queries])
        other = ids[column] != self.ids[queries[row]]
        self.best.add(queries[row[other]], ids[column[other]], score[other])

    def found(self) -> pd.DataFrame:
        slot, ids, scores = self.best.found()
        return pd.DataFrame({"query_id": self.ids[slot], "vec_id": ids, "score": scores})


def _search(k: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = queries = None
        for now, block in passing_blocks(frames):
            if now is not held:
                if queries:
                    yield queries.found()
                held, queries = now, _Queries(now, k)
            queries.meet(block)
        if queries:
            yield queries.found()
    return search


def _with_floors(seeds: pd.DataFrame, k: int):
    """Adds to each query the k-th best product among the seeds as its floor, or the lowest long."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            floors = np.full(len(frame), LOWEST)
            for place, (id_, vector, width) in enumerate(zip(frame["id"], frame["vector"], frame["width"])):
                ids, vectors = known.get(width, (np.zeros(0, np.int64), None))
                scores = exact_products(np.asarray(vector)[None], vectors)[0][ids != id_] if len(ids) else ids
                if len(scores) >= k:
                    floors[place] = np.partition(scores, len(scores) - k)[len(scores) - k]
            yield frame.assign(floor=floors)
    known = {w: (same["id"].to_numpy(), np.stack(same["vector"])) for w, same in seeds.groupby("width")}
    return add


def top_products(table: DataFrame, k: int = 10, every: int = 100, seed_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with all other vectors.

    Queries are the rows whose id is divisible by `every`. Ties go to the smaller id; a query with fewer
    than k partners gets them all. Vectors that are null, empty or hold null or non-finite components take
    no part; vectors of different widths aren't compared. Rows that repeat an id are candidates one by
    one, yet never of a query with their own id, and the query itself is answered once. Each query's first
    products are with the `seed_rows` longest vectors. Every task holds a part of the queries, and a strip of the
    vectors passes them, the longest first.
    """
    vectors = fix_partitions(scaled_vectors(table))
    seeds = vectors.orderBy(F.desc("norm"), "id").limit(seed_rows).toArrow().to_pandas()  # merged in a task, not on the driver
    queries = vectors.filter(F.col("id") % every == 0).dropDuplicates(["id"])
    asked = queries.mapInPandas(_with_floors(seeds, k), "id long, vector array<long>, norm double, width int, floor long")
    found = meet(asked, vectors, [F.desc("norm"), F.col("id")]).mapInPandas(_search(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
