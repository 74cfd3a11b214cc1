"""Exact inner products of many vectors with many, and the best of them.

Scores are exact inner products of whole-numbered vectors. Most fit single or double precision. Others are computed as
a residue number system: the vectors are reduced modulo a few primes below 1024, whose products fit float32 without
rounding, and the signed score follows from its residues by Chinese remaindering. So any size of component is exact
at the speed of single-precision matrix products.

Few vectors are asked for their best partners among many. A task holds a part of those asked, and a strip of
the others passes them row by row, so its memory depends on neither table's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import fix_partitions

EXACT = 1 << 24  # float32 holds all whole numbers up to here
PRIMES = [p for p in range(1023, 500, -2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
LONG = (1 << 63) - 1
FIRST_ROWS, BLOCK_ROWS = 64, 2048
HELD_ROWS = 1024  # so many held vectors are multiplied with a block at once
MOST_HELD = 50_000
LOWEST, LAST = -LONG - 1, LONG


def _residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -(prime - 1) / 2 to (prime - 1) / 2."""
    rest = vectors % prime
    return np.where(rest > prime // 2, rest - prime, rest).astype(np.float32)


def product_residues(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    """Inner products of all rows of `left` and `right` modulo `prime`.

    The columns are taken in parts so narrow that no partial sum leaves the exact range of float32.
    """
    wide = (EXACT - 1) // (prime // 2) ** 2
    total = np.zeros((len(left), len(right)), np.int32)
    for low in range(0, left.shape[1], wide):
        part = _residues(left[:, low:low + wide], prime) @ _residues(right[:, low:low + wide], prime).T
        total = (total + part.astype(np.int32)) % prime
    return total


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of two tables of longs; those beyond a long are held at its ends.

    No partial sum exceeds the product of the two greatest lengths, so most are exact in single or double precision.
    """
    longest = [np.sqrt(np.einsum("ij,ij->i", m, m, dtype=float)).max(initial=0) for m in (left, right)]
    most = int(longest[0] * longest[1] * (1 + 1e-9)) + 1
    for exact, kind in ((EXACT, np.float32), (1 << 53, np.float64)):
        if most < exact:
            return left.astype(kind) @ right.astype(kind).T
    value, modulus = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        if modulus * prime > LONG and value.dtype != object:
            value = value.astype(object)
        digit = (product_residues(left, right, prime) - value % prime) * pow(modulus, -1, prime) % prime
        value = value + digit * modulus
        modulus *= prime
        if modulus > 2 * most:
            break
    value = np.where(value > modulus // 2, value - modulus, value)
    return np.clip(value, -LONG, LONG).astype(np.int64)


class Best:
    """The k highest scores of each slot with their ids; ties go to the smaller id."""

    def __init__(self, slots: int, k: int):
        self.k, self.scores, self.ids = k, np.full((slots, k), LOWEST), np.full((slots, k), LAST)

    def add(self, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        last = self.scores[slot, -1]
        fits = (scores > last) | (scores == last) & (ids < self.ids[slot, -1])
        slot, ids, scores = slot[fits], ids[fits], scores[fits]
        changed = np.unique(slot)
        slot = np.concatenate([np.repeat(changed, self.k), slot])
        ids, scores = np.concatenate([self.ids[changed].ravel(), ids]), np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((ids, ~scores, slot))
        slot, ids, scores = slot[order], ids[order], scores[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        top = place < self.k
        self.scores[slot[top], place[top]], self.ids[slot[top], place[top]] = scores[top], ids[top]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(slot, id, score) of all that were kept."""
        slot, place = np.nonzero(self.ids != LAST)
        return slot, self.ids[slot, place], self.scores[slot, place]


def within(scores: np.ndarray, low: np.ndarray, high: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the scores from each row's `low` to its `high`."""
    fits = scores >= low.astype(scores.dtype)[:, None]
    if high is not None:
        fits &= scores <= high.astype(scores.dtype)[:, None]
    row, column = np.divmod(np.flatnonzero(fits), max(1, scores.shape[1]))
    return row, column, scores[row, column].astype(np.int64)


def meet(asked: DataFrame, rows: DataFrame, order: list) -> DataFrame:
    """Every asked row with every one of `rows` in one partition, once; `held` marks the asked ones, which come first.

    The partitions form a grid: each row goes to one strip of it and each asked one to one column, of at most about
    `MOST_HELD`. Both sides need the columns id and width. Within a width, `rows` are in the given order.
    """
    asked = fix_partitions(asked)
    cells = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = 1 + asked.count() // MOST_HELD
    strips = max(1, cells // columns)
    def copies(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = asked.withColumn("held", F.lit(True)).withColumn("column", F.pmod(F.xxhash64("id"), F.lit(columns))).withColumn("strip", copies(strips))
    passing = (rows.withColumn("held", F.lit(False)).withColumn("strip", F.pmod(F.monotonically_increasing_id(), F.lit(strips)))
               .withColumn("column", copies(columns)))
    cell = (F.col("strip") * columns + F.col("column")).cast("int")
    return (held.unionByName(passing, allowMissingColumns=True).repartitionById(strips * columns, cell).drop("strip", "column")
            .sortWithinPartitions("width", F.desc("held"), *order))


def passing_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """(held, block) for a partition of `meet`: all held rows of a width with each block of rows that passes them.

    The first blocks are small, so that the best scores soon leave little of the later ones to look at.
    """
    width, parts, held, size = None, [], None, FIRST_ROWS
    for frame in frames:
        for now, same in frame.groupby("width"):
            if now != width:
                width, parts, held, size = now, [], None, FIRST_ROWS
            mark = same["held"].to_numpy(bool)
            if mark.any():
                parts.append(same[mark])
            rest, low = same[~mark], 0
            if len(rest) and parts and held is None:
                held = pd.concat(parts, ignore_index=True)
            while held is not None and low < len(rest):
                yield held, rest.iloc[low:low + size]
                low, size = low + size, min(BLOCK_ROWS, 4 * size)
