"""Runs of words that repeat with a fixed period within a document, such as a line copied many times in a row.

Two places of a text form a maximal pair if the same words follow both and the stretch can be extended
neither to the left nor to the right. If the places lie close enough for their distance to fit into the common
stretch, both copies together are a run with that distance as its period, complete at both ends. The pairs are read off
the tree of LCP intervals over the sorted suffixes: joined from the longest common stretches up, every
interval keeps its places in lists by the word to their left, and only places from different lists pair up.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start:long,length:long,period:long>>"
BATCH_WORDS = 1_000_000


def sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of the first 1, 2, 4 ... words from every place on, until no two places of a text are alike.

    `ends` tells for each place where its text ends. Texts have no words in common. Only places that
    share their rank with others are sorted again.
    """
    def ranks_of(places: np.ndarray, keys: np.ndarray, old: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, old[places]))
        sorted_old, sorted_keys = old[places][order], keys[order]
        group = np.concatenate(([True], sorted_old[1:] != sorted_old[:-1]))
        fresh = group | np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
        row = np.arange(len(order))
        new = old.copy()
        new[places[order]] = sorted_old + np.maximum.accumulate(np.where(fresh, row, 0)) - np.maximum.accumulate(np.where(group, row, 0))
        return new

    everywhere = np.arange(len(words))
    levels, step, open_places = [ranks_of(everywhere, words, np.zeros(len(words), np.int64))], 1, everywhere
    while True:
        rank = levels[-1]
        shared = np.bincount(rank[open_places], minlength=len(words))[rank[open_places]] > 1
        open_places = open_places[shared]
        if not len(open_places):
            return levels
        after = open_places + step
        inside = after < ends[open_places]
        levels.append(ranks_of(open_places, np.where(inside, rank[np.where(inside, after, 0)], -1), rank))
        step *= 2


def common_words(levels: list[np.ndarray], ends: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words are the same from the places `left` and `right` on."""
    a, b = left.copy(), right.copy()
    for k in reversed(range(len(levels))):
        going = np.flatnonzero((a < ends[left]) & (b < ends[right]))
        going = going[levels[k][a[going]] == levels[k][b[going]]]
        a[going] += 1 << k
        b[going] += 1 << k
    return a - left


class _Interval:
    """The places of an LCP interval in order, all together and by the word to their left."""

    def __init__(self, place: int, word: int):
        self.places, self.lists = [place], {word: [place]}

    def others(self, place: int, word: int, reach: int) -> Iterator[int]:
        """Places within `reach` of `place` that follow another word than `word`."""
        places, same = self.places, self.lists.get(word, [])
        i, j = bisect_left(places, place), bisect_left(same, place)
        k = i - self._alike(same, j, i, -1) - 1
        while k >= 0 and place - places[k] <= reach:
            if not self._has(same, places[k]):
                yield places[k]
            k -= 1
        k = i + self._alike(same, j, i, 1)
        while k < len(places) and places[k] - place <= reach:
            if not self._has(same, places[k]):
                yield places[k]
            k += 1

    def _alike(self, same: list[int], j: int, i: int, side: int) -> int:
        """How many neighbours in a row, beginning at `i`, are in the list `same`, where they begin at `j`."""
        places = self.places
        low, high = 0, j if side < 0 else len(same) - j
        while low < high:
            n = (low + high + 1) // 2
            if side < 0 and places[i - n] == same[j - n] or side > 0 and places[i + n - 1] == same[j + n - 1]:
                low = n
            else:
                high = n - 1
        return low

    @staticmethod
    def _has(places: list[int], place: int) -> bool:
        k = bisect_left(places, place)
        return k < len(places) and places[k] == place

    def take_in(self, other: "_Interval") -> None:
        for place in other.places:
            insort(self.places, place)
        for word, places in other.lists.items():
            mine = self.lists.setdefault(word, [])
            for place in places:
                insort(mine, place)


def maximal_pairs(suffixes: list[int], common: list[int], before: list[int], times: int) -> list[tuple[int, int, int]]:
    """(place, later place, common words) of the maximal pairs whose distance fits `times` times into the common words.

    `suffixes` are places in the order of their suffixes, `common` the words that each has in common with the
    one before, `before` the word to the left of each.
    """
    stack: list[tuple[int, _Interval]] = []  # intervals still open, each with the words in common with the one below

    def close(down_to: int) -> None:
        while len(stack) > 1 and stack[-1][0] > down_to:
            depth, small = stack.pop()
            below, large = stack.pop()
            if len(small.places) > len(large.places):
                small, large = large, small
            if len(large.lists) > 1 or small.lists.keys() != large.lists.keys():
                for word, places in small.lists.items():
                    for place in places:
                        found.extend((min(place, p), max(place, p), depth) for p in large.others(place, word, depth // times))
            large.take_in(small)
            stack.append((below, large))

    found: list[tuple[int, int, int]] = []
    for place, same, word in zip(suffixes, common, before):
        close(same)
        stack.append((same, _Interval(place, word)))
    close(-1)
    return found


def runs_of(texts: list[list[bytes]], least_words: int = 24, least_times: int = 3) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, sorted."""
    counts = np.array([len(t) for t in texts], np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not counts.sum():
        return found
    text = np.repeat(np.arange(len(texts)), counts)
    begins = np.cumsum(counts) - counts
    ends = (begins + counts)[text]
    word = pd.factorize(np.array([w for t in texts for w in t], object))[0].astype(np.int64)
    before = np.concatenate(([-1], word[:-1]))
    before[begins[counts > 0]] = -1
    levels = sorted_suffixes(text * (word.max() + 1) + word, ends)

    # A run has a pair with this many words in common or more. Places alike for fewer words, or all after the same word, have none.
    least = max(least_words - least_words // least_times, 1)
    level = min(len(levels) - 1, least.bit_length() - 1)
    group = levels[level]
    first = np.full(len(word), -2)
    first[group] = before
    mixed = np.zeros(len(word), bool)
    mixed[group[first[group] != before]] = True
    places = np.flatnonzero(mixed[group])
    places = places[np.argsort(levels[-1][places])]
    if not len(places):
        return found
    common = np.concatenate(([0], common_words(levels, ends, places[:-1], places[1:])))
    common[1:][text[places[1:]] != text[places[:-1]]] = 0
    runs: dict[tuple[int, int], int] = {}
    for cut in np.split(np.arange(len(places)), np.flatnonzero(common < least)[1:]):
        if len(cut) > 1:
            for start, later, same in maximal_pairs(places[cut].tolist(), [0, *common[cut[1:]].tolist()], before[places[cut]].tolist(), least_times - 1):
                period = later - start
                if same + period >= max(least_words, least_times * period):
                    # a run also has pairs at multiples of its period
                    runs[start, same + period] = min(period, runs.get((start, same + period), period))
    for (start, length), period in sorted(runs.items(), key=lambda r: (r[0][0], r[1])):
        found[text[start]].append((int(start - begins[text[start]]), int(length), int(period)))
    return found


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    kept = np.cumsum(edges)[:-1] == 0
    return b" ".join(w for w, k in zip(words, kept) if k).decode() if runs else b" ".join(words).decode()


def periodic_runs(docs: DataFrame, least_words: int = 24, least_times: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) of every document: its runs, and its text with one period left of each.

    A run is a stretch of `least_words` words or more in which words one period apart are equal, at least
    `least_times` periods long and as long as it can be; its period is the smallest one. Words are
    numbered from 0, split at ASCII white space and compared as they are. `collapsed` has the words outside
    all repeats, joined by one space. Null and empty texts have no words. Every row is judged by itself, so
    repeated rows and null ids each give a row. A task holds about a million words, or one longer text.
    """
    @F.pandas_udf(f"n_words long, runs {RUNS}, collapsed string")
    def find(column: pd.Series) -> pd.DataFrame:
        rows = []

        def finish(texts: list[list[bytes]]) -> None:
            for words, runs in zip(texts, runs_of(texts, least_words, least_times)):
                rows.append((len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs], _collapsed(words, runs)))

        part, size = [], 0
        for text in column:
            part.append((text or "").encode().split())
            size += len(part[-1])
            if size >= BATCH_WORDS:
                finish(part)
                part, size = [], 0
        finish(part)
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return (docs.select(F.col(id_col), find.asNondeterministic()(F.col(text_col)).alias("found"))
            .select(id_col, "found.n_words", "found.runs", "found.collapsed"))
