"""Benchmark passages in a corpus, found by Wu-Manber search over words.

Every run of ten consecutive words of a benchmark item is a test string; a shorter item is one as a whole.
For test strings of one length, a shift table tells for every pair of neighbouring words how far the search
can move on, because no test string has the pair any later. Where the shift is zero, a bucket by the hash
of the last words selects the test strings that can end there, and a comparison of all words confirms.
Numbers stand for the benchmark's words; 0 is any other word and so never part of a test string.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
SUFFIX = 4
TABLE_BITS = (12, 24)
LANE = 256
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
RESULT = "n_words long, spans array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """A text's words after lower-casing A-Z: runs of ASCII digits and letters and of non-ASCII characters."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def _mix(numbers: np.ndarray, first: int, last: int) -> np.ndarray:
    """A hash over the columns `first` to `last`, counted from the end."""
    out = np.zeros(len(numbers), np.uint64)
    for k in range(first, last + 1):
        out = (out + numbers[:, k].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass(frozen=True)
class TestStrings:
    """Search tables for test strings of one length, held as places in the benchmark's running text."""
    length: int
    text: np.ndarray        # the benchmark's words
    starts: np.ndarray      # of each test string, sorted by suffix hash
    suffixes: np.ndarray
    shift: np.ndarray       # by the hash of a block of neighbouring words
    items: np.ndarray       # the items of the first test string, then those of the second, ...
    first_item: np.ndarray  # where each test string's items begin, and the end

    @property
    def block(self) -> int:
        return min(2, self.length)

    def shifts(self, blocks: np.ndarray) -> np.ndarray:
        return self.shift[_places(blocks, 0, self.block - 1, len(self.shift))]


def _places(numbers: np.ndarray, first: int, last: int, size: int) -> np.ndarray:
    return _mix(numbers, first, last) >> np.uint64(65 - size.bit_length())


def _tables(length: int, text: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> TestStrings:
    """Tables for the strings of `length` words at `starts`; a string that occurs again is held once, with all its items."""
    words = sliding_window_view(text, length)[starts]
    suffixes = _mix(words, max(0, length - SUFFIX), length - 1)
    order = np.lexsort((_mix(words, 0, length - 1), suffixes))
    new = np.ones(len(order), bool)
    new[1:] = (words[order[1:]] != words[order[:-1]]).any(axis=1)
    pairs = np.unique(np.stack([np.cumsum(new) - 1, owners[order]], axis=1), axis=0)
    block, (fewest, most) = min(2, length), TABLE_BITS
    shift = np.full(1 << min(most, max(fewest, (len(order) * length).bit_length() + 1)), length - block + 1, np.uint8)
    for end in range(block - 1, length):
        np.minimum.at(shift, _places(words, end - block + 1, end, len(shift)), length - 1 - end)
    kept = order[new]
    return TestStrings(length, text, starts[kept], suffixes[kept], shift, pairs[:, 1].astype(np.int32),
                       np.searchsorted(pairs[:, 0], np.arange(len(kept) + 1)).astype(np.int32))


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges from `low` up to `high`, each with the place of its range."""
    n = high - low
    owner = np.repeat(np.arange(len(n)), n)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(n) - n - low, n)


def _find(numbers: np.ndarray, tests: TestStrings) -> tuple[np.ndarray, np.ndarray]:
    """(last word's place, test string) of every occurrence. Lanes of a text are searched side by side."""
    at = np.arange(tests.length - 1, len(numbers), LANE)
    stop, ends = at + LANE, []
    while len(at):
        blocks = np.stack([numbers[at - k] for k in reversed(range(tests.block))], axis=1)
        shift = tests.shifts(blocks)
        ends.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        inside = at < np.minimum(stop, len(numbers))
        at, stop = at[inside], stop[inside]
    ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    ends = ends[numbers[ends] > 0]
    size = min(SUFFIX, tests.length)
    suffixes = _mix(np.stack([numbers[ends - k] for k in reversed(range(size))], axis=1), 0, size - 1)
    low, high = (np.searchsorted(tests.suffixes, suffixes, side) for side in ("left", "right"))
    owner, which = _spread(low, high)
    ends = ends[owner]
    for k in range(tests.length):
        same = numbers[ends - k] == tests.text[tests.starts[which] + tests.length - 1 - k]
        ends, which = ends[same], which[same]
    return ends, which


def _searcher(benchmark: list[tuple[str, str]]):
    """A UDF that adds the passages of these (item, text) rows to what earlier searches found in a text."""
    numbers: dict[bytes, int] = {}
    names = sorted({item for item, _ in benchmark})
    place = {name: i for i, name in enumerate(names)}
    sequences = [np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)), np.int32) for _, text in benchmark]
    sizes = np.array([len(x) for x in sequences], np.int64)
    lengths, begins = np.minimum(sizes, WINDOW), np.cumsum(sizes) - sizes
    owners = np.array([place[item] for item, _ in benchmark], np.int32)
    running = np.concatenate([*sequences, np.zeros(0, np.int32)])
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        of = np.flatnonzero(lengths == length)
        item, starts = _spread(begins[of], begins[of] + sizes[of] - length + 1)
        tables.append(_tables(length, running, starts.astype(np.int32), owners[of][item]))

    def search_part(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        found = [[numbers.get(w, 0) for w in words_of(t)] for t in texts]
        start = np.cumsum([0] + [len(x) + 1 for x in found])
        flat = np.fromiter((n for x in found for n in (*x, 0)), np.int64, start[-1])
        cover, pairs = np.zeros(len(flat) + 1, np.int32), set()
        for tests in tables:
            ends, which = _find(flat, tests)
            np.add.at(cover, ends - tests.length + 1, 1)
            np.add.at(cover, ends + 1, -1)
            owner = np.searchsorted(start, ends, side="right") - 1
            owner, which = np.unique(np.stack([owner, which], axis=1), axis=0).T
            row, at = _spread(tests.first_item[which], tests.first_item[which + 1])
            pairs.update(zip(owner[row].tolist(), tests.items[at].tolist()))
        hit = np.cumsum(cover)[:-1] > 0
        items: dict[int, set[str]] = defaultdict(set)
        for o, i in pairs:
            items[o].add(names[i])
        for k in range(len(texts)):
            yield len(found[k]), hit[start[k]:start[k + 1] - 1], items[k]

    @F.pandas_udf(RESULT)
    def search(texts: pd.Series, earlier_spans: pd.Series, earlier_items: pd.Series) -> pd.DataFrame:
        rows, values = [], texts.tolist()
        for low, high in _parts(values):
            for k, (n, hit, items) in enumerate(search_part(values[low:high]), low):
                spans = earlier_spans[k]
                for a, b in np.reshape(spans if spans is not None else [], (-1, 2)).astype(int):
                    hit[a:b] = True
                items = items.union(earlier_items[k] if earlier_items[k] is not None else ())
                rows.append((n, np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist(), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search.asNondeterministic()


def _parts(texts: list[str | None], most_chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    low = size = 0
    for k, t in enumerate(texts):
        if size and size + len(t or "") > most_chars:
            yield low, k
            low, size = k, 0
        size += len(t or "")
    if texts:
        yield low, len(texts)


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, into: str, text_col: str = "text",
                            block_chars: int = 5_000_000) -> DataFrame:
    """`docs` with the struct column `into`: n_words, spans and items.

    `spans` holds the first and the next-after-last word of each hit run in turn, `items` the ids of the
    items with a test string in the text. The driver makes the search tables of about `block_chars` characters of the
    benchmark at a time and hands them to the tasks, which search for one block after another in the same scan. A task holds
    the tables of all blocks, some ten bytes for each character of the benchmark.
    Null and empty texts have no words and no hits; benchmark rows without an id or a word test nothing.
    """
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("item_id is not null and text is not null")
    blocks = int((tests.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) + 1
    spans, items = F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")
    for block in range(blocks):
        own = tests.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        docs = docs.withColumn(into, _searcher([tuple(r) for r in own.collect()])(F.col(text_col), spans, items))
        spans, items = F.col(into)["spans"], F.col(into)["items"]
    return docs


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items (sorted), items_sha256 and contaminated."""
    signed = F.transform("found.spans", lambda place, k: F.when(k % 2 == 1, place).otherwise(-place).cast("long"))
    n_hit = F.aggregate(signed, F.lit(0).cast("long"), lambda total, part: total + part)
    return (mark_benchmark_passages(docs.select("doc_id", "text"), benchmark, "found")
            .select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                    F.array_sort("found.items").alias("items"))
            .withColumn("items_sha256", F.sha2(F.concat_ws(",", "items"), 256))
            .withColumn("contaminated", F.col("n_hit") > 0))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark passage."""
    mark = "_benchmark"
    while mark in docs.columns:
        mark += "_"
    return mark_benchmark_passages(docs, benchmark, mark).filter(F.size(F.col(mark)["items"]) == 0).drop(mark)
