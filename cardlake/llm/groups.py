"""Helpers for work on whole groups of rows: streaming over sorted groups and merging linked rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import fix_partitions


def whole_groups(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by `key` so that no group is cut by a batch border."""
    kept: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame[key].to_numpy()[-1]
        if kept and kept[-1][key].to_numpy()[-1] == last and frame[key].to_numpy()[0] == last:
            kept.append(frame)
            continue
        cut = int(np.searchsorted(frame[key].to_numpy(), last))
        yield pd.concat([*kept, frame.iloc[:cut]], ignore_index=True)
        kept = [frame.iloc[cut:]]
    if kept:
        yield pd.concat(kept, ignore_index=True)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give all rows joined by the links (left, right) the smallest label among them, in place.

    `labels[i]` is the row that stands for row i, never larger than i.
    """
    while True:
        a, b = labels[left], labels[right]
        open_links = a != b
        if not open_links.any():
            return
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels[:] = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a long, b long); a component's id is its smallest node.

    Alternates two star steps: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. The links stay a distributed table of at most their first size, fixed in the
    checkpoint folder after each step, and the number of steps grows with the logarithm of a component's
    diameter. Null ends and self-links are ignored; without links the result is empty.
    """
    links = fix_partitions(_distinct(links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                                  F.least("a", "b").alias("b"))))
    seen = _signature(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _distinct(_with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = _with_smallest(links).select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                             F.col("low").alias("b"))
        links = fix_partitions(_distinct(links))
        now = _signature(links)
        if now == seen:
            break
        seen = now
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _distinct(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").distinct()


def _with_smallest(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(low, "a")


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
