"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint has 64 bits. Two fingerprints at most `max_bits` apart differ by at most `max_bits // 3`
bits in one of three bands of 22, 21 and 21 bits. The anchors of a band are a covering code: its lowest
15 bits form a Hamming code word, the other bits are free, so every band value has an anchor within one
bit. Each fingerprint goes to all anchors within that covering radius plus the band's threshold; two
fingerprints that close in a band therefore meet at the anchor nearest to either of them, and only
fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.groups import connected_components, merge_labels, whole_groups
from cardlake.session import fix_partitions

BANDS = ((0, 22), (22, 21), (43, 21))
HAMMING_BITS = 15
COVERING_RADIUS = 1
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles as an unsigned 64-bit number; 0 for null and wordless texts.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer words than a shingle
    is one shingle. A bit is set if more than half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[len(words) - n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts, ends)), np.uint64, n)
    set_bits = np.zeros(64, np.int64)
    for block in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[block:block + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint long) of every row; the fingerprint's bits are those of the unsigned number."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).cast("long").alias("id"), simhash(F.col(text_col)).alias("fingerprint"))


def _anchor_masks(bits: int, reach: int) -> np.ndarray:
    flips = [0] + [sum(1 << i for i in c) for k in range(1, reach + 1) for c in combinations(range(bits), k)]
    return np.array(flips, np.int64)


def _is_code_word() -> np.ndarray:
    """For each 15-bit value, whether the positions (1 to 15) of its set bits have an exclusive or of zero."""
    values = np.arange(1 << HAMMING_BITS)
    syndrome = np.zeros_like(values)
    for position in range(HAMMING_BITS):
        syndrome ^= np.where(values >> position & 1, position + 1, 0)
    return syndrome == 0


def _at_anchors(max_bits: int):
    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = _is_code_word()
        reach = COVERING_RADIUS + max_bits // len(BANDS)
        for frame in frames:
            marks, nodes = frame["fingerprint"].to_numpy(), frame["node"].to_numpy()
            for band, (shift, bits) in enumerate(BANDS):
                values = marks >> shift & ((1 << bits) - 1)
                for masks in np.array_split(_anchor_masks(bits, reach), 8):
                    near = values[:, None] ^ masks
                    row, col = np.nonzero(code[near & ((1 << HAMMING_BITS) - 1)])
                    yield pd.DataFrame({"anchor": near[row, col] | band << 32, "fingerprint": marks[row], "node": nodes[row]})
    return spread


def _compare(max_bits: int, pending: int = 2_000_000):
    """Link fingerprints that meet at an anchor; each set of linked ones is told as links to its smallest row."""
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "cell"):
            if not len(frame):
                continue
            cell, nodes = frame["cell"].to_numpy(), frame["node"].to_numpy()
            marks = frame["fingerprint"].to_numpy().astype(np.uint64)
            end = np.searchsorted(cell, cell, side="right")
            labels, rows, step = np.arange(len(cell)), np.arange(len(cell)), 1
            found: list[tuple[np.ndarray, np.ndarray]] = []
            while len(rows := rows[rows + step < end[rows]]):
                near = rows[np.bitwise_count(marks[rows] ^ marks[rows + step]) <= max_bits]
                found.append((near, near + step))
                if sum(len(f[0]) for f in found[-64:]) > pending or len(found) == 64:
                    merge_labels(labels, *map(np.concatenate, zip(*found)))
                    found = []
                step += 1
            if found:
                merge_labels(labels, *map(np.concatenate, zip(*found)))
            linked = labels != np.arange(len(cell))
            yield pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]}).drop_duplicates()
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, cell_rows: int = 20_000) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    Documents whose fingerprints differ in at most `max_bits` bits (at most 5) are linked; `component_id`
    is the smallest id reachable over links, the document's own included. Equal fingerprints are
    compared once. Anchors with more than `cell_rows` fingerprints are cut into slices of which every two
    are compared in a cell of their own, so no cell outgrows a task. Null and wordless texts have
    fingerprint zero and are linked like any other; a repeated row stays repeated. A row without an id
    can't be named by others, so it is compared with none and its `component_id` is null.
    """
    if max_bits > 5:
        raise ValueError("three bands cover up to 5 differing bits")
    marks = fix_partitions(fingerprints(docs, id_col, text_col, shingle_words))
    roots = _roots(marks.filter("id is not null"), max_bits, cell_rows)
    return (marks.join(roots, "fingerprint", "left")
            .select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))


def _roots(marks: DataFrame, max_bits: int, cell_rows: int) -> DataFrame:
    """(fingerprint, component_id) of all fingerprints in `marks` (id, fingerprint)."""
    nodes = fix_partitions(marks.groupBy("fingerprint").agg(F.min("id").alias("node")))
    met = nodes.mapInPandas(_at_anchors(max_bits), "anchor long, fingerprint long, node long")
    large = (met.groupBy("anchor").count().filter(F.col("count") > cell_rows)
             .select("anchor", F.ceil(F.col("count") / (cell_rows / 2)).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    cells = (met.join(large, "anchor", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
             .withColumn("own", own).withColumn("other", other)
             .select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     "fingerprint", "node"))
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(_compare(max_bits), "a long, b long")
    components = connected_components(links)
    return (nodes.join(components, "node", "left")
            .select("fingerprint", F.coalesce("component", "node").alias("component_id")))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, cell_rows: int = 20_000) -> DataFrame:
    """`docs` without near copies: of each group of linked documents the one with the smallest id stays.

    Only texts tell what is a copy: rows without an id are compared like any other, and rows that repeat an
    id stay if their texts differ. A row with an id goes before one without.
    """
    mark = "_row"
    while mark in docs.columns:
        mark += "_"
    rows = docs.withColumn(mark, F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    marks = fix_partitions(fingerprints(rows, mark, "text", shingle_words))
    # The smallest row key of a group can be that of any row, so the one that stays is chosen by its id.
    ids = rows.select(F.col(mark).alias("id"), "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id"))
    kept = (marks.distinct().join(_roots(marks, max_bits, cell_rows), "fingerprint").join(ids, "id")
            .groupBy("component_id").agg(first.alias("first")).select(F.col("first.id").alias(mark)))
    return rows.join(kept, mark, "left_semi").dropDuplicates([mark]).select(docs.columns)
