"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives.

Every task holds a part of the anchors, and a strip of the rows passes them: first to find each anchor's positives
among the rows of its label, then the negatives just below each positive. Scores are exact inner products of
whole-numbered vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.best_products import HELD_ROWS, LONG, Best, exact_products, meet, passing_blocks, within

POSITIVE = "anchor_id long, positive_id long, score long"
NEGATIVE = "anchor_id long, place int, positive_id long, positive_score long, negative_id long, score long"


class _Positives:
    """The anchors of a task with the best rows of their own labels."""

    def __init__(self, rows: pd.DataFrame, k: int):
        self.ids, self.vectors, self.best = rows["id"].to_numpy(), np.stack(rows["vector"]), Best(len(rows), k)
        self.by_label = rows.groupby("label").indices

    def meet(self, block: pd.DataFrame) -> None:
        ids, vectors = block["id"].to_numpy(), np.stack(block["vector"])
        for label, same in block.groupby("label").indices.items():
            anchors = self.by_label.get(label, ())
            for low in range(0, len(anchors), HELD_ROWS):
                some = anchors[low:low + HELD_ROWS]
                row, column, score = within(exact_products(self.vectors[some], vectors[same]), self.best.scores[some, -1])
                slot, found = some[row], ids[same[column]]
                other = found != self.ids[slot]
                self.best.add(slot[other], found[other], score[other])

    def found(self) -> pd.DataFrame:
        slot, ids, scores = self.best.found()
        return pd.DataFrame({"anchor_id": self.ids[slot], "positive_id": ids, "score": scores})


class _Negatives:
    """The anchors of a task with the best rows of other labels from `least` percent of each positive up to it."""

    def __init__(self, rows: pd.DataFrame, k: int, least: int):
        self.ids, self.labels, self.vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])
        self.positives = rows["positives"].tolist()
        self.places = max(map(len, self.positives))
        # no score lies between these bounds where an anchor has fewer positives
        self.low, self.high = np.full((len(rows), self.places), LONG), np.full((len(rows), self.places), -LONG)
        for anchor, found in enumerate(self.positives):
            for place, positive in enumerate(found):
                self.high[anchor, place], self.low[anchor, place] = positive["score"], min(LONG, -(-least * int(positive["score"]) // 100))
        self.best = Best(self.low.size, k)

    def meet(self, block: pd.DataFrame) -> None:
        ids, labels, vectors = block["id"].to_numpy(), block["label"].to_numpy(), np.stack(block["vector"])
        low = np.maximum(self.low, self.best.scores[:, -1].reshape(self.low.shape))
        for start in range(0, len(self.ids), HELD_ROWS):
            part = slice(start, start + HELD_ROWS)
            row, column, score = within(exact_products(self.vectors[part], vectors), low[part].min(axis=1), self.high[part].max(axis=1))
            other = self.labels[row + start] != labels[column]
            row, column, score = row[other] + start, column[other], score[other]
            for place in range(self.places):
                fits = (score >= low[row, place]) & (score <= self.high[row, place])
                self.best.add(row[fits] * self.places + place, ids[column[fits]], score[fits])

    def found(self) -> pd.DataFrame:
        slot, ids, scores = self.best.found()
        anchor, place = np.divmod(slot, self.places)
        positives = [self.positives[a][p] for a, p in zip(anchor, place)]
        return pd.DataFrame({"anchor_id": self.ids[anchor], "place": place, "positive_id": [p["id"] for p in positives],
                             "positive_score": [p["score"] for p in positives], "negative_id": ids, "score": scores})


def _search(kind: type, *how: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = anchors = None
        for now, block in passing_blocks(frames):
            if now is not held:
                if anchors:
                    yield anchors.found()
                held, anchors = now, kind(now, *how)
            anchors.meet(block)
        if anchors:
            yield anchors.found()
    return search


def mine_hard_negatives(table: DataFrame, scale: int = 256, every: int = 100, positives: int = 5, negatives: int = 5, least: int = 80,
                        id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Anchors are the rows whose id is divisible by `every`, positives the anchor's `positives` best rows of
    its own label. The negatives of a positive are the best rows of other labels that score from `least`
    percent of the positive up to as much as it. Components count as floor(scale x), ties go to the smaller id.
    Rows take no part if their id, label or vector is null or empty, or a component null or not finite;
    vectors of different widths aren't compared. Rows that repeat an id count one by one, but never for an
    anchor of that id, which is asked once. A positive without negatives, like an empty table, gives no row.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                    F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"), F.size(vector).alias("width")))
    anchors = (rows.filter(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct("label", "vector", "width")).alias("row"))
               .select("id", "row.*"))

    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id"))
    chosen = (meet(anchors, rows, []).mapInPandas(_search(_Positives, positives), POSITIVE).withColumn("n", best).filter(F.col("n") <= positives)
              .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("n", F.col("positive_id").alias("id"), "score"))).alias("positives")))
    asked = anchors.join(chosen, anchors["id"] == chosen["anchor_id"]).select("id", "label", "vector", "width", "positives")

    best = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "negative_id"))
    found = meet(asked, rows, []).mapInPandas(_search(_Negatives, negatives, least), NEGATIVE).withColumn("rank", best)
    return (found.filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")))
