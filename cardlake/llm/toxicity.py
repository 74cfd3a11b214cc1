"""Toxicity scores from a classifier trained on confirmed toxic examples and unlabelled text.

Training minimizes the non-negative positive-unlabelled risk. With class prior p, the loss of clean text
is what unlabelled text loses as clean, less p times what toxic examples lose as clean, over 1 - p. Where
that difference turns negative, the step undoes it. The toxic and the clean part weigh the same, so that
a score of one half separates them although toxic text is rare.
The features are the presence of character 5-grams, word borders included.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.sampling import hash_sample

HASH_BITS = 20
GRAM_BYTES = 5
NO_SIGN = -2.0  # the highest log-odds of a text without any feature


def _buckets(text: str | None) -> np.ndarray:
    """The hash bucket of each character 5-gram of a text, within and across word borders."""
    data = b" " + b" ".join((text or "").lower().encode("utf-8", "replace").split()) + b" "
    codes = np.frombuffer(data, np.uint8)
    size = len(codes) - GRAM_BYTES + 1
    if size <= 0:
        return np.zeros(0, np.int64)
    mixed = np.zeros(size, np.uint64)
    for k in range(GRAM_BYTES):
        mixed = mixed << np.uint64(8) | codes[k:k + size]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chosen buckets; `column[bucket]` is a bucket's place among them, or their number."""
    column: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        sums = np.zeros(len(texts))
        for row, text in enumerate(texts):
            chosen = self.column[_buckets(text)]
            sums[row] = self.weights[np.unique(chosen[chosen < len(self.weights)])].sum()
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def _matrix(found: list[np.ndarray], column: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(found), width), np.float32)
    for row, buckets in enumerate(found):
        chosen = column[buckets]
        out[row, chosen[chosen < width]] = 1
    return out


def train(positive: list[str], unlabelled: list[str], prior: float, width: int = 512, least_odds: float = 5, steps: int = 1000,
          rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> ToxicityModel:
    """Fit the classifier. `prior` is the share of toxic texts among the unlabelled ones.

    The features are up to `width` buckets that toxic texts have at least `least_odds` times as often as
    clean ones. The share among clean texts is what the unlabelled ones show beyond their toxic part; that
    among toxic texts is lowered by two standard errors, so chance finds in a small sample don't count.
    Without toxic examples every text scores just above 0.
    """
    column = np.full(1 << HASH_BITS, width, np.int32)
    if not positive or not unlabelled:
        return ToxicityModel(column, np.zeros(width), -10.0)
    toxic, other = [[np.unique(_buckets(t)) for t in x] for x in (positive, unlabelled)]
    share = [np.bincount(np.concatenate(x), minlength=1 << HASH_BITS) / len(x) for x in (toxic, other)]
    clean = np.maximum(0, share[1] - prior * share[0])
    odds = (share[0] - 2 * np.sqrt(share[0] / len(toxic))) / (clean + 3 / len(other))
    chosen = np.argsort(-odds, kind="stable")[:width]
    chosen = chosen[odds[chosen] >= least_odds]
    column[chosen] = np.arange(len(chosen))
    p, u = _matrix(toxic, column, width), _matrix(other, column, width)
    rng = np.random.default_rng(seed)
    theta, first, second = np.zeros((3, width + 1), np.float32)
    theta[-1] = NO_SIGN
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def loss(rows: np.ndarray, sign: int) -> tuple[float, np.ndarray]:
        """Mean logistic loss of the rows as toxic (1) or clean (-1), and its gradient."""
        margin = sign * (rows @ theta[:-1] + theta[-1])
        pull = (-sign * sigmoid(-margin) / len(rows)).astype(np.float32)
        return float(np.logaddexp(0, -margin).mean()), np.append(rows.T @ pull, pull.sum())

    for step in range(1, steps + 1):
        a, b = p[rng.integers(len(p), size=256)], u[rng.integers(len(u), size=1024)]
        as_toxic, as_clean, rest = loss(a, 1), loss(a, -1), loss(b, -1)
        clean_risk, clean_pull = rest[0] - prior * as_clean[0], rest[1] - prior * as_clean[1]
        clean_pull = clean_pull / (1 - prior)
        pull = as_toxic[1] + clean_pull if clean_risk >= 0 else -clean_pull
        pull = pull + decay * np.append(theta[:-1], 0)
        first, second = 0.9 * first + 0.1 * pull, 0.999 * second + 0.001 * pull**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        theta[-1] = min(theta[-1], NO_SIGN)
    return ToxicityModel(column, theta[:-1].copy(), float(theta[-1]))


def _sample(rows: DataFrame, about: int, most_chars: int) -> list[str]:
    """About `about` texts; those over `most_chars` aren't taken for training."""
    return [r.text for r in hash_sample(rows.filter(F.length("text") <= most_chars), about, "doc_id").select("text").collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, positive_docs: int = 2000, unlabelled_docs: int = 6000,
                 most_chars: int = 20_000) -> ToxicityModel:
    """Train on a bounded sample: texts labelled toxic, and texts taken without regard to their label.

    The prior is the share of toxic rows among all labelled ones.
    """
    marks = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marks.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = marks.filter("toxic = 1").select("doc_id")
    texts = docs.select("doc_id", "text")
    return train(_sample(texts.join(toxic, "doc_id", "left_semi"), positive_docs, most_chars),
                 _sample(texts, unlabelled_docs, most_chars), min(prior, 0.9))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The score of each text, 0 to 1; null and empty texts get that of a text without features."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)


def _fold(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 5


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    Rows whose crc32 of the id is divisible by 5 are held out of training. A row with a null id teaches
    nothing and counts as not held out.
    """
    model = fit_toxicity(docs.filter(_fold("doc_id") != 0), labels.filter(_fold("doc_id") != 0))
    return (docs.select("doc_id", F.coalesce(_fold("doc_id") == 0, F.lit(False)).alias("held_out"),
                        toxicity_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
