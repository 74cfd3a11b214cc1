"""How likely texts are under a word n-gram model of the corpus, scored by weighted backoff automata.

A state of the automaton is a known context, an arc a known next word with its log-probability. Where a
state has no arc for a word, its failure arc leads to the next shorter context and adds the backoff weight. So
one pass over a text from left to right, carrying the state, adds up its log-probability.

The model of a whole corpus fits no single task. The documents are dealt into blocks, and each block gets the
part of the automaton that its own texts can reach: it knows its own n-gram counts, and is told how often the
other blocks have the same n-grams. For that, the n-grams meet in buckets, each a range of their keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 2
DISCOUNT = 0.7  # the share of a context's counts that goes to its shorter context
PRIOR = 1.0  # which weighs as much as so many further counts
BLOCK_WORDS = 1_500_000
BUCKET_GRAMS = 4_000_000
END = np.uint64(0x5851F42D4C957F2D)
GOLD = np.uint64(0x9E3779B97F4A7C15)


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


def _parts(texts: pd.Series, most_chars: int = 4_000_000) -> Iterator[slice]:
    """Slices of the texts of so many characters, or one longer text."""
    group = (texts.str.len().fillna(0).cumsum() // most_chars).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


class Grams:
    """The distinct n-grams of some texts. Each text ends with one end token, and no n-gram crosses it."""

    def __init__(self, texts: pd.Series, order: int):
        split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts.fillna(""), pa.large_string())))
        words = split.flatten()
        full = pc.not_equal(words, "")
        before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
        self.lengths = np.diff(before[split.offsets.to_numpy()]) + 1
        coded = words.filter(full).dictionary_encode()
        self.ends = np.cumsum(self.lengths) - 1
        word = np.full(int(self.lengths.sum()), len(coded.dictionary))
        inner = np.ones(len(word), bool)
        inner[self.ends] = False
        word[inner] = coded.indices.to_numpy()
        hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        hashes = np.concatenate((hashes.astype(np.uint64), [END]))
        #: For n = 1, 2 ...: the keys of the distinct n-grams, and which of them ends at each token (none: -1).
        self.keys, self.at = [hashes], [word]
        start = np.repeat(self.ends - self.lengths + 1, self.lengths)
        for n in range(2, order + 1):
            fits = np.flatnonzero(np.arange(len(word)) - start >= n - 1)
            at, grams = pd.factorize(self.at[-1][fits - 1] * len(hashes) + word[fits])
            self.keys.append(_scramble(self.keys[-1][grams // len(hashes)] * GOLD + hashes[grams % len(hashes)]))
            self.at.append(np.full(len(word), -1))
            self.at[-1][fits] = at

    def counts(self, taught: np.ndarray) -> list[np.ndarray]:
        """How often the texts marked in `taught` have each n-gram."""
        of_token = np.repeat(taught, self.lengths)
        return [np.bincount(at[of_token & (at >= 0)], minlength=len(keys)) for keys, at in zip(self.keys, self.at)]


class Automaton:
    """The backoff automaton over the n-grams of some texts, from the counts of the whole corpus.

    Without a context, a word's probability is (count + 1) / (tokens + distinct tokens + 1). After a context
    it is (1 - DISCOUNT) x count / (context's count + PRIOR), plus the backoff weight times the probability
    after the shorter context. The backoff weight is what the first part leaves over.

    The known n-grams are the states, and each is the end of the arc of its last word. The arcs that may
    be taken at a token are those of the n-grams that end there, so they are looked up for all tokens at once.
    """

    def __init__(self, grams: Grams, counts: list[np.ndarray], n_tokens: int, n_distinct: int):
        self.grams, self.counts = grams, counts
        chance = (counts[0] + 1) / (n_tokens + n_distinct + 1)
        self.arcs, self.failures = [np.log10(chance)], [None]
        for n in range(1, len(counts)):
            at, shorter = grams.at[n], grams.at[n - 1]
            token = np.zeros(len(counts[n]), np.int64)
            token[at[at >= 0]] = np.flatnonzero(at >= 0)  # one place of each n-gram
            context = counts[n - 1]
            rest = (PRIOR + DISCOUNT * context) / (PRIOR + context)
            before = shorter[token - 1]
            chance = (1 - DISCOUNT) * counts[n] / (context[before] + PRIOR) + rest[before] * chance[shorter[token]]
            self.arcs.append(np.where(counts[n] > 0, np.log10(chance), np.nan))
            self.failures.append(np.log10(rest))

    def score(self, begin: int, end: int) -> float:
        """The log10-probability of the tokens from `begin` up to before `end`, a whole text."""
        arcs = [a[at[begin:end]].tolist() for a, at in zip(self.arcs, self.grams.at)]
        failures = [None, *([0.0, *f[at[begin:end - 1]].tolist()] for f, at in zip(self.failures[1:], self.grams.at))]
        known, most = (self.counts[0][self.grams.at[0][begin:end]] > 0).tolist(), len(arcs) - 1
        total, state = 0.0, 0  # the state is the known context of so many words
        for token in range(end - begin):
            weight = arcs[state][token]
            while weight != weight:  # no arc
                total += failures[state][token]
                state -= 1
                weight = arcs[state][token]
            total += weight
            state = min(state + 1, most) if known[token] else 0
        return total


def _packed(values: np.ndarray) -> bytes:
    """Longs as bytes, all highest bytes first and all lowest last, as small numbers compress well that way."""
    return values.astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(">i8")[:, 0].astype(np.int64)


def _fold(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 7


def _word_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part in _parts(frame["text"]):
            grams, held_out = Grams(frame["text"].iloc[part], 1), frame["held_out"].to_numpy(bool)[part]
            taught, = grams.counts(~held_out)
            yield pd.DataFrame({"word": grams.keys[0].view(np.int64), "taught": taught, "held_out": grams.counts(held_out)[0]})


def _in_order(grams: Grams, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys sorted, where each stood before, and where each bucket begins."""
    keys = np.concatenate(grams.keys)
    order = np.argsort(keys)
    begins = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return keys[order], order, np.append(np.searchsorted(keys[order], begins), len(keys))


def _ask(order: int, buckets: int):
    def ask(docs: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(docs["text"], order)
        keys, place, cuts = _in_order(grams, buckets)
        counts = np.concatenate(grams.counts(~docs["held_out"].to_numpy(bool)))[place]
        used = np.flatnonzero(np.diff(cuts))
        slices = [slice(cuts[b], cuts[b + 1]) for b in used]
        return pd.DataFrame({"bucket": used, "block": docs["block"].iloc[0], "counts": [_packed(counts[s]) for s in slices],
                             "keys": [_packed(np.diff(keys[s], prepend=np.uint64(0)).view(np.int64)) for s in slices]})
    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """How often all other blocks have each n-gram that a block asks for."""
    keys = [np.cumsum(_unpacked(k)) for k in asked["keys"]]
    counts = np.concatenate([_unpacked(c) for c in asked["counts"]])
    gram, _ = pd.factorize(np.concatenate(keys))
    others = np.bincount(gram, counts).astype(np.int64)[gram] - counts
    ends = np.cumsum([len(k) for k in keys])
    return asked[["bucket", "block"]].assign(others=[_packed(o) for o in np.split(others, ends[:-1])])


def _scores(order: int, n_tokens: int, n_distinct: int):
    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(docs["text"], order)
        own = grams.counts(~docs["held_out"].to_numpy(bool))
        others = np.concatenate([_unpacked(o) for o in answers.sort_values("bucket")["others"]])
        total = np.concatenate(own)
        total[np.argsort(np.concatenate(grams.keys))] += others
        counts = np.split(total, np.cumsum([len(c) for c in own])[:-1])
        automaton = Automaton(grams, counts, n_tokens, n_distinct)
        first = grams.ends - grams.lengths + 1
        return pd.DataFrame({
            "id": docs["id"], "held_out": docs["held_out"], "n_tokens": grams.lengths,
            "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64)[grams.at[0]], first),
            "base_score": np.add.reduceat(automaton.arcs[0][grams.at[0]], first),
            "score": [automaton.score(a, b) for a, b in zip(first.tolist(), (grams.ends + 1).tolist())]})
    return score


def score_texts(docs: DataFrame, order: int = ORDER, block_words: int = BLOCK_WORDS, bucket_grams: int = BUCKET_GRAMS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    `score` is the log10-probability of the whole text under an n-gram model of `order` words, `base_score`
    that under single words. The model learns from the documents whose crc32 of the id leaves a remainder
    other than 2 by 7; the others are held out. Tokens are the words between ASCII white space, A-Z in lower
    case, and one end per text, so a null or empty text has one token. `n_known` tokens occur in the
    `train_tokens` tokens learned from. A null id counts as learned from; repeated rows are learned from and
    scored one by one. Without rows to learn from, every token has probability 1 by itself. A task holds a
    block of about `block_words` tokens, or one longer text.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce(_fold("doc_id") == 2, F.lit(False)).alias("held_out"), "text")
    words = (texts.select("held_out", "text").mapInPandas(_word_counts, "word long, taught long, held_out long")
             .groupBy("word").agg(F.sum("taught").alias("taught"), F.sum("held_out").alias("held_out")))
    n_tokens, n_held, n_distinct = (x or 0 for x in words.agg(F.sum("taught"), F.sum("held_out"), F.count_if(F.col("taught") > 0)).first())

    blocks = (n_tokens + n_held) // block_words + 1
    buckets = (n_tokens + n_held) * order // bucket_grams + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    asked = dealt.groupBy("block").applyInPandas(_ask(order, buckets), "bucket int, block int, counts binary, keys binary")
    answers = asked.groupBy("bucket").applyInPandas(_answer, "bucket int, block int, others binary")
    found = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _scores(order, n_tokens, n_distinct), f"id {dict(texts.dtypes)['id']}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return found.select(F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
