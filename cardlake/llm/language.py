"""Language identification by rank-order n-gram profiles.

A profile lists n-grams of one to three letters by falling frequency. A text goes to the language whose
profile is closest: the sum, over the text's own most frequent n-grams, of how many places each is out of
place in the language's profile, or the profile's full length where it is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.sampling import hash_sample_per_group

PROFILE_SIZE = 400
LONGEST_GRAM = 3
UNKNOWN = "und"
GRAM_BITS, COUNT_BITS, MOST_TEXTS = 28, 24, 4096  # a sort key holds a text, a count and an n-gram


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _gram_keys(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, key) of all n-grams in code points whose non-letters are 0; a word's border counts as one sign."""
    mixed = np.zeros(len(codes), np.uint64)
    for n in range(LONGEST_GRAM):
        size = len(codes) - n
        if size <= 0:
            return
        nxt = codes[n:]
        mixed = (mixed[:size] + nxt + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        inner = np.ones(size, bool)
        for k in range(1, n):
            inner &= codes[k:k + size] != 0
        inner &= (codes[:size] != 0) | (nxt != 0)
        at = np.flatnonzero(inner)
        yield at, (mixed[at] ^ (mixed[at] >> np.uint64(31))) >> np.uint64(64 - GRAM_BITS)


def ranked_grams(texts: list[str], size: int = PROFILE_SIZE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram key, rank, count) of the `size` most frequent n-grams of each text; ties go by key."""
    codes = np.frombuffer("\n".join(texts).lower().encode("utf-32-le", "replace"), np.uint32)
    if sum(map(len, texts)) + max(0, len(texts) - 1) != len(codes):  # lower-casing can lengthen a text
        texts = [t.lower() for t in texts]
        codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(ends, prepend=0))[:len(codes)]
    keys = [owner[at + (codes[at] == 0)] << np.uint64(GRAM_BITS) | key for at, key in _gram_keys(codes)]
    found = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(found, prepend=found[:1] + np.uint64(1))) if len(found) else np.zeros(0, np.int64)
    most, gram_mask = np.uint64((1 << COUNT_BITS) - 1), np.uint64((1 << GRAM_BITS) - 1)
    rarity = most - np.minimum(np.diff(first, append=len(found)).astype(np.uint64), most)
    found = found[first]
    packed = np.sort((found >> np.uint64(GRAM_BITS)) << np.uint64(GRAM_BITS + COUNT_BITS)
                     | rarity << np.uint64(GRAM_BITS) | found & gram_mask)
    text, gram = (packed >> np.uint64(GRAM_BITS + COUNT_BITS)).astype(np.int64), (packed & gram_mask).astype(np.int64)
    counts = (most - (packed >> np.uint64(GRAM_BITS) & most)).astype(np.int64)
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    top = rank < size
    return text[top], gram[top], rank[top], counts[top]


def _slices(texts: list[str], most_chars: int = 500_000) -> Iterator[list[str]]:
    part, size = [], 0
    for t in texts:
        if part and (size + len(t) > most_chars or len(part) == MOST_TEXTS):
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def language_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                      docs_per_language: int = 1000) -> pd.DataFrame:
    """(lang, gram, rank): each language's most frequent n-grams.

    They are counted over about `docs_per_language` documents per language; null languages and null texts
    teach nothing.
    """
    known = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
             .filter("lang is not null and text is not null"))
    chosen = hash_sample_per_group(known, docs_per_language, "lang", "id")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, group in frame.groupby("lang"):
                for texts in _slices(group["text"].tolist()):
                    _, gram, _, counts = ranked_grams(texts, 1 << GRAM_BITS)
                    yield (pd.DataFrame({"lang": lang, "gram": gram, "n": counts}).groupby(["lang", "gram"], as_index=False).sum())

    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("rank", place).filter(F.col("rank") < PROFILE_SIZE).select("lang", "gram", "rank").toPandas()


def language_of(text: Column, profiles: pd.DataFrame) -> Column:
    """struct(lang_pred string, score double) of each text.

    The score is one minus the text's distance over the largest possible distance. Null texts, texts
    without a letter and all texts when no language was learned get `und` and score 0. Equal distances
    go to the language that sorts first.
    """
    langs = sorted(profiles["lang"].unique())
    grams = np.unique(profiles["gram"].to_numpy(np.int64))
    places = np.full((len(langs), len(grams) + 1), -1, np.int32)
    places[profiles["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(np.int64),
           np.searchsorted(grams, profiles["gram"].to_numpy(np.int64))] = profiles["rank"].to_numpy()

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found, scores = [], []
        for part in _slices([t or "" for t in texts]):
            owner, gram, rank, _ = ranked_grams(part)
            used = np.bincount(owner, minlength=len(part))
            if not langs:
                used[:] = 0
            at = np.searchsorted(grams, gram)
            at[at < len(grams)] = np.where(grams[at[at < len(grams)]] == gram[at < len(grams)], at[at < len(grams)], len(grams))
            distance = np.full((max(1, len(langs)), len(part)), 0.0)
            for i in range(len(langs)):
                place = places[i][at]
                out = np.where(place < 0, PROFILE_SIZE, np.abs(place - rank))
                distance[i] = np.bincount(owner, out, minlength=len(part))
            best = distance.argmin(axis=0)
            closest = 1 - distance.min(axis=0) / np.maximum(1, used * PROFILE_SIZE)
            found += [langs[b] if n else UNKNOWN for b, n in zip(best, used)]
            scores += np.where(used > 0, closest, 0.0).tolist()
        return pd.DataFrame({"lang_pred": found, "score": scores})

    return identify.asNondeterministic()(text)


def _fold(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 3


def predict_languages(docs: DataFrame, docs_per_language: int = 1000) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document.

    Profiles are learned from the documents whose crc32 of the id leaves a remainder other than 1 by 3;
    the others are held out. A null id is in neither fold: it teaches nothing and counts as not held out.
    """
    profiles = language_profiles(docs.filter(_fold("doc_id") != 1), docs_per_language=docs_per_language)
    return (docs.select("doc_id", F.coalesce(_fold("doc_id") == 1, F.lit(False)).alias("held_out"),
                        language_of(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_known_languages(docs: DataFrame, docs_per_language: int = 1000) -> DataFrame:
    """`docs` without those whose language can't be told: null texts and texts without a letter.

    That holds too if no document has a language to learn from.
    """
    profiles = language_profiles(docs.filter(_fold("doc_id") != 1), docs_per_language=docs_per_language)
    if profiles.empty:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    mark = "_language"
    while mark in docs.columns:
        mark += "_"
    return docs.withColumn(mark, language_of(F.col("text"), profiles)).filter(F.col(f"{mark}.lang_pred") != UNKNOWN).drop(mark)
