import math
import random
import re
import zlib
from collections import Counter

import pytest

from cardlake.llm.language_model import DISCOUNT, PRIOR, score_texts

END = None


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")) + [END]


class Model:
    """The same model over one table of counts, without an automaton."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for t in map(tokens, texts):
            self.counts.update(tuple(t[i:i + n]) for n in range(1, order + 1) for i in range(len(t) - n + 1))
        words = [n for gram, n in self.counts.items() if len(gram) == 1]
        self.size, self.distinct = sum(words), len(words)

    def chance(self, context, word):
        if not context:
            return (self.counts[word,] + 1) / (self.size + self.distinct + 1)
        seen = self.counts[context]
        return ((1 - DISCOUNT) * self.counts[(*context, word)] + (PRIOR + DISCOUNT * seen) * self.chance(context[1:], word)) / (seen + PRIOR)

    def score(self, text):
        t = tokens(text)
        return sum(math.log10(self.chance(tuple(t[max(0, i - self.order + 1):i]), w)) for i, w in enumerate(t))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    lines = [" ".join(draw.choices("abcdefgh", k=6)) for _ in range(8)]
    texts = ["\n".join(draw.choices(lines, k=draw.randrange(5))) + draw.choice(("", " É x y", " NEW" + str(i))) for i in range(80)]
    return [*enumerate(texts), (200, None), (201, ""), (202, "A a\tA"), (3, texts[3]), (None, "a b"), (203, "long text " * 30_000)]


@pytest.mark.parametrize("order, block_words, bucket_grams", [(2, 1 << 20, 1 << 20), (2, 20_000, 9_000), (3, 9_000, 30_000)])
def test_scores_equal_brute_force_in_any_number_of_blocks(spark, rows, order, block_words, bucket_grams):
    held = {i for i, _ in rows if i is not None and zlib.crc32(str(i).encode()) % 7 == 2}
    model = Model([t for i, t in rows if i not in held], order)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string").repartition(3)
    got = sorted(score_texts(docs, order, block_words, bucket_grams).collect(), key=lambda r: (r.doc_id or -1, r.n_tokens))
    assert len(got) == len(rows)
    for r, (i, text) in zip(got, sorted(rows, key=lambda r: (r[0] or -1, len(tokens(r[1]))))):
        t = tokens(text)
        assert (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i, i in held, len(t), sum(model.counts[w,] > 0 for w in t), model.size)
        assert r.base_score == pytest.approx(sum(math.log10(model.chance((), w)) for w in t))
        assert r.score == pytest.approx(model.score(text))


def test_chances_after_a_context_sum_to_one(rows):
    model = Model([t for _, t in rows[:80]], 3)
    words = [gram[0] for gram in model.counts if len(gram) == 1]
    for context in [(), ("a",), ("a", "b"), ("never",)]:
        assert sum(model.chance(context, w) for w in [*words, "unseen"]) == pytest.approx(1)


def test_without_texts_to_learn_from(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2)
    row = score_texts(spark.createDataFrame([(held, "a b")], "doc_id long, text string")).first()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (True, 3, 0, 0, 0.0, 0.0)
