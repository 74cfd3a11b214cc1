import random

import pytest

from cardlake.llm.periodic_runs import periodic_runs, runs_of


def by_brute_force(words, least_words=24, least_times=3):
    """Every stretch with equal words one period apart, for each period in turn; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // least_times + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least_words, least_times * period):
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating(draw):
    words = [str(draw.randrange(draw.choice((1, 2, 3, 50)))) for _ in range(draw.choice((0, 1, 5, 30, 80, 200)))]
    if words and draw.random() < .7:
        start = draw.randrange(len(words))
        period = 1 + draw.randrange(max(1, (len(words) - start) // 3 + 1))
        for i in range(start, len(words)):
            words[i] = words[start + (i - start) % period]
        words += draw.choices("ab", k=draw.choice((0, 20)))
    return words


@pytest.mark.parametrize("least_words, least_times", [(24, 3), (6, 2), (10, 4)])
def test_runs_equal_brute_force(least_words, least_times):
    draw = random.Random(least_words)
    for _ in range(150):
        texts = [repeating(draw) for _ in range(6)]
        got = runs_of([[w.encode() for w in t] for t in texts], least_words, least_times)
        assert [sorted(r) for r in got] == [by_brute_force(t, least_words, least_times) for t in texts]


def test_documents_lose_all_but_one_period(spark):
    line = "please call us today "
    rows = [(1, "Intro\t" + line * 8 + "end", "x"), (2, None, "x"), (3, " \n", "x"), (4, "a b a b", "x"), (None, "n " * 30, "x"), (1, line * 8, "x"),
            (5, "long " * 200_000, "x"), (6, "no break " * 24, "x")]
    got = {(r.doc_id, r.n_words): ([tuple(x) for x in r.runs], r.collapsed)
           for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()}
    assert got == {(1, 34): ([(1, 32, 4)], "Intro please call us today end"), (2, 0): ([], ""), (3, 0): ([], ""), (4, 4): ([], "a b a b"),
                   (None, 30): ([(0, 30, 1)], "n"), (1, 32): ([(0, 32, 4)], "please call us today"), (5, 200_000): ([(0, 200_000, 1)], "long"),
                   (6, 24): ([(0, 24, 1)], "no break")}
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
