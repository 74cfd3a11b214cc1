import math
import random

import numpy as np
import pytest

from cardlake.llm.hard_negatives import LONG, exact_products, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score long"


@pytest.mark.parametrize("most, width", [(3, 1), (256, 64), (1 << 20, 300), (1 << 62, 70)])
def test_products_of_any_size_are_exact(most, width):
    draw = np.random.default_rng(width)
    left, right = draw.integers(-most, most, (6, width)), draw.integers(-most, most, (9, width))
    exact = np.clip(left.astype(object) @ right.astype(object).T, -LONG, LONG).astype(np.int64)
    assert (exact_products(left, right) == exact).all()


def by_brute_force(rows):
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
             if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in [i for i in whole if i % 100 == 0]:
        scores = sorted((-sum(x * y for x, y in zip(whole[a][1], v)), i, label) for i, (label, v) in whole.items() if i != a and len(v) == len(whole[a][1]))
        for positive, p, _ in [s for s in scores if s[2] == whole[a][0]][:5]:
            fits = [(n, s) for s, n, label in scores if label != whole[a][0] and 80 * -positive <= 100 * -s <= 100 * -positive]
            found |= {(a, p, k + 1, n, -positive, -s) for k, (n, s) in enumerate(fits[:5])}
    return found


def test_negatives_equal_brute_force(spark):
    draw = random.Random(3)
    rows = [(i * 10, draw.randrange(3), [draw.choice((-.5, 0.0, .25, .5, 1.0)) for _ in range(6)], i) for i in range(300)]
    rows += [(9000, 1, [0.0] * 6, 0), (9001, None, [1.0] * 6, 0), (9002, 1, None, 0), (9003, 1, [1.0, None], 0), (9100, 1, [float("nan")] * 6, 0),
             (9200, 7, [1.0] * 6, 0), (9300, 1, [2.0] * 4, 0), (9301, 1, [1.0] * 4, 0), (9302, 2, [.9] * 4, 0), (9303, 1, [], 0)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(set(got)) > 50 and {tuple(r) for r in got} == by_brute_force(rows)


def test_pairs_meet_in_a_grid_when_tasks_are_many(spark):
    rows = [(i, i % 2, [float(i % 7), 1.0], 0) for i in range(0, 1000, 20)]
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 401)
    try:
        assert {tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()} == by_brute_force(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)


def test_a_repeated_anchor_is_asked_once(spark):
    rows = [(0, 1, [1.0], 0), (0, 1, [1.0], 0), (1, 1, [1.0], 0), (2, 2, [1.0], 0)]
    assert [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()] == [(0, 1, 1, 2, 65536, 65536)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
