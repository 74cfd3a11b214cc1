import numpy as np
import pytest

from cardlake.llm import best_products
from cardlake.llm.hard_negatives import mine_hard_negatives
from cardlake.llm.inner_product_search import top_products


def near_copies(groups: int, of_each: int) -> list[tuple]:
    """Unit vectors in groups of near and exact copies, so that the best products lie close to 1."""
    draw = np.random.default_rng(5)
    vectors = np.repeat(draw.standard_normal((groups, 12)), of_each, axis=0)
    vectors[::3] += draw.normal(0, .02, vectors[::3].shape)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return [(i, i % 3, v.tolist()) for i, v in enumerate(vectors)]


def final_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@pytest.mark.parametrize("seeds", [5, 1000])
def test_products_of_near_copies_equal_brute_force(spark, monkeypatch, seeds):
    monkeypatch.setattr(best_products, "MOST_HELD", 7)  # several columns of queries
    rows = near_copies(60, 40)
    whole = np.floor(np.array([v for _, _, v in rows]) * 1024).astype(int)
    expected = set()
    for query in range(0, len(rows), 100):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:10]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    assert {tuple(r) for r in top_products(table, seed_rows=seeds).collect()} == expected


@pytest.mark.parametrize("search", [top_products, mine_hard_negatives])
def test_copies_for_the_tasks_are_never_broadcast(spark, search):
    """Each task needs its own copy of the vectors asked for, which together outgrow the driver."""
    found = search(spark.createDataFrame(near_copies(20, 20), "vec_id long, label int, embedding array<double>"))
    assert found.collect() and "BroadcastExchange" not in final_plan(found)
