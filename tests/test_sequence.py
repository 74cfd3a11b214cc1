"""Dense ids and neighbor values against a brute-force computation on collected rows."""

import random

import pytest

from cardlake.functions.sequence import dense_sequence, neighbors


@pytest.mark.parametrize("partitions", [1, 3, 17, 300])
def test_neighbors_match_brute_force(spark, partitions):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randrange(20)}"
        rows.append((key, rng.randrange(50), i, f"v{i}"))
    df = spark.createDataFrame(rows, "k string, t int, id int, v string").repartition(partitions)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r["id"]: (r["nxt"], r["prv"]) for r in
               neighbors(df, "k", ["t", "id"], {"t": "nxt"}, {"v": "prv"}).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    want = {}
    for seq in by_key.values():
        for i, r in enumerate(seq):
            want[r[2]] = (seq[i + 1][1] if i + 1 < len(seq) else None, seq[i - 1][3] if i else None)
    assert got == want


def test_dense_sequence_is_consecutive_in_order(spark):
    rows = [(i % 7, 1000 - i) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = sorted((r["seq"], r["a"], r["b"]) for r in dense_sequence(df, ["a", "b"], "seq", start=10).collect())
    want = [(11 + i, a, b) for i, (a, b) in enumerate(sorted(rows))]
    assert got == want


@pytest.mark.parametrize("partitions", [1, 4, 60, 300])
def test_forward_fill_matches_brute_force(spark, partitions):
    from cardlake.functions.sequence import forward_fill
    rng = random.Random(11)
    rows = []
    for i in range(500):
        key = "hot" if rng.random() < 0.7 else f"k{rng.randrange(15)}"
        val = f"s{rng.randrange(5)}" if rng.random() < 0.08 else None
        rows.append((key, rng.randrange(80), i, val))
    df = spark.createDataFrame(rows, "k string, t int, id int, v string").repartition(partitions)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r["id"]: r["f"] for r in forward_fill(df, "k", ["t", "id"], "v", "f").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want, last = {}, {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if v is not None:
            last[k] = v
        want[i] = last.get(k)
    assert got == want
