"""Approximate aggregates checked against exact values computed by DuckDB over the same tables."""

import math

import pytest

from cardlake.plans import jobs
from conftest import data_dir, duckdb_rows, rows_of

SETTLED = """
    SELECT * FROM card_transactions WHERE status IN ('POSTED', 'REVERSED', 'DISPUTED')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_id) = 1
"""


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_distinct_cards_within_five_percent(spark, sf):
    base = data_dir(sf)
    _, exact = duckdb_rows(f"""
        SELECT date_trunc('month', authorized_at AT TIME ZONE 'UTC') AS m, merchant_category_code,
               count(DISTINCT card_id) FROM ({SETTLED}) GROUP BY 1, 2""", base)
    want = {(m, c): n for m, c, n in exact}
    got = {(m, c): v for m, c, v in rows_of(jobs.approx_distinct_cards_by_category(spark, base))}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, sf):
    base = data_dir(sf)
    _, amounts = duckdb_rows(f"SELECT merchant_category_code, amount FROM ({SETTLED}) ORDER BY 1, 2", base)
    groups = {}
    for cat, amt in amounts:
        groups.setdefault(cat, []).append(amt)
    got = {r[0]: r for r in rows_of(jobs.approx_amount_quantiles(spark, base))}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        n = len(values)
        _, rows, p50, p90, p99 = got[cat]
        assert rows == n
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lo, hi = (q - 0.01) * n, (q + 0.01) * n + 1
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(lo <= p <= hi or math.isclose(p, lo) for p in positions), (cat, q, v, n)
