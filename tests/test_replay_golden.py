"""Hand-worked request sequences for authorization and the card lifecycle."""

import pytest

from builders import at, frame


def _txns(spark):
    return frame(spark, "card_transactions", [])


@pytest.mark.parametrize("partitions", [128, 512])
def test_a_card_at_its_daily_cap_settles_in_a_few_rounds(partitions):
    """Slices of one card's day are settled together, however many there are."""
    import json
    import random

    import pyarrow as pa

    from cardlake.operators import replay as rp
    draw = random.Random(5)
    base = dict.fromkeys(rp.EVENT_COLUMNS) | dict(
        kind=rp.AUTH_EVENT, card_id="c", card_found=True, card_status="ACTIVE", account_found=True, account_id="a", available=9_000_000,
        pending=0, balance=0, credit_limit=9_000_000, daily_limit=500_000, amount_valid=True, transaction_type="PURCHASE",
        status="AUTHORIZED", is_online=False)
    events = [base | dict(request_id=i, day=i * 3 // (partitions * 20), amount=draw.randrange(500, 90_000)) for i in range(partitions * 20)]

    def run(rows, overrides=None):
        out = [r for b in rp.chunked_partition(overrides or {})(iter([pa.RecordBatch.from_pylist(rows)])) for r in b.to_pylist()]
        return ([r for r in out if r["kind"] != rp.SUMMARY_KIND],
                [r | {"info": json.loads(r["source"])} for r in out if r["kind"] == rp.SUMMARY_KIND])

    parts = [[e | {"_pid": p} for e in events[p * 20:(p + 1) * 20]] for p in range(partitions)]
    results = {(p, 0): run(rows) for p, rows in enumerate(parts)}

    def again(replays, n):
        results.update({(p, n): run(parts[p], {(p, c): enter}) for (p, c), enter in replays.items()})
        return [s for p, _ in replays for s in results[p, n][1]]

    offsets, counts_from, rounds = rp.settle_slices([s for _, found in results.values() for s in found], again)
    got = [(r["request_id"], r["outcome"], r["available"] + offsets.get((p, "c"), (0,))[0])
           for p in range(partitions) for r in results[p, counts_from.get((p, "c"), 0)][0]]
    whole = run([e | {"_pid": 0} for e in events])[0]
    assert got == [(r["request_id"], r["outcome"], r["available"]) for r in whole]
    assert {o for _, o, _ in got} == {"AUTHORIZED", "DECLINED"}
    assert rounds <= 8
