"""Daily loads into a stored history, guarded batches, and tables as of a past instant, over made-up rows."""

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from builders import frame
from cardlake.operators import audit, guards, quality
from cardlake.sources.deliveries import load_deliveries, loaded_transactions, refused_transactions
from cardlake.sources.tables import Tables
from conftest import data_dir


def test_a_delivery_loaded_again_appends_nothing(spark, tmp_path):
    t, store = Tables(spark, data_dir("sf0.01")), str(tmp_path / "history")
    rows, args = t["card_transactions"], (t["cards"], t["card_accounts"], store)
    day = F.unix_micros("created_at") < int(datetime(2025, 10, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000
    first = load_deliveries(rows.filter(day), *args).collect()
    second = load_deliveries(rows.filter(~day), *args).collect()
    assert min(r.load_date for r in second) >= date(2025, 10, 1) > max(r.load_date for r in first)
    for r in first + second:
        assert r.rows_received == r.rows_repeated + r.rows_refused + r.rows_appended and r.rows_late <= r.rows_appended
    refused = {r.transaction_id for r in refused_transactions(spark, store).collect()}
    rules = [check(t).filter("table_name = 'card_transactions'") for check in (quality.check_required, quality.check_widths, quality.check_enums,
                                                                             quality.check_ranges, quality.check_foreign_keys)]
    assert refused == {r.record_id for r in quality.union_all(rules).collect()} and refused
    expected = rows.distinct().filter(~F.col("transaction_id").isin(*refused))
    history = loaded_transactions(spark, store)
    assert history.exceptAll(expected).isEmpty() and expected.exceptAll(history).isEmpty()
    again = load_deliveries(rows, *args).collect()
    assert sum(r.rows_appended + r.rows_refused for r in again) == 0 and loaded_transactions(spark, store).count() == history.count()


def test_a_strict_batch_fails_on_one_bad_row(spark, tmp_path):
    requests = frame(spark, "auth_requests", [dict(request_id=n, requested_at=datetime(2026, 1, 5), card_id="c", amount=a) for n, a in enumerate(["10", "0", "20"])])
    rows = guards.incoming_rows(requests)
    cards, limits = frame(spark, "cards", [dict(card_id="c")]), frame(spark, "card_limits", [dict(limit_id="l", card_id="c")])
    assert guards.write_guarded(rows, cards, limits, str(tmp_path / "loose")) == 1
    kept = spark.read.parquet(str(tmp_path / "loose"))
    assert {(r.request_id, r.passed == 'true', r.guard) for r in kept.collect()} == {(0, True, None), (1, False, "guard_positive_amount"), (2, True, None)}
    with pytest.raises(guards.RefusedRows, match="1 rows"):
        guards.write_guarded(rows, cards, limits, str(tmp_path / "strict"), strict=True)
    assert guards.write_guarded(rows.filter("amount > 0"), cards, limits, str(tmp_path / "sound"), strict=True) == 0


def test_added_and_deleted_records_as_of_an_instant(spark):
    today = spark.createDataFrame([("same", 1), ("changed", 3), ("new", 1)], "id string, n int")
    image = lambda key, n: json.dumps({"id": key, "n": n})
    log = [(1, "changed", image("changed", 1), 1), (2, "changed", image("changed", 2), 3), (3, "changed", None, 3), (4, "new", None, 4), (5, "gone", image("gone", 9), 5)]
    rows = spark.createDataFrame([(i, "t", r, old, datetime(2026, 1, d, tzinfo=timezone.utc)) for i, r, old, d in log], "log_id long, table_name string, record_id string, old_values string, changed_at timestamp")
    then = lambda at: {tuple(r) for r in audit.as_of(today, rows, "id", "t", at).collect()}
    assert then("2026-01-01") == {("same", 1), ("changed", 2), ("gone", 9)}
    assert then("2026-01-03") == {("same", 1), ("changed", 3), ("gone", 9)}
    assert then("2026-02-01") == {("same", 1), ("changed", 3), ("new", 1)}
