"""Statements, holds and installments over made-up transactions, with expected values worked out by hand."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from builders import frame, money
from cardlake.functions.sequence import running_total
from cardlake.operators import statements
from cardlake.plans import batch
from cardlake.sources.tables import Tables, table_path
from conftest import data_dir


def when(month, day, hour=12):
    return datetime(2025, month, day, hour, tzinfo=timezone.utc)


def payment(n, amount, at, **more):
    return dict(transaction_id=f"p{n}", account_id="a", card_id="c", amount=money(amount), authorized_at=at, status="POSTED", transaction_type="PURCHASE",
                billing_currency="BRL", installments=1) | more


@pytest.fixture(scope="module")
def payments(spark):
    rows = [payment(1, 100, when(9, 30, 23)), payment(2, -30, when(9, 30)), payment(3, 5, when(12, 1, 0)), payment(3, 5, when(12, 1, 0)),
            payment(4, 999, when(10, 1), status="AUTHORIZED"), payment(5, 7, when(11, 2), account_id="unknown")]
    return frame(spark, "card_transactions", rows)


def test_a_month_opens_with_the_last_closing_balance(spark, payments):
    accounts = frame(spark, "card_accounts", [dict(account_id="a", card_id="c"), dict(account_id="idle", card_id="d", statement_balance=money(3))])
    closed = statements.monthly_statements(payments, accounts)
    got = [tuple(r)[2:] for r in closed.orderBy("statement_month").collect()]
    assert got == [(0, 100, -30, 70, 2), (70, 0, 0, 70, 0), (70, 0, 0, 70, 0), (70, 5, 0, 75, 1)]
    assert statements.monthly_statements(payments, accounts, date(2025, 10, 15)).count() == 2
    after = {r.account_id: (r.statement_balance, r.last_statement_date) for r in statements.accounts_after_close(accounts, closed).collect()}
    assert after == {"a": (75, date(2025, 12, 31)), "idle": (3, None)}
    lines = statements.statement_lines(payments, accounts).orderBy("authorized_at").collect()
    assert [(r.transaction_id, r.balance_after) for r in lines] == [("p2", -30), ("p1", 70), ("p3", 75)]


def test_running_totals_of_an_account_that_fills_most_partitions(spark):
    rows = [("busy", n, Decimal(n)) for n in range(500)] + [(f"k{n}", 0, Decimal(n)) for n in range(20)] + [("empty", 1, None)]
    got = running_total(spark.createDataFrame(rows, "k string, n int, v decimal(15,2)").repartition(7), "k", ["n"], "v", "total").collect()
    assert len({r.total for r in got if r.k == "busy"}) > 400
    assert {(r.k, r.n, r.total) for r in got} == {("busy", n, n * (n + 1) // 2) for n in range(500)} | {(f"k{n}", 0, n) for n in range(20)} | {("empty", 1, None)}


def test_holds_end_with_posting_or_reversal(spark):
    rows = [payment(1, 10, when(9, 1), posted_at=when(9, 3), reversed_at=when(9, 9)), payment(2, 4, when(9, 1), status="AUTHORIZED"),
            payment(3, 50, when(9, 2), posted_at=when(9, 2)), payment(4, 6, when(9, 3, 1), posted_at=when(9, 3, 5)), payment(5, 8, when(9, 3), status="DECLINED")]
    holds = statements.account_holds_by_day(frame(spark, "card_transactions", rows))
    assert [tuple(r)[1:] for r in holds.orderBy("hold_date").collect()] == [(date(2025, 9, 1), 14, 0, 14), (date(2025, 9, 3), 6, 16, 4)]
    accounts = frame(spark, "card_accounts", [dict(account_id=i, card_id=i, pending_amount=money(p)) for i, p in (("a", 5), ("b", 0), ("c", 1))])
    assert {(r.account_id, r.held) for r in statements.pending_mismatches(accounts, holds).collect()} == {("a", 4), ("c", 0)}


def test_installments_sum_to_the_purchase(spark):
    rows = [payment(1, 100, datetime(2025, 11, 30, tzinfo=timezone.utc), installments=3), payment(2, "0.02", when(9, 1), installments=4), payment(3, 9, when(9, 1)),
            payment(4, 9, when(9, 1), installments=36), payment(5, -9, when(9, 1), installments=2)]
    schedule = statements.installment_schedule(frame(spark, "card_transactions", rows))
    got = {(r.transaction_id, r.installment_number): (r.due_month.strftime("%Y-%m"), r.amount) for r in schedule.collect()}
    assert got == {("p1", 1): ("2025-11", money("33.34")), ("p1", 2): ("2025-12", money("33.33")), ("p1", 3): ("2026-01", money("33.33")),
                   ("p2", 1): ("2025-09", money("0.02")), **{("p2", n): (f"2025-{8 + n:02}", 0) for n in (2, 3, 4)}}


def test_written_lines_add_up_to_the_statements(spark, tmp_path):
    base, out = data_dir("sf0.01"), str(tmp_path / "close")
    closed = batch.write_month_close(spark, base, out)
    lines = spark.read.parquet(table_path(out, "statement_lines"))
    last = lines.groupBy("account_id").agg({"amount": "sum", "*": "count"}).collect()
    balance = {r.account_id: r.closing_balance for r in closed.filter("statement_month = '2025-12-01'").collect()}
    assert {r[0]: r["sum(amount)"] for r in last} == balance
    accounts = spark.read.parquet(table_path(out, "card_accounts"))
    assert accounts.columns == Tables(spark, base)["card_accounts"].columns and accounts.filter("last_statement_date = '2025-12-31'").count() >= len(balance)
