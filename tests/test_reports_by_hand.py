"""Reports over a few made-up rows, with every expected value worked out by hand."""

from datetime import datetime, timezone

import pytest

from builders import at, frame, money
from cardlake.operators import guards, quality, reports


@pytest.fixture(scope="module")
def tables(spark):
    cards = [dict(card_id="two-accounts", card_type_id=2, last_used_at=at(-3)), dict(card_id="no-account", last_used_at=at(-1)),
             dict(card_id="blocked", card_type_id=3, status="BLOCKED_TEMPORARY"), dict(card_id="odd-case", status="active"),
             dict(card_id="expires-then", expires_at=datetime(2026, 1, 1, tzinfo=timezone.utc)), dict(card_id="unknown-product", card_type_id=99),
             dict(card_id="prepaid", card_type_id=4, customer_id="cust-2")]
    accounts = [dict(account_id="a1", card_id="two-accounts", balance=money(10)), dict(account_id="a2", card_id="two-accounts", balance=money(5), currency="USD"),
                dict(account_id="a3", card_id="blocked", balance=money(99)), dict(account_id="a4", card_id="prepaid", balance=money("7.50"), credit_limit=money(0)),
                dict(account_id="a5", card_id="unknown-product"), dict(account_id="a6", card_id="expires-then", available_balance=money(1))]
    templates = [dict(template_id="t1", display_name="Waves"), dict(template_id="t2", is_active=False, display_name="Old"), dict(template_id="t3")]
    assets = [dict(asset_id=f"x{i}", template_id=t, is_print_ready=r) for i, (t, r) in enumerate([("t1", True), ("t1", False), ("t2", True)])]
    designs = [dict(design_id="d1", card_id="two-accounts", template_id="t1"), dict(design_id="d2", card_id="two-accounts", template_id="t1", is_current=False),
               dict(design_id="d3", card_id="prepaid", template_id="t1", approval_status="PENDING"), dict(design_id="d4", card_id="prepaid", template_id="t2"),
               dict(design_id="d5", card_id="blocked", template_id="t1")]
    types = [dict(card_type_id=2), dict(card_type_id=3, product_class="DEBIT"), dict(card_type_id=4, product_class="PREPAID", type_name="GIFT")]
    rows = dict(cards=cards, card_accounts=accounts, design_templates=templates, design_assets=assets, card_designs=designs, card_types=types,
                customers=[dict(customer_id=c) for c in ("cust-1", "cust-2", "cust-3")])
    return {name: frame(spark, name, r) for name, r in rows.items()}


def test_active_cards(tables):
    got = reports.active_cards_report(*(tables[t] for t in ("cards", "card_types", "card_accounts", "card_designs", "design_templates"))).collect()
    assert sorted((r.card_id, r.card_type_name, r.currency, r.balance, r.template_name) for r in got) == [
        ("prepaid", "GIFT", "BRL", money("7.50"), "Old"),
        ("two-accounts", "CREDIT_STANDARD", "BRL", money(10), "Waves"), ("two-accounts", "CREDIT_STANDARD", "USD", money(5), "Waves")]


def test_customer_portfolio(tables):
    got = {r.customer_id: r for r in reports.customer_portfolio_report(*(tables[t] for t in ("customers", "cards", "card_types", "card_accounts"))).collect()}
    one, two, none = got["cust-1"], got["cust-2"], got["cust-3"]
    # the card with two accounts counts twice; no account or an unknown product still counts as a card
    assert (one.total_cards, one.active_credit_cards, one.active_debit_cards, one.active_prepaid_cards) == (7, 4, 0, 0)
    # credit rows: two accounts, the expired card, and two cards without an account
    assert (one.total_credit_limit, one.total_credit_utilized, one.total_credit_available, one.total_prepaid_balance) == (money(30000), money(15), money(20001), 0)
    assert (two.total_cards, two.active_prepaid_cards, two.total_credit_limit, two.total_prepaid_balance) == (1, 1, 0, money("7.50"))
    assert (none.total_cards, none.total_credit_limit, none.last_card_used_at) == (0, 0, None)
    assert one.last_card_used_at.replace(tzinfo=timezone.utc) == at(-1)


def test_design_catalog_counts_assets_once_per_design(tables):
    args = [tables[t] for t in ("design_templates", "design_assets", "card_designs")]
    counts = lambda **how: {r.template_id: (r.total_assets, r.print_ready_assets, r.is_fully_print_ready, r.cards_currently_using)
                            for r in reports.design_catalog_report(*args, **how).collect()}
    # t1 has two assets and four designs of any state; two cards use it now
    assert counts() == {"t1": (8, 4, False, 2), "t3": (0, 0, None, 0)}
    assert counts(fanout=False) == {"t1": (2, 1, False, 2), "t3": (0, 0, None, 0)}


def test_quality_rules(spark):
    cards = [dict(card_id="sound"), dict(card_id="month", expiry_month=13), dict(card_id="case", status="active"), dict(card_id="long", card_holder_name="é" * 101),
             dict(card_id="full", card_holder_name="é" * 100), dict(card_id="orphan", customer_id="nobody"), dict(card_id="empty", masked_pan=None),
             dict(card_id="twice"), dict(card_id="twice", updated_at=at(1))]
    accounts = [dict(account_id="over", card_id="sound", available_balance=money(10001)), dict(account_id="even", card_id="sound")]
    designs = [dict(design_id=d, card_id="sound", template_id="t") for d in "ab"]
    tables = {t: frame(spark, t, []) for t in quality.schemas.EXTRACT_TABLES} | {
        "cards": frame(spark, "cards", cards), "card_accounts": frame(spark, "card_accounts", accounts), "card_designs": frame(spark, "card_designs", designs),
        "customers": frame(spark, "customers", [dict(customer_id="cust-1")]), "card_types": frame(spark, "card_types", [dict(card_type_id=2)]),
        "design_templates": frame(spark, "design_templates", [dict(template_id="t")])}
    found = lambda df: {(r.record_id, r.rule) for r in df.collect()}
    assert found(quality.check_required(tables)) == {("empty", "required:masked_pan")}
    assert found(quality.check_widths(tables)) == {("long", "width:card_holder_name")}
    assert found(quality.check_enums(tables)) == {("case", "enum:status")}
    assert found(quality.check_ranges(tables)) == {("month", "range:expiry_month")}
    assert found(quality.check_foreign_keys(tables)) == {("orphan", "fk:customer_id")}
    assert {r for r, _ in found(quality.check_unique(tables))} >= {"twice"}
    assert {r for r, _ in found(quality.check_cross_column(tables))} == {"over"}
    assert [(r.card_id, r.current_designs) for r in quality.check_one_current_design(tables["card_designs"]).collect()] == [("sound", 2)]
