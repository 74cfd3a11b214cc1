"""Declared defaults, derived columns, keys, appends, updates and cascading deletes on small built tables."""

from builders import at, frame, money
from cardlake.operators import table_ops


def test_seed_catalog_has_eight_products(spark):
    seed = table_ops.card_type_seed(spark, "2026-01-01T00:00:00Z")
    rows = {r["card_type_id"]: r for r in seed.collect()}
    assert sorted(rows) == list(range(1, 9))
    assert sum(r["product_class"] == "CREDIT" for r in rows.values()) == 4
    assert rows[4]["annual_fee"] == money("599.90") and rows[4]["is_active"] is True


def test_defaults_fill_only_absent_columns(spark):
    df = spark.createDataFrame([("a1", "c1", None)], "account_id string, card_id string, currency string")
    row = table_ops.apply_defaults(df, "card_accounts", at(0), "ops").collect()[0]
    assert row["currency"] is None
    assert row["credit_limit"] == money(0) and row["pending_amount"] == money(0)
    assert row["updated_at"] == at(0).replace(tzinfo=None)


def test_append_checks_rules_and_references(spark):
    cards = frame(spark, "cards", [dict(card_id="k1")])
    tables = {"cards": cards, "card_accounts": frame(spark, "card_accounts", []), "card_limits":
              frame(spark, "card_limits", [])}
    rows = spark.createDataFrame([(1, "k1", 2500.0), (2, "k-none", 10.0), (3, "k1", -5.0)],
                                 "request_id long, card_id string, credit_limit double")
    new, rejected = table_ops.append_rows(tables, "card_accounts", rows, "open_accounts", at(0))
    accepted = new.collect()
    assert len(accepted) == 1 and accepted[0]["currency"] == "BRL"
    assert {(r["request_key"], r["source"]) for r in rejected.collect()} == {
        (2, "fk:card_id"), (3, "range:credit_limit")}


def test_update_and_cascade(spark):
    cards = frame(spark, "cards", [dict(card_id="k1"), dict(card_id="k2")])
    accounts = frame(spark, "card_accounts", [dict(account_id="a1", card_id="k1"), dict(account_id="a2", card_id="k2")])
    limits = frame(spark, "card_limits", [dict(limit_id="l1", card_id="k1")])
    updated = table_ops.update_rows(cards, spark.createDataFrame([("k2", "LOST")], "card_id string, status string"),
                                    "card_id")
    assert {r["card_id"]: r["status"] for r in updated.collect()} == {"k1": "ACTIVE", "k2": "LOST"}
    out = table_ops.cascade_delete({"cards": cards, "card_accounts": accounts, "card_limits": limits}, "cards",
                                   spark.createDataFrame([("k1",)], "card_id string"))
    assert [r["card_id"] for r in out["cards"].collect()] == ["k2"]
    assert [r["account_id"] for r in out["card_accounts"].collect()] == ["a2"]
    assert out["card_limits"].count() == 0
