"""Hand-worked cases for issuance and design assignment."""

from builders import at, frame, money
from cardlake.operators import issuance


def _catalog(spark):
    types = frame(spark, "card_types", [dict(card_type_id=2), dict(card_type_id=6, type_name="PREPAID_GIFT",
                                                                   product_class="PREPAID", network="ELO"),
                                        dict(card_type_id=9, type_name="OLD", is_active=False)])
    customers = frame(spark, "customers", [
        dict(customer_id="c-ok"),
        dict(customer_id="c-susp", kyc_status="PENDING", status="SUSPENDED", email="s@test.example", taxpayer_id="1"),
        dict(customer_id="c-closed", status="CLOSED", email="c@test.example", taxpayer_id="2")])
    templates = frame(spark, "design_templates", [dict(template_id="t-live"),
                                                  dict(template_id="t-off", template_name="off", is_active=False),
                                                  dict(template_id="t-credit", template_name="cr",
                                                       compatible_product_classes='["CREDIT"]')])
    return types, customers, templates


def test_issuance_checks_defaults_and_rows(spark):
    types, customers, templates = _catalog(spark)
    reqs = frame(spark, "issue_requests", [
        dict(request_id=1, requested_at=at(0, 1), customer_id="c-ok", credit_limit=money(2500)),
        dict(request_id=2, requested_at=at(0, 2), customer_id="c-susp"),
        dict(request_id=3, requested_at=at(0, 3), customer_id="c-closed"),
        dict(request_id=4, requested_at=at(0, 4), customer_id="c-zz"),
        dict(request_id=5, requested_at=at(0, 5), customer_id="c-ok", card_type_id=77),
        dict(request_id=6, requested_at=at(0, 6), customer_id="c-ok", card_type_id=9),
        dict(request_id=7, requested_at=at(0, 7), customer_id="c-ok", card_type_id=6, initial_balance=money(100)),
        dict(request_id=8, requested_at=at(0, 8), customer_id="c-ok", template_id="t-off"),
        dict(request_id=9, requested_at=at(0, 9), customer_id="c-ok", expiry_month=0),
        dict(request_id=10, requested_at=at(0, 10), customer_id="c-ok", card_format="METAL"),
        dict(request_id=11, requested_at=at(0, 11), customer_id="c-ok", template_id="t-missing"),
    ])
    decided = issuance.decide_issuance(reqs, customers, types, templates)
    res = {r["request_id"]: r for r in issuance.issue_results(decided).collect()}
    assert [res[i]["error_code"] for i in range(2, 7)] == [51001, 51002, 51000, 51003, 51004]
    assert res[1]["outcome"] == "ISSUED" and res[1]["card_id"] is not None
    assert res[8]["outcome"] == "ISSUED"
    assert (res[9]["outcome"], res[9]["source"]) == ("REJECTED", "range:expiry_month")
    assert (res[10]["outcome"], res[10]["source"]) == ("REJECTED", "enum:card_format")
    assert (res[11]["outcome"], res[11]["source"]) == ("REJECTED", "fk:template_id")
    again = {r["request_id"]: r["card_id"] for r in issuance.issue_results(
        issuance.decide_issuance(reqs, customers, types, templates)).collect()}
    assert again[1] == res[1]["card_id"]
    rows = {r["request_id"]: r for r in issuance.issued_card_rows(decided).collect()}
    assert rows[1]["available_balance"] == money(2500) and rows[1]["balance"] == money(0)
    assert rows[7]["balance"] == money(100) and rows[7]["available_balance"] == money(0)
    assert rows[1]["card_format"] == "PHYSICAL" and rows[1]["last_four_digits"] == "9876"
    assert rows[1]["expires_at"].month == 6 and rows[1]["expires_at"].day == 1
    designs_new = issuance.new_designs(decided).collect()
    assert [(d["template_id"], d["approval_status"], d["is_current"]) for d in designs_new] == [
        ("t-off", "APPROVED", True)]
    history = issuance.new_history(decided).collect()
    assert {(h["previous_status"], h["new_status"], h["reason"]) for h in history} == {
        ("N/A", "PENDING_ACTIVATION", "Card issued")}
