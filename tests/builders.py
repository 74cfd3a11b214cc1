"""Small tables built by the tests, under the declared schemas.

All names, keys and amounts here are made up for the tests.
"""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from cardlake.sources import schemas

T0 = datetime(2026, 1, 5, 9, 0, tzinfo=timezone.utc)


def at(day: int = 0, minute: int = 0) -> datetime:
    return T0 + timedelta(days=day, minutes=minute)


def money(v) -> Decimal:
    return Decimal(str(v)).quantize(Decimal("0.01"))


DEFAULTS = {
    "cards": dict(customer_id="cust-1", card_type_id=2, design_id=None, masked_pan="4532 **** **** 1234",
                  card_holder_name="TEST HOLDER", expiry_month=12, expiry_year=2030, last_four_digits="1234",
                  expires_at=datetime(2030, 12, 1, tzinfo=timezone.utc), card_format="PHYSICAL",
                  is_contactless=True, is_online_enabled=True, is_international=False, status="ACTIVE",
                  issued_at=at(-400), activated_at=at(-399), last_used_at=None, cancelled_at=None,
                  cancellation_reason=None, created_at=at(-400), updated_at=at(-10)),
    "card_accounts": dict(currency="BRL", balance=money(0), credit_limit=money(10000),
                          available_balance=money(10000), pending_amount=money(0), statement_balance=money(0),
                          minimum_payment=money(0), due_date=None, last_statement_date=None,
                          last_payment_date=None, last_payment_amount=None, updated_at=at(-10)),
    "card_limits": dict(daily_purchase_limit=money(5000), monthly_purchase_limit=money(30000),
                        daily_withdrawal_limit=money(1500), monthly_withdrawal_limit=money(5000),
                        online_transaction_limit=money(3000), contactless_limit=money(300),
                        international_daily_limit=money(2000), single_transaction_limit=money(5000),
                        set_by="SYSTEM", is_temporary=False, temporary_until=None, reason=None,
                        created_at=at(-400), updated_at=at(-400)),
    "auth_requests": dict(received_at=None, amount=None, transaction_type=None, status=None, merchant_name=None,
                          merchant_id=None, merchant_category_code=None, authorization_code=None, is_online=False,
                          is_international=False, is_contactless=False, installments=1),
    "customers": dict(first_name="Ana", last_name="Teste", full_name="Ana Teste", email="ana@test.example",
                      phone=None, date_of_birth=date(1990, 1, 1), taxpayer_id="000", nationality="BR", gender="F",
                      income_range="3K_5K", credit_score=700, kyc_status="APPROVED", status="ACTIVE",
                      onboarded_at=at(-500), last_login_at=None, created_at=at(-500), updated_at=at(-500)),
    "card_types": dict(type_name="CREDIT_STANDARD", product_class="CREDIT", network="VISA", tier="STANDARD",
                       annual_fee=money(0), minimum_income=None, minimum_credit_score=None, description=None,
                       benefits=None, is_active=True, created_at=at(-900), updated_at=at(-900)),
    "design_templates": dict(template_name="tpl", display_name="Tpl", version=1, description=None,
                             compatible_product_classes='["CREDIT","DEBIT","PREPAID"]',
                             compatible_networks='["VISA"]', primary_color="#000000", secondary_color=None,
                             base_image_url="https://cdn.test.example/b.png", thumbnail_url=None,
                             is_dark_theme=False, category="CLASSIC", tags=None, is_active=True, is_default=False,
                             download_count=5, created_by=None, created_at=at(-900), updated_at=at(-900)),
    "card_designs": dict(custom_name_text=None, custom_color=None, monogram=None, font_preference=None,
                         is_current=True, approved_at=at(-300), approval_status="APPROVED", rejection_reason=None,
                         assigned_at=at(-300), replaced_at=None, render_url=None, render_version=1,
                         rendered_at=None, created_at=at(-300)),
    "issue_requests": dict(card_type_id=2, card_holder_name="ANA TESTE", masked_pan="4532 **** **** 9876",
                           expiry_month=6, expiry_year=2031, card_format=None, template_id=None, credit_limit=None,
                           initial_balance=None, issued_by=None),
    "card_requests": dict(received_at=None, new_status=None, block_type=None, reason=None, initiated_by=None,
                          operator_id=None, channel=None, template_id=None, custom_name_text=None,
                          custom_color=None, monogram=None, requested_by=None),
}


def frame(spark, table: str, rows: list[dict]):
    from pyspark.sql import types as T
    # every column nullable, so that tests can build rows that break the declared rules
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schemas.struct_type(table).fields])
    base = DEFAULTS.get(table, {})
    full = []
    for r in rows:
        row = dict(base)
        row.update(r)
        if table in ("auth_requests", "card_requests") and row.get("received_at") is None:
            row["received_at"] = row["requested_at"]
        full.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)
