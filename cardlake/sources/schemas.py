"""Declared schemas of the card platform tables, with their column rules as data.

Each entity table lists its columns in storage order with the Spark type, whether
the column is required (declared not null), its declared text width, its value
domain and its numeric range. The quality checks, the typed loader and the
commands all read these declarations, so a rule is stated once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    required: bool = True
    width: int | None = None
    domain: tuple[str, ...] | None = None
    low: float | None = None
    high: float | None = None


def col(name, dtype, required=True, width=None, domain=None, low=None, high=None):
    return Column(name, dtype, required, width, tuple(domain.split()) if domain else None, low, high)


UUID = "string"
TS = "timestamp"

# Value domains declared by the schema, in declaration order.
GENDERS = "M F X"
INCOME_RANGES = "BELOW_1K 1K_3K 3K_5K 5K_10K 10K_20K ABOVE_20K"
KYC_STATUSES = "PENDING IN_REVIEW APPROVED REJECTED"
CUSTOMER_STATUSES = "ACTIVE SUSPENDED CLOSED BLOCKED"
PRODUCT_CLASSES = "CREDIT DEBIT PREPAID"
NETWORKS = "VISA MASTERCARD ELO AMEX HIPERCARD"
TIERS = "STANDARD GOLD PLATINUM BLACK INFINITE"
CARD_FORMATS = "PHYSICAL VIRTUAL BOTH"
CARD_STATUSES = "PENDING_ACTIVATION ACTIVE BLOCKED_TEMPORARY BLOCKED_FRAUD EXPIRED CANCELLED LOST STOLEN"
LIMIT_SETTERS = "SYSTEM CUSTOMER RISK_ANALYST"
TRANSACTION_TYPES = "PURCHASE REFUND CASH_WITHDRAWAL BALANCE_LOAD FEE REVERSAL CHARGEBACK INTEREST CASH_ADVANCE"
TRANSACTION_STATUSES = "AUTHORIZED POSTED REVERSED DECLINED CANCELLED DISPUTED"
TEMPLATE_CATEGORIES = "CLASSIC NATURE SPORTS ART GRADIENT PATTERN CUSTOM LIMITED_EDITION"
ASSET_TYPES = "BACKGROUND LOGO ICON OVERLAY TEXTURE SIGNATURE_STRIP CHIP_AREA HOLOGRAM"
FILE_FORMATS = "PNG SVG JPEG WEBP PDF"
COLOR_PROFILES = "sRGB CMYK P3"
APPROVAL_STATUSES = "PENDING APPROVED REJECTED CANCELLED"
INITIATORS = "CUSTOMER SYSTEM RISK_ANALYST FRAUD_ENGINE SUPPORT"
CHANNELS = "APP WEB IVR BRANCH API BATCH"
AUDIT_OPERATIONS = "INSERT UPDATE DELETE"

ENTITY_COLUMNS: dict[str, list[Column]] = {
    "customers": [
        col("customer_id", UUID),
        col("first_name", "string", width=100),
        col("last_name", "string", width=100),
        col("full_name", "string"),
        col("email", "string", width=255),
        col("phone", "string", False, width=20),
        col("date_of_birth", "date"),
        col("taxpayer_id", "string", width=20),
        col("nationality", "string", width=2),
        col("gender", "string", False, width=1, domain=GENDERS),
        col("income_range", "string", False, width=30, domain=INCOME_RANGES),
        col("credit_score", "smallint", False, low=0, high=1000),
        col("kyc_status", "string", width=20, domain=KYC_STATUSES),
        col("status", "string", width=20, domain=CUSTOMER_STATUSES),
        col("onboarded_at", TS),
        col("last_login_at", TS, False),
        col("created_at", TS),
        col("updated_at", TS),
    ],
    "card_types": [
        col("card_type_id", "int"),
        col("type_name", "string", width=50),
        col("product_class", "string", width=10, domain=PRODUCT_CLASSES),
        col("network", "string", width=20, domain=NETWORKS),
        col("tier", "string", width=20, domain=TIERS),
        col("annual_fee", "decimal(10,2)"),
        col("minimum_income", "decimal(12,2)", False),
        col("minimum_credit_score", "smallint", False, low=0, high=1000),
        col("description", "string", False),
        col("benefits", "string", False),
        col("is_active", "boolean"),
        col("created_at", TS),
        col("updated_at", TS),
    ],
    "cards": [
        col("card_id", UUID),
        col("customer_id", UUID),
        col("card_type_id", "int"),
        col("design_id", UUID, False),
        col("masked_pan", "string", width=19),
        col("card_holder_name", "string", width=100),
        col("expiry_month", "smallint", low=1, high=12),
        col("expiry_year", "smallint", low=2020),
        col("last_four_digits", "string"),
        col("expires_at", TS),
        col("card_format", "string", width=10, domain=CARD_FORMATS),
        col("is_contactless", "boolean"),
        col("is_online_enabled", "boolean"),
        col("is_international", "boolean"),
        col("status", "string", width=30, domain=CARD_STATUSES),
        col("issued_at", TS),
        col("activated_at", TS, False),
        col("last_used_at", TS, False),
        col("cancelled_at", TS, False),
        col("cancellation_reason", "string", False, width=255),
        col("created_at", TS),
        col("updated_at", TS),
    ],
    "card_accounts": [
        col("account_id", UUID),
        col("card_id", UUID),
        col("currency", "string", width=3),
        col("balance", "decimal(15,2)"),
        col("credit_limit", "decimal(15,2)", low=0),
        col("available_balance", "decimal(15,2)"),
        col("pending_amount", "decimal(15,2)", low=0),
        col("statement_balance", "decimal(15,2)"),
        col("minimum_payment", "decimal(15,2)"),
        col("due_date", "date", False),
        col("last_statement_date", "date", False),
        col("last_payment_date", TS, False),
        col("last_payment_amount", "decimal(15,2)", False),
        col("updated_at", TS),
    ],
    "card_limits": [
        col("limit_id", UUID),
        col("card_id", UUID),
        col("daily_purchase_limit", "decimal(12,2)"),
        col("monthly_purchase_limit", "decimal(12,2)"),
        col("daily_withdrawal_limit", "decimal(12,2)"),
        col("monthly_withdrawal_limit", "decimal(12,2)"),
        col("online_transaction_limit", "decimal(12,2)"),
        col("contactless_limit", "decimal(10,2)"),
        col("international_daily_limit", "decimal(12,2)"),
        col("single_transaction_limit", "decimal(12,2)"),
        col("set_by", "string", width=20, domain=LIMIT_SETTERS),
        col("is_temporary", "boolean"),
        col("temporary_until", TS, False),
        col("reason", "string", False, width=255),
        col("created_at", TS),
        col("updated_at", TS),
    ],
    "card_transactions": [
        col("transaction_id", UUID),
        col("card_id", UUID),
        col("account_id", UUID),
        col("authorization_code", "string", False, width=20),
        col("external_reference", "string", False, width=100),
        col("transaction_type", "string", width=30, domain=TRANSACTION_TYPES),
        col("amount", "decimal(15,2)"),
        col("original_amount", "decimal(15,2)", False),
        col("original_currency", "string", False, width=3),
        col("billing_currency", "string", width=3),
        col("exchange_rate", "decimal(12,6)", False),
        col("merchant_name", "string", False, width=255),
        col("merchant_id", "string", False, width=50),
        col("merchant_category_code", "string", False, width=4),
        col("merchant_city", "string", False, width=100),
        col("merchant_country", "string", False, width=2),
        col("status", "string", width=20, domain=TRANSACTION_STATUSES),
        col("decline_reason", "string", False, width=100),
        col("is_online", "boolean"),
        col("is_international", "boolean"),
        col("is_contactless", "boolean"),
        col("installments", "smallint", low=1, high=24),
        col("authorized_at", TS),
        col("posted_at", TS, False),
        col("reversed_at", TS, False),
        col("created_at", TS),
    ],
    "design_templates": [
        col("template_id", UUID),
        col("template_name", "string", width=100),
        col("display_name", "string", width=100),
        col("version", "smallint"),
        col("description", "string", False),
        col("compatible_product_classes", "string"),
        col("compatible_networks", "string"),
        col("primary_color", "string", False, width=7),
        col("secondary_color", "string", False, width=7),
        col("base_image_url", "string", width=500),
        col("thumbnail_url", "string", False, width=500),
        col("is_dark_theme", "boolean"),
        col("category", "string", False, width=50, domain=TEMPLATE_CATEGORIES),
        col("tags", "string", False),
        col("is_active", "boolean"),
        col("is_default", "boolean"),
        col("download_count", "int"),
        col("created_by", "string", False, width=100),
        col("created_at", TS),
        col("updated_at", TS),
    ],
    "design_assets": [
        col("asset_id", UUID),
        col("template_id", UUID),
        col("asset_name", "string", width=100),
        col("asset_type", "string", width=30, domain=ASSET_TYPES),
        col("asset_url", "string", width=500),
        col("cdn_url", "string", False, width=500),
        col("file_format", "string", width=10, domain=FILE_FORMATS),
        col("width_px", "smallint", False),
        col("height_px", "smallint", False),
        col("file_size_kb", "int", False),
        col("dpi", "smallint"),
        col("color_profile", "string", width=10, domain=COLOR_PROFILES),
        col("z_order", "smallint"),
        col("is_print_ready", "boolean"),
        col("checksum_sha256", "string", False, width=64),
        col("uploaded_by", "string", False, width=100),
        col("created_at", TS),
        col("updated_at", TS),
    ],
    "card_designs": [
        col("design_id", UUID),
        col("card_id", UUID),
        col("template_id", UUID),
        col("custom_name_text", "string", False, width=26),
        col("custom_color", "string", False, width=7),
        col("monogram", "string", False, width=2),
        col("font_preference", "string", False, width=30),
        col("is_current", "boolean"),
        col("approved_at", TS, False),
        col("approval_status", "string", width=20, domain=APPROVAL_STATUSES),
        col("rejection_reason", "string", False, width=255),
        col("assigned_at", TS),
        col("replaced_at", TS, False),
        col("render_url", "string", False, width=500),
        col("render_version", "smallint"),
        col("rendered_at", TS, False),
        col("created_at", TS),
    ],
    "card_status_history": [
        col("history_id", "bigint"),
        col("card_id", UUID),
        col("previous_status", "string", width=30),
        col("new_status", "string", width=30),
        col("reason", "string", False, width=255),
        col("initiated_by", "string", width=20, domain=INITIATORS),
        col("operator_id", "string", False, width=100),
        col("channel", "string", False, width=20, domain=CHANNELS),
        col("ip_address", "string", False, width=45),
        col("changed_at", TS),
    ],
    "audit_log": [
        col("log_id", "bigint"),
        col("schema_name", "string", width=63),
        col("table_name", "string", width=63),
        col("operation", "string", width=10, domain=AUDIT_OPERATIONS),
        col("record_id", "string", width=100),
        col("old_values", "string", False),
        col("new_values", "string", False),
        col("changed_by", "string", width=100),
        col("changed_at", TS),
        col("ip_address", "string", False, width=45),
        col("session_id", "string", False, width=100),
    ],
}

# The nine entity tables that arrive as extracts and are validated on ingest.
EXTRACT_TABLES = (
    "customers",
    "card_types",
    "cards",
    "card_accounts",
    "card_limits",
    "card_transactions",
    "design_templates",
    "design_assets",
    "card_designs",
)

REQUEST_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "auth_requests": [
        ("request_id", "bigint"), ("requested_at", TS), ("received_at", TS), ("card_id", UUID),
        ("amount", "string"), ("transaction_type", "string"), ("status", "string"),
        ("merchant_name", "string"), ("merchant_id", "string"), ("merchant_category_code", "string"),
        ("authorization_code", "string"), ("is_online", "boolean"), ("is_international", "boolean"),
        ("is_contactless", "boolean"), ("installments", "smallint"),
    ],
    "card_requests": [
        ("request_id", "bigint"), ("requested_at", TS), ("received_at", TS), ("card_id", UUID),
        ("kind", "string"), ("new_status", "string"), ("block_type", "string"), ("reason", "string"),
        ("initiated_by", "string"), ("operator_id", "string"), ("channel", "string"),
        ("template_id", UUID), ("custom_name_text", "string"), ("custom_color", "string"),
        ("monogram", "string"), ("requested_by", "string"),
    ],
    "issue_requests": [
        ("request_id", "bigint"), ("requested_at", TS), ("customer_id", UUID), ("card_type_id", "int"),
        ("card_holder_name", "string"), ("masked_pan", "string"), ("expiry_month", "smallint"),
        ("expiry_year", "smallint"), ("card_format", "string"), ("template_id", UUID),
        ("credit_limit", "decimal(15,2)"), ("initial_balance", "decimal(15,2)"), ("issued_by", "string"),
    ],
}

# Cross-column rules: (table, rule name, smaller column, larger column); the rule holds when smaller <= larger.
CROSS_COLUMN_RULES = (
    ("card_accounts", "available_within_limit", "available_balance", "credit_limit"),
    ("card_limits", "daily_within_monthly_purchase", "daily_purchase_limit", "monthly_purchase_limit"),
    ("card_limits", "daily_within_monthly_withdrawal", "daily_withdrawal_limit", "monthly_withdrawal_limit"),
    ("card_limits", "single_within_daily_purchase", "single_transaction_limit", "daily_purchase_limit"),
)

# Unique keys besides each table's first column: (table, rule suffix, key columns).
UNIQUE_KEYS = (
    ("customers", "email", ("email",)),
    ("customers", "taxpayer_id", ("taxpayer_id",)),
    ("card_types", "type_name", ("type_name",)),
    ("card_accounts", "card_id", ("card_id",)),
    ("card_limits", "card_id", ("card_id",)),
    ("design_templates", "template_name+version", ("template_name", "version")),
)

# Foreign keys: (child table, child column, parent table, parent column, cascades on delete).
FOREIGN_KEYS = (
    ("cards", "customer_id", "customers", "customer_id", False),
    ("cards", "card_type_id", "card_types", "card_type_id", False),
    ("card_accounts", "card_id", "cards", "card_id", True),
    ("card_limits", "card_id", "cards", "card_id", True),
    ("card_transactions", "card_id", "cards", "card_id", False),
    ("card_transactions", "account_id", "card_accounts", "account_id", False),
    ("design_assets", "template_id", "design_templates", "template_id", True),
    ("card_designs", "card_id", "cards", "card_id", True),
    ("card_designs", "template_id", "design_templates", "template_id", False),
)


def columns(table: str) -> list[Column]:
    return ENTITY_COLUMNS[table]


def column(table: str, name: str) -> Column:
    for c in ENTITY_COLUMNS[table]:
        if c.name == name:
            return c
    raise KeyError(f"{table}.{name}")


def key_column(table: str) -> str:
    """The first declared column, which is the table's primary key."""
    return ENTITY_COLUMNS[table][0].name


def struct_type(table: str) -> T.StructType:
    if table in ENTITY_COLUMNS:
        pairs = [(c.name, c.dtype, not c.required) for c in ENTITY_COLUMNS[table]]
    else:
        pairs = [(n, t, True) for n, t in REQUEST_COLUMNS[table]]
    return T.StructType([T.StructField(n, spark_type(t), nullable) for n, t, nullable in pairs])


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "smallint": T.ShortType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type of a declared type name such as 'decimal(15,2)' or 'smallint'."""
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def column_types(table: str) -> list[tuple[str, str]]:
    if table in ENTITY_COLUMNS:
        return [(c.name, c.dtype) for c in ENTITY_COLUMNS[table]]
    return list(REQUEST_COLUMNS[table])


# Declared column defaults: a literal (as text, cast to the column type), NOW for the
# operation's time, ACTOR for the acting user. Columns without one default to null.
NOW, ACTOR = "<now>", "<actor>"
COLUMN_DEFAULTS: dict[str, dict[str, str]] = {
    "customers": {"nationality": "BR", "kyc_status": "PENDING", "status": "ACTIVE", "onboarded_at": NOW,
                  "created_at": NOW, "updated_at": NOW},
    "card_types": {"tier": "STANDARD", "annual_fee": "0.00", "is_active": "true", "created_at": NOW,
                   "updated_at": NOW},
    "cards": {"card_format": "PHYSICAL", "is_contactless": "true", "is_online_enabled": "true",
              "is_international": "false", "status": "PENDING_ACTIVATION", "issued_at": NOW, "created_at": NOW,
              "updated_at": NOW},
    "card_accounts": {"currency": "BRL", "balance": "0.00", "credit_limit": "0.00", "available_balance": "0.00",
                      "pending_amount": "0.00", "statement_balance": "0.00", "minimum_payment": "0.00",
                      "updated_at": NOW},
    "card_limits": {"daily_purchase_limit": "5000.00", "monthly_purchase_limit": "30000.00",
                    "daily_withdrawal_limit": "1500.00", "monthly_withdrawal_limit": "5000.00",
                    "online_transaction_limit": "3000.00", "contactless_limit": "300.00",
                    "international_daily_limit": "2000.00", "single_transaction_limit": "5000.00",
                    "set_by": "SYSTEM", "is_temporary": "false", "created_at": NOW, "updated_at": NOW},
    "card_status_history": {"changed_at": NOW},
    "card_transactions": {"billing_currency": "BRL", "status": "AUTHORIZED", "is_online": "false",
                          "is_international": "false", "is_contactless": "false", "installments": "1",
                          "authorized_at": NOW, "created_at": NOW},
    "design_templates": {"version": "1", "compatible_product_classes": '["CREDIT","DEBIT","PREPAID"]',
                         "compatible_networks": '["VISA","MASTERCARD","ELO","AMEX"]', "is_dark_theme": "false",
                         "is_active": "true", "is_default": "false", "download_count": "0", "created_at": NOW,
                         "updated_at": NOW},
    "design_assets": {"dpi": "300", "color_profile": "sRGB", "z_order": "0", "is_print_ready": "false",
                      "created_at": NOW, "updated_at": NOW},
    "card_designs": {"is_current": "true", "approval_status": "PENDING", "assigned_at": NOW, "render_version": "1",
                     "created_at": NOW},
    "audit_log": {"changed_by": ACTOR, "changed_at": NOW},
}

# Tables whose first column is an increasing identity rather than a generated UUID.
IDENTITY_KEYS = {"card_types", "card_status_history", "audit_log"}

# The product catalog the platform starts with: id, type name, class, network, tier, annual fee.
CARD_TYPE_SEED = [
    (1, "DEBIT_STANDARD", "DEBIT", "MASTERCARD", "STANDARD", "0.00"),
    (2, "CREDIT_STANDARD", "CREDIT", "VISA", "STANDARD", "149.90"),
    (3, "CREDIT_GOLD", "CREDIT", "MASTERCARD", "GOLD", "299.90"),
    (4, "CREDIT_PLATINUM", "CREDIT", "VISA", "PLATINUM", "599.90"),
    (5, "CREDIT_BLACK", "CREDIT", "MASTERCARD", "BLACK", "0.00"),
    (6, "PREPAID_GIFT", "PREPAID", "ELO", "STANDARD", "0.00"),
    (7, "PREPAID_TRAVEL", "PREPAID", "VISA", "STANDARD", "19.90"),
    (8, "PREPAID_CORPORATE", "PREPAID", "MASTERCARD", "STANDARD", "0.00"),
]
