"""Bulk card issuance.

Requests are independent of each other (no request reads what another one
writes), so issuance is a set of joins and projections with no replay. A
request either produces all of its rows (card, account, limits, optional
design, first history row) or is rejected with the first failing check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.columns import expiry_instant, first_failure, last_four, stable_uuid
from cardlake.operators.quality import row_rules

DEFAULT_ACTOR = "SYSTEM"

# Declared limit defaults given to every new card.
DEFAULT_LIMITS = {
    "daily_purchase_limit": ("5000.00", "decimal(12,2)"),
    "monthly_purchase_limit": ("30000.00", "decimal(12,2)"),
    "daily_withdrawal_limit": ("1500.00", "decimal(12,2)"),
    "monthly_withdrawal_limit": ("5000.00", "decimal(12,2)"),
    "online_transaction_limit": ("3000.00", "decimal(12,2)"),
    "contactless_limit": ("300.00", "decimal(10,2)"),
    "international_daily_limit": ("2000.00", "decimal(12,2)"),
    "single_transaction_limit": ("5000.00", "decimal(12,2)"),
}


def apply_request_defaults(requests: DataFrame, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Parameters a request left out (null) get their declared defaults; given values pass through."""
    return requests.select(
        "request_id",
        F.coalesce("card_format", F.lit("PHYSICAL")).alias("card_format"),
        F.coalesce("credit_limit", F.lit(0).cast("decimal(15,2)")).cast("decimal(15,2)").alias("credit_limit"),
        F.coalesce("initial_balance", F.lit(0).cast("decimal(15,2)")).cast("decimal(15,2)").alias("initial_balance"),
        F.coalesce("issued_by", F.lit(actor)).alias("issued_by"),
        "template_id")


def _eligibility(requests: DataFrame, customers: DataFrame, card_types: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", F.lit(True).alias("_customer"), "kyc_status",
                            F.col("status").alias("customer_status"))
    types = (card_types.select("card_type_id", F.lit(True).alias("_product"),
                                                F.col("is_active").alias("product_active"), "product_class"))
    j = requests.join(cust, "customer_id", "left").join(types, "card_type_id", "left")
    code = first_failure([
        (F.col("_customer").isNull(), 51000),
        (~F.coalesce(F.col("kyc_status") == "APPROVED", F.lit(False)), 51001),
        (~F.coalesce(F.col("customer_status") == "ACTIVE", F.lit(False)), 51002),
        (F.col("_product").isNull(), 51003),
        (~F.coalesce(F.col("product_active"), F.lit(False)), 51004),
    ])
    return j.withColumn("eligibility_code", code.cast("int"))


def issue_eligibility(requests: DataFrame, customers: DataFrame, card_types: DataFrame) -> DataFrame:
    """The five ordered customer and product checks; requests do not affect each other."""
    j = _eligibility(requests, customers, card_types)
    return j.select("request_id", F.col("eligibility_code").isNull().alias("eligible"),
                    F.col("eligibility_code").alias("error_code"))


# Card columns supplied by a request; their declared rules are checked before writing.
REQUEST_CARD_COLUMNS = {"masked_pan", "card_holder_name", "expiry_month", "expiry_year", "card_format",
                        "last_four_digits", "expires_at"}


def _rule_chain(rules):
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def decide_issuance(requests: DataFrame, customers: DataFrame, card_types: DataFrame, templates: DataFrame,
                    actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Every request with its defaults, derived card columns, verdict and new keys."""
    defaults = apply_request_defaults(requests, actor)
    base = (requests.drop("card_format", "credit_limit", "initial_balance", "issued_by", "template_id")
            .join(defaults, "request_id"))
    j = _eligibility(base, customers, card_types)
    tmpl = (templates.select("template_id", F.lit(True).alias("_template")).distinct())
    j = (j.join(tmpl, "template_id", "left")
         .withColumn("last_four_digits", last_four("masked_pan"))
         .withColumn("expires_at", expiry_instant("expiry_year", "expiry_month")))
    # rules on the requested values first, then those on the columns derived from them, so a
    # month outside 1..12 reports the range rule rather than the expiry it prevents
    derived = {"last_four_digits", "expires_at"}
    rules = row_rules("cards", ["required", "width", "enum", "range"])
    card_rules = ([(n, cond) for n, cond in rules if n.split(":", 1)[1] in REQUEST_CARD_COLUMNS - derived]
                  + [(n, cond) for n, cond in rules if n.split(":", 1)[1] in derived])
    other_rules = [
        ("range:credit_limit", ~(F.col("credit_limit") >= 0)),
        ("fk:template_id", F.col("template_id").isNotNull() & F.col("_template").isNull()),
        ("width:operator_id", F.length("issued_by") > 100),
    ]
    rule = _rule_chain(card_rules + other_rules)
    source = F.when(F.col("eligibility_code").isNotNull(), F.lit("issue_eligibility")).otherwise(rule)
    issued = source.isNull()
    return (j.withColumn("source", source)
            .withColumn("outcome", F.when(issued, F.lit("ISSUED")).otherwise(F.lit("REJECTED")))
            .withColumn("error_code", F.col("eligibility_code"))
            .withColumn("card_id", F.when(issued, stable_uuid(F.lit("issue_cards"), F.lit("cards"), "request_id"))))


def issue_results(decided: DataFrame) -> DataFrame:
    return decided.select("request_id", "outcome", "error_code", "source", "card_id")


def _issued(decided: DataFrame) -> DataFrame:
    return decided.filter(F.col("outcome") == "ISSUED")


def new_cards(decided: DataFrame) -> DataFrame:
    """Card rows of issued requests; a given template is linked through design_id."""
    d = _issued(decided)
    design_id = F.when(F.col("template_id").isNotNull(),
                       stable_uuid(F.lit("issue_cards"), F.lit("card_designs"), "request_id"))
    return d.select(
        "card_id", "customer_id", "card_type_id", design_id.alias("design_id"), "masked_pan", "card_holder_name",
        "expiry_month", "expiry_year", "last_four_digits", "expires_at", "card_format",
        F.lit(True).alias("is_contactless"), F.lit(True).alias("is_online_enabled"),
        F.lit(False).alias("is_international"), F.lit("PENDING_ACTIVATION").alias("status"),
        F.col("requested_at").alias("issued_at"), F.lit(None).cast("timestamp").alias("activated_at"),
        F.lit(None).cast("timestamp").alias("last_used_at"), F.lit(None).cast("timestamp").alias("cancelled_at"),
        F.lit(None).cast("string").alias("cancellation_reason"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))


def new_accounts(decided: DataFrame) -> DataFrame:
    """BRL accounts: available equals the limit; prepaid cards start with the initial balance."""
    d = _issued(decided)
    zero = F.lit(0).cast("decimal(15,2)")
    balance = F.when(F.col("product_class") == "PREPAID", F.col("initial_balance")).otherwise(zero)
    return d.select(
        stable_uuid(F.lit("issue_cards"), F.lit("card_accounts"), "request_id").alias("account_id"), "card_id",
        F.lit("BRL").alias("currency"), balance.cast("decimal(15,2)").alias("balance"), "credit_limit",
        F.col("credit_limit").alias("available_balance"), zero.alias("pending_amount"),
        zero.alias("statement_balance"), zero.alias("minimum_payment"),
        F.lit(None).cast("date").alias("due_date"), F.lit(None).cast("date").alias("last_statement_date"),
        F.lit(None).cast("timestamp").alias("last_payment_date"),
        F.lit(None).cast("decimal(15,2)").alias("last_payment_amount"),
        F.col("requested_at").alias("updated_at"))


def new_limits(decided: DataFrame) -> DataFrame:
    d = _issued(decided)
    return d.select(
        stable_uuid(F.lit("issue_cards"), F.lit("card_limits"), "request_id").alias("limit_id"), "card_id",
        *[F.lit(v).cast(t).alias(n) for n, (v, t) in DEFAULT_LIMITS.items()],
        F.lit("SYSTEM").alias("set_by"), F.lit(False).alias("is_temporary"),
        F.lit(None).cast("timestamp").alias("temporary_until"), F.lit(None).cast("string").alias("reason"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))


def new_designs(decided: DataFrame) -> DataFrame:
    """A given template becomes the card's current, already approved design."""
    d = _issued(decided).filter(F.col("template_id").isNotNull())
    null_s, null_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    return d.select(
        stable_uuid(F.lit("issue_cards"), F.lit("card_designs"), "request_id").alias("design_id"), "card_id",
        "template_id", null_s.alias("custom_name_text"), null_s.alias("custom_color"), null_s.alias("monogram"),
        null_s.alias("font_preference"), F.lit(True).alias("is_current"),
        F.col("requested_at").alias("approved_at"), F.lit("APPROVED").alias("approval_status"),
        null_s.alias("rejection_reason"), F.col("requested_at").alias("assigned_at"), null_t.alias("replaced_at"),
        null_s.alias("render_url"), F.lit(1).cast("smallint").alias("render_version"), null_t.alias("rendered_at"),
        F.col("requested_at").alias("created_at"))


def new_history(decided: DataFrame) -> DataFrame:
    """First ledger row of each issued card (history_id assigned when appended)."""
    d = _issued(decided)
    return d.select("card_id", F.lit("N/A").alias("previous_status"), F.lit("PENDING_ACTIVATION").alias("new_status"),
                    F.lit("Card issued").alias("reason"), F.lit("SYSTEM").alias("initiated_by"),
                    F.col("issued_by").alias("operator_id"), F.lit(None).cast("string").alias("channel"),
                    F.lit(None).cast("string").alias("ip_address"), F.col("requested_at").alias("changed_at"),
                    "requested_at", "request_id")


def issued_card_rows(decided: DataFrame) -> DataFrame:
    """Card, account and limit values written for each issued card."""
    cards = new_cards(decided).select("card_id", "customer_id", "card_type_id", "card_holder_name", "masked_pan",
                                      "expiry_month", "expiry_year", "last_four_digits", "expires_at",
                                      "card_format", "status", "is_contactless", "is_online_enabled",
                                      "is_international", "issued_at", "activated_at")
    accounts = new_accounts(decided).select("card_id", "currency", "credit_limit", "available_balance", "balance",
                                            "pending_amount")
    limits = new_limits(decided).select("card_id", *DEFAULT_LIMITS)
    keys = _issued(decided).select("request_id", "card_id")
    return (keys.join(cards, "card_id").join(accounts, "card_id").join(limits, "card_id")
            .select("request_id", "customer_id", "card_type_id", "card_holder_name", "masked_pan", "expiry_month",
                    "expiry_year", "last_four_digits", "expires_at", "card_format", "status", "is_contactless",
                    "is_online_enabled", "is_international", "issued_at", "activated_at", "currency",
                    "credit_limit", "available_balance", "balance", "pending_amount", *DEFAULT_LIMITS))
