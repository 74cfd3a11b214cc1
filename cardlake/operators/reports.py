"""The four analytical reports and the summaries built on them.

Reports are lazy DataFrames. Wide group keys that are functions of one join key
(card columns of a card, template columns of a template) are aggregated before
the join, so the join sees one row per group instead of one per transaction,
asset or design.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.columns import add_months_utc, truncated_average, utc_timestamp
from cardlake.operators.spend import settled_transactions

DEFAULT_AS_OF = datetime.fromisoformat("2026-01-01T00:00:00+00:00")

SUMMARY_KEYS = ["card_id", "customer_id", "masked_pan", "last_four_digits", "product_class", "network",
                "statement_month", "transaction_type", "merchant_category_code", "billing_currency"]
SUMMARY_MEASURES = ["transaction_count", "total_amount", "avg_amount", "max_single_transaction",
                    "first_transaction_at", "last_transaction_at", "online_count", "international_count",
                    "contactless_count", "reversal_count", "dispute_count"]


def summary_measures() -> list:
    """Aggregates of one monthly spend group."""
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_single_transaction"),
        F.min("authorized_at").alias("first_transaction_at"),
        F.max("authorized_at").alias("last_transaction_at"),
        F.count_if(F.col("is_online")).alias("online_count"),
        F.count_if(F.col("is_international")).alias("international_count"),
        F.count_if(F.col("is_contactless")).alias("contactless_count"),
        F.count_if(F.col("status") == "REVERSED").alias("reversal_count"),
        F.count_if(F.col("status") == "DISPUTED").alias("dispute_count"),
    ]


def enrich_card_summary(per_card: DataFrame, cards: DataFrame, card_types: DataFrame) -> DataFrame:
    """Join per-card monthly groups to their card and product; groups lacking either are dropped."""
    card_cols = cards.select("card_id", "customer_id", "masked_pan", "last_four_digits", "card_type_id")
    products = (card_types.select("card_type_id", "product_class", "network"))
    return (per_card.join(card_cols, "card_id", "inner")
            .join(products, "card_type_id", "inner")
            .withColumn("avg_amount", truncated_average("total_amount", "transaction_count"))
            .select(*SUMMARY_KEYS, *SUMMARY_MEASURES))


def transaction_summary_report(txns: DataFrame, cards: DataFrame, card_types: DataFrame) -> DataFrame:
    """Monthly settled spend per card, product, type, merchant category and billing currency."""
    settled = settled_transactions(txns, ["card_id", "transaction_type", "merchant_category_code",
                                          "billing_currency", "amount", "authorized_at", "status",
                                          "is_online", "is_international", "is_contactless"])
    per_card = settled.groupBy("card_id", "statement_month", "transaction_type", "merchant_category_code",
                               "billing_currency").agg(*summary_measures())
    return enrich_card_summary(per_card, cards, card_types)


def customer_monthly_spend(summary: DataFrame) -> DataFrame:
    """Monthly settled spend per customer across all of the customer's cards."""
    per_card = (summary.groupBy("customer_id", "statement_month", "card_id")
                .agg(F.sum("transaction_count").alias("n"), F.sum("total_amount").alias("t"),
                     F.min("first_transaction_at").alias("f"), F.max("last_transaction_at").alias("l")))
    return (per_card.groupBy("customer_id", "statement_month")
            .agg(F.sum("n").cast("bigint").alias("transaction_count"),
                 F.sum("t").cast("decimal(25,2)").alias("total_amount"),
                 F.count(F.lit(1)).alias("cards_used"),
                 F.min("f").alias("first_transaction_at"),
                 F.max("l").alias("last_transaction_at")))


ACTIVE_CARD_COLUMNS = ["card_id", "customer_id", "masked_pan", "card_holder_name", "last_four_digits",
                       "expiry_month", "expiry_year", "expires_at", "card_format", "is_contactless",
                       "is_online_enabled", "is_international", "status", "activated_at", "last_used_at"]


def active_cards_report(cards: DataFrame, card_types: DataFrame, accounts: DataFrame, designs: DataFrame,
                        templates: DataFrame, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Active, unexpired cards with product, balances and approved current design at `as_of`."""
    active = (cards.filter((F.col("status") == "ACTIVE") & (F.col("expires_at") > utc_timestamp(as_of)))
              .select(*ACTIVE_CARD_COLUMNS, "card_type_id"))
    products = (card_types.select(
        "card_type_id", F.col("type_name").alias("card_type_name"), "product_class", "network", "tier"))
    acct = accounts.select("card_id", "currency", "credit_limit", "available_balance", "balance",
                           "pending_amount", "due_date")
    tmpl = (templates.select(
        "template_id", F.col("display_name").alias("template_name"),
        F.col("thumbnail_url").alias("design_thumbnail_url"),
        F.col("primary_color").alias("design_primary_color")))
    approved = (designs.filter(F.col("is_current") & (F.col("approval_status") == "APPROVED"))
                .select("card_id", "template_id")
                .join(tmpl, "template_id", "left")
                .drop("template_id"))
    return (active.join(products, "card_type_id", "inner")
            .join(acct, "card_id", "inner")
            .join(approved, "card_id", "left")
            .select(*ACTIVE_CARD_COLUMNS, "card_type_name", "product_class", "network", "tier", "currency",
                    "credit_limit", "available_balance", "balance", "pending_amount", "due_date",
                    "template_name", "design_thumbnail_url", "design_primary_color"))


def active_cards_by_product(report: DataFrame) -> DataFrame:
    """Distinct active cards, and those showing an approved design, per product class, network and tier."""
    per_card = (report.groupBy("product_class", "network", "tier", "card_id")
                .agg(F.max(F.col("template_name").isNotNull().cast("int")).alias("has_design")))
    return (per_card.groupBy("product_class", "network", "tier")
            .agg(F.count(F.lit(1)).alias("active_cards"),
                 F.sum("has_design").cast("bigint").alias("cards_with_design")))


def cards_expiring_by_month(cards: DataFrame, card_types: DataFrame,
                            as_of: datetime | str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Active cards leaving the active-cards report in each of the next `months` months, by product class."""
    end = add_months_utc(as_of, months)
    products = (card_types.select("card_type_id", "product_class"))
    due = cards.filter((F.col("status") == "ACTIVE") & (F.col("expires_at") >= utc_timestamp(as_of))
                       & (F.col("expires_at") < utc_timestamp(end)))
    return (due.select("card_type_id", "expires_at").join(products, "card_type_id", "inner")
            .groupBy("expires_at", "product_class").agg(F.count(F.lit(1)).alias("card_count")))


PORTFOLIO_SUMS = ["total_credit_limit", "total_credit_utilized", "total_credit_available",
                  "total_prepaid_balance"]


def customer_portfolio_report(customers: DataFrame, cards: DataFrame, card_types: DataFrame,
                              accounts: DataFrame) -> DataFrame:
    """Per customer: card counts by product class and status, credit exposure and prepaid balance.

    Cards are joined to their product and accounts and aggregated per customer first;
    the customer table then gets one left join against one row per customer.
    """
    products = (card_types.select("card_type_id", "product_class"))
    rows = (cards.select("card_id", "customer_id", "card_type_id", "status", "last_used_at")
            .join(products, "card_type_id", "left")
            .join(accounts.select("card_id", "credit_limit", "balance", "available_balance"), "card_id", "left"))
    active = F.col("status") == "ACTIVE"
    credit = F.col("product_class") == "CREDIT"
    prepaid = F.col("product_class") == "PREPAID"
    per_customer = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_cards"),
        F.count_if(active & credit).alias("active_credit_cards"),
        F.count_if(active & (F.col("product_class") == "DEBIT")).alias("active_debit_cards"),
        F.count_if(active & prepaid).alias("active_prepaid_cards"),
        F.sum(F.when(credit, F.col("credit_limit"))).alias("total_credit_limit"),
        F.sum(F.when(credit, F.col("balance"))).alias("total_credit_utilized"),
        F.sum(F.when(credit, F.col("available_balance"))).alias("total_credit_available"),
        F.sum(F.when(prepaid, F.col("balance"))).alias("total_prepaid_balance"),
        F.max("last_used_at").alias("last_card_used_at"),
    )
    zero = F.lit(0).cast("decimal(25,2)")
    return (customers.select("customer_id", "full_name", "email", "kyc_status",
                             F.col("status").alias("customer_status"), "credit_score", "income_range",
                             "onboarded_at", "last_login_at")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "full_name", "email", "kyc_status", "customer_status", "credit_score",
                    "income_range",
                    *[F.coalesce(F.col(n), F.lit(0).cast("bigint")).alias(n) for n in
                      ("total_cards", "active_credit_cards", "active_debit_cards", "active_prepaid_cards")],
                    *[F.coalesce(F.col(n), zero).cast("decimal(25,2)").alias(n) for n in PORTFOLIO_SUMS],
                    "last_card_used_at", "onboarded_at", "last_login_at"))


def portfolio_exposure_by_income(portfolio: DataFrame) -> DataFrame:
    """Credit exposure and prepaid balances summed by income range and customer status."""
    return portfolio.groupBy("income_range", "customer_status").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("total_cards") > 0).alias("customers_with_cards"),
        *[F.sum(n).cast("decimal(25,2)").alias(n) for n in PORTFOLIO_SUMS])


TEMPLATE_COLUMNS = ["template_id", "template_name", "display_name", "version", "description", "category", "tags",
                    "primary_color", "secondary_color", "base_image_url", "thumbnail_url", "is_dark_theme",
                    "is_default", "compatible_product_classes", "compatible_networks", "download_count"]


def design_catalog_report(templates: DataFrame, assets: DataFrame, designs: DataFrame,
                          fanout: bool = True) -> DataFrame:
    """Active templates with asset readiness and current usage.

    With `fanout` the asset counts are multiplied by max(1, design rows of the
    template), the catalog's published definition, which joins assets and designs
    before counting; `fanout=False` gives the true counts. Both sides are aggregated per
    template first, so no assets-times-designs rows are ever built.
    """
    per_asset = assets.groupBy("template_id").agg(
        F.count(F.lit(1)).alias("a"),
        F.count_if(F.col("is_print_ready")).alias("r"),
        F.bool_and("is_print_ready").alias("is_fully_print_ready"))
    in_use = (designs.filter(F.col("is_current") & (F.col("approval_status") == "APPROVED"))
              .select("template_id", "card_id").distinct()
              .groupBy("template_id").agg(F.count(F.lit(1)).alias("cards_currently_using")))
    per_design = designs.groupBy("template_id").agg(F.count(F.lit(1)).alias("d"))
    factor = F.greatest(F.coalesce(F.col("d"), F.lit(0)), F.lit(1)) if fanout else F.lit(1)
    active = templates.filter(F.col("is_active")).select(*TEMPLATE_COLUMNS, "created_at", "updated_at")
    return (active.join(per_asset, "template_id", "left")
            .join(per_design, "template_id", "left")
            .join(in_use, "template_id", "left")
            .select(*TEMPLATE_COLUMNS,
                    (F.coalesce(F.col("a"), F.lit(0)) * factor).cast("bigint").alias("total_assets"),
                    (F.coalesce(F.col("r"), F.lit(0)) * factor).cast("bigint").alias("print_ready_assets"),
                    "is_fully_print_ready",
                    F.coalesce(F.col("cards_currently_using"), F.lit(0)).cast("bigint")
                    .alias("cards_currently_using"),
                    "created_at", "updated_at"))
