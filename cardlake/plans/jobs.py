"""Job entry points: each takes a Spark session and a folder of tables and returns a DataFrame.

These are the functions a scheduler or the command line calls. Each one reads
the tables it needs from the folder under their declared schemas and hands the
DataFrames to the operators, which do all of the work lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import batch
from cardlake.operators import (audit, authorization, card_production, card_risk, designs, guards, issuance, lifecycle, maintenance,
                                offers, quality, replay, reports, spend, statements)
from cardlake.session import new_work_dir
from cardlake.sources import deliveries, ingest, requests
from cardlake.streaming import card_streams
from cardlake.sources.tables import Tables


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# Reports ---------------------------------------------------------------------------------

def transaction_summary_report(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.transaction_summary_report(t["card_transactions"], t["cards"], t["card_types"])


def customer_monthly_spend(spark: SparkSession, base: str) -> DataFrame:
    return reports.customer_monthly_spend(transaction_summary_report(spark, base))


def active_cards_report(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.active_cards_report(t["cards"], t["card_types"], t["card_accounts"], t["card_designs"],
                                       t["design_templates"])


def active_cards_by_product(spark: SparkSession, base: str) -> DataFrame:
    return reports.active_cards_by_product(active_cards_report(spark, base))


def cards_expiring_by_month(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.cards_expiring_by_month(t["cards"], t["card_types"])


def customer_portfolio_report(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.customer_portfolio_report(t["customers"], t["cards"], t["card_types"], t["card_accounts"])


def portfolio_exposure_by_income(spark: SparkSession, base: str) -> DataFrame:
    return reports.portfolio_exposure_by_income(customer_portfolio_report(spark, base))


def design_catalog_report(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.design_catalog_report(t["design_templates"], t["design_assets"], t["card_designs"], fanout=True)


def design_catalog_true_counts(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.design_catalog_report(t["design_templates"], t["design_assets"], t["card_designs"],
                                         fanout=False)


# Spend aggregates ------------------------------------------------------------------------

def daily_spend(spark: SparkSession, base: str) -> DataFrame:
    return spend.daily_spend(_t(spark, base)["card_transactions"])


def monthly_top_merchants(spark: SparkSession, base: str) -> DataFrame:
    return spend.monthly_top_merchants(_t(spark, base)["card_transactions"])


def approx_distinct_cards_by_category(spark: SparkSession, base: str) -> DataFrame:
    return spend.approx_distinct_cards_by_category(_t(spark, base)["card_transactions"])


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return spend.approx_amount_quantiles(_t(spark, base)["card_transactions"])


# Data quality ----------------------------------------------------------------------------

def check_required(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_required(_t(spark, base))


def check_widths(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_widths(_t(spark, base))


def check_enums(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_enums(_t(spark, base))


def check_ranges(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_ranges(_t(spark, base))


def check_cross_column(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_cross_column(_t(spark, base))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique(_t(spark, base))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_foreign_keys(_t(spark, base))


def check_one_current_design(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_one_current_design(_t(spark, base)["card_designs"])


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.data_quality_report(_t(spark, base))


def violations_by_rule(spark: SparkSession, base: str) -> DataFrame:
    return quality.violations_by_rule(quality.data_quality_report(_t(spark, base)))


def derived_column_drift(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return quality.derived_column_drift(t["customers"], t["cards"])


# Authorization ---------------------------------------------------------------------------

def _auth_inputs(t: Tables):
    return t["auth_requests"], t["cards"], t["card_accounts"], t["card_limits"], t["card_transactions"]


def authorize_transactions(spark: SparkSession, base: str) -> DataFrame:
    return authorization.authorize_transactions(*_auth_inputs(_t(spark, base)))


def authorized_transaction_rows(spark: SparkSession, base: str) -> DataFrame:
    return authorization.authorized_transaction_rows(*_auth_inputs(_t(spark, base)))


def apply_balances(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    verdicts = authorization.decisions(authorization.decide(*_auth_inputs(t)))
    accepted = authorization.accepted_amounts(verdicts, replay.parsed_auth_requests(t["auth_requests"]))
    return authorization.apply_balances(t["card_accounts"], accepted).drop("updated_at")


def decline_summary_by_day(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    verdicts = authorization.decisions(authorization.decide(*_auth_inputs(t)))
    return authorization.decline_summary_by_day(verdicts, replay.parsed_auth_requests(t["auth_requests"]))


def card_request_timeline(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    verdicts, _ = authorization.card_request_timeline(t["auth_requests"], t["card_requests"], t["cards"],
                                                      t["card_accounts"], t["card_limits"], t["card_transactions"])
    return verdicts.select(*authorization.DECISION_COLUMNS)


def typed_load_auth_requests(spark: SparkSession, base: str) -> DataFrame:
    return requests.typed_load_auth_requests(_t(spark, base)["auth_requests"])


def dedupe_auth_requests(spark: SparkSession, base: str) -> DataFrame:
    return maintenance.dedupe_auth_requests(_t(spark, base)["auth_requests"])


def dedupe_transactions(spark: SparkSession, base: str) -> DataFrame:
    return maintenance.dedupe_transactions(_t(spark, base)["card_transactions"])


# Lifecycle -------------------------------------------------------------------------------

def update_card_status(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return lifecycle.update_card_status(t["card_requests"], t["cards"]).select(*lifecycle.STATUS_RESULT_COLUMNS)


def validate_transitions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return lifecycle.validate_transitions(t["card_requests"], t["cards"])


def block_cards(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.block_cards(_t(spark, base)["card_requests"])


def status_history(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return lifecycle.status_history(lifecycle.update_card_status(t["card_requests"], t["cards"]))


def assign_history_ids(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    moves = lifecycle.applied_moves(lifecycle.update_card_status(t["card_requests"], t["cards"]))
    return lifecycle.assign_history_ids(moves)


def upsert_cards_snapshot(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    rows = lifecycle.update_card_status(t["card_requests"], t["cards"])
    return lifecycle.upsert_cards_snapshot(t["cards"], rows).select(
        "card_id", "status", "activated_at", "cancelled_at", "cancellation_reason", "updated_at")


# Issuance --------------------------------------------------------------------------------

def issue_eligibility(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return issuance.issue_eligibility(t["issue_requests"], t["customers"], t["card_types"])


def apply_request_defaults(spark: SparkSession, base: str) -> DataFrame:
    return issuance.apply_request_defaults(_t(spark, base)["issue_requests"])


def _issuance(t: Tables) -> DataFrame:
    return issuance.decide_issuance(t["issue_requests"], t["customers"], t["card_types"], t["design_templates"])


def issue_cards(spark: SparkSession, base: str) -> DataFrame:
    return issuance.issue_results(_issuance(_t(spark, base)))


def issued_card_rows(spark: SparkSession, base: str) -> DataFrame:
    return issuance.issued_card_rows(_issuance(_t(spark, base)))


# Designs ---------------------------------------------------------------------------------

def _assignments(t: Tables) -> DataFrame:
    return designs.decide_assignments(t["card_requests"], t["cards"], t["card_types"], t["design_templates"])


def design_compatibility(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return designs.design_compatibility(t["card_requests"], t["cards"], t["card_types"], t["design_templates"])


def assign_card_designs(spark: SparkSession, base: str) -> DataFrame:
    return designs.assignment_results(_assignments(_t(spark, base)))


def template_download_counts(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return designs.template_download_counts(t["design_templates"], _assignments(t))


def touch_templates(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return designs.touch_templates(t["design_templates"], designs.assigned(_assignments(t)))


def single_current_design(spark: SparkSession, base: str) -> DataFrame:
    return designs.single_current_design(_t(spark, base)["card_designs"])


# Guards ----------------------------------------------------------------------------------

def guard_positive_amount(spark: SparkSession, base: str) -> DataFrame:
    return guards.guard_positive_amount(guards.incoming_rows(_t(spark, base)["auth_requests"]))


def guard_active_card(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return guards.guard_active_card(guards.incoming_rows(t["auth_requests"]), t["cards"])


def guard_single_limit(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return guards.guard_single_limit(guards.incoming_rows(t["auth_requests"]), t["card_limits"])


def transaction_guards(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return guards.transaction_guards(guards.incoming_rows(t["auth_requests"]), t["cards"], t["card_limits"])


# Audit -----------------------------------------------------------------------------------

def audit_cards(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return audit.audit_cards(t["cards"], lifecycle.update_card_status(t["card_requests"], t["cards"]))


def audit_customers(spark: SparkSession, base: str) -> DataFrame:
    customers = _t(spark, base)["customers"]
    return audit.snapshot_diff(customers, audit.customers_after_review(customers), "customer_id", "customer",
                               "customers", at=audit.CUSTOMER_REVIEW_AT)


def audit_card_designs(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return audit.audit_card_designs(t["card_designs"], _assignments(t))


def audit_log(spark: SparkSession, base: str) -> DataFrame:
    """All changes of the lifecycle, design and issuance commands in one numbered log."""
    t = _t(spark, base)
    issued = issuance.decide_issuance(t["issue_requests"], t["customers"], t["card_types"], t["design_templates"])
    return audit.audit_log([audit.lifecycle_changes(t["cards"], lifecycle.update_card_status(t["card_requests"], t["cards"])),
                            audit.design_changes(t["card_designs"], _assignments(t)), audit.issuance_changes(issued)])


def audit_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    after = lifecycle.upsert_cards_snapshot(t["cards"], lifecycle.update_card_status(t["card_requests"], t["cards"]))
    return audit.snapshot_diff(t["cards"], after, "card_id", "card", "cards", at=designs.DEFAULT_AT)


# Maintenance -----------------------------------------------------------------------------

def purge_cancelled_cards(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return maintenance.purge_cancelled_cards(t["cards"], t["card_accounts"], t["card_limits"], t["card_designs"],
                                             t["card_transactions"])


def restrict_delete_blocked(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return maintenance.restrict_delete_blocked(t["customers"], t["cards"], t["card_types"], t["design_templates"],
                                               t["card_designs"], t["card_accounts"], t["card_transactions"])


# Streams ---------------------------------------------------------------------------------

def stream_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    return card_streams.run_daily_spend(spark, base, new_work_dir(spark, "stream_daily_spend"))


def stream_transaction_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    summary = card_streams.run_transaction_summary(spark, base, new_work_dir(spark, "stream_transaction_summary"),
                                                   t["cards"], t["card_types"])
    return summary.select("card_id", "statement_month", "transaction_type", "merchant_category_code",
                          "billing_currency", "transaction_count", "total_amount")


def stream_transaction_guard(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return card_streams.run_transaction_guard(spark, base, new_work_dir(spark, "stream_transaction_guard"),
                                              t["cards"], t["card_limits"])


def stream_audit_log(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    work = new_work_dir(spark, "stream_audit_log")
    feed = f"{work}/feed"
    card_streams.write_card_feed(t["cards"], lifecycle.update_card_status(t["card_requests"], t["cards"]), feed)
    log = card_streams.run_audit_log(spark, feed, spark.read.parquet(feed).schema, work)
    return log.drop("log_id")


def stream_authorize(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return card_streams.run_authorize(spark, base, new_work_dir(spark, "stream_authorize"), t["cards"],
                                      t["card_accounts"], t["card_limits"], t["card_transactions"])


def stream_card_status(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return card_streams.run_card_status(spark, base, new_work_dir(spark, "stream_card_status"), t["cards"])


# Ingest ----------------------------------------------------------------------------------

def ingest_card_tables(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_card_tables(_t(spark, base))


def nightly_card_batch(spark: SparkSession, base: str) -> DataFrame:
    return batch.nightly_card_batch(spark, base)


# Accounts, risk and production -------------------------------------------------------------

def monthly_statements(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return statements.monthly_statements(t["card_transactions"], t["card_accounts"])


def account_holds_by_day(spark: SparkSession, base: str) -> DataFrame:
    return statements.account_holds_by_day(_t(spark, base)["card_transactions"])


def installment_schedule(spark: SparkSession, base: str) -> DataFrame:
    return statements.installment_schedule(_t(spark, base)["card_transactions"])


def limit_breaches(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return card_risk.limit_breaches(t["card_transactions"], t["card_limits"])


def compromised_merchants(spark: SparkSession, base: str) -> DataFrame:
    return card_risk.compromised_merchants(_t(spark, base)["card_transactions"])


def product_offers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return offers.product_offers(t["customers"], t["card_types"], t["cards"])


def card_print_file(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return card_production.card_print_file(t["cards"], t["card_designs"], t["design_templates"], t["design_assets"])


def load_daily_transactions(spark: SparkSession, base: str) -> DataFrame:
    """All deliveries of the folder loaded into a new history."""
    t = _t(spark, base)
    return deliveries.load_deliveries(t["card_transactions"], t["cards"], t["card_accounts"], f"{new_work_dir(spark, 'transactions')}/history")
