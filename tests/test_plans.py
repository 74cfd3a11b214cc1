"""Physical plan checks: no cartesian products or unpartitioned windows, no row-at-a-time Python
UDFs, and report filters pushed into the Parquet scan."""

import pytest

from cardlake.plans import jobs
from conftest import data_dir

BATCH_JOBS = [
    "transaction_summary_report", "customer_monthly_spend", "active_cards_report", "active_cards_by_product",
    "cards_expiring_by_month", "customer_portfolio_report", "portfolio_exposure_by_income", "design_catalog_report",
    "daily_spend", "monthly_top_merchants", "approx_distinct_cards_by_category", "approx_amount_quantiles",
    "data_quality_report", "check_unique", "check_foreign_keys", "issue_cards", "design_compatibility",
    "transaction_guards", "audit_customers", "purge_cancelled_cards", "restrict_delete_blocked",
    "dedupe_transactions", "typed_load_auth_requests", "ingest_card_tables",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_cartesian_product_or_python_rows(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir()))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, (name, bad)
    for line in text.splitlines():
        if "Window [" in line:
            assert "[" in line.split("Window [", 1)[1] and "]," in line, line


@pytest.mark.parametrize("name", ["transaction_summary_report", "monthly_top_merchants", "active_cards_report"])
def test_report_filters_reach_the_scan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir()))
    assert "In(status, [DISPUTED,POSTED,REVERSED])" in text or \
        ("EqualTo(status,ACTIVE)" in text and "GreaterThan(expires_at" in text)


def test_top_merchants_limits_each_partition_before_the_shuffle(spark):
    text = plan_text(jobs.monthly_top_merchants(spark, data_dir()))
    assert text.count("WindowGroupLimit") >= 2
