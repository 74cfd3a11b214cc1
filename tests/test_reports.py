import pytest

from cardlake import reference_sql
from cardlake.plans import jobs
from conftest import assert_same_rows, data_dir

REPORTS = [
    "transaction_summary_report", "customer_monthly_spend", "active_cards_by_product",
    "cards_expiring_by_month", "portfolio_exposure_by_income",
    "design_catalog_true_counts", "daily_spend", "monthly_top_merchants",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, sf):
    base = data_dir(sf) if sf != "odd" else data_dir("odd")
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, reference_sql.load(name), base)
