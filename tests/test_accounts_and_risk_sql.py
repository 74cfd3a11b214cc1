import pytest

from cardlake import reference_sql
from cardlake.plans import jobs
from conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["monthly_statements", "account_holds_by_day", "installment_schedule", "limit_breaches", "compromised_merchants", "product_offers", "card_print_file"])
def test_matches_reference_sql(spark, name, size):
    got = getattr(jobs, name)(spark, data_dir(size))
    assert size == "odd" or not got.isEmpty()
    assert_same_rows(got, reference_sql.load(name), data_dir(size))
