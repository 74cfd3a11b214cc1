"""Calendar days and months are UTC whatever the session time zone."""

import pytest
from pyspark.sql import functions as F

from cardlake.plans import jobs
from conftest import data_dir


@pytest.mark.parametrize("name", ["daily_spend", "transaction_summary_report", "audit_cards",
                                  "cards_expiring_by_month", "decline_summary_by_day"])
def test_results_do_not_depend_on_session_time_zone(spark, name):
    def snapshot():
        df = getattr(jobs, name)(spark, data_dir())
        return sorted(r[0] for r in df.select(F.to_json(F.struct("*"), {"timeZone": "UTC"})).collect())

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
