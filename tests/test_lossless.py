"""Texts convert to a type only if the type holds exactly what they say."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.functions.lossless import converted, from_text
from cardlake.sources import ingest

CASES = {
    "decimal(15,2)": {"12.34": Decimal("12.34"), "12.3400": Decimal("12.34"), " -7 ": Decimal(-7), "+.5": None, "12.345": None, "12,34": None, "1e3": None,
                      "9999999999999.99": Decimal("9999999999999.99"), "10000000000000": None, "12.": None, "": None, "NaN": None},
    "smallint": {"12": 12, "-32768": -32768, "32768": None, "12.0": None, "1 2": None},
    "date": {"2025-10-31": date(2025, 10, 31), "2025-02": None, "2025": None, "2025-02-31": None, "2024-02-29": date(2024, 2, 29), "2025-2-1": None, "2025-10-31 08:15:00": None},
    "boolean": {"true": True, "FALSE": False, "1": None, "yes": None},
    "timestamp": {"2025-10-31 08:15:00.000000": "2025-10-31T08:15:00", "2025-10-31T08:15:00.25Z": "2025-10-31T08:15:00.25", "2025-10-31 08:15:00+02:00": "2025-10-31T06:15:00",
                  "2025-10-31": None, "2025-10-31 08:15": None, "2025-02-31 08:15:00": None, "2025-10-31 08:15:00.1234567": None, "2025-10-31 25:00:00": None},
    "string": {" as it is ": " as it is "},
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("dtype", CASES)
def test_texts(spark, dtype, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        value = from_text("text", dtype)
        got = dict(spark.createDataFrame([(t,) for t in [*CASES[dtype], None]], "text string").select("text", F.unix_micros(value) if dtype == "timestamp" else value).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = {t: round(datetime.fromisoformat(v).replace(tzinfo=timezone.utc).timestamp() * 1e6) if dtype == "timestamp" and v else v for t, v in CASES[dtype].items()}
    assert got == expected | {None: None}


def test_stored_values_of_another_type(spark):
    row = spark.sql("select cast(1.50 as decimal(9,4)) a, cast(1.505 as decimal(9,4)) b, 70000 c, 7L d")
    got = row.select(converted("a", "decimal(9,4)", "decimal(15,2)"), converted("b", "decimal(9,4)", "decimal(15,2)"), converted("c", "int", "smallint"),
                     converted("d", "bigint", "int"), converted("d", "bigint", "string"))
    assert tuple(got.first()) == (Decimal("1.50"), None, None, 7, "7")


def test_rows_to_repair_keep_their_text(spark, tmp_path):
    # made-up account rows: one sound, one with two typing errors that was delivered twice, one without a readable number
    names = "account_id string, card_id string, balance string, due_date string, updated_at string"
    wrong = ("b", "2", "12.345", "2025-02-31", "2025-01-01 00:00:00")
    rows = [("a", "1", "12.30", None, "2025-01-01 00:00:00"), wrong, wrong, ("c", "3", "x", "2025-03-01", None)]
    out = str(tmp_path / "loaded")
    found = ingest.load_text_extracts({"card_accounts": spark.createDataFrame(rows, names), "card_types": spark.createDataFrame([("x1", "Gold")], "card_type_id string, type_name string")}, out)
    assert sorted(map(tuple, found.collect())) == [("card_accounts", "b", "balance", "12.345"), ("card_accounts", "b", "due_date", "2025-02-31"),
                                                   ("card_accounts", "c", "balance", "x"), ("card_types", "x1", "card_type_id", "x1")]
    sound = ingest.loaded_extract(spark, out, "card_accounts").collect()
    assert [(r.account_id, r.balance, r.due_date, r.credit_limit) for r in sound] == [("a", Decimal("12.30"), None, None)]
    kept = ingest.quarantined_extract(spark, out, "card_accounts").collect()
    assert sorted((r.account_id, r.balance, r.due_date) for r in kept) == [("b", None, None), ("b", None, None), ("c", None, date(2025, 3, 1))]
