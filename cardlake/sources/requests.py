"""Typed loading of the raw request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardlake.functions.money import amount_valid, parse_amount
from cardlake.operators.replay import first_arrivals


def typed_load_auth_requests(auth_requests: DataFrame) -> DataFrame:
    """One row per distinct request: the text amount as decimal(15,2) and whether it converted.

    A null text stays null and counts as valid; nullness is a separate rule.
    """
    r = first_arrivals(auth_requests.select("request_id", "received_at", "amount"))
    return r.select("request_id", parse_amount("amount").alias("amount"), amount_valid("amount").alias("amount_valid"))
