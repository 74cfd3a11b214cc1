"""Insert guards on incoming transaction rows.

Each distinct authorization request is treated as a raw transaction insert.
The three guards run in order and the first failure is reported; unknown
cards, missing limits and unreadable amounts trigger nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardlake.functions.columns import CREDIT_TYPES, SPEND_TYPES, first_failure
from cardlake.operators.replay import parsed_auth_requests

GUARD_NAMES = {51000: "guard_positive_amount", 51001: "guard_active_card", 51002: "guard_single_limit"}


def incoming_rows(auth_requests: DataFrame) -> DataFrame:
    """Distinct requests with a readable amount, defaults filled."""
    return parsed_auth_requests(auth_requests).filter(F.col("amount").isNotNull())


def _non_positive():
    return (F.col("amount") <= 0) & ~F.col("transaction_type").isin(*CREDIT_TYPES)


def _live_spend():
    return (F.col("status") != "DECLINED") & F.col("transaction_type").isin(*SPEND_TYPES)


def guard_positive_amount(rows: DataFrame) -> DataFrame:
    """Zero or negative amounts that are not refunds or reversals, declined rows included."""
    return rows.filter(_non_positive()).select("request_id", "card_id", "amount", F.lit(51000).alias("error_code"))


def guard_active_card(rows: DataFrame, cards: DataFrame) -> DataFrame:
    """Non-declined spend on a known card whose status is not ACTIVE."""
    card = cards.select("card_id", F.col("status").alias("card_status"))
    return (rows.filter(_live_spend()).join(card, "card_id")
            .filter(F.col("card_status") != "ACTIVE")
            .select("request_id", "card_id", "card_status", F.lit(51001).alias("error_code")))


def guard_single_limit(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Non-declined spend above the single-transaction limit of a limits row of the card."""
    lim = limits.select("card_id", "single_transaction_limit")
    return (rows.filter(_live_spend()).join(lim, "card_id")
            .filter(F.col("amount") > F.col("single_transaction_limit"))
            .select("request_id", "card_id", "amount", "single_transaction_limit", F.lit(51002).alias("error_code")))


def transaction_guards(rows: DataFrame, cards: DataFrame, limits: DataFrame) -> DataFrame:
    """First failing guard of each incoming row; passing rows give none."""
    return (tag_guard_failures(rows, cards, limits).filter(F.col("error_code").isNotNull())
            .select("request_id", "card_id", "error_code", "guard"))


def tag_guard_failures(rows: DataFrame, cards: DataFrame, limits: DataFrame) -> DataFrame:
    """Incoming rows with error_code and guard of their first failing guard, null when they pass.

    Card status and the strictest single limit are looked up with one left join
    each; a card with several limits rows fails when any of them is exceeded.
    """
    card = cards.select("card_id", F.col("status").alias("card_status"))
    lim = limits.groupBy("card_id").agg(F.min("single_transaction_limit").alias("min_single"))
    j = rows.join(card, "card_id", "left").join(lim, "card_id", "left")
    code = first_failure([
        (_non_positive(), 51000),
        (_live_spend() & F.col("card_status").isNotNull() & (F.col("card_status") != "ACTIVE"), 51001),
        (_live_spend() & (F.col("amount") > F.col("min_single")), 51002),
    ])
    guard = F.element_at(F.create_map(*[x for k, v in GUARD_NAMES.items() for x in (F.lit(k), F.lit(v))]), code)
    return (j.withColumn("error_code", code.cast("int")).withColumn("guard", guard)
            .drop("card_status", "min_single"))


class RefusedRows(Exception):
    """A batch that had to be free of guard failures had some."""


def write_guarded(rows: DataFrame, cards: DataFrame, limits: DataFrame, out: str, strict: bool = False) -> int:
    """Write incoming rows to `<out>/passed=true` and failing ones, with code and guard, to `<out>/passed=false`.

    Failures are counted while writing, and returned. A `strict` batch with any raises RefusedRows instead; its rows
    must not be taken over then.
    """
    seen = Observation()
    tagged = tag_guard_failures(rows, cards, limits).withColumn("passed", F.col("error_code").isNull())
    tagged.observe(seen, F.count_if(~F.col("passed")).alias("failed")).write.mode("errorifexists").partitionBy("passed").parquet(out)
    failed = seen.get["failed"]
    if strict and failed:
        raise RefusedRows(f"{failed} rows break a transaction guard; see {out}/passed=false")
    return failed
