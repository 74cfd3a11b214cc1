"""Cards over their declared limits, and merchants where stolen cards were probably copied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.columns import DAILY_SPEND_STATUSES, SETTLED_STATUSES, SPEND_TYPES, utc_date

#: Each limit with its period and the measure it bounds.
LIMITS = {
    "daily_purchase_limit": ("day", "purchases"),
    "monthly_purchase_limit": ("month", "purchases"),
    "daily_withdrawal_limit": ("day", "withdrawals"),
    "monthly_withdrawal_limit": ("month", "withdrawals"),
    "international_daily_limit": ("day", "abroad"),
    "contactless_limit": ("day", "largest_tap"),
}


def limit_breaches(transactions: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per stored limit and period in which a card's recorded spending was above it.

    One pass sums up the history per card and day for all limits at once; months add up these days. Stored
    limits count for the whole history, and a card without limits has no breach.
    """
    kind, amount = F.col("transaction_type"), F.col("amount")
    spent = (transactions.filter(F.col("status").isin(*DAILY_SPEND_STATUSES) & kind.isin(*SPEND_TYPES))
             .select("transaction_id", "card_id", "transaction_type", "amount", "is_international", "is_contactless", utc_date("authorized_at").alias("day"))
             .dropDuplicates(["transaction_id"]))
    days = spent.groupBy("card_id", "day").agg(
        F.sum(F.when(kind == "PURCHASE", amount)).alias("purchases"), F.sum(F.when(kind == "CASH_WITHDRAWAL", amount)).alias("withdrawals"),
        F.sum(F.when(F.col("is_international"), amount)).alias("abroad"), F.max(F.when(F.col("is_contactless"), amount)).alias("largest_tap"))
    periods = F.explode(F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("start")) for grain, start in (("day", F.col("day")), ("month", F.trunc("day", "MM")))]))
    used = (days.select("*", periods.alias("period")).groupBy("card_id", "period")
            .agg(*[F.sum(m).cast("decimal(25,2)").alias(m) for m in ("purchases", "withdrawals", "abroad")], F.max("largest_tap").cast("decimal(25,2)").alias("largest_tap")))
    checks = F.array(*[F.when(F.col("period.grain") == grain, F.struct(F.lit(name).alias("limit_name"), F.col(measure).alias("used_amount"),
                                                                        F.col(name).cast("decimal(12,2)").alias("limit_amount")))
                       for name, (grain, measure) in LIMITS.items()])
    return (used.join(limits.select("limit_id", "card_id", *LIMITS), "card_id").select("limit_id", "card_id", F.col("period.start").alias("period_start"), F.explode(checks).alias("c"))
            .filter("c.used_amount > c.limit_amount")
            .select("limit_id", "c.limit_name", "period_start", "card_id", "c.used_amount", "c.limit_amount"))


def compromised_merchants(transactions: DataFrame) -> DataFrame:
    """Merchants where cards were used before a payment at another merchant was disputed.

    A payment exposes its card if it is earlier than the card's last dispute elsewhere. That is the last of
    all its disputes, or the last at any other merchant if that one was here, so two disputes a card are enough.
    """
    counted = (transactions.filter(F.col("status").isin(*SETTLED_STATUSES) & F.col("merchant_id").isNotNull())
               .select("transaction_id", "card_id", "merchant_id", "status", "authorized_at").dropDuplicates(["transaction_id"]))
    disputed = counted.filter(F.col("status") == "DISPUTED").groupBy("card_id", "merchant_id").agg(F.max("authorized_at").alias("at"))
    place = F.row_number().over(Window.partitionBy("card_id").orderBy(F.desc("at"), "merchant_id"))
    last = (disputed.withColumn("n", place).filter(F.col("n") <= 2).groupBy("card_id")
            .agg(F.max(F.when(F.col("n") == 1, F.col("merchant_id"))).alias("last_merchant"), F.max(F.when(F.col("n") == 1, F.col("at"))).alias("last_at"),
                 F.max(F.when(F.col("n") == 2, F.col("at"))).alias("other_at")))
    elsewhere = F.when(F.col("merchant_id") == F.col("last_merchant"), F.col("other_at")).otherwise(F.col("last_at"))
    exposing = F.when(F.col("authorized_at") < elsewhere, F.col("authorized_at"))
    cards = counted.join(last, "card_id", "left").groupBy("merchant_id", "card_id").agg(F.min(exposing).alias("first"), F.max(exposing).alias("last"))
    return (cards.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("cards_seen"), F.count("first").alias("cards_exposed"),
                                             F.min("first").alias("first_exposed_at"), F.max("last").alias("last_exposed_at"))
            .filter(F.col("cards_exposed") > 0)
            .select("merchant_id", "cards_seen", "cards_exposed", (F.col("cards_exposed") / F.col("cards_seen")).alias("exposed_share"), "first_exposed_at", "last_exposed_at"))
