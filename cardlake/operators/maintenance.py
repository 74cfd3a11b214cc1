"""Table maintenance: deduplicating extracts and logs, and deletes that respect references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.columns import json_image
from cardlake.operators.replay import first_arrivals


def dedupe_transactions(txns: DataFrame) -> DataFrame:
    """Per transaction_id: how many rows carry it and whether they are all equal (nulls equal).

    One aggregation: a row's full image is hashed, and the copies are identical when the
    group holds a single distinct image. Distinct images are counted exactly.
    """
    image = json_image(txns.columns)
    return (txns.select("transaction_id", image.alias("_img"))
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("copies"), (F.count_distinct("_img") == 1).alias("identical")))


def deduplicated_transactions(txns: DataFrame) -> DataFrame:
    """The history with one row per transaction_id (any one copy when copies differ)."""
    return txns.dropDuplicates(["transaction_id"])


def dedupe_auth_requests(auth_requests: DataFrame) -> DataFrame:
    """Per request_id: number of copies, first arrival, and requested_at and card of that copy."""
    first = first_arrivals(auth_requests.select("request_id", "received_at", "requested_at", "card_id"))
    copies = auth_requests.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies"))
    return (first.join(copies, "request_id")
            .select("request_id", "copies", F.col("received_at").alias("first_received_at"), "requested_at", "card_id"))


def deduplicated_auth_requests(auth_requests: DataFrame) -> DataFrame:
    """The request log with each request's first arrival only."""
    return first_arrivals(auth_requests).select(*auth_requests.columns)


def purge_cancelled_cards(cards: DataFrame, accounts: DataFrame, limits: DataFrame, designs: DataFrame,
                          txns: DataFrame) -> DataFrame:
    """Cancelled cards deleted with their dependent rows, unless transactions still refer to them.

    Referenced card and account keys are reduced to distinct keys first (map-side), so a
    card with a huge history is one key, not one task's worth of rows.
    """
    candidates = cards.filter(F.col("status") == "CANCELLED").select("card_id").distinct()
    used_cards = txns.select("card_id").distinct()
    used_accounts = txns.select("account_id").distinct()
    cand_accounts = accounts.select("account_id", "card_id").join(candidates, "card_id", "left_semi")
    blocked = (candidates.join(used_cards, "card_id", "left_semi")
               .unionByName(cand_accounts.join(used_accounts, "account_id", "left_semi").select("card_id"))
               .distinct().withColumn("_blocked", F.lit(True)))

    def per_card(df: DataFrame, name: str) -> DataFrame:
        return df.join(candidates, "card_id", "left_semi").groupBy("card_id").agg(F.count(F.lit(1)).alias(name))

    j = (candidates.join(blocked, "card_id", "left")
         .join(per_card(accounts, "a"), "card_id", "left")
         .join(per_card(limits, "l"), "card_id", "left")
         .join(per_card(designs, "d"), "card_id", "left"))
    deleted = F.col("_blocked").isNull()
    zero = F.lit(0).cast("bigint")

    def removed(c):
        return F.when(deleted, F.coalesce(F.col(c), zero)).otherwise(zero)

    return j.select("card_id", F.when(deleted, F.lit("DELETED")).otherwise(F.lit("BLOCKED")).alias("outcome"),
                    removed("a").alias("accounts_removed"), removed("l").alias("limits_removed"),
                    removed("d").alias("designs_removed"))


def restrict_delete_blocked(customers: DataFrame, cards: DataFrame, card_types: DataFrame, templates: DataFrame,
                            designs: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Proposed deletes refused by non-cascading references that still have children."""
    def blocked(parents: DataFrame, key: str, children: DataFrame, child_key: str, table: str, by: str) -> DataFrame:
        refs = children.select(F.col(child_key).alias(key)).distinct()
        return (parents.select(key).distinct().join(refs, key, "left_semi")
                .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("record_id"),
                        F.lit(by).alias("blocked_by")))

    closed = customers.filter(F.col("status") == "CLOSED")
    inactive_types = card_types.filter(~F.col("is_active"))
    inactive_templates = templates.filter(~F.col("is_active"))
    cancelled = cards.filter(F.col("status") == "CANCELLED")
    cancelled_accounts = accounts.select("account_id", "card_id").join(cancelled.select("card_id"), "card_id",
                                                                       "left_semi")
    used_accounts = txns.select("account_id").distinct()
    by_account = (cancelled_accounts.join(used_accounts, "account_id", "left_semi").select("card_id").distinct()
                  .select(F.lit("cards").alias("table_name"), F.col("card_id").alias("record_id"),
                          F.lit("card_transactions.account_id").alias("blocked_by")))
    return (blocked(closed, "customer_id", cards, "customer_id", "customers", "cards.customer_id")
            .unionByName(blocked(inactive_types, "card_type_id", cards, "card_type_id", "card_types",
                                 "cards.card_type_id"))
            .unionByName(blocked(inactive_templates, "template_id", designs, "template_id", "design_templates",
                                 "card_designs.template_id"))
            .unionByName(blocked(cancelled, "card_id", txns, "card_id", "cards", "card_transactions.card_id"))
            .unionByName(by_account))
