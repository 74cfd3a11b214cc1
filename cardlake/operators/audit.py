"""Audit log rows: old and new JSON images of changed rows.

Images are serialized before any join, so a missing side is a null image and
never '{}'. Null columns are left out of an image, and timestamps keep their
microseconds.

The log of a run joins the changes of all its commands in one order: by time, command, request, statement
and record. Numbering continues from the largest `log_id` so far.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.columns import JSON_TIME, json_image, utc_timestamp
from cardlake.functions.sequence import dense_sequence
from cardlake.operators import designs as dz
from cardlake.operators import issuance
from cardlake.operators.quality import union_all

AUDIT_COLUMNS = ["schema_name", "table_name", "operation", "record_id", "old_values", "new_values", "changed_by",
                 "changed_at"]
LOG_ORDER = ["changed_at", "command", "request_id", "statement", "record_id"]
COMMANDS = ("lifecycle", "design", "issuance")
DEFAULT_ACTOR = "SYSTEM"


def _log(df: DataFrame, schema: str, table: str, operation: Column, record: Column, old: Column, new: Column,
         by: Column, at: Column, *more: Column) -> DataFrame:
    return df.select(F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"),
                     operation.alias("operation"), record.cast("string").alias("record_id"),
                     old.alias("old_values"), new.alias("new_values"), by.alias("changed_by"), at.alias("changed_at"), *more)


def _statement(command: str, request_id: str, n: int) -> list[Column]:
    """What tells the place of a change in the log besides its time and record."""
    return [F.lit(COMMANDS.index(command)).alias("command"), F.col(request_id).alias("request_id"), F.lit(n).alias("statement")]


def snapshot_diff(before: DataFrame, after: DataFrame, key: str, schema: str, table: str,
                  actor: str = DEFAULT_ACTOR, at: datetime | str | None = None) -> DataFrame:
    """One audit row per key whose image differs between two snapshots.

    UPDATE when both images exist, DELETE when only the old one does, INSERT when only the new one
    does; identical rows give none. Images are compared as their JSON text, so nulls equal nulls.
    """
    cols = before.columns
    old = before.select(F.col(key).alias("_k"), json_image(cols).alias("old_values"))
    new = after.select(F.col(key).alias("_k"), json_image(cols).alias("new_values"))
    j = old.join(new, "_k", "full_outer").filter(~F.col("old_values").eqNullSafe(F.col("new_values")))
    op = (F.when(F.col("old_values").isNotNull() & F.col("new_values").isNotNull(), F.lit("UPDATE"))
          .when(F.col("old_values").isNotNull(), F.lit("DELETE")).otherwise(F.lit("INSERT")))
    when = utc_timestamp(at) if at is not None else F.current_timestamp()
    return _log(j, schema, table, op, F.col("_k"), F.col("old_values"), F.col("new_values"), F.lit(actor), when)


CUSTOMER_REVIEW_AT = datetime.fromisoformat("2026-01-15T00:00:00+00:00")


def customers_after_review(customers: DataFrame, at: datetime | str = CUSTOMER_REVIEW_AT) -> DataFrame:
    """Closed customers removed; pending KYC moved to IN_REVIEW and stamped."""
    pending = F.col("kyc_status") == "PENDING"
    return (customers.filter(~F.coalesce(F.col("status") == "CLOSED", F.lit(False)))
            .withColumn("updated_at", F.when(pending, utc_timestamp(at)).otherwise(F.col("updated_at")))
            .withColumn("kyc_status", F.when(pending, F.lit("IN_REVIEW")).otherwise(F.col("kyc_status")))
            .select(*customers.columns))


def audit_cards(cards: DataFrame, status_rows: DataFrame) -> DataFrame:
    """One UPDATE row per applied status move, with the card images before and after it."""
    return lifecycle_changes(cards, status_rows).select(*AUDIT_COLUMNS)


def lifecycle_changes(cards: DataFrame, status_rows: DataFrame) -> DataFrame:
    """`audit_cards` with its place in the log."""
    moves = status_rows.filter(F.col("outcome") == "APPLIED")
    stamped = {
        "status": ("previous_status", "new_status"), "activated_at": ("activated_before", "activated_after"),
        "cancelled_at": ("cancelled_before", "cancelled_after"),
        "cancellation_reason": ("reason_before", "reason_after"), "updated_at": ("updated_before", "updated_after"),
    }
    card_cols = cards.columns
    m = moves.select("card_id", "request_id", "requested_at", "initiated_by",
                     *[F.col(c).alias(f"_m_{c}") for pair in stamped.values() for c in pair])
    j = m.join(cards, "card_id")

    def image(side: int) -> Column:
        return json_image([F.col(f"_m_{stamped[c][side]}").alias(c) if c in stamped else F.col(c)
                           for c in card_cols])

    return _log(j, "card", "cards", F.lit("UPDATE"), F.col("card_id"), image(0), image(1), F.col("initiated_by"),
                F.col("requested_at"), *_statement("lifecycle", "request_id", 1))


def audit_card_designs(designs: DataFrame, decided: DataFrame, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Design audit of an assignment run: retirements (UPDATE) and new pending designs (INSERT)."""
    return design_changes(designs, decided, actor).select(*AUDIT_COLUMNS)


def design_changes(designs: DataFrame, decided: DataFrame, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """`audit_card_designs` with its place in the log: a request retires designs first, then adds its own."""
    cols = designs.columns
    first = dz.first_assignment_per_card(decided)
    retired_existing = designs.filter(F.col("is_current")).join(first, "card_id")

    def retired_image(df: DataFrame, at: str) -> Column:
        return json_image([F.lit(False).alias(c) if c == "is_current" else F.col(at).alias(c)
                           if c == "replaced_at" else F.col(c) for c in cols])

    existing = _log(retired_existing, "design", "card_designs", F.lit("UPDATE"), F.col("design_id"),
                    json_image(cols), retired_image(retired_existing, "first_assigned_at"), F.lit(actor),
                    F.col("first_assigned_at"), *_statement("design", "first_request_id", 1))
    inserted = (dz.new_design_rows(decided).withColumn("is_current", F.lit(True)).withColumn("replaced_at", F.lit(None).cast("timestamp"))
                .join(dz.assigned(decided).select("design_id", "request_id"), "design_id"))
    ins = _log(inserted, "design", "card_designs", F.lit("INSERT"), F.col("design_id"),
               F.lit(None).cast("string"), json_image(cols), F.lit(actor), F.col("assigned_at"), *_statement("design", "request_id", 2))
    replaced = (inserted.join(dz.assigned(decided).select(F.col("previous_design_id").alias("design_id"), F.col("request_id").alias("_retired_by"),
                                                         F.col("requested_at").alias("_retired_at")), "design_id"))
    upd = _log(replaced, "design", "card_designs", F.lit("UPDATE"), F.col("design_id"), json_image(cols),
               retired_image(replaced, "_retired_at"), F.lit(actor), F.col("_retired_at"), *_statement("design", "_retired_by", 1))
    return existing.unionByName(ins).unionByName(upd)


def issuance_changes(decided: DataFrame, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """The statements of each issued request: the card, its design if a template was given, and the link between them."""
    ids = decided.select("card_id", "request_id")
    cards, designs = (new(decided).join(ids, "card_id") for new in (issuance.new_cards, issuance.new_designs))
    of_card, of_design = ([c for c in df.columns if c != "request_id"] for df in (cards, designs))
    unlinked = json_image([F.lit(None).cast("string").alias(c) if c == "design_id" else F.col(c) for c in of_card])
    none, by, at = F.lit(None).cast("string"), F.lit(actor), F.col("created_at")
    linked = cards.filter(F.col("design_id").isNotNull())
    return union_all([
        _log(cards, "card", "cards", F.lit("INSERT"), F.col("card_id"), none, unlinked, by, at, *_statement("issuance", "request_id", 1)),
        _log(designs, "design", "card_designs", F.lit("INSERT"), F.col("design_id"), none, json_image(of_design), by, at, *_statement("issuance", "request_id", 2)),
        _log(linked, "card", "cards", F.lit("UPDATE"), F.col("card_id"), unlinked, json_image(of_card), by, at, *_statement("issuance", "request_id", 3))])


def audit_log(changes: list[DataFrame], start: int = 0) -> DataFrame:
    """One log of the changes of several commands, numbered from `start` + 1 without gaps."""
    none = F.lit(None).cast("string")
    return (dense_sequence(union_all(changes), LOG_ORDER, "log_id", start)
            .select("log_id", *AUDIT_COLUMNS, none.alias("ip_address"), none.alias("session_id")))


def last_log_id(log: DataFrame) -> int:
    return log.agg(F.max("log_id")).first()[0] or 0


def as_of(today: DataFrame, log: DataFrame, key: str, table: str, at: datetime | str) -> DataFrame:
    """A table as it stood at an instant, from today's rows and the audit log.

    A record changed since then is what the old image of its first later change says; one that was added since
    is left out, and one that was deleted since comes back. A change made exactly at the instant has happened.
    """
    later = (log.filter((F.col("table_name") == table) & (F.col("changed_at") > utc_timestamp(at))).groupBy(F.col("record_id").alias("_record"))
             .agg(F.min_by(F.struct("old_values"), F.struct("changed_at", "log_id")).alias("_first")))
    then = later.select("_record", F.from_json("_first.old_values", today.schema, JSON_TIME).alias("_then"))
    both = today.join(then, F.col(key).cast("string") == F.col("_record"), "full_outer")
    changed = F.col("_record").isNotNull()
    return both.filter(~changed | F.col("_then").isNotNull()).select(*[F.when(changed, F.col("_then").getField(c)).otherwise(today[c]).alias(c) for c in today.columns])
