"""Account statements: monthly closing, the lines behind it, money on hold, and installments still to be billed.

Transactions are first summed up per account and period, so an account with a large share of the history
brings no more than a row per period to later steps. Only the statement lines keep every transaction; their
running balance is summed up over range partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.columns import date_start, utc_date
from cardlake.functions.money import from_cents, to_cents
from cardlake.functions.sequence import running_total

LAST_MONTH = date(2025, 12, 1)
MONEY = "decimal(25,2)"
MOST_INSTALLMENTS = 24


def month(ts) -> Column:
    """The first day of an instant's UTC month."""
    return F.trunc(utc_date(ts), "MM")


def posted_through(transactions: DataFrame, through: date) -> DataFrame:
    """Posted transactions up to the end of the month of `through`, each once."""
    end = date_start(F.add_months(F.trunc(F.lit(through), "MM"), 1))
    return (transactions.filter((F.col("status") == "POSTED") & (F.col("authorized_at") < end))
            .select("transaction_id", "account_id", "authorized_at", "amount").dropDuplicates(["transaction_id"]))


def monthly_statements(transactions: DataFrame, accounts: DataFrame, through: date = LAST_MONTH) -> DataFrame:
    """One row per account and month, from the first month with a posted transaction up to that of `through`.

    Each month opens with the closing balance of the month before; months without transactions carry it
    on. Transactions of unknown accounts are left out.
    """
    amount, zero = F.col("amount"), F.lit(0).cast(MONEY)
    active = (posted_through(transactions, through).groupBy("account_id", month("authorized_at").alias("month"))
              .agg(F.sum(F.greatest(amount, F.lit(0))).cast(MONEY).alias("charges"), F.sum(F.least(amount, F.lit(0))).cast(MONEY).alias("credits"),
                   F.count(F.lit(1)).alias("transaction_count"))
              .join(accounts.select("account_id"), "account_id", "left_semi"))
    of_account = Window.partitionBy("account_id").orderBy("month")
    balance = F.sum(F.col("charges") + F.col("credits")).over(of_account.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.coalesce(F.add_months(F.lead("month").over(of_account), -1), F.trunc(F.lit(through), "MM"))
    months = active.select("*", balance.cast(MONEY).alias("closing_balance"), last.alias("last")).withColumn(
        "statement", F.explode(F.expr("sequence(month, last, interval 1 month)")))
    own = F.col("statement") == F.col("month")
    charges, credits = (F.when(own, F.col(c)).otherwise(zero) for c in ("charges", "credits"))
    return months.select("account_id", date_start("statement").alias("statement_month"),
                         (F.col("closing_balance") - charges - credits).cast(MONEY).alias("opening_balance"),
                         charges.alias("charges"), credits.alias("credits"), "closing_balance",
                         F.when(own, F.col("transaction_count")).otherwise(0).alias("transaction_count"))


def statement_lines(transactions: DataFrame, accounts: DataFrame, through: date = LAST_MONTH) -> DataFrame:
    """The transactions of each statement in time order, with the account's balance after each."""
    known = posted_through(transactions, through).join(accounts.select("account_id"), "account_id", "left_semi")
    lines = running_total(known, "account_id", ["authorized_at", "transaction_id"], "amount", "balance_after")
    return lines.select("account_id", date_start(month("authorized_at")).alias("statement_month"), "authorized_at", "transaction_id", "amount",
                        F.col("balance_after").cast(MONEY).alias("balance_after"))


def accounts_after_close(accounts: DataFrame, statements: DataFrame, through: date = LAST_MONTH) -> DataFrame:
    """card_accounts with the balance and date of the last close; accounts without a statement stay as they are."""
    closed = (statements.filter(F.col("statement_month") == date_start(F.trunc(F.lit(through), "MM")))
              .select("account_id", F.col("closing_balance").cast("decimal(15,2)").alias("_balance")))
    new = {"statement_balance": F.col("_balance"), "last_statement_date": F.when(F.col("_balance").isNotNull(), F.last_day(F.lit(through)))}
    return accounts.join(closed, "account_id", "left").select(*[F.coalesce(new[c], F.col(c)).alias(c) if c in new else F.col(c) for c in accounts.columns])


def account_holds_by_day(transactions: DataFrame) -> DataFrame:
    """Per account and UTC day: money newly held, money freed, and what is still held at the day's end.

    A transaction holds its amount from its authorization until it is posted or reversed, whichever is
    first. Days on which no hold begins or ends have no row.
    """
    end = F.least("posted_at", "reversed_at")  # nulls don't count
    holds = (transactions.filter(F.col("status").isin("AUTHORIZED", "POSTED", "REVERSED", "DISPUTED") & (end.isNull() | (end > F.col("authorized_at"))))
             .select("transaction_id", "account_id", "amount", utc_date("authorized_at").alias("begins"), utc_date(end).alias("ends"))
             .dropDuplicates(["transaction_id"]))
    zero = F.lit(0).cast("decimal(15,2)")
    moves = holds.select("account_id", F.explode(F.array(
        F.struct(F.col("begins").alias("hold_date"), F.col("amount").alias("placed"), zero.alias("released")),
        F.struct(F.col("ends").alias("hold_date"), zero.alias("placed"), F.col("amount").alias("released")))).alias("move"))
    days = (moves.select("account_id", "move.*").filter(F.col("hold_date").isNotNull()).groupBy("account_id", "hold_date")
            .agg(F.sum("placed").cast(MONEY).alias("placed"), F.sum("released").cast(MONEY).alias("released")))
    so_far = Window.partitionBy("account_id").orderBy("hold_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("held", F.sum(F.col("placed") - F.col("released")).over(so_far).cast(MONEY))


def pending_mismatches(accounts: DataFrame, holds: DataFrame) -> DataFrame:
    """card_accounts rows whose pending amount isn't what their holds leave, with that amount as `held`."""
    last = holds.groupBy("account_id").agg(F.max_by("held", "hold_date").alias("held"))
    return (accounts.join(last, "account_id", "left").withColumn("held", F.coalesce("held", F.lit(0).cast(MONEY)))
            .filter(~F.col("pending_amount").eqNullSafe(F.col("held"))).select(*accounts.columns, "held"))


def installment_schedule(transactions: DataFrame) -> DataFrame:
    """The monthly parts of settled installment purchases; cents that don't divide go to the first part."""
    n = F.col("installments").cast("int")
    bought = (transactions.filter((F.col("transaction_type") == "PURCHASE") & (F.col("status") == "POSTED") & (F.col("amount") > 0)
                                  & F.col("installments").between(2, MOST_INSTALLMENTS))
              .select("transaction_id", "account_id", "billing_currency", "installments", "authorized_at", to_cents("amount").alias("cents"))
              .dropDuplicates(["transaction_id"]))
    parts = bought.withColumn("installment_number", F.explode(F.sequence(F.lit(1), n)))
    left_over = F.when(F.col("installment_number") == 1, F.col("cents") % n).otherwise(0)
    return parts.select("transaction_id", "installment_number", "account_id", "billing_currency",
                        date_start(F.add_months(month("authorized_at"), F.col("installment_number") - 1)).alias("due_month"),
                        from_cents((F.col("cents") - F.col("cents") % n) / n + left_over).alias("amount"))


def installments_due(schedule: DataFrame) -> DataFrame:
    """What falls due per account, currency and month."""
    return schedule.groupBy("account_id", "billing_currency", "due_month").agg(F.sum("amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("installments"))
