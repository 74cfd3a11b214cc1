"""Command jobs that write their results as new table snapshots.

A run writes into a fresh output folder: every table gets one complete snapshot
(`<table>.parquet`), whether the run changed it or not, so the folder is what the
next night starts from. Each command's decisions are written once, under `steps`,
and read back before tables are derived from them.

The outcome of every request, rejections included, goes to the `request_ledger`. Requests
that it holds are left out before anything is decided, so running the same requests
again changes no table.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.sequence import dense_sequence
from cardlake.operators import audit, authorization, card_production, designs, issuance, lifecycle, maintenance, reports, statements
from cardlake.operators import replay as rp
from cardlake.session import new_work_dir
from cardlake.sources import ingest, schemas
from cardlake.sources.stored_table import StoredTable
from cardlake.sources.tables import Tables, table_path

LEDGER = "command string, request_id bigint, outcome string, source string, error_code int"
#: Tables that only commands write: an extract folder doesn't have them.
KEPT = {"request_ledger": LEDGER, **{t: ", ".join(f"{name} {dtype}" for name, dtype in schemas.column_types(t)) for t in ("audit_log", "card_status_history")}}


class Output:
    """A run's output folder; every table written is recorded with its row count."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.written = spark, root, []

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def write(self, step: str, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(self.path(name))
        back = self.spark.read.parquet(self.path(name))
        self.written.append((step, name))
        return back

    def manifest(self) -> DataFrame:
        frames = [self.spark.read.parquet(self.path(n)).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(s).alias("step"), F.lit(n).alias("output"), "rows") for s, n in self.written]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def rejected_rows(verdicts: DataFrame) -> DataFrame:
    return (verdicts.filter(F.col("outcome") == "REJECTED")
            .select("request_id", "source", F.col("error_code").cast("int"),
                    F.concat_ws(" ", F.lit("rejected by"), F.coalesce("source", F.lit("rule")),
                                F.coalesce(F.col("error_code").cast("string"), F.lit(""))).alias("message")))


def outcomes(command: str, verdicts: DataFrame) -> DataFrame:
    """The ledger rows of a command's decided requests."""
    return verdicts.select(F.lit(command).alias("command"), "request_id", "outcome", "source", F.col("error_code").cast("int").alias("error_code"))


def undecided(requests: DataFrame, ledger: DataFrame, command: str) -> DataFrame:
    """Requests without an outcome of the command yet."""
    return requests.join(ledger.filter(F.col("command") == command).select("request_id"), "request_id", "left_anti").select(*requests.columns)


def history_rows(status_rows: DataFrame, issued: DataFrame, start: int = 0) -> DataFrame:
    """The ledger rows of applied moves and of issued cards, numbered together from `start` + 1."""
    moves = lifecycle.applied_moves(status_rows).select(
        "request_id", "card_id", "previous_status", "new_status", "reason", "initiated_by", "operator_id",
        "channel", F.lit(None).cast("string").alias("ip_address"), F.col("requested_at").alias("changed_at"),
        F.lit(0).alias("_src"))
    moves = moves.unionByName(issuance.new_history(issued).drop("requested_at").withColumn("_src", F.lit(1)))
    return (dense_sequence(moves, ["changed_at", "_src", "request_id"], "history_id", start)
            .select(*[c.name for c in schemas.columns("card_status_history")]))


class Night:
    """One night's run: the tables it starts from, the steps' decisions, and the new snapshots."""

    def __init__(self, tables: Tables, out: Output):
        self.before, self.tables, self.out = tables, tables, out
        self.changes: list[DataFrame] = []
        self.decided: list[DataFrame] = []

    def step(self, step: str, name: str, df: DataFrame) -> DataFrame:
        return self.out.write(step, os.path.join("steps", name), df)

    def replace(self, **tables: DataFrame) -> None:
        self.tables = self.tables.with_tables(**tables)

    def requests(self, table: str, command: str) -> DataFrame:
        return undecided(self.before[table], self.before["request_ledger"], command)

    def run_timeline(self) -> None:
        """Status changes, blocks and authorizations, replayed together per card."""
        t = self.tables
        auth = self.requests("auth_requests", "authorization")
        changes = self.requests("card_requests", "lifecycle").filter(F.col("kind") != "DESIGN")
        decided = self.step("timeline", "decisions", authorization.decide(
            auth, t["cards"], t["card_accounts"], t["card_limits"], t["card_transactions"], changes))
        verdicts, parsed = authorization.decisions(decided), rp.parsed_auth_requests(auth)
        self.moves = self.step("timeline", "status_changes", lifecycle.decided_status_rows(decided, rp.status_requests(changes)))
        self.step("timeline", "rejected_authorizations", rejected_rows(verdicts))
        self.step("timeline", "rejected_status_changes", rejected_rows(self.moves))
        self.decided += [outcomes("authorization", verdicts), outcomes("lifecycle", self.moves)]
        self.changes.append(audit.lifecycle_changes(t["cards"], self.moves))
        balances = authorization.apply_balances(t["card_accounts"], authorization.accepted_amounts(verdicts, parsed)).drop("card_id")
        kept = [c for c in t["card_accounts"].columns if c == "account_id" or c not in balances.columns]
        accounts = t["card_accounts"].select(*kept).join(balances, "account_id").select(*t["card_accounts"].columns)
        new = authorization.new_transactions(verdicts, parsed)
        self.replace(cards=lifecycle.upsert_cards_snapshot(t["cards"], self.moves), card_accounts=accounts,
                     card_transactions=t["card_transactions"].unionByName(new))

    def run_issuance(self) -> None:
        t = self.tables
        self.issued = decided = self.step("issuance", "issuance_decisions", issuance.decide_issuance(
            self.requests("issue_requests", "issuance"), t["customers"], t["card_types"], t["design_templates"]))
        self.step("issuance", "rejected_issuance", rejected_rows(decided))
        self.decided.append(outcomes("issuance", decided))
        self.changes.append(audit.issuance_changes(decided))
        self.replace(cards=t["cards"].unionByName(issuance.new_cards(decided)), card_accounts=t["card_accounts"].unionByName(issuance.new_accounts(decided)),
                     card_limits=t["card_limits"].unionByName(issuance.new_limits(decided)),
                     card_designs=t["card_designs"].unionByName(issuance.new_designs(decided)))

    def run_designs(self) -> None:
        t = self.tables
        decided = self.step("designs", "design_decisions", designs.decide_assignments(
            self.requests("card_requests", "design").filter(F.col("kind") == "DESIGN"), t["cards"], t["card_types"], t["design_templates"]))
        self.step("designs", "rejected_designs", rejected_rows(decided))
        self.decided.append(outcomes("design", decided))
        self.changes.append(audit.design_changes(t["card_designs"], decided))
        counts = designs.template_download_counts(t["design_templates"], decided)
        templates = t["design_templates"].drop("download_count", "updated_at").join(counts, "template_id").select(*t["design_templates"].columns)
        self.replace(card_designs=designs.designs_snapshot(t["card_designs"], decided), design_templates=templates)

    def write_tables(self) -> Tables:
        """One snapshot per table, the logs continued; returns them as the next run will find them."""
        before = self.before
        last_id = before["card_status_history"].agg(F.max("history_id")).first()[0] or 0
        self.replace(card_status_history=before["card_status_history"].unionByName(history_rows(self.moves, self.issued, last_id)),
                     audit_log=before["audit_log"].unionByName(audit.audit_log(self.changes, audit.last_log_id(before["audit_log"]))),
                     request_ledger=before["request_ledger"].unionByName(ingest.quality.union_all(self.decided)))
        for name in (*schemas.EXTRACT_TABLES, *KEPT):
            self.replace(**{name: self.out.write("tables", name, self.tables[name])})
        return self.tables


def write_reports(t: Tables, out: Output) -> None:
    out.write("reports", "transaction_summary_report", reports.transaction_summary_report(
        t["card_transactions"], t["cards"], t["card_types"]))
    out.write("reports", "active_cards_report", reports.active_cards_report(
        t["cards"], t["card_types"], t["card_accounts"], t["card_designs"], t["design_templates"]))
    out.write("reports", "customer_portfolio_report", reports.customer_portfolio_report(
        t["customers"], t["cards"], t["card_types"], t["card_accounts"]))
    out.write("reports", "design_catalog_report", reports.design_catalog_report(
        t["design_templates"], t["design_assets"], t["card_designs"]))


def nightly_card_batch(spark: SparkSession, base: str, out_dir: str | None = None, previous: str | None = None) -> DataFrame:
    """Lifecycle, authorization, issuance, designs and reports over the request logs in `base`.

    The run starts from the output folder of the `previous` one, or without it from the extracts in `base`,
    which are ingested first. Requests decided in an earlier run are skipped. Returns the run's manifest: one row
    per table written with its row count.
    """
    root = out_dir or new_work_dir(spark, "nightly_card_batch")
    requests = {name: Tables(spark, base)[name] for name in schemas.REQUEST_COLUMNS}
    if previous:
        start = Tables(spark, previous).with_tables(**requests, **{name: spark.read.schema(ddl).parquet(table_path(previous, name)) for name, ddl in KEPT.items()})
    else:
        ingest.write_ingest(Tables(spark, base), os.path.join(root, "ingest"))
        clean = Tables(spark, os.path.join(root, "ingest", "snapshot"))
        start = clean.with_tables(**requests, **{name: spark.createDataFrame([], ddl) for name, ddl in KEPT.items()})
    out = Output(spark, root)
    night = Night(start, out)
    night.run_timeline()
    night.run_issuance()
    night.run_designs()
    write_reports(night.write_tables(), out)
    return out.manifest()


def write_month_close(spark: SparkSession, base: str, out_dir: str, through: date = statements.LAST_MONTH) -> DataFrame:
    """Statements and their lines, and the accounts with the balance of the last close."""
    t = Tables(spark, base)
    out = Output(spark, out_dir)
    closed = out.write("close", "monthly_statements", statements.monthly_statements(t["card_transactions"], t["card_accounts"], through))
    out.write("close", "statement_lines", statements.statement_lines(t["card_transactions"], t["card_accounts"], through))
    out.write("close", "card_accounts", statements.accounts_after_close(t["card_accounts"], closed, through))
    return closed


def write_billing_checks(spark: SparkSession, base: str, out_dir: str) -> None:
    """Installments with what falls due per month, holds per day, and accounts whose pending amount differs from them."""
    t = Tables(spark, base)
    out = Output(spark, out_dir)
    schedule = out.write("billing", "installment_schedule", statements.installment_schedule(t["card_transactions"]))
    out.write("billing", "installments_due", statements.installments_due(schedule))
    holds = out.write("billing", "account_holds_by_day", statements.account_holds_by_day(t["card_transactions"]))
    out.write("billing", "pending_mismatches", statements.pending_mismatches(t["card_accounts"], holds))


def write_print_file(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """The cards ready for printing, and those that must wait with the reason."""
    t = Tables(spark, base)
    out = Output(spark, out_dir)
    judged = card_production.card_print_file(t["cards"], t["card_designs"], t["design_templates"], t["design_assets"])
    judged.write.mode("errorifexists").partitionBy("outcome").parquet(out.path("card_print_file"))
    return spark.read.parquet(out.path("card_print_file"))


def write_deduplicated(spark: SparkSession, base: str, out_dir: str) -> None:
    """Deduplicated transaction history and authorization request log."""
    t = Tables(spark, base)
    out = Output(spark, out_dir)
    out.write("dedupe", "card_transactions", maintenance.deduplicated_transactions(t["card_transactions"]))
    out.write("dedupe", "auth_requests", maintenance.deduplicated_auth_requests(t["auth_requests"]))


def write_purge(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """New cards, accounts, limits and designs snapshots without the purged cards' rows."""
    t = Tables(spark, base)
    out = Output(spark, out_dir)
    verdicts = out.write("purge", "purge_decisions", maintenance.purge_cancelled_cards(
        t["cards"], t["card_accounts"], t["card_limits"], t["card_designs"], t["card_transactions"]))
    gone = verdicts.filter(F.col("outcome") == "DELETED").select("card_id")
    for name in ("cards", "card_accounts", "card_limits", "card_designs"):
        out.write("purge", name, t[name].join(gone, "card_id", "left_anti"))
    return verdicts


def write_repaired_designs(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    t = Tables(spark, base)
    out = Output(spark, out_dir)
    retired = out.write("repair", "retired_designs", designs.single_current_design(t["card_designs"]))
    out.write("repair", "card_designs", designs.repaired_designs(t["card_designs"], retired))
    return retired


def write_card_changes(spark: SparkSession, base: str, store: str) -> StoredTable:
    """Apply the status and block requests in `base` to the cards kept in `store`, writing only the cards that changed.

    The first run stores the cards of `base`.
    """
    t = Tables(spark, base)
    cards = StoredTable(spark, store, "card_id", ", ".join(f"{name} {dtype}" for name, dtype in schemas.column_types("cards")))
    if not cards.commits():
        cards.create(t["cards"])
    before = cards.read()
    moves = lifecycle.update_card_status(t["card_requests"], before)
    moved = lifecycle.applied_moves(moves).select("card_id").distinct()
    cards.upsert(lifecycle.upsert_cards_snapshot(before.join(moved, "card_id", "left_semi"), moves))
    cards.compact()
    return cards
