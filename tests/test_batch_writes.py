"""Command jobs that write snapshots: counts of what they write agree with the operators."""

import os
import tempfile

from pyspark.sql import functions as F

from cardlake.operators import maintenance
from cardlake.plans import batch
from cardlake.sources.tables import Tables, table_path
from conftest import data_dir


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_nightly_batch_manifest(spark):
    base = data_dir("sf0.001")
    out = _out()
    manifest = {r["output"]: r["rows"] for r in batch.nightly_card_batch(spark, base, out).collect()}
    ingest = spark.read.parquet(os.path.join(out, "ingest", "ingest_stats.parquet"))
    written = {r["table_name"]: r["rows_written"] for r in ingest.collect()}
    decided = manifest["steps/decisions"]
    raw = Tables(spark, base)
    n_auth = raw["auth_requests"].select("request_id").distinct().count()
    n_status = raw["card_requests"].filter(F.col("kind").isin("STATUS", "BLOCK")).count()
    assert decided == n_auth + n_status
    recorded = spark.read.parquet(table_path(out, "steps/decisions")).filter(
        (F.col("kind") == 1) & (F.col("outcome") != "REJECTED")).count()
    assert manifest["card_transactions"] == written["card_transactions"] + recorded
    issued = spark.read.parquet(table_path(out, "steps/issuance_decisions")).filter(F.col("outcome") == "ISSUED").count()
    assert manifest["cards"] == written["cards"] + issued
    history = spark.read.parquet(table_path(out, "card_status_history"))
    ids = sorted(r["history_id"] for r in history.select("history_id").collect())
    moves = spark.read.parquet(table_path(out, "steps/status_changes")).filter("outcome = 'APPLIED'").count()
    assert ids == list(range(1, moves + issued + 1))
    assert manifest["request_ledger"] == n_auth + raw["card_requests"].count() + raw["issue_requests"].count()


def test_purge_and_dedupe_writes(spark):
    base = data_dir("sf0.01")
    out = _out()
    verdicts = batch.write_purge(spark, base, out)
    t = Tables(spark, base)
    deleted = verdicts.filter(F.col("outcome") == "DELETED")
    removed = deleted.agg(F.sum("accounts_removed")).first()[0] or 0
    assert spark.read.parquet(table_path(out, "card_accounts")).count() == t["card_accounts"].count() - removed
    assert spark.read.parquet(table_path(out, "cards")).count() == t["cards"].count() - deleted.count()
    out2 = _out()
    batch.write_deduplicated(spark, base, out2)
    deduped = spark.read.parquet(table_path(out2, "card_transactions"))
    assert deduped.count() == maintenance.dedupe_transactions(t["card_transactions"]).count()
    assert deduped.select("transaction_id").distinct().count() == deduped.count()


def test_repaired_designs_have_one_current_per_card(spark):
    base = data_dir("sf0.01")
    out = _out()
    batch.write_repaired_designs(spark, base, out)
    repaired = spark.read.parquet(table_path(out, "card_designs"))
    dup = repaired.filter("is_current").groupBy("card_id").count().filter("count > 1").count()
    assert dup == 0
