"""A second run over the same requests, values that don't convert, and other local time zones."""

import os
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from cardlake.functions.sequence import neighbors
from cardlake.plans import batch, jobs
from cardlake.sources import ingest, schemas
from cardlake.sources.tables import Tables, table_path
from conftest import data_dir


def test_the_next_night_skips_decided_requests_and_continues_the_logs(spark, tmp_path):
    base, first, again, later = data_dir("sf0.001"), *(str(tmp_path / n) for n in ("first", "again", "later"))
    batch.nightly_card_batch(spark, base, first)
    tables = (*schemas.EXTRACT_TABLES, *batch.KEPT)
    ledger = spark.read.parquet(table_path(first, "request_ledger"))
    assert {"AUTHORIZED", "DECLINED", "REJECTED", "APPLIED", "NO_OP", "ISSUED", "ASSIGNED"} <= {r.outcome for r in ledger.select("outcome").distinct().collect()}
    batch.nightly_card_batch(spark, base, again, previous=first)
    for name in tables:
        before, after = (spark.read.parquet(table_path(folder, name)) for folder in (first, again))
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty(), name

    # a made-up second night: the same logs, in which one card now asks to be cancelled
    next_base = str(tmp_path / "requests")
    card = spark.read.parquet(table_path(first, "cards")).filter("status = 'ACTIVE'").agg(F.min("card_id")).first()[0]
    for name in schemas.REQUEST_COLUMNS:
        log = spark.read.parquet(table_path(base, name))
        if name == "card_requests":
            one = log.filter("kind = 'STATUS'").limit(1).withColumns({"request_id": F.lit(10**9).cast("long"), "card_id": F.lit(card), "new_status": F.lit("CANCELLED"),
                                                                      "initiated_by": F.lit("SUPPORT"), "channel": F.lit("APP"), "requested_at": F.to_timestamp(F.lit("2026-03-01"))})
            log = log.unionByName(one)
        log.write.parquet(table_path(next_base, name))
    batch.nightly_card_batch(spark, next_base, later, previous=again)
    logs = [[spark.read.parquet(table_path(folder, name)) for folder in (again, later)] for name in ("audit_log", "card_status_history")]
    for (before, after), key in zip(logs, ("log_id", "history_id")):
        added = after.exceptAll(before).collect()
        assert [r[key] for r in added] == [before.count() + 1]
    assert spark.read.parquet(table_path(later, "cards")).filter((F.col("card_id") == card) & (F.col("status") == "CANCELLED")).count() == 1


def test_each_change_starts_from_the_image_the_last_one_left(spark):
    rows = sorted(jobs.audit_log(spark, data_dir("sf0.01")).collect(), key=lambda r: r.log_id)
    assert [r.log_id for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.changed_at <= b.changed_at for a, b in zip(rows, rows[1:]))
    images = {}
    for r in rows:
        assert r.record_id not in images or r.old_values == images[r.record_id]
        images[r.record_id] = r.new_values
    assert {(r.table_name, r.operation) for r in rows} == {("cards", "INSERT"), ("cards", "UPDATE"), ("card_designs", "INSERT"), ("card_designs", "UPDATE")}


def test_values_that_do_not_convert_are_quarantined_with_their_text(spark, tmp_path):
    base = str(tmp_path / "raw")
    for name in ingest.schemas.EXTRACT_TABLES:
        table = spark.read.parquet(table_path(data_dir("sf0.001"), name))
        if name == "customers":  # a made-up typing error in one customer's score
            one = table.agg(F.min("customer_id")).first()[0]
            table = table.withColumn("credit_score", F.when(F.col("customer_id") == one, "7x0").otherwise(F.col("credit_score").cast("string")))
        table.write.parquet(table_path(base, name))
    out = str(tmp_path / "out")
    ingest.write_ingest(Tables(spark, base), out)
    kept = spark.read.parquet(os.path.join(out, "quarantine", "customers.parquet")).filter(F.array_contains("failed_rules", "type:credit_score"))
    assert [(r.customer_id, r._unconverted[0].raw_value) for r in kept.collect()] == [(one, "7x0")]
    assert spark.read.parquet(os.path.join(out, "snapshot", "customers.parquet")).filter(F.col("customer_id") == one).isEmpty()


def test_neighbors_do_not_depend_on_the_local_time_zone(spark, monkeypatch):
    start = datetime(2025, 11, 2, 4, 0, tzinfo=timezone.utc)  # New York sets its clocks back at 06:00
    rows = [("card", start + timedelta(minutes=15 * k)) for k in range(24)]
    at = F.timestamp_micros(F.col("us")).alias("at")
    df = spark.createDataFrame([(c, int(t.timestamp()) * 1_000_000) for c, t in rows], "card string, us long").select("card", at)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        found = neighbors(df, "card", ["at"], {"at": "next_at"}, {}).select(F.unix_micros("at"), F.unix_micros("next_at")).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    times = [int(t.timestamp()) * 1_000_000 for _, t in rows]
    assert sorted(map(tuple, found)) == list(zip(times, [*times[1:], None]))


def test_ingest_looks_for_violations_once_and_counts_what_it_wrote(spark, tmp_path, monkeypatch):
    base, out = str(tmp_path / "raw"), str(tmp_path / "out")
    for name in ingest.schemas.EXTRACT_TABLES:
        table = spark.read.parquet(table_path(data_dir("sf0.001"), name))
        if name == "customers":  # made-up faults: ten rows delivered again, one key with two versions, and rows without a key
            few = table.orderBy("customer_id").limit(10)
            lost = few.withColumn("customer_id", F.lit(None).cast("string"))
            table = table.unionByName(few).unionByName(few.limit(1).withColumn("first_name", F.lit("Other"))).unionByName(lost).unionByName(lost)
        table.write.parquet(table_path(base, name))
    tables = Tables(spark, base)
    expected, searched = ingest.ingest_card_tables(tables), []
    search = ingest.quality.unique_violations
    monkeypatch.setattr(ingest.quality, "unique_violations", lambda df, table, **how: searched.append(table) or search(df, table, **how))
    ingest.write_ingest(tables, out)
    assert sorted(searched) == sorted(ingest.schemas.EXTRACT_TABLES)
    stats = spark.read.parquet(os.path.join(out, "ingest_stats.parquet"))
    assert stats.dtypes == expected.dtypes
    assert sorted(stats.collect()) == sorted(expected.collect())
    written = [spark.read.parquet(os.path.join(out, part, "customers.parquet")).select(tables["customers"].columns) for part in ("snapshot", "quarantine")]
    rows = written[0].unionByName(written[1])
    assert rows.exceptAll(tables["customers"].distinct()).isEmpty() and tables["customers"].distinct().exceptAll(rows).isEmpty()
