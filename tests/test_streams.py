"""Each streaming job, once caught up with its input, equals its batch form."""

import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from cardlake.plans import jobs
from cardlake.sources.tables import Tables


def same(a, b, cols=None):
    ca, cb = Counter(rows_of(a, cols)), Counter(rows_of(b, cols))
    assert ca == cb, (list((ca - cb).elements())[:3], list((cb - ca).elements())[:3])


def test_stream_daily_spend_equals_batch(spark):
    base = data_dir()
    same(jobs.stream_daily_spend(spark, base), jobs.daily_spend(spark, base))


def test_stream_transaction_summary_equals_batch(spark):
    base = data_dir()
    batch = jobs.transaction_summary_report(spark, base)
    stream = jobs.stream_transaction_summary(spark, base)
    same(stream, batch, stream.columns)


def test_stream_guard_equals_batch(spark):
    base = data_dir()
    same(jobs.stream_transaction_guard(spark, base), jobs.transaction_guards(spark, base))


def test_stream_audit_log_equals_batch(spark):
    base = data_dir()
    stream = jobs.stream_audit_log(spark, base)
    same(stream, jobs.audit_cards(spark, base), [c for c in stream.columns if c not in ("ip_address", "session_id")])


def arriving(spark, name, folder, parts=3):
    """A request log delivered in several files, in arrival order."""
    log = Tables(spark, data_dir())[name]
    path = os.path.join(folder, f"{name}.parquet")
    edges = log.selectExpr("unix_micros(received_at) as t").approxQuantile("t", [n / parts for n in range(parts + 1)], 0.001)
    for n, (low, high) in enumerate(zip(edges, edges[1:])):
        micros = F.unix_micros("received_at")
        log.filter((micros >= low if n == 0 else micros > low) & (micros <= high)).coalesce(1).write.mode("append").parquet(path)
        time.sleep(1.1)  # the file source takes files in the order of their times
    return log
