"""Daily deliveries of transactions, loaded into a stored history that never has to be rewritten.

The history is partitioned by the month of the authorization, so late arrivals land in their own month and
a delivery is only compared with the months it has rows in: copies of a transaction are equal in all columns. What
breaks a rule is kept beside the history with the names of the rules, and counts as judged like the rest.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.columns import utc_date
from cardlake.operators.quality import failed_rules, row_rules
from cardlake.sources import schemas

RULES = ("required", "width", "enum", "range")


def _stored(spark: SparkSession, store: str) -> DataFrame:
    declared = ", ".join(f"{name} {dtype}" for name, dtype in schemas.column_types("card_transactions"))
    schema = f"{declared}, load_date date, failed_rules array<string>, refused boolean, month date, run string"
    try:
        return spark.read.schema(schema).parquet(store)
    except AnalysisException:  # nothing has been loaded yet
        return spark.createDataFrame([], schema)


def loaded_transactions(spark: SparkSession, store: str) -> DataFrame:
    """The stored history."""
    return _stored(spark, store).filter("not refused").select(*[name for name, _ in schemas.column_types("card_transactions")])


def refused_transactions(spark: SparkSession, store: str) -> DataFrame:
    """The refused rows with the rules they broke."""
    return _stored(spark, store).filter("refused").drop("refused", "month", "run")


def load_deliveries(rows: DataFrame, cards: DataFrame, accounts: DataFrame, store: str) -> DataFrame:
    """Append the sound rows of one or more days' deliveries to the history in `store`; returns counts per day.

    A row belongs to the delivery of the UTC day it was created on. Of rows that share a transaction_id the
    first is judged, in this run or an earlier one, and all others are repeats; so loading a day again appends nothing.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    columns = rows.columns
    rows = rows.withColumn("load_date", utc_date("created_at"))
    months = [r[0] for r in rows.select(F.trunc(utc_date("authorized_at"), "MM")).distinct().collect()]
    known = _stored(spark, store).filter(F.col("month").isin([m for m in months if m]) | F.col("month").isNull()).select("transaction_id").distinct()
    first = (rows.groupBy("transaction_id").agg(F.min_by(F.struct("load_date", *[c for c in columns if c != "transaction_id"]), "load_date").alias("r"))
             .select("transaction_id", "r.*").join(known, "transaction_id", "left_anti"))
    judged = (first.join(cards.select("card_id", F.lit(True).alias("_card")), "card_id", "left")
              .join(accounts.select("account_id", F.lit(True).alias("_account")), "account_id", "left"))
    orphan = [(f"fk:{key}", F.col(key).isNotNull() & F.col(found).isNull()) for key, found in (("card_id", "_card"), ("account_id", "_account"))]
    (judged.withColumn("failed_rules", failed_rules(row_rules("card_transactions", RULES) + orphan))
     .select(*columns, "load_date", "failed_rules", (F.size("failed_rules") > 0).alias("refused"), F.trunc(utc_date("authorized_at"), "MM").alias("month"), F.lit(run).alias("run"))
     .write.mode("append").partitionBy("refused", "month", "run").parquet(store))

    late = ~F.col("refused") & (F.col("month") < F.trunc("load_date", "MM"))
    counts = (_stored(spark, store).filter(F.col("run") == run).groupBy("load_date")
              .agg(F.count(F.lit(1)).alias("judged"), F.count_if("refused").alias("rows_refused"), F.count_if(late).alias("rows_late")))
    received = rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows_received"))
    judged, refused, late = (F.coalesce(c, F.lit(0)) for c in ("judged", "rows_refused", "rows_late"))
    return received.join(counts, "load_date", "left").select(
        "load_date", "rows_received", (F.col("rows_received") - judged).alias("rows_repeated"), refused.alias("rows_refused"),
        (judged - refused).alias("rows_appended"), late.alias("rows_late"))
