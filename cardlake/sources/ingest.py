"""Ingest of the raw entity extracts.

Each extract is read once under its declared schema. Exact repeated rows are
collapsed by one aggregation that also counts them; every distinct row gets
the array of row rules it breaks (required, width, domain, range, cross-column
and derived-column drift). Rows breaking none are the clean snapshot, the
others are quarantined with their failed rules. Key, reference and
one-current-design breaches are reported in the violations count but do not
quarantine a row, since they depend on other rows.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import quality
from cardlake.sources import schemas
from cardlake.sources.tables import Tables, typed_with_failures

ROW_KINDS = ("required", "width", "enum", "range", "cross", "drift")
STATS_DDL = "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint, violations bigint"


def annotate(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows with `_copies` (how many raw rows they stand for) and `_failed` (rule names)."""
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    failed = quality.failed_rules(quality.row_rules(table, ROW_KINDS))
    if "_unconverted" in cols:
        failed = F.concat(F.transform("_unconverted", lambda x: F.concat(F.lit("type:"), x.column_name)), failed)
    return grouped.withColumn("_failed", failed)


def _received(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    return tables.with_failures(table) if isinstance(tables, Tables) else tables[table]


def table_violations(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """The (record, rule) pairs the data-quality report gives for one table."""
    frames = [quality.row_violations(tables[table], table, quality.ROW_RULE_KINDS, dedupe=False),
              quality.unique_violations(tables[table], table, dedupe=False),
              *quality.foreign_key_violations(tables, table)]
    if table == "card_designs":
        frames.append(quality.one_current_design_violations(tables[table]))
    return quality.union_all(frames).distinct()


def table_stats(table: str, annotated: DataFrame, violations: DataFrame) -> DataFrame:
    """One row of counts for a table, from its annotated rows and its part of the violations report."""
    zero = F.lit(0).cast("bigint")
    counts = annotated.select(F.col("_copies").cast("bigint").alias("rows_read"),
                              (F.size("_failed") == 0).cast("bigint").alias("rows_written"),
                              (F.size("_failed") > 0).cast("bigint").alias("rows_quarantined"), zero.alias("violations"))
    v = violations.select(zero.alias("rows_read"), zero.alias("rows_written"),
                          zero.alias("rows_quarantined"), F.lit(1).cast("bigint").alias("violations"))
    return (counts.unionByName(v).agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                        ("rows_read", "rows_written", "rows_quarantined", "violations")])
            .select(F.lit(table).alias("table_name"), "rows_read", "rows_written", "rows_quarantined", "violations"))


def ingest_card_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows read, written, quarantined and the violations reported."""
    return quality.union_all([table_stats(t, annotate(_received(tables, t), t), table_violations(tables, t)) for t in schemas.EXTRACT_TABLES])


def write_ingest(tables: Mapping[str, DataFrame], out: str) -> dict[str, str]:
    """Write the clean typed snapshot, the quarantine and the violations report of every table.

    The annotated rows of a table are written once, split by a partition column, so the
    extract is scanned once for all row rules; the snapshot and quarantine are the two halves.
    The statistics count the violations in the written report, so that they are looked for once.
    Returns the folder of each clean snapshot.
    """
    snapshots, stats = {}, []
    path = os.path.join(out, "violations.parquet")
    quality.data_quality_report(tables).write.mode("errorifexists").parquet(path)
    for t in schemas.EXTRACT_TABLES:
        staged = os.path.join(out, "staged", t)
        (annotate(_received(tables, t), t).withColumn("quarantined", F.size("_failed") > 0)
         .write.mode("errorifexists").partitionBy("quarantined").parquet(staged))
        a = tables[t].sparkSession.read.parquet(staged).withColumn("quarantined", F.col("quarantined").cast("boolean"))
        cols = tables[t].columns
        clean = os.path.join(out, "snapshot", f"{t}.parquet")
        a.filter(~F.col("quarantined")).select(*cols).write.mode("errorifexists").parquet(clean)
        (a.filter(F.col("quarantined")).select(*cols, F.col("_failed").alias("failed_rules"),
                                                    *(["_unconverted"] if "_unconverted" in a.columns else []))
         .write.mode("errorifexists").parquet(os.path.join(out, "quarantine", f"{t}.parquet")))
        snapshots[t] = clean
        found = a.sparkSession.read.parquet(path).filter(F.col("table_name") == t)
        stats.append(table_stats(t, a.select("_copies", "_failed"), found))
    quality.union_all(stats).write.mode("errorifexists").parquet(os.path.join(out, "ingest_stats.parquet"))
    return snapshots


def load_text_extracts(extracts: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Load extracts delivered as text; returns the values that aren't of their column's declared type.

    Every extract is read once and written once, to `<out>/<table>`: rows that convert fully under
    `complete=true`, the others under `complete=false` with the text of each failed column in `_unconverted`
    and null in its place. `loaded_extract` reads them back. The result has one row (table_name, record_id, column_name,
    raw_value) per value to repair, however often its row was delivered.
    """
    failed = []
    for table, extract in extracts.items():
        path = os.path.join(out, table)
        loaded = typed_with_failures(extract, table).withColumn("complete", F.size("_unconverted") == 0)
        loaded.write.mode("errorifexists").partitionBy("complete").parquet(path)
        key = schemas.key_column(table)
        received = F.filter("_unconverted", lambda x: x.column_name == key)
        failed.append(quarantined_extract(extract.sparkSession, out, table)
                      .select(F.lit(table).alias("table_name"), F.coalesce(quality.record_id(table), F.get(received, F.lit(0)).raw_value).alias("record_id"),
                              F.explode("_unconverted").alias("v"))
                      .select("table_name", "record_id", "v.column_name", "v.raw_value"))
    return quality.union_all(failed).distinct()


def _written(spark: SparkSession, out: str, table: str) -> DataFrame:
    declared = ", ".join(f"{name} {dtype}" for name, dtype in schemas.column_types(table))
    return spark.read.schema(f"{declared}, _unconverted array<struct<column_name:string,raw_value:string>>, complete boolean").parquet(os.path.join(out, table))


def loaded_extract(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rows of a table that `load_text_extracts` converted fully."""
    return _written(spark, out, table).filter("complete").drop("_unconverted", "complete")


def quarantined_extract(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The other rows, with the text received for each failed column in `_unconverted`."""
    return _written(spark, out, table).filter("not complete").drop("complete")
