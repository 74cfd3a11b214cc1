"""Generic table maintenance under the declared schema.

These are the building blocks the commands use when they write: filling
omitted columns with declared defaults, deriving stored columns, generating
keys, appending rows that pass the declared rules, keyed updates, and deletes
that cascade along the declared references. All are set-based DataFrame
operations; nothing is looked up row by row.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.columns import expiry_instant, full_name, last_four, stable_uuid, utc_timestamp
from cardlake.functions.sequence import dense_sequence
from cardlake.operators import quality
from cardlake.sources import schemas


def card_type_seed(spark: SparkSession, as_of: datetime | str) -> DataFrame:
    """The starting product catalog, with the declared defaults for the other columns."""
    rows = spark.createDataFrame([(i, n, c, net, tier, fee) for i, n, c, net, tier, fee in schemas.CARD_TYPE_SEED],
                                 "card_type_id int, type_name string, product_class string, network string, "
                                 "tier string, annual_fee string")
    rows = rows.withColumn("annual_fee", F.col("annual_fee").cast("decimal(10,2)"))
    return apply_defaults(rows, "card_types", as_of)


def _default(table: str, name: str, dtype: str, as_of: datetime | str | None, actor: str) -> Column:
    d = schemas.COLUMN_DEFAULTS.get(table, {}).get(name)
    if d == schemas.NOW:
        return (utc_timestamp(as_of) if as_of is not None else F.current_timestamp()).cast(dtype)
    if d == schemas.ACTOR:
        return F.lit(actor).cast(dtype)
    if d is None:
        return F.lit(None).cast(dtype)
    return F.lit(d).cast(dtype)


def apply_defaults(df: DataFrame, table: str, as_of: datetime | str | None = None,
                   actor: str = "SYSTEM") -> DataFrame:
    """Columns absent from `df` take their declared default; a column present with a null stays null."""
    present = set(df.columns)
    cols = [F.col(n).cast(t).alias(n) if n in present else _default(table, n, t, as_of, actor).alias(n)
            for n, t in schemas.column_types(table)]
    extra = [c for c in df.columns if c not in dict(schemas.column_types(table))]
    return df.select(*cols, *extra)


def derive_columns(df: DataFrame, table: str) -> DataFrame:
    """Stored derived columns computed from their parts."""
    if table == "customers":
        return df.withColumn("full_name", full_name("first_name", "last_name"))
    if table == "cards":
        return (df.withColumn("last_four_digits", last_four("masked_pan"))
                .withColumn("expires_at", expiry_instant("expiry_year", "expiry_month")))
    return df


def assign_keys(df: DataFrame, table: str, command: str, request_key: str = "request_id",
                order_by: list[str] | None = None, start: int = 0) -> DataFrame:
    """First-column keys for new rows.

    UUID keys are hashed from (command, table, request key), so a rerun gives the same keys;
    identity keys continue from `start` in `order_by` order without gaps.
    """
    key = schemas.key_column(table)
    if table in schemas.IDENTITY_KEYS:
        return dense_sequence(df.drop(key) if key in df.columns else df, order_by or [request_key], key, start)
    return df.withColumn(key, stable_uuid(F.lit(command), F.lit(table), request_key))


def append_rows(tables: Mapping[str, DataFrame], table: str, rows: DataFrame, command: str,
                as_of: datetime | str | None = None, actor: str = "SYSTEM", request_key: str = "request_id",
                start: int = 0):
    """Insert sink: defaults, derived columns, keys and declared rules, then append.

    Returns (the table with accepted rows appended, rejected(request key, source)). A row breaking a
    row rule or pointing at no parent is rejected with the rule as source.
    """
    prepared = derive_columns(apply_defaults(rows, table, as_of, actor), table)
    if schemas.key_column(table) not in rows.columns:
        prepared = assign_keys(prepared, table, command, request_key, start=start)
    rules = quality.row_rules(table, ["required", "width", "enum", "range", "cross"])
    checked = prepared.withColumn("_failed", quality.failed_rules(rules))
    for t, fk, parent, pk, _ in schemas.FOREIGN_KEYS:
        if t != table:
            continue
        keys = tables[parent].select(F.col(pk).alias(f"_p_{fk}")).distinct().withColumn(f"_ok_{fk}", F.lit(True))
        checked = (checked.join(keys, checked[fk] == keys[f"_p_{fk}"], "left")
                   .withColumn("_failed", F.when(F.col(fk).isNotNull() & F.col(f"_ok_{fk}").isNull(),
                                                 F.array_append("_failed", F.lit(f"fk:{fk}")))
                               .otherwise(F.col("_failed")))
                   .drop(f"_p_{fk}", f"_ok_{fk}"))
    accepted = checked.filter(F.size("_failed") == 0).select(*tables[table].columns)
    rejected = (checked.filter(F.size("_failed") > 0)
                .select(F.col(request_key).alias("request_key"), F.col("_failed")[0].alias("source")))
    return tables[table].unionByName(accepted), rejected


def update_rows(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Keyed update: columns present in `changes` replace those of matching rows; others are unchanged."""
    changed = [c for c in changes.columns if c != key and c in df.columns]
    c = changes.select(key, *[F.col(n).alias(f"_new_{n}") for n in changed]).withColumn("_hit", F.lit(True))
    j = df.join(c, key, "left")
    return j.select(*[F.when(F.col("_hit"), F.col(f"_new_{n}")).otherwise(F.col(n)).alias(n) if n in changed
                      else F.col(n) for n in df.columns])


def cascade_delete(tables: Mapping[str, DataFrame], table: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Remove rows of `table` whose first column is in `keys`, and their children along cascading references."""
    out = dict(tables)
    pending = [(table, keys.select(F.col(keys.columns[0]).alias("_k")).distinct())]
    while pending:
        name, gone = pending.pop()
        pk = schemas.key_column(name)
        out[name] = out[name].join(gone, out[name][pk] == gone["_k"], "left_anti")
        for child, fk, parent, ppk, cascades in schemas.FOREIGN_KEYS:
            if parent == name and cascades and child in out:
                doomed = tables[child].join(gone, tables[child][fk] == gone["_k"], "left_semi")
                pending.append((child, doomed.select(F.col(schemas.key_column(child)).alias("_k"))))
    return out
