"""Data-quality checks driven by the declared schema.

Every check returns `violations(table_name, record_id, rule)`, where record_id
is the row's first column as text and each (table, record, rule) appears once.
A declared rule fails only when its predicate is false, so a null operand
passes. Row rules of one table are evaluated in a single projection that builds
the array of failed rule names, which is then exploded: one scan per table
however many rules it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.columns import expiry_instant, full_name, last_four
from cardlake.sources import schemas

ROW_RULE_KINDS = ("required", "width", "enum", "range", "cross")
VIOLATION_COLUMNS = ["table_name", "record_id", "rule"]


def row_rules(table: str, kinds: Iterable[str] = ROW_RULE_KINDS) -> list[tuple[str, Column]]:
    """(rule name, failure condition) for the row rules of `table` of the given kinds."""
    kinds = set(kinds)
    rules: list[tuple[str, Column]] = []
    cols = schemas.columns(table)
    if "required" in kinds:
        rules += [(f"required:{c.name}", F.col(c.name).isNull()) for c in cols if c.required]
    if "width" in kinds:
        rules += [(f"width:{c.name}", F.length(c.name) > c.width) for c in cols if c.width]
    if "enum" in kinds:
        rules += [(f"enum:{c.name}", ~F.col(c.name).isin(*c.domain)) for c in cols if c.domain]
    if "range" in kinds:
        for c in cols:
            if c.low is None and c.high is None:
                continue
            ok = F.lit(True)
            if c.low is not None:
                ok = ok & (F.col(c.name) >= c.low)
            if c.high is not None:
                ok = ok & (F.col(c.name) <= c.high)
            rules.append((f"range:{c.name}", ~ok))
    if "cross" in kinds:
        rules += [(name, ~(F.col(small) <= F.col(large)))
                  for t, name, small, large in schemas.CROSS_COLUMN_RULES if t == table]
    if "drift" in kinds:
        rules += [(f"drift:{name}", cond) for name, cond in drift_rules(table)]
    return rules


def drift_rules(table: str) -> list[tuple[str, Column]]:
    """(column, drift condition) for the stored derived columns of `table`.

    A value drifts when it is not null-safe equal to its definition, which also
    catches a stored value whose definition cannot be formed.
    """
    if table == "customers":
        return [("full_name", ~F.col("full_name").eqNullSafe(full_name("first_name", "last_name")))]
    if table == "cards":
        return [("last_four_digits", ~F.col("last_four_digits").eqNullSafe(last_four("masked_pan"))),
                ("expires_at", ~F.col("expires_at").eqNullSafe(expiry_instant("expiry_year", "expiry_month")))]
    return []


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules that fail on a row."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def record_id(table: str) -> Column:
    return F.col(schemas.key_column(table)).cast("string")


def row_violations(df: DataFrame, table: str, kinds: Iterable[str] = ROW_RULE_KINDS,
                   dedupe: bool = True) -> DataFrame:
    rules = row_rules(table, kinds)
    if not rules:
        return empty_violations(df)
    out = (df.select(record_id(table).alias("record_id"), F.explode(failed_rules(rules)).alias("rule"))
           .select(F.lit(table).alias("table_name"), "record_id", "rule"))
    return out.distinct() if dedupe else out


def empty_violations(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table_name string, record_id string, rule string")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by name, paired as a balanced tree so each step analyzes a small plan."""
    frames = list(frames)
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
                  for i in range(0, len(frames), 2)]
    return frames[0]


def _for_tables(tables: Mapping[str, DataFrame], kinds: Iterable[str], names: Iterable[str]) -> DataFrame:
    kinds = tuple(kinds)
    frames = [row_violations(tables[t], t, kinds) for t in names if row_rules(t, kinds)]
    return union_all(frames)


def check_required(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls in columns declared not null."""
    return _for_tables(tables, ["required"], schemas.EXTRACT_TABLES)


def check_widths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text longer than its declared width, counted in code points."""
    return _for_tables(tables, ["width"], schemas.EXTRACT_TABLES)


def check_enums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside the declared domains; matching is exact."""
    return _for_tables(tables, ["enum"], schemas.EXTRACT_TABLES)


def check_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside the declared numeric ranges, bounds included."""
    return _for_tables(tables, ["range"], schemas.EXTRACT_TABLES)


def check_cross_column(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Account and limit rows whose columns contradict each other."""
    return _for_tables(tables, ["cross"], ["card_accounts", "card_limits"])


def _normalized_key(df: DataFrame, cols: tuple[str, ...]) -> list[Column]:
    """Unique-key parts: text is compared lower-cased without trailing spaces."""
    types = dict(df.dtypes)
    return [F.lower(F.rtrim(F.col(c))) if types[c] == "string" else F.col(c) for c in cols]


def unique_violations(df: DataFrame, table: str, dedupe: bool = True) -> DataFrame:
    """Rows whose first column, or another declared unique key, occurs more than once.

    Counting per key is a partial aggregation, so a key shared by a large share of
    the rows never gathers its rows in one task; only duplicated keys are joined back.
    """
    key = schemas.key_column(table)
    first = (df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
             .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("record_id"),
                     F.lit(f"unique:{key}").alias("rule")))
    frames = [first]
    for t, suffix, cols in schemas.UNIQUE_KEYS:
        if t != table:
            continue
        parts = _normalized_key(df, cols)
        names = [f"_k{i}" for i in range(len(cols))]
        keyed = df.select(record_id(table).alias("record_id"), *[p.alias(n) for p, n in zip(parts, names)])
        for n in names:
            keyed = keyed.filter(F.col(n).isNotNull())
        dups = keyed.groupBy(*names).count().filter(F.col("count") > 1).select(*names)
        frames.append(keyed.join(dups, names, "left_semi")
                      .select(F.lit(table).alias("table_name"), "record_id", F.lit(f"unique:{suffix}").alias("rule")))
    out = union_all(frames)
    return out.distinct() if dedupe else out


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary and unique key values that occur more than once."""
    return union_all([unique_violations(tables[t], t) for t in schemas.EXTRACT_TABLES])


def foreign_key_violations(tables: Mapping[str, DataFrame], child: str) -> list[DataFrame]:
    """Per reference of `child`, the rows that point to no parent row.

    Only distinct keys are shuffled to look for their parent. What is left is few keys as a rule, so Spark
    can broadcast them to find their rows, and a key shared by many rows never gathers them in one task.
    """
    frames = []
    for t, fk, parent, pk, _ in schemas.FOREIGN_KEYS:
        if t != child:
            continue
        keys = tables[parent].select(F.col(pk).alias("_fk"))
        orphans = tables[t].select(F.col(fk).alias("_fk")).filter(F.col("_fk").isNotNull()).distinct().join(keys, "_fk", "left_anti")
        frames.append(tables[t].select(record_id(t).alias("record_id"), F.col(fk).alias("_fk")).join(orphans, "_fk", "left_semi")
                      .select(F.lit(t).alias("table_name"), "record_id", F.lit(f"fk:{fk}").alias("rule")))
    return frames


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose reference points to no parent row; a null reference passes."""
    frames = []
    for t in schemas.EXTRACT_TABLES:
        frames += foreign_key_violations(tables, t)
    return union_all(frames).distinct()


def check_one_current_design(designs: DataFrame) -> DataFrame:
    """Cards with more than one current design."""
    return (designs.filter(F.col("is_current")).groupBy("card_id")
            .agg(F.count(F.lit(1)).alias("current_designs"), F.max("assigned_at").alias("latest_assigned_at"))
            .filter(F.col("current_designs") > 1))


def one_current_design_violations(designs: DataFrame) -> DataFrame:
    """One violation per current design of a card that has several."""
    dup_cards = check_one_current_design(designs).select("card_id")
    return (designs.filter(F.col("is_current")).join(dup_cards, "card_id", "left_semi")
            .select(F.lit("card_designs").alias("table_name"), F.col("design_id").cast("string").alias("record_id"),
                    F.lit("one_current_design").alias("rule")))


def data_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of the nine entity tables in one report.

    Row rules of a table come from one scan of it; keys, references and the
    one-current-design rule are set-based checks added to the union.
    """
    frames = []
    for t in schemas.EXTRACT_TABLES:
        frames.append(row_violations(tables[t], t, ROW_RULE_KINDS, dedupe=False))
        frames.append(unique_violations(tables[t], t, dedupe=False))
        frames += foreign_key_violations(tables, t)
    frames.append(one_current_design_violations(tables["card_designs"]))
    return union_all(frames).distinct()


def derived_column_drift(customers: DataFrame, cards: DataFrame) -> DataFrame:
    """Stored derived columns that differ from their definition."""
    frames = []
    for table, df in (("customers", customers), ("cards", cards)):
        rules = drift_rules(table)
        arr = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
        frames.append(df.select(F.lit(table).alias("table_name"), record_id(table).alias("record_id"),
                                F.explode(arr).alias("column_name")))
    return union_all(frames).distinct()


def violations_by_rule(report: DataFrame) -> DataFrame:
    """Number of violating records per table and rule, with the rule's kind (text before the colon)."""
    return (report.groupBy("table_name", "rule")
            .agg(F.count(F.lit(1)).alias("violations"))
            .withColumn("kind", F.split("rule", ":").getItem(0))
            .select("table_name", "kind", "rule", "violations"))
