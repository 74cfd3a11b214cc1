"""Consecutive identity keys over a global order, without a single-partition sort.

Rows are range-partitioned on the order and sorted within partitions, tagged
with their partition and position, and checkpointed so that the partition
assignment is fixed. A tiny aggregate gives each partition's row count; the
prefix sums of those counts (one value per partition) become offsets joined
back by broadcast. The result is start + 1, start + 2, ... in order, with no
gaps, however large the input.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import fix_partitions, work_root


def dense_sequence(df: DataFrame, order_cols: list[str], name: str, start: int = 0) -> DataFrame:
    spark = df.sparkSession
    work_root(spark)
    tagged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = fix_partitions(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first")).collect()
    offsets, running = [], start
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], running - r["first"]))
        running += r["n"]
    if not offsets:
        return tagged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("bigint"))
    table = spark.createDataFrame(offsets, "_pid int, _shift bigint")
    return (tagged.join(F.broadcast(table), "_pid")
            .withColumn(name, F.col("_mid") + F.col("_shift") + F.lit(1))
            .drop("_pid", "_mid", "_shift"))


def neighbors(df: DataFrame, key: str, order_cols: list[str], next_cols: dict[str, str],
              prev_cols: dict[str, str]) -> DataFrame:
    """Values of the next and previous row of the same key, in order, without a window per key.

    `next_cols` maps a source column to the output column holding the next row's value (like
    `lead`), `prev_cols` likewise for the previous row (like `lag`). Rows are range-partitioned on
    (key, order), so a key with many rows spans several partitions; the window runs per
    (partition, key), whose groups are bounded by the partition size, and the rows at partition
    boundaries get their neighbor from a table with two rows per partition.
    """
    spark = df.sparkSession
    work_root(spark)
    order = [key, *order_cols]
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = fix_partitions(ranged)
    w = Window.partitionBy("_pid", key).orderBy(*order_cols)
    local = ranged
    for src, dst in next_cols.items():
        local = local.withColumn(dst, F.lead(src).over(w))
    for src, dst in prev_cols.items():
        local = local.withColumn(dst, F.lag(src).over(w))
    carried = sorted(set(next_cols) | set(prev_cols))
    types = dict(ranged.dtypes)
    # Instants pass the driver as whole microseconds: its own time zone has hours that occur twice.
    edge = F.struct(*[_as_number(c, types[c]) for c in dict.fromkeys([*order, *carried])])
    ends = (ranged.groupBy("_pid").agg(F.min_by(edge, F.struct(*order)).alias("first"),
                                       F.max_by(edge, F.struct(*order)).alias("last"))
            .collect())
    ends = sorted(ends, key=lambda r: r["_pid"])
    fixes: dict = {}
    for before, after in zip(ends, ends[1:]):
        last, first = before["last"], after["first"]
        if last[key] == first[key]:
            fixes.setdefault((before["_pid"], tuple(last[c] for c in order)), {})["next"] = \
                [first[c] for c in carried]
            fixes.setdefault((after["_pid"], tuple(first[c] for c in order)), {})["prev"] = \
                [last[c] for c in carried]
    if not fixes:
        return local.drop("_pid")
    sent = {c: "bigint" if types[c] == "timestamp" else types[c] for c in [*order, *carried]}
    ddl = ", ".join(["_pid int", *[f"{c} {sent[c]}" for c in order], "_has_next boolean", "_has_prev boolean",
                     *[f"_nx_{c} {sent[c]}" for c in carried], *[f"_pv_{c} {sent[c]}" for c in carried]])
    none = [None] * len(carried)
    rows = [(pid, *vals, "next" in f, "prev" in f, *f.get("next", none), *f.get("prev", none))
            for (pid, vals), f in fixes.items()]
    fx = spark.createDataFrame(rows, ddl)
    for name in fx.columns:
        if types.get(re.sub("^_(nx|pv)_", "", name)) == "timestamp":
            fx = fx.withColumn(name, F.timestamp_micros(name))
    fx = F.broadcast(fx)
    j = local.join(fx, ["_pid", *order], "left")
    for src, dst in next_cols.items():
        j = j.withColumn(dst, F.when(F.col("_has_next"), F.col(f"_nx_{src}")).otherwise(F.col(dst)))
    for src, dst in prev_cols.items():
        j = j.withColumn(dst, F.when(F.col("_has_prev"), F.col(f"_pv_{src}")).otherwise(F.col(dst)))
    return j.drop("_pid", "_has_next", "_has_prev", *[f"_nx_{c}" for c in carried], *[f"_pv_{c}" for c in carried])


def _as_number(column: str, dtype: str):
    return F.unix_micros(column).alias(column) if dtype == "timestamp" else F.col(column)


def forward_fill(df: DataFrame, key: str, order_cols: list[str], value: str, filled: str) -> DataFrame:
    """`filled` = the latest non-null `value` of the same key up to and including each row, in order.

    Like `last(value, ignorenulls=True)` over a running window per key, but range-partitioned on
    (key, order) so a key with many rows spans several partitions. Each partition fills locally; the
    value a key carries into a partition comes from a chain over one row per partition.
    """
    spark = df.sparkSession
    work_root(spark)
    order = [key, *order_cols]
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = fix_partitions(ranged)
    w = (Window.partitionBy("_pid", key).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn(filled, F.last(value, ignorenulls=True).over(w))
    ends = (ranged.groupBy("_pid")
            .agg(F.min_by(key, F.struct(*order)).alias("first_key"), F.max_by(key, F.struct(*order)).alias("last_key"),
                 F.max_by(F.struct(key, value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("tail"))
            .collect())
    carry, incoming = {}, []
    for r in sorted(ends, key=lambda r: r["_pid"]):
        if r["first_key"] in carry:
            incoming.append((r["_pid"], r["first_key"], carry[r["first_key"]]))
        tail = r["tail"]
        carried = carry.get(r["last_key"]) if r["last_key"] == r["first_key"] else None
        if tail is not None and tail[key] == r["last_key"] and tail[value] is not None:
            carried = tail[value]
        carry = {r["last_key"]: carried} if carried is not None else {}
    if not incoming:
        return local.drop("_pid")
    types = dict(ranged.dtypes)
    fx = F.broadcast(spark.createDataFrame(incoming, f"_pid int, {key} {types[key]}, _carry {types[value]}"))
    return (local.join(fx, ["_pid", key], "left")
            .withColumn(filled, F.coalesce(F.col(filled), F.col("_carry")))
            .drop("_pid", "_carry"))


def running_total(df: DataFrame, key: str, order_cols: list[str], value: str, name: str) -> DataFrame:
    """`name` = the sum of `value` over the rows of the same key up to and including each row, in order.

    Rows are range-partitioned on (key, order), so a key with many rows spans several partitions. Each
    partition sums up by itself; what a key brings along from the partitions before comes from a chain over
    one row per partition. The order must tell any two rows of a key apart. Rows stay sorted within partitions.
    """
    spark = df.sparkSession
    work_root(spark)
    order = [key, *order_cols]
    ranged = fix_partitions(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid", key).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn(name, F.sum(value).over(w))
    ends = (local.groupBy("_pid").agg(F.min_by(key, F.struct(*order)).alias("first"),
                                      F.max_by(F.struct(F.col(key).alias("key"), F.col(name).alias("total")), F.struct(*order)).alias("last"))
            .orderBy("_pid").collect())
    brought, before = [], None
    for r in ends:
        into = before["total"] if before and before["key"] == r["first"] else None
        if into is not None:
            brought.append((r["_pid"], r["first"], into))
        before = {"key": r["last"]["key"], "total": r["last"]["total"]}
        if into is not None and before["key"] == r["first"]:
            before["total"] = into if before["total"] is None else into + before["total"]
    if not brought:
        return local.drop("_pid")
    types = dict(local.dtypes)
    fixes = F.broadcast(spark.createDataFrame(brought, f"_pid int, {key} {types[key]}, _brought {types[name]}"))
    total = F.coalesce(F.col(name) + F.col("_brought"), F.col(name), F.col("_brought")).cast(types[name])
    return local.join(fixes, ["_pid", key], "left").withColumn(name, total).drop("_pid", "_brought")
