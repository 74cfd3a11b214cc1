"""Shards of near-equal size by fixed virtual slots.

Every record hashes into one of a fixed number of slots. A slot map says which shard holds which slot;
only the map changes when shards are rebalanced, added or removed, and only the slots it moves travel.
Each edit of the map is stored as a new version.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.session import fix_partitions, new_work_dir

SLOTS = 4096


def edit_map(shard_of: list[int], size: list[int], shards: int) -> list[int]:
    """Move slots from the fullest to the emptiest shard for as long as that brings the two closer.

    Slots of shards that no longer exist move first. Of the slots small enough to help, the one nearest
    to half of the difference moves, so few slots travel.
    """
    out = list(shard_of)
    load = [0] * shards
    slots: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(out):
        if shard < shards:
            load[shard] += size[slot]
            slots[shard].add(slot)
    lightest = [(n, shard) for shard, n in enumerate(load)]
    heapq.heapify(lightest)
    for slot in sorted((s for s, shard in enumerate(out) if shard >= shards), key=lambda s: -size[s]):
        n, out[slot] = heapq.heappop(lightest)
        load[out[slot]] = n + size[slot]
        slots[out[slot]].add(slot)
        heapq.heappush(lightest, (load[out[slot]], out[slot]))
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        fitting = [s for s in slots[full] if 0 < size[s] < gap]
        if not fitting:
            return out
        slot = min(fitting, key=lambda s: (abs(gap - 2 * size[s]), s))
        slots[full].remove(slot)
        slots[empty].add(slot)
        load[full] -= size[slot]
        load[empty] += size[slot]
        out[slot] = empty


def write_version(spark: SparkSession, folder: str, version: int, shard_of: list[int]) -> None:
    rows = [(version, slot, shard) for slot, shard in enumerate(shard_of)]
    (spark.createDataFrame(rows, "version int, virtual_slot int, shard int").coalesce(1)
     .write.mode("append").partitionBy("version").parquet(folder))


def read_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """(virtual_slot, shard) of a version of the stored map, the newest by default."""
    stored = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.filter(F.col("version") == version).select("virtual_slot", "shard")


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of every row; a null text has the size 1 and no checksum."""
    return docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.encode("text", "utf-8")).alias("text_crc32"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"))


def shard_documents(docs: DataFrame, shards: int = 8, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """One row per document with its shard; the shards' total bytes are nearly equal.

    Returns doc_id, size, text_crc32, law (`bytes`), shard, slot, grown_shard (null: under this law a new
    shard is filled by the next edit of the map) and virtual_slot. `slot` counts a shard's records from 0
    without gaps. The map starts with the slots dealt out in turn as version 0 and is edited by the bytes
    of each slot to version 1; if `map_folder` holds versions already, the newest is edited instead.
    Only the totals per slot, a fixed number, reach the driver. Repeated rows keep their places side by side.
    """
    spark = docs.sparkSession
    found = fix_partitions(records(docs, slots))
    totals = {r.virtual_slot: (r.bytes, r.n) for r in
              found.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    version, shard_of = 0, [slot % shards for slot in range(slots)]
    if map_folder is None:
        map_folder = f"{new_work_dir(spark, 'slot-map')}/versions"
        write_version(spark, map_folder, version, shard_of)
    else:
        stored = spark.read.schema("virtual_slot int, shard int, version int").parquet(map_folder)
        version = stored.agg(F.max("version")).first()[0]
        shard_of = [r.shard for r in read_version(spark, map_folder, version).orderBy("virtual_slot").collect()]
    shard_of = edit_map(shard_of, [totals.get(s, (0, 0))[0] for s in range(slots)], shards)
    write_version(spark, map_folder, version + 1, shard_of)

    first, start = [0] * shards, []
    for slot, shard in enumerate(shard_of):
        start.append((slot, first[shard]))
        first[shard] += totals.get(slot, (0, 0))[1]
    places = spark.createDataFrame(start, "virtual_slot int, first long").join(read_version(spark, map_folder, version + 1), "virtual_slot")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (found.withColumn("n", within).join(F.broadcast(places), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("first") + F.col("n") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))
