"""A keyed table kept as whole rows plus change files, so that a write costs as much as what it changes.

Rows lie in buckets by the hash of their key. An upsert or a delete writes only the changed keys, beside what is there;
readers lay the latest change of each key over the whole rows. Compaction writes those buckets anew in which changes have
piled up, and no others. Every write has a folder of its own, and one commit file makes it count: a write that
stops halfway is never read. One writer at a time is assumed. Keys are unique and never null.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMIT = "version bigint, folder string, bucket int, whole boolean, n_rows bigint"


@dataclass(frozen=True)
class StoredTable:
    spark: SparkSession
    path: str
    key: str
    schema: str
    #: Stays the same for the life of a table. A bucket's rows should fit a task.
    buckets: int = 64

    def create(self, rows: DataFrame) -> None:
        """Store a first version, or replace all rows."""
        self._write(rows.withColumn("_deleted", F.lit(False)), list(range(self.buckets)))

    def upsert(self, rows: DataFrame) -> None:
        """Replace the rows whose keys `rows` has, and add those with new keys. Of several rows with one key the greatest counts."""
        self._write(rows.withColumn("_deleted", F.lit(False)))

    def delete(self, keys: DataFrame) -> None:
        """Remove the rows with these keys; unknown keys change nothing."""
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in self._empty().schema if f.name not in (self.key, "_deleted", "_version")]
        self._write(keys.select(self.key, *others, F.lit(True).alias("_deleted")))

    def read(self) -> DataFrame:
        """The table as of the last committed write."""
        return self._current(self._since_whole())

    def compact(self, most_changes: float = 0.1) -> list[int]:
        """Write the buckets anew whose changes are more than this share of their whole rows; returns them."""
        by_bucket: dict[int, list[Row]] = {}
        for c in self._since_whole():
            by_bucket.setdefault(c.bucket, []).append(c)
        full = [b for b, own in sorted(by_bucket.items())
                if sum(c.n_rows for c in own if not c.whole) > most_changes * sum(c.n_rows for c in own if c.whole)]
        if full:
            self._write(self._current([c for b in full for c in by_bucket[b]]).withColumn("_deleted", F.lit(False)), full)
        return full

    def commits(self) -> list[Row]:
        try:
            return sorted(self.spark.read.schema(COMMIT).parquet(f"{self.path}/commits").collect())
        except AnalysisException:  # nothing is stored yet
            return []

    def _since_whole(self) -> list[Row]:
        """Per bucket, the last write of all its rows and the changes after it."""
        commits = self.commits()
        start = {c.bucket: c.version for c in commits if c.whole}
        return [c for c in commits if c.version >= start.get(c.bucket, 0)]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, whole: list[int] | None = None) -> None:
        """Write rows as changes, or as all there is in the buckets `whole`."""
        version = max((c.version for c in self.commits()), default=0) + 1
        folder = f"{self.path}/rows/{version}-{uuid.uuid4().hex}"
        names = [f.name for f in self._empty().schema if f.name != "_version"]
        (rows.select(*names, F.lit(version).cast("bigint").alias("_version"), self._bucket().alias("bucket"))
         .repartition("bucket").write.partitionBy("bucket").parquet(folder))
        written = self.spark.read.schema(f"{self.key} {dict(self._empty().dtypes)[self.key]}, bucket int").parquet(folder)
        counts = dict.fromkeys(whole or [], 0) | {r.bucket: r["count"] for r in written.groupBy("bucket").count().collect()}
        if counts:
            self._commit([(version, folder, bucket, whole is not None, n) for bucket, n in counts.items()])

    def _commit(self, writes: list[tuple]) -> None:
        self.spark.createDataFrame(writes, COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], f"{self.schema}, _deleted boolean, _version bigint")

    def _read(self, commits: list[Row]) -> DataFrame:
        paths = [f"{c.folder}/bucket={c.bucket}" for c in commits if c.n_rows]
        return self.spark.read.schema(self._empty().schema).parquet(*paths) if paths else self._empty()

    def _current(self, commits: list[Row]) -> DataFrame:
        whole, changes = self._read([c for c in commits if c.whole]), [c for c in commits if not c.whole]
        names = [c for c in whole.columns if c not in ("_deleted", "_version")]
        if not changes:
            return whole.select(*names)
        others = [c for c in names if c != self.key]
        latest = self._read(changes).groupBy(self.key).agg(F.max(F.struct("_version", "_deleted", *others)).alias("_row"))
        return (whole.join(latest.select(self.key), self.key, "left_anti").select(*names)
                .unionByName(latest.filter(~F.col("_row._deleted")).select(self.key, *[F.col(f"_row.{c}").alias(c) for c in others])))
