"""Bounded samples for training, drawn by a hash so that a rerun draws the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINENESS = 1 << 40
FEW_GROUPS = 10_000


def _drawn(key: Column, share: Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(FINENESS)) < share * FINENESS


def hash_sample(rows: DataFrame, about: int, key: str) -> DataFrame:
    """All of `rows` if there are at most `about`, else a share of them that comes to about as many."""
    n = rows.count()
    return rows if n <= about else rows.filter(_drawn(F.col(key), F.lit(about / n)))


def hash_sample_per_group(rows: DataFrame, about: int, group: str, key: str) -> DataFrame:
    """The same for every group of its own. A null group has no rows.

    With up to FEW_GROUPS groups their shares go to all tasks, so that rows are drawn as they are scanned; more of them
    are joined, by whatever way their size allows.
    """
    shares = rows.filter(F.col(group).isNotNull()).groupBy(F.col(group).alias("_group")).agg((about / F.count(F.lit(1))).alias("_share"))
    few = shares.limit(FEW_GROUPS + 1).collect()
    if len(few) <= FEW_GROUPS:
        shares = F.broadcast(rows.sparkSession.createDataFrame(few, shares.schema))
    return rows.join(shares, rows[group] == F.col("_group")).filter(_drawn(F.col(key), F.col("_share"))).drop("_group", "_share")
