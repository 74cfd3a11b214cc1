"""Typed access to a folder of card platform tables.

A folder holds one Parquet dataset per table, named `<table>.parquet`. Tables are
read lazily and projected onto their declared schema, so the
scan keeps column pruning and filter pushdown. A column stored under another type is
converted without changing any value: one that the declared type can't hold
exactly becomes null, and is reported with the text received where the caller asks for it.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.lossless import converted
from cardlake.sources import schemas


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def typed(df: DataFrame, table: str, *more: str) -> DataFrame:
    """Project a raw DataFrame onto the declared columns and types of `table`, and the columns `more` as they are."""
    present = dict(df.dtypes)
    cols = []
    for name, dtype in schemas.column_types(table):
        if name in present:
            cols.append(converted(name, present[name], dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols, *more)


def unconverted(df: DataFrame, table: str) -> Column:
    """array<struct<column_name, raw_value>> of a row's values that aren't of their column's declared type.

    `typed` leaves such values null; this keeps the text received, so that the row can be repaired.
    """
    present, none = dict(df.dtypes), F.lit(None).cast("struct<column_name:string,raw_value:string>")
    found = [F.when(F.col(name).isNotNull() & converted(name, present[name], dtype).isNull(),
                    F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("raw_value"))).otherwise(none)
             for name, dtype in schemas.column_types(table) if present.get(name, dtype) != dtype]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<struct<column_name:string,raw_value:string>>")


def typed_with_failures(df: DataFrame, table: str) -> DataFrame:
    """The declared columns, and `_unconverted` for the values lost on the way."""
    return typed(df.withColumn("_unconverted", unconverted(df, table)), table, "_unconverted")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder under its declared schema."""
    return typed(spark.read.parquet(table_path(base, name)), name)


class Tables(Mapping):
    """Lazy mapping from table name to its typed DataFrame over one folder."""

    def __init__(self, spark: SparkSession, base: str, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._given = frozenset(self._frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def with_failures(self, name: str) -> DataFrame:
        """A table with `_unconverted`; a table given as a DataFrame is typed already and has none."""
        if name in self._given:
            return typed_with_failures(self._frames[name], name)
        return typed_with_failures(self.spark.read.parquet(table_path(self.base, name)), name)

    def __iter__(self):
        names = set(schemas.EXTRACT_TABLES) | set(schemas.REQUEST_COLUMNS) | set(self._frames)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced, for example by a new snapshot."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base, merged)
