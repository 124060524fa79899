"""Reading the source tables with their declared schemas, and checking them."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import KEY_COLUMNS, SOURCE_SCHEMAS


def _declared(df: DataFrame, table: str) -> DataFrame:
    """Project a scan onto the declared columns and types.

    A column already stored with the declared type is passed through, so the
    cast disappears from the plan and filters still reach the Parquet reader.
    """
    stored = dict(df.dtypes)
    cols = []
    for field in SOURCE_SCHEMAS[table].fields:
        if field.name not in stored:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored[field.name] == field.dataType.simpleString():
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Scan ``<source_dir>/<table>.parquet`` with the declared schema.

    The schema is given to the reader, so no file footer is read on the
    driver to infer it; a column the files lack reads as NULL. Tables whose
    stored types may differ from the declared ones are checked by
    :func:`source_load`, which reads them as stored.
    """
    path = os.path.join(source_dir, f"{table}.parquet")
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(path)


#: Rows that one task sorts or looks up at a time, about.
ROWS_PER_TASK = 250_000


def task_count(*tables: DataFrame) -> int:
    """Tasks for work on all rows of the tables, so that one task's memory doesn't grow with them."""
    return sum(t.count() for t in tables) // ROWS_PER_TASK + 1


class Tables:
    """Lazily opened source tables of one data set, one attribute per table."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Wrap already built DataFrames, e.g. small inputs made in a test."""
        tables = cls(spark, "")
        for name, df in frames.items():
            tables._cache[name] = _declared(df, name)
        return tables


def _bad_row(df: DataFrame, table: str) -> Column:
    """True when a key column is NULL or a value does not fit its declared type."""
    stored = dict(df.dtypes)
    tests = [F.col(k).isNull() for k in KEY_COLUMNS[table]]
    for field in SOURCE_SCHEMAS[table].fields:
        if field.name not in stored:
            continue
        if stored[field.name] != field.dataType.simpleString():
            col = F.col(field.name)
            tests.append(col.isNotNull() & col.try_cast(field.dataType).isNull())
    return reduce(lambda a, b: a | b, tests)


def source_load(spark: SparkSession, source_dir: str, quarantine_path: str) -> DataFrame:
    """Check every source table against its declared schema.

    Rows with a NULL key column, or with a value the declared type cannot
    hold, are written to ``quarantine_path`` partitioned by ``table_name``
    (each as the JSON text of the row as stored). The result has one row per
    table: rows read, good rows and bad rows. Repeated rows are counted each
    time; no value is changed.
    """
    bad_parts = []
    count_parts = []
    for table in SOURCE_SCHEMAS:
        raw = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
        bad_parts.append(
            raw.where(_bad_row(raw, table)).select(
                F.lit(table).alias("table_name"),
                F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row_json"),
            )
        )
        count_parts.append(raw.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
    bad = reduce(DataFrame.unionByName, bad_parts)
    bad.write.mode("overwrite").partitionBy("table_name").parquet(quarantine_path)
    quarantined = (
        spark.read.schema("row_json string, table_name string")
        .parquet(quarantine_path)
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("bad_rows"))
    )
    counts = reduce(DataFrame.unionByName, count_parts)
    return (
        counts.join(quarantined, "table_name", "left")
        .select(
            "table_name",
            F.col("rows").cast("long").alias("rows"),
            (F.col("rows") - F.coalesce("bad_rows", F.lit(0))).cast("long").alias("good_rows"),
            F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
        )
    )
