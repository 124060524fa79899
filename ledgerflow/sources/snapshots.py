"""The report store: every report kept under its period, in named sections.

A report lives at ``<store>/<report>/period=YYYY-MM/section=<name>/``. Each
write adds a version folder there and completes it last of all, by one small
file that also holds the schema. Readers take the newest complete version, so
a run that breaks off halfway, say between the details and their totals,
leaves the report as it was, and a reader that is still busy with an older
version isn't disturbed. A rerun of a month replaces what that month shows and
leaves other months and sections alone. Older versions stay until somebody
clears them away.

Reports with totals are stored in two steps: the detail rows are computed
once and written, then the totals are computed from the stored details (a
small read) and added to the same version. The details are never recomputed.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Written when a version is complete; Spark's readers skip names with this first letter.
COMPLETE = "_COMPLETE"
_VERSION = re.compile(r"version=(\d+)-")


def report_path(store: str, report: str) -> str:
    return f"{store}/{report}"


def period_path(store: str, report: str, period: str, section: str | None = None) -> str:
    path = f"{report_path(store, report)}/period={period}"
    return f"{path}/section={section}" if section is not None else path


def aligned(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns and types of ``schema`` (missing ones NULL)."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as that system knows it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    fs, at = _files(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(at) if s.isDirectory()] if fs.exists(at) else []


def _complete(spark: SparkSession, version_path: str, schema: T.StructType) -> None:
    """Make a version the one that readers see. Creating a file is a single step on every file system."""
    fs, at = _files(spark, f"{version_path}/{COMPLETE}")
    out = fs.create(at, False)
    out.write(bytearray(schema.json().encode()))
    out.close()


def _schema(spark: SparkSession, version_path: str) -> T.StructType:
    fs, at = _files(spark, f"{version_path}/{COMPLETE}")
    stream = fs.open(at)
    try:
        return T.StructType.fromJson(json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def _number(version: str) -> int:
    return int(_VERSION.match(version)[1])


def _new_version(spark: SparkSession, folder: str) -> str:
    """A version folder after all that are there, complete or not."""
    known = [_number(v) for v in _folders(spark, folder) if _VERSION.match(v)]
    return f"{folder}/version={max(known, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, store: str, report: str, period: str, section: str | None = None) -> str | None:
    """The folder of the newest complete version; None if there is none."""
    folder = period_path(store, report, period, section)
    versions = sorted((v for v in _folders(spark, folder) if _VERSION.match(v)), key=_number, reverse=True)
    for version in versions:
        fs, done = _files(spark, f"{folder}/{version}/{COMPLETE}")
        if fs.exists(done):
            return f"{folder}/{version}"
    return None


def _writer(df: DataFrame, partitions: tuple[str, ...]):
    writer = df.write.mode("append")
    return writer.partitionBy(*partitions) if partitions else writer


def write_report(
    df: DataFrame,
    store: str,
    report: str,
    period: str,
    section: str | None = None,
    by_section: bool = False,
    partitions: tuple[str, ...] = (),
) -> None:
    """Store ``df`` as the period (or one section of it), in place of what was there.

    With ``by_section`` the rows carry a ``section`` column and the whole
    period is replaced, one sub-folder per section; ``partitions`` names other
    columns to make sub-folders of.
    """
    spark = df.sparkSession
    version = _new_version(spark, period_path(store, report, period, section))
    _writer(df, ("section",) if by_section else partitions).parquet(version)
    _complete(spark, version, df.schema)


def store_with_totals(
    spark: SparkSession,
    details: DataFrame,
    totals_of: Callable[[DataFrame], DataFrame],
    store: str,
    report: str,
    period: str,
    section: str | None = None,
    by_section: bool = False,
) -> None:
    """Store detail rows and the totals computed from what was stored, as one version."""
    version = _new_version(spark, period_path(store, report, period, section))
    partitions = ("section",) if by_section else ()
    _writer(details, partitions).parquet(version)
    # Read with the written schema: an empty report leaves no file to infer it from.
    stored = spark.read.schema(details.schema).parquet(version)
    _writer(aligned(totals_of(stored), details.schema), partitions).parquet(version)
    _complete(spark, version, details.schema)


def has_report(spark: SparkSession, store: str, report: str, period: str, section: str | None = None) -> bool:
    """Whether the period (or one section of it) was ever stored completely."""
    return current_version(spark, store, report, period, section) is not None


def read_report(
    spark: SparkSession,
    store: str,
    report: str,
    period: str | None = None,
    section: str | None = None,
) -> DataFrame:
    """Read a stored report, one period (and section) when given.

    Only the newest complete version of each part is listed and read, with the
    schema it was written with. Partition values are read as text ('2016-08'),
    never guessed as dates.
    """
    base = report_path(store, report)
    periods = [period] if period is not None else [f[len("period=") :] for f in _folders(spark, base) if f.startswith("period=")]
    paths = []
    for name in periods:
        parts = [f[len("section=") :] for f in _folders(spark, period_path(store, report, name)) if f.startswith("section=")]
        wanted = [p for p in parts or [None] if section is None or p in (None, section)]
        paths += [path for p in wanted if (path := current_version(spark, store, report, name, p))]
    if not paths:
        raise FileNotFoundError(f"{base} has no complete report for period {period}, section {section}")
    schema = _schema(spark, paths[0])
    in_path = [n for n in ("period", "section", "version") if n not in schema.names and (n != "section" or "/section=" in paths[0])]
    whole = T.StructType([*schema.fields, *(T.StructField(n, T.StringType()) for n in in_path)])
    df = spark.read.schema(whole).option("basePath", base).parquet(*paths).drop("version")
    return df.where(F.col("section") == section) if section is not None else df
