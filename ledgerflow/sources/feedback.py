"""Returned tracker files: staff send trackers back with their comments.

A folder of returned files is read in one scan with a declared schema.
Only files with an allowed extension are read; each row records the name of
the file it came from. Fields may span lines (quoted), keep their case,
spaces and Unicode, and an empty field reads as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a returned tracker file, as staff send them back.
RETURNED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("worker", T.StringType()),
        T.StructField("worker_comment", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("manager_comment", T.StringType()),
        T.StructField("action_date", T.DateType()),
    ]
)

ALLOWED_EXTENSIONS = ("csv",)


def extension_filter(extensions: Sequence[str]) -> str:
    """A file-name glob accepting only the given extensions."""
    return "*." + ("{" + ",".join(extensions) + "}" if len(extensions) > 1 else extensions[0])


def returned_rows(spark: SparkSession, folder: str, extensions: Sequence[str] = ALLOWED_EXTENSIONS) -> DataFrame:
    """Every row of the returned files with its file's name, and in ``bad_value`` the first text that doesn't fit its column.

    All columns are read as text first, so that one bad date stops neither its
    file nor the others. A value that doesn't fit is NULL.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in RETURNED_FILE_SCHEMA])
    rows = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("pathGlobFilter", extension_filter(extensions))
        .csv(folder)
    )
    values = {f.name: F.col(f.name).try_cast(f.dataType) for f in RETURNED_FILE_SCHEMA}
    unfit = [F.when(value.isNull(), F.col(name)) for name, value in values.items()]
    return rows.select(
        *[value.alias(name) for name, value in values.items()],
        F.col("_metadata.file_name").alias("source_file"),
        F.coalesce(*unfit).alias("bad_value"),
    )


def feedback_ingest(spark: SparkSession, folder: str, extensions: Sequence[str] = ALLOWED_EXTENSIONS) -> DataFrame:
    """The good rows of every returned tracker file in ``folder``, tagged with the file name."""
    return returned_rows(spark, folder, extensions).where(F.col("bad_value").isNull()).drop("bad_value")
