"""Work tables in the cluster's shared folder, which cut long plans and survive lost executors."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_folders: dict[str, str] = {}
_paths: dict[int, tuple[DataFrame, str]] = {}


def work_folder(spark: SparkSession) -> str:
    """This run's own folder under `spark.checkpoint.dir`, removed when the program ends.

    A local session that sets no folder gets a temporary one; a cluster must name one.
    """
    app = spark.sparkContext.applicationId
    if app not in _folders:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            base = tempfile.mkdtemp(prefix="corpus-")
        _folders[app] = f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"
        atexit.register(remove, spark, _folders[app])
    return _folders[app]


def remove(spark: SparkSession, folder: str) -> None:
    if spark.sparkContext._jsc is not None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame) -> DataFrame:
    """`rows`, computed once, written as Parquet and read again."""
    path = f"{work_folder(rows.sparkSession)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _paths[id(table)] = (table, path)
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that `stored` returned; it can't be read any more."""
    remove(table.sparkSession, _paths.pop(id(table))[1])


#: Keys are hashed to so many values for `narrowed`, which bounds what is broadcast.
KEY_BUCKETS = 1 << 20


def narrowed(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that may have their `key` in `keys`: all that do, and few others.

    Before a join of wide rows with few keys, this keeps the other rows from
    being shuffled. Only hashes of the keys are broadcast, KEY_BUCKETS at most.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))
    wanted = keys.select(bucket.alias("__bucket")).distinct()
    return rows.join(F.broadcast(wanted), bucket == F.col("__bucket"), "left_semi")


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` isn't in `keys`; rows without a key stay.

    Only rows whose key may be there are shuffled, for an exact join. Of the
    keys, only hashes are broadcast, KEY_BUCKETS at most.
    """
    keys = stored(keys.select(key).distinct())
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))
    wanted = F.broadcast(keys.select(bucket.alias("__bucket")).distinct())
    clear = rows.join(wanted, bucket == F.col("__bucket"), "left_anti")
    return clear.unionByName(narrowed(rows, keys, key).join(keys, key, "left_anti"))
