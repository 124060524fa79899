"""Where report snapshots live: a folder in the cluster's shared storage."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Report stores and checkpoints go there so that every executor sees them.
    Only a local session without the setting gets a fresh private folder;
    a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def store_for(spark: SparkSession, source_dir: str) -> str:
    """The report store belonging to one source data set.

    It lies under ``spark.ledgerflow.store`` when the session sets it (for
    example to keep separate deployments apart), else under the shared
    checkpoint folder.
    """
    where = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(where.encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(source_dir)) or "data"
    root = spark.conf.get("spark.ledgerflow.store", None) or f"{shared_root(spark)}/ledgerflow-store"
    return f"{root.rstrip('/')}/{name}-{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a work table in the shared folder; read it back.

    Used for an intermediate result that feeds several consumers, so that
    it is neither recomputed per consumer nor lost with an executor: the
    files live in shared storage, not on the executors. Work tables are
    kept with the checkpoint files of the session.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/ledgerflow-work/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
