"""Session settings shared by the jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Render and bucket instants in UTC, the zone every stored time is in."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """Folder for written tables and checkpoints, shared by all executors.

    It is the cluster's ``spark.checkpoint.dir`` itself, not the folder Spark
    makes inside it for each application, so tables and stream progress
    written by one application are found by the next.  A checkpoint folder
    set in code stands for its parent in the same way.  Only a local session
    with neither (a test or a laptop run) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    in_use = sc.getCheckpointDir()
    if in_use:
        return in_use.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="issuelens-"))
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def store_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tables this library publishes for one source folder.

    A location with a scheme, like ``s3a://bucket/data``, stands for itself; a
    plain path is taken from the working directory.
    """
    source = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/issuelens/{key}"
