"""Versioned output tables under the session's shared checkpoint folder.

Each write lands in a fresh ``v<stamp>`` folder and is then committed by a
small marker; readers take the newest committed version.  Nothing is ever
deleted, so a job that dies half-way leaves the previous version readable,
and re-running a job simply commits a newer version that replaces it.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write tables")
    return folder


def table_root(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_folder(spark), "haulcast_tables", name)


def stored(df: DataFrame) -> DataFrame:
    """Write intermediate rows as compressed columns under the shared folder and read them back.

    Like a checkpoint this cuts the lineage, but a checkpoint keeps whole rows uncompressed.
    """
    path = os.path.join(shared_folder(df.sparkSession), "haulcast_stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stamp() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def commit_version(df: DataFrame, root: str, fmt: str = "parquet", header: bool = True) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it; returns the version path."""
    stamp = _stamp()
    path = os.path.join(root, f"v{stamp}")
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", header).csv(path)
    else:
        writer.parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(stamp, path, fmt)], "stamp string, path string, format string").coalesce(1).write.json(
        os.path.join(root, "_commits", stamp)
    )
    return path


def latest_version(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """``(path, format)`` of the newest committed version, or None."""
    try:
        commits = spark.read.schema("stamp string, path string, format string").json(os.path.join(root, "_commits", "*"))
        row = commits.orderBy(F.desc("stamp")).select("path", "format").first()
    except Exception as err:  # an empty or absent table root
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return (row["path"], row["format"]) if row else None


def input_key(spark: SparkSession, paths: list[str], *more: str) -> str:
    """A name for the present state of some tables: it changes with the names, sizes and times of their files."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in map(fs.Path, paths):
        files = path.getFileSystem(conf).listFiles(path, True)  # one listing a table, not one request a file
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha1("|".join([*sorted(found), *more]).encode()).hexdigest()[:16]


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    got = latest_version(spark, root)
    if got is None:
        return None
    path, fmt = got
    reader = spark.read if schema is None else spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)
