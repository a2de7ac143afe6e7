"""File-system helpers through Hadoop's FileSystem API, so the same code works on local disks, HDFS and
object stores, plus the per-run working folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a caller's path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint directory (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode, a fresh local folder is created and registered;
    on a cluster an unset directory is an error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one job run under the shared root."""
    return f"{shared_root(spark)}/cardwright/{name}-{uuid.uuid4().hex[:12]}"
