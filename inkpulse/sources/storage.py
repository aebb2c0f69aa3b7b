"""Folder operations on the cluster's file system (HDFS, object stores, local).

They go through Hadoop's FileSystem API of the running session, so they work on
whatever storage the session's paths name.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath, hpath.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    hpath, fs = _path_and_fs(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder; on HDFS and local disks this is a single atomic step."""
    src, fs = _path_and_fs(spark, source)
    dst, _ = _path_and_fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    hpath, fs = _path_and_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (progress records, commit markers)."""
    hpath, fs = _path_and_fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file unless there is one of that name already; tells whether it was written."""
    hpath, fs = _path_and_fs(spark, path)
    try:
        out = fs.create(hpath, False)
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    hpath, fs = _path_and_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included)."""
    hpath, fs = _path_and_fs(spark, path)
    return str(fs.makeQualified(hpath).toString())
