"""Small file-system helpers over Hadoop's FileSystem API, so that the same
code works for local paths, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host: those of the cluster's default file system if it has none."""
    fs, hpath = _path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it is missing)."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears complete or not at all.

    It is written under another name and then renamed; an existing file stays.
    """
    fs, hpath = _path(spark, path)
    draft = hpath.suffix(".draft")
    stream = fs.create(draft, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(draft, hpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this package created itself (a superseded version)."""
    fs, hpath = _path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished: its _SUCCESS marker exists."""
    return exists(spark, f"{path}/_SUCCESS")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _path(spark, path)
    fs.mkdirs(hpath)
