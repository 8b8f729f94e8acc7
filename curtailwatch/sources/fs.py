"""Small file-system operations through Hadoop's FileSystem API.

Used for listing folders and for writing and reading the tiny manifest
files of versioned tables; works on any file system the cluster's Hadoop
configuration knows (HDFS, object stores, local files).
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str, directories: bool | None = None) -> list[str]:
    """Names of the entries of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if directories is None or bool(status.isDirectory()) == directories:
            names.append(status.getPath().getName())
    return sorted(names)


def size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Files under ``path`` and their bytes."""
    fs, p = _fs(spark, path)
    found = fs.getContentSummary(p)
    return found.getFileCount(), found.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _move_new(spark: SparkSession, staging, final) -> bool:
    """Give ``staging`` the name ``final`` in one step that fails if ``final`` exists.

    HDFS refuses to rename onto a file; on local disks a hard link does.
    Stores without such an operation could lose a writer's commit.
    """
    file_system = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    scheme = file_system.getUri().getScheme()
    if scheme == "file":
        source = staging.toUri().getPath()
        try:
            os.link(source, final.toUri().getPath())
        except FileExistsError:
            return False
        finally:
            file_system.delete(staging, False)
        return True
    if scheme in ("hdfs", "viewfs", "webhdfs"):
        return bool(file_system.rename(staging, final))
    raise RuntimeError(f"{final}: {scheme} cannot publish a file only if it is new; keep tables on HDFS or a local disk")


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to ``path`` only if ``path`` does not exist yet.

    The text is written to a hidden sibling first and then renamed into
    place, so readers never see a partly written file.  Returns False when
    another writer published ``path`` first.
    """
    fs, final = _fs(spark, path)
    if fs.exists(final):
        return False
    jvm = spark.sparkContext._jvm
    staging = jvm.org.apache.hadoop.fs.Path(final.getParent(), "." + final.getName() + ".staging-"
                                            + jvm.java.util.UUID.randomUUID().toString())
    out = fs.create(staging, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return _move_new(spark, staging, final)


def first_line(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs(spark, source)
    return bool(fs.rename(src, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
