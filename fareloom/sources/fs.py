"""File moves on any Hadoop file system (local, HDFS, S3A, ...).

Spark's writers produce folders of part files; publishing one named file
needs a rename, which the DataFrame API does not offer.  These helpers use the
session's Hadoop ``FileSystem`` so the same code runs on every storage the
cluster can reach.  They need a classic (non-Connect) session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self.Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.Path(path).getFileSystem(conf)

    def p(self, path: str):
        return self.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    f = _FS(spark, path)
    return bool(f.fs.exists(f.p(path)))


def is_file(spark: SparkSession, path: str) -> bool:
    f = _FS(spark, path)
    return bool(f.fs.exists(f.p(path))) and bool(f.fs.getFileStatus(f.p(path)).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    f = _FS(spark, path)
    if not f.fs.exists(f.p(path)):
        return []
    return [s.getPath().getName() for s in f.fs.listStatus(f.p(path))]


def modified_at(spark: SparkSession, path: str) -> dt.datetime:
    """When ``path`` was last written, by the clock of its file system."""
    f = _FS(spark, path)
    return dt.datetime.fromtimestamp(f.fs.getFileStatus(f.p(path)).getModificationTime() / 1000, dt.timezone.utc)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; raise if the file system reports failure."""
    f = _FS(spark, src)
    if not f.fs.rename(f.p(src), f.p(dst)):
        raise OSError(f"rename failed: {src} -> {dst}")


def delete(spark: SparkSession, path: str, recursive: bool = True) -> None:
    """Delete a path this library created in the same run."""
    f = _FS(spark, path)
    if f.fs.exists(f.p(path)):
        f.fs.delete(f.p(path), recursive)


def mkdirs(spark: SparkSession, path: str) -> None:
    f = _FS(spark, path)
    f.fs.mkdirs(f.p(path))


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; an existing one is an error."""
    f = _FS(spark, path)
    f.fs.create(f.p(path), False).close()


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` onto ``dst``, replacing an existing file in one rename.

    Uses ``FileContext.rename`` with ``OVERWRITE``: on HDFS and local disks the
    old file stays readable until the new one takes its place, and nothing
    is deleted separately.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    target = path(dst)
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename_opt = jvm.org.apache.hadoop.fs.Options.Rename
    opts = sc._gateway.new_array(rename_opt, 1)
    opts[0] = rename_opt.OVERWRITE
    ctx.rename(path(src), target, opts)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (scheme and authority filled in)."""
    f = _FS(spark, path)
    return str(f.fs.makeQualified(f.p(path)).toString())
