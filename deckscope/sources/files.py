"""Small file-system helpers over the Hadoop FileSystem API, so that paths on
HDFS, object stores and local disks behave alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet."""
    fs, p = _fs_and_path(spark, source)
    if not fs.rename(p, _fs_and_path(spark, target)[1]):
        raise OSError(f"can't rename {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def file_signature(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every data file under ``path`` (or of
    ``path`` itself), from one recursive listing, to detect changed input."""
    fs, p = _fs_and_path(spark, path)
    out = []
    if fs.getFileStatus(p).isFile():
        st = fs.getFileStatus(p)
        return [(str(st.getPath()), int(st.getLen()), int(st.getModificationTime()))]
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append((str(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """A folder holding no data files (only markers such as _SUCCESS, or nothing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isFile():
        return False
    return all(s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))
