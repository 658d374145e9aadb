"""Filesystem access for folders named by Spark paths: from Python tasks, and through the session's own file systems."""

from __future__ import annotations


def resolve(path: str):
    """(filesystem, path) for a Spark path: local, ``file:``, ``hdfs://``, ``s3://`` and so on."""
    from pyarrow import fs
    if path.startswith("file:") and not path.startswith("file://"):
        path = path[len("file:"):]
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def open_for_write(folder: str, name: str):
    """Create ``folder`` if needed and open ``folder/name`` for writing bytes (replacing it)."""
    filesystem, base = resolve(folder)
    filesystem.create_dir(base, recursive=True)
    return filesystem.open_output_stream(f"{base.rstrip('/')}/{name}")


def jvm_path(spark, folder: str):
    """(file system, path) of a folder, as the session itself reaches it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
