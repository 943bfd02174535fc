"""Shared working folders and file-system access through Hadoop's FileSystem API.

Jobs that write intermediate or published tables keep them in the shared
folder the cluster names in ``spark.checkpoint.dir`` (read from the session),
so every executor and a restarted driver see the same files.  File-system
calls go through the JVM's Hadoop ``FileSystem`` so they work the same on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Folders and files that this process made: only these, and what they hold, may be deleted.
_made: set[str] = set()


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for working data."""


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder shared by all executors")
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder (not created yet)."""
    return made_here(f"{shared_dir(spark)}/panelflow/{label}-{uuid.uuid4().hex[:12]}")


def made_here(path: str) -> str:
    """Note that this process makes `path`, which no other one uses; returns it."""
    _made.add(path.rstrip("/"))
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the shared folder if it is unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/panelflow/checkpoints")


class FileSystem:
    """Small wrapper over ``org.apache.hadoop.fs.FileSystem`` for one session."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty when it does not exist)."""
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())

    def mkdirs(self, path: str) -> None:
        fs, p = self._path(path)
        fs.mkdirs(p)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, data: bytes) -> None:
        fs, p = self._path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def is_own(self, path: str) -> bool:
        """Whether this process made `path` or a folder that holds it."""
        parts = path.rstrip("/").split("/")
        return any("/".join(parts[:n]) in _made for n in range(len(parts), 0, -1))

    def move_own(self, path: str, to: str) -> None:
        """Move a folder that this process made to a new place; anything else is refused."""
        if not self.is_own(path) or self.exists(to):
            raise PermissionError(f"not made by this process, or there already: {path}, {to}")
        fs, p = self._path(path)
        self.mkdirs(to.rsplit("/", 1)[0])
        if not fs.rename(p, self._path(to)[1]):
            raise OSError(f"could not move {path} to {to}")

    def delete_own(self, path: str) -> None:
        """Delete what this process made; anything else is refused."""
        if not self.is_own(path):
            raise PermissionError(f"not made by this process: {path}")
        fs, p = self._path(path)
        if fs.exists(p):
            fs.delete(p, True)
