"""File-system operations needed for atomic output folders."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """The file system behind a path, as the Spark session sees it.

    Output folders are committed by writing into a hidden staging folder
    next to the target and renaming it into place, so a stopped run never
    leaves a partial target behind and a rerun simply starts again.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        root = self._path_cls(path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _p(self, path: str):
        return self._path_cls(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_folder(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs.getFileStatus(self._p(path)).isDirectory())

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def list_names(self, path: str) -> list[str]:
        """Names of the entries directly under ``path`` (empty if absent)."""
        if not self.exists(path):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self._p(path))]

    def qualify(self, path: str) -> str:
        return str(self._fs.makeQualified(self._p(path)).toString())
