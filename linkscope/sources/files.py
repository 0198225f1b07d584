"""Write-once folders on any Hadoop-compatible file system.

Restartable jobs keep each step's output in a folder of its own. Every
attempt at a step writes a fresh ``attempt-<tag>-<id>`` folder, and the step
is done once any attempt committed (Spark wrote ``_SUCCESS``). A folder left
half-written by a stopped run is ignored, never overwritten or deleted, so a
rerun can never destroy output that an earlier run committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def committed(self, path: str) -> bool:
        p = self._Path(f"{path}/_SUCCESS")
        return p.getFileSystem(self._conf).exists(p)

    def is_folder(self, path: str) -> bool:
        p = self._Path(path)
        fs = p.getFileSystem(self._conf)
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        fs = p.getFileSystem(self._conf)
        if not fs.exists(p):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(p))

    def committed_attempt(self, step: str) -> str | None:
        """The first committed attempt folder of ``step``, or None."""
        for child in self.children(step):
            if child.startswith("attempt-") and self.committed(f"{step}/{child}"):
                return f"{step}/{child}"
        return None

    def write_once(self, step: str, write, tag: str = "") -> str:
        """The committed attempt folder of ``step``, writing a new one if none exists.

        ``write`` receives the new attempt's path and must write it with a
        Spark writer, which commits it with ``_SUCCESS``.
        """
        found = self.committed_attempt(step)
        if found is not None:
            return found
        path = f"{step}/attempt-{tag}-{uuid.uuid4().hex[:12]}"
        write(path)
        return path
