"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def compute_listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of files under a path without reading them."""
    files_df = spark.read.format("binaryFile").load(str(path), recursiveFileLookup=True)
    digest_sql = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files_df.selectExpr(digest_sql).first()[0]


class Folder:
    """A folder on any Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        return self._files.makeQualified(self._root).toString()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._child(unique_name(".draft"))
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{unique_name('kerbside')}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
