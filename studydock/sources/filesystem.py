"""Basic file operations on any file system accessible to the Spark session."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        folder_path = self._hadoop_path(str(path))
        self._fs = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(folder_path).toString().rstrip("/")

    def path(self, name: str = "") -> str:
        """Return the full URI of an entry in the folder."""
        return f"{self.uri}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists."""
        temp_path = self._at(f".{uuid4().hex}.tmp")
        target_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path(name))

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
