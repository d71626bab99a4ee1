"""Metadata file I/O and directory listing on any Hadoop file system configured for the cluster."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class UnsupportedLocation(ValueError):
    """Raised when Spark, or a task that opens files directly, cannot access a location with the session's config."""


def hadoop_configuration(spark: SparkSession):
    """Return the Hadoop configuration used by Spark's readers: cluster settings plus session overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._as_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._as_path(str(location))
        try:
            self._files = root.getFileSystem(hadoop_configuration(spark))
        except Py4JJavaError as error:
            raise UnsupportedLocation(
                f"Spark cannot open {location}: {error.java_exception.getMessage()}"
            ) from error
        self.uri = self._files.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._as_path(self.path(name)))

    def mount_target(self) -> str:
        """Resolve the folder's URI through the mount table. The folder does not need to exist yet."""
        ancestor = self._as_path(self.uri)
        while not self._files.exists(ancestor):
            ancestor = ancestor.getParent()
        return self._files.resolvePath(ancestor).toString() + self.uri.removeprefix(
            ancestor.toString()
        )

    def list(self, name: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in a subfolder that match a glob pattern, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._files.listStatus(self._as_path(self.path(name)), glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def create_folder(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its path."""
        self._files.mkdirs(self._as_path(self.path(name)))
        return self.path(name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._as_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if it already exists."""
        target_path = self._as_path(self.path(name))
        temp_path = self._as_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.partial"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.path(name))
