"""Read and write small text files on any file system Spark is configured for."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._jvm = spark._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(location)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        # Join the paths in the JVM: one Py4J call per entry is slow for a stream's many commits.
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def read(self, name: str) -> str:
        """Read a file as text."""
        with closing(self._files.open(self._make_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._make_path(self._path, f"_{uuid.uuid4().hex}.tmp")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        target_path = self._make_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )
