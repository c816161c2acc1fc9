"""Lightweight file operations on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or a local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Fully qualify the path, since the catalog resolves relative paths against its own base.
        self._path = self._files.makeQualified(path)
        self.uri = self._path.toString()
        self._temporary = False

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def escaped_uri(self) -> str:
        """Return the percent-encoded URI, as expected by libraries other than Spark."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        sorted_matches = self._files.globStatus(
            Location(self.spark, f"{escaped_dir}/{pattern}")._path
        )
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._path)

    def mark_temporary(self) -> "Location":
        """Mark a directory that this application has just created for deletion on exit."""
        self._files.deleteOnExit(self._path)
        self._temporary = True
        return self

    def remove_temporary(self) -> None:
        """Delete a directory marked as temporary immediately instead of on exit."""
        if not self._temporary:
            raise PermissionError(f"{self.uri} wasn't made by this application")
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, content: bytes) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self.uri)
