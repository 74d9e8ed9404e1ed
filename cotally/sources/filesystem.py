"""Hadoop file system operations that Spark's readers and writers do not expose."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``uri``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(uri).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether a path or glob matches at least one file or directory."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and no trailing slash."""
        return self._fs.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def discard(self, path: str) -> None:
        """Delete a path recursively. Use only on paths that the caller created during this run."""
        self._fs.delete(self._path(path), True)

    def make_temporary(self, directory: str) -> None:
        """Create a directory that is deleted when the application exits."""
        self._fs.mkdirs(self._path(directory))
        self._fs.deleteOnExit(self._path(directory))
