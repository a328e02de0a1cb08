"""Basic file operations on any Hadoop file system available to the Spark session."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write text to a new file. Fail if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> bool:
        """Rename this file unless ``target`` exists. Return whether the rename succeeded."""
        return not target.exists() and self._system.rename(self._path, target._path)
