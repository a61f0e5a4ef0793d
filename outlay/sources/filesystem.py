"""Filesystem operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on any filesystem that the session can access through a Hadoop connector."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so it resolves identically on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self) -> None:
        """Create an empty marker file."""
        self._system.create(self._path, True).close()

    def settle(self, default: str) -> str:
        """Return the name of this folder's marker file, creating it as ``default`` if absent."""
        if markers := self.children():
            return markers[0]
        self._system.create(self._new_path(self._path, default), True).close()
        return default

    def rename(self, name: str) -> None:
        """Rename the file within its parent folder."""
        if not self._system.rename(
            self._path, self._new_path(self._path.getParent(), name)
        ):
            raise OSError(f"Could not rename {self._path.toString()} to {name}")

    def delete(self) -> None:
        """Delete the path recursively. Intended for temporary folders the caller just created."""
        self._system.delete(self._path, True)


class MarkerFileCounter:
    """A monotonically increasing counter, persisted as the name of a folder's only marker file."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def value(self) -> int:
        """Return the current value, or zero if the counter has never been advanced."""
        return max(
            map(int, HadoopPath(self._spark, self._folder).children()), default=0
        )

    def advance(self, value: int) -> None:
        """Advance the counter to ``value`` atomically, so a crash cannot leave a partial update."""
        if current_value := self.value():
            HadoopPath(self._spark, f"{self._folder}/{current_value}").rename(
                str(value)
            )
        else:
            HadoopPath(self._spark, f"{self._folder}/{value}").touch()
