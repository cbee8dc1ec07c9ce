"""Helpers for small files and folders on any file system Spark is configured for."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the fully qualified path of a file or subfolder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._system.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        entries = self._system.listStatus(self._at(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: The target already exists.
        """
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The target must not already exist."""
        target_path = self._at(new_name)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._at(name), target_path
        ):
            raise FileExistsError(self.child(new_name))

    def _at(self, name: str):
        return self._make_path(self.child(name))


class OwnedFolder(Folder):
    """A uniquely named scratch subfolder. This is the only folder type that supports deletion."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, parent.child(f"scratch-{uuid4().hex}"))

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._make_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._system.mkdirs(self._make_path(self.path))
        self._system.deleteOnExit(self._make_path(self.path))
