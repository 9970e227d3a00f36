"""Basic file operations on any file system configured for Spark."""

from collections.abc import Callable
from datetime import date
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding dotfiles, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def partition_dates(self, column: str) -> list[date]:
        """Return the sorted dates of this folder's ``<column>=<date>`` partitions."""
        prefix = f"{column}="
        names = (name for name in self.names() if name.startswith(prefix))
        return [date.fromisoformat(name.removeprefix(prefix)) for name in names]

    def touch(self) -> None:
        """Atomically create an empty file."""
        self._system.createNewFile(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file by writing and renaming a temporary file."""
        temp_path = self._path_type(self._path.getParent(), f".{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def make_folder(self) -> Callable[..., None]:
        """Create this folder, which must not already exist.

        Returns:
            A cleanup function that deletes the folder or a named subfolder. This is the only
            delete operation exposed, so a job can only delete folders it created.
        """
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)

        def cleanup(name: str | None = None) -> None:
            path = self._path_type(self._path, name) if name else self._path
            self._system.delete(path, True)
            self._system.cancelDeleteOnExit(path)

        return cleanup

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create a folder with ``make_folder`` and register it for deletion on application exit."""
        cleanup = self.make_folder()
        self._system.deleteOnExit(self._path)
        return cleanup
