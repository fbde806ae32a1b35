"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """Return a subfolder's sorted non-hidden entries, or an empty list if it doesn't exist."""
        folder = self._hadoop_path(self / subfolder)
        if not self._files.exists(folder):
            return []
        entries = self._files.listStatus(folder)
        entry_names = (entries[i].getPath().getName() for i in range(len(entries)))
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the others."""
        matches = self._files.globStatus(self._hadoop_path(self / pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_pending-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        self._files.delete(temp_path, False)
        return False


class SubfolderAllocator:
    """Allocates unique subfolders and restricts deletion to the ones it allocated."""

    def __init__(self, parent: Folder):
        self.parent = parent
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Allocate and return a unique subfolder name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def remove(self, name: str) -> None:
        """Delete a subfolder allocated by ``new``. Raise ``KeyError`` for any other name."""
        self._made.remove(name)
        path = self.parent._hadoop_path(self.parent / name)
        self.parent._files.delete(path, True)
        self.parent._files.cancelDeleteOnExit(path)

    def remove_at_exit(self, name: str) -> None:
        """Ensure an allocated subfolder exists and mark it for deletion on application exit."""
        if name not in self._made:
            raise KeyError(name)
        path = self.parent._hadoop_path(self.parent / name)
        self.parent._files.mkdirs(path)
        self.parent._files.deleteOnExit(path)

    def remove_all(self) -> None:
        """Delete every subfolder allocated by ``new``."""
        for name in list(self._made):
            self.remove(name)
