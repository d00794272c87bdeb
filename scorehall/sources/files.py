"""Basic file operations on any file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession


def partition_name(column: str, value: int | None) -> str:
    """Return the Hive-style directory name that Spark uses for a partition value."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._temporary: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same on any node."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes, or 0 if it doesn't exist."""
        path = self._resolve(name)
        return (
            self._fs.getContentSummary(path).getLength() if self._fs.exists(path) else 0
        )

    def has_file(self, name: str) -> bool:
        """Return whether the entry exists and is a file."""
        return self._fs.isFile(self._resolve(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries in this directory or a subdirectory."""
        path = self._resolve(subfolder)
        entries = self._fs.listStatus(path) if self._fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise FileExistsError if it already exists."""
        target_path = self._resolve(name)
        temp_path = self._hadoop_path(target_path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.child(name))

    def create_folder(self, name: str) -> None:
        """Create a subdirectory if it doesn't exist."""
        self._fs.mkdirs(self._resolve(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry if it exists. Never overwrites the destination."""
        if self.exists(name):
            self._fs.mkdirs(self._resolve(new_name).getParent())
            if self.exists(new_name) or not self._fs.rename(
                *map(self._resolve, (name, new_name))
            ):
                raise OSError(
                    f"can't move {self.child(name)} to {self.child(new_name)}"
                )

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path(path))
        self._fs.deleteOnExit(self._hadoop_path(path))
        self._temporary.add(path)
        return path

    def remove_temporary(self) -> None:
        """Delete the subdirectories created by `make_temporary` on this instance."""
        while self._temporary:
            path = self._hadoop_path(self._temporary.pop())
            self._fs.delete(path, True)
            self._fs.cancelDeleteOnExit(path)

    def _resolve(self, name: str):
        return self._hadoop_path(self.child(name))
