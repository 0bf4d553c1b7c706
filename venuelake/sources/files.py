"""Directory operations on any Hadoop-compatible file system. Datasets are only read and written through Spark."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. Local disks and object stores do not, so threads need a lock.
_CREATE_LOCK = Lock()


def generate_unique_name(prefix: str) -> str:
    """Generate a directory, file or schema name that is unique across runs."""
    return f"{prefix}_{uuid4().hex[:16]}"


class Folder:
    """Hadoop FileSystem wrapper for a root directory. All methods take paths relative to the root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _at(self, rel_path: str):
        return self._path_class(self.path(rel_path))

    def path(self, rel_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{rel_path}"

    def uri(self, rel_path: str = "") -> str:
        """Return the fully qualified URI, for code that is unaware of Spark's default file system."""
        return self._fs.makeQualified(self._at(rel_path)).toUri().toString()

    def exists(self, rel_path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._at(rel_path))

    def is_file(self, rel_path: str = "") -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._at(rel_path))

    def size(self, rel_path: str = "") -> int:
        """Return the size in bytes of a file or directory tree, or 0 if the path does not exist."""
        return (
            self._fs.getContentSummary(self._at(rel_path)).getLength()
            if self.exists(rel_path)
            else 0
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the matching relative paths in ascending order."""
        return [
            self._relative(status, pattern)
            for status in self._fs.globStatus(self._at(pattern)) or []
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last matching relative path in sort order, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._at(pattern))
        return self._relative(statuses[-1], pattern) if statuses else None

    @staticmethod
    def _relative(status, pattern: str) -> str:
        return "/".join(
            status.getPath().toString().split("/")[-1 - pattern.count("/") :]
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` instead of overwriting an existing target."""
        destination = self._at(target)
        if self._fs.exists(destination):
            raise FileExistsError(self.path(target))
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(source), destination):
            error_class = FileExistsError if self._fs.exists(destination) else OSError
            raise error_class(
                f"could not move {self.path(source)} to {self.path(target)}"
            )

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path under the root and delete it recursively on exit."""
        temp_path = generate_unique_name(prefix)
        try:
            yield temp_path
        finally:
            self._fs.delete(self._at(temp_path), True)

    def read_text(self, rel_path: str) -> str:
        """Read a small file as text."""
        with closing(self._fs.open(self._at(rel_path))) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, rel_path: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_file``."""
        self.create_file(rel_path, text.encode())

    def create_file(self, rel_path: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        with self.temporary_child("_unfinished") as temp_path:
            with closing(self._fs.create(self._at(temp_path), False)) as stream:
                stream.write(content)
            with _CREATE_LOCK:
                self.move(temp_path, rel_path)
