"""List directories and access small state files using the session's Hadoop configuration, so
any path that Spark can read is supported."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_ENTRIES_PER_CALL = 50_000
_BYTES_PER_CALL = 1 << 16


class DirectoryEntry(NamedTuple):
    """A direct child of a folder. ``modified_at`` is in this process's local time zone."""

    name: str
    size: int
    modified_at: datetime
    is_folder: bool


@contextmanager
def as_os_errors() -> Iterator[None]:
    """Re-raise a JVM exception as an ``OSError`` that reports its root cause."""
    try:
        yield
    except Py4JJavaError as error:
        cause = error.java_exception
        while inner := cause.getCause():
            cause = inner
        message = cause.toString()
        is_not_found = (
            "FileNotFoundException" in message and "Permission denied" not in message
        )
        raise (FileNotFoundError if is_not_found else OSError)(message) from error
    except PySparkException as error:
        raise OSError(str(error)) from error


class Folder:
    """A directory on a file system shared across the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        paths = self._as_texts(to_paths(self._files.listStatus(self._path)))
        return sorted(path.rpartition("/")[2] for path in paths)

    def entries(self) -> Iterator[DirectoryEntry]:
        """Yield the folder's entries, fetched in columnar batches to avoid per-entry JVM calls."""
        iterators, lists, collections, transformers = (
            getattr(self._jvm, f"org.apache.commons.collections4.{name}Utils")
            for name in ("Iterator", "List", "Collection", "Transformer")
        )

        def fetch_column(batch: object, getter: str) -> list[str]:
            values = collections.collect(batch, transformers.invokerTransformer(getter))
            return self._as_texts(values.toArray())

        statuses = iterators.toList(
            iterators.getIterator(self._files.listStatus(self._path))
        )
        for batch in lists.partition(statuses, _ENTRIES_PER_CALL):
            getters = ("getPath", "getLen", "getModificationTime", "isDirectory")
            for path, size, millis, is_folder in zip(
                *(fetch_column(batch, getter) for getter in getters)
            ):
                modified_at = datetime.fromtimestamp(int(millis) / 1000)
                yield DirectoryEntry(
                    path.rpartition("/")[2], int(size), modified_at, is_folder == "true"
                )

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toString()

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder, or return '' if it does not exist."""
        path = self._new_path(self._path, name)
        if not self._files.exists(path):
            return ""
        with closing(self._files.open(path)) as stream:
            return stream.readAllBytes().decode()

    def read_first_line(self, name: str) -> bytes:
        """Read up to the first LF without scanning the whole file. Raise ``OSError`` on failure."""
        buffer = b""
        with as_os_errors():
            path = self._new_path(f"{self._path.toString()}/{name}")
            with closing(self._files.open(path)) as stream:
                while b"\n" not in buffer and (
                    chunk := stream.readNBytes(max(len(buffer), _BYTES_PER_CALL))
                ):
                    buffer += chunk
        return buffer.partition(b"\n")[0]

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._files.create(self._new_path(self._path, name))) as stream:
            stream.write(content)

    def move(self, name: str, target: "Folder") -> None:
        """Move a file to the same relative path under ``target``, unless that path exists."""
        source, destination = (
            self._new_path(folder._path, name) for folder in (self, target)
        )
        if not (
            self._files.exists(destination) or self._files.rename(source, destination)
        ):
            raise OSError(
                f"cannot move {source.toString()} to {destination.toString()}"
            )

    def _as_texts(self, array: object) -> list[str]:
        """Convert a Java array to strings, joining in the JVM to avoid per-element Py4J calls."""
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(array).mkString("\0")
        )
        return joined.split("\0") if joined else []


class OwnedFolder(Folder):
    """A folder created by this instance, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path, True)
