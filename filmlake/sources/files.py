"""Folder operations built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

FILES_PER_THREAD, MAX_THREADS = 16, 32


class Folder:
    """A folder on a Hadoop-compatible file system. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._new_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, normalised URI, which is identical for equivalent paths."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def partitions(self, column: str) -> list[str]:
        """Return the partition values of ``column``, parsed from the subfolder names."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def existing(self, names: Iterable[str]) -> list[str]:
        """Return the paths of the named entries, skipping any that do not exist."""
        paths = [f"{self.path}/{name}" for name in names]
        return [path for path in paths if self._system.exists(self._new_path(path))]

    def count(self) -> int:
        """Return the number of entries. Much cheaper than ``names``, which fetches each entry from the JVM."""
        return len(self._entries())

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._location).getLength()

    def create(self) -> "Folder":
        self._system.mkdirs(self._location)
        return self

    def new_child(self, name: str) -> "Folder":
        """Create a subfolder that ``discard`` can delete. Raise ``FileExistsError`` if it already exists."""
        child = self.child(name)
        if child.exists():
            raise FileExistsError(child.path)
        child._made_here = True
        return child.create()

    def temporary_child(self, name: str) -> "Folder":
        """Create a subfolder that is deleted when the application exits."""
        child = self.new_child(name)
        self._system.deleteOnExit(child._location)
        return child

    def discard(self) -> None:
        """Recursively delete a folder created by ``new_child``. Raise ``PermissionError`` for any other folder."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run.")
        self._system.delete(self._location, True)

    def mark(self, name: str) -> None:
        """Create a marker file. The file is empty, so it appears atomically."""
        self._system.create(self._new_path(self._location, name), False).close()

    def move_to(self, target: "Folder") -> None:
        if not self._system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def _entries(self) -> Sequence:
        return self._system.listStatus(self._location) if self.exists() else []


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Return the first non-blank line (or None) of each plain or compressed text file without running a Spark job."""
    hadoop = spark._jvm.org.apache.hadoop
    java_io = spark._jvm.java.io
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_cls = hadoop.fs.Path
    buffered_reader_cls = java_io.BufferedReader
    stream_reader_cls = java_io.InputStreamReader
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_first_line(path: str) -> str | None:
        hadoop_path = path_cls(path)
        stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
        codec = codec_factory.getCodec(hadoop_path)
        with closing(
            buffered_reader_cls(
                stream_reader_cls(
                    codec.createInputStream(stream) if codec else stream, "UTF-8"
                )
            )
        ) as reader:
            return next(
                (line for line in iter(reader.readLine, None) if line.strip()), None
            )

    with ThreadPoolExecutor(
        min(len(paths) // FILES_PER_THREAD + 1, MAX_THREADS)
    ) as pool:
        return list(pool.map(read_first_line, paths))
