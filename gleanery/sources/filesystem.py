"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_of(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths under the folder that match a glob."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._child(pattern)) or []
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            created = not self.has(name) and self._fs.rename(
                temp_path, self._child(name)
            )
        except Py4JJavaError:
            if not self.has(name):
                raise
            return False
        if not created and not self.has(name):
            raise OSError(f"could not create {self.path}/{name}")
        return created

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time. Raise if it has no effect, since object stores silently ignore it."""
        file_path = self._child(name)
        self._fs.setTimes(file_path, epoch_millis, -1)
        if self._fs.getFileStatus(file_path).getModificationTime() != epoch_millis:
            raise OSError(
                f"the file system of {self.path} cannot change the time of a file"
            )

    def folder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        subfolder = self._fresh_folder(prefix)
        self._fs.deleteOnExit(subfolder)
        return subfolder.toString()

    @contextmanager
    def folder_for_block(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the `with` block exits."""
        subfolder = self._fresh_folder(prefix)
        try:
            yield subfolder.toString()
        finally:
            self._fs.delete(subfolder, True)

    def _fresh_folder(self, prefix: str):
        subfolder = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(subfolder)
        return subfolder

    def _child(self, name: str):
        return self._path_of(self._path, name)


def input_file_sizes(df: DataFrame, fewer_than: int) -> list[int] | None:
    """Return the input file sizes of `df` in bytes, or None if the file count is at least `fewer_than`."""
    files = df._jdf.inputFiles()
    if len(files) >= fewer_than:
        return None
    spark = df.sparkSession
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    uri_class = spark._jvm.java.net.URI
    paths = [path_class(uri_class(file)) for file in files]
    return [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    ]
