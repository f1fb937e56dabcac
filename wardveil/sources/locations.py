"""Path utilities for any Hadoop-compatible file system accessible to the Spark session."""

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """The sorted names within this folder; none if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def first_data_name(self) -> str:
        """Return the name of any data entry in this directory, or an empty string if it has none."""
        fs, path = self._resolve()
        if fs.isDirectory(path):
            entries = fs.listStatusIterator(path)
            while entries.hasNext():
                name = entries.next().getPath().getName()
                if "=" in name or not name.startswith(("_", ".")):
                    return name
        return ""

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).depth()

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isFile()

    def files(self) -> Iterator[str]:
        """Recursively yield the relative paths of all files under this directory."""
        fs, path = self._resolve()
        for entry in fs.listStatus(path):
            name = entry.getPath().getName()
            if entry.isFile():
                yield name
            else:
                yield from (f"{name}/{file}" for file in (self / name).files())

    def copy_to(self, target: "Location") -> None:
        """Copy this file to a new file at ``target``."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        hadoop_fs.FileUtil.copy(
            *self._resolve(), *target._resolve(), False, False, hadoop_conf
        )

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create this file with the given text. Return False if it already exists."""
        fs, path = self._resolve()
        _, temp_path = Location(
            self.spark, f"{self.path}.{uuid4().hex}.pending"
        )._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.exists(path) and fs.rename(temp_path, path):
            return True
        fs.delete(temp_path, False)
        return False


class RunDirectory:
    """A uniquely named directory owned by this run. The library deletes no other directories."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.location = parent / self.name

    def remove(self) -> None:
        fs, path = self.location._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, path = self.location._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
