"""File utilities for any file system the Spark session is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding markers and checksums, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> "OwnFile | None":
        """Atomically create a file in this folder and return it, or return ``None`` if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        if target.exists():
            return None
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # Check again: unlike HDFS, a local file system lets a rename overwrite an existing file.
        if target.exists() or not self._system.rename(temp_file._path, target._path):
            return None
        return OwnFile(self.spark, target.path)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        return OwnFolder(self, prefix)


class OwnFile(Location):
    """A file created by this run. Only files and folders created by this run can be deleted."""

    def discard(self) -> None:
        """Delete this file."""
        self._system.delete(self._path, False)


class OwnFolder(Location):
    """A folder created by this run."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._system.mkdirs(self._path)

    def remove(self, name: str) -> None:
        """Recursively delete the entry ``name`` from this folder."""
        self._system.delete((self / name)._path, True)

    def discard(self) -> None:
        """Recursively delete this folder."""
        self._system.delete(self._path, True)

    def publish_as(self, target: Location) -> None:
        """Atomically rename this folder to ``target``. Call this once all its contents are written."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.path)
