"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory URI, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark, self.uri = spark, uri
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        """Return the location of ``name`` within this directory."""
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a small UTF-8 file, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> bool:
        """Rename this path unless ``target`` already exists; return whether it succeeded."""
        return not target.exists() and self._files.rename(self._path, target._path)

    def move_into(self, target: "Location") -> None:
        """Recursively move this directory's data into ``target``, creating it if needed. Idempotent."""
        if not self.exists():
            return
        if not target.exists():
            target._files.mkdirs(target._path.getParent())
            if not self.rename(target):
                raise OSError(f"{self.uri} could not be renamed to {target.uri}")
            return
        for name in self.children():
            if not name.startswith("_"):
                self.child(name).move_into(target.child(name))


class OwnedFolder(Location):
    """A uniquely named directory that this instance creates under ``parent`` and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"valuesift-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete this directory."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class TemporaryFolder(OwnedFolder):
    """A temporary directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._files.deleteOnExit(self._path)
