"""Small-file I/O on any file system Spark supports: HDFS, an object store or local disk."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path and the Spark session whose Hadoop configuration resolves it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        file_system, path = self.resolve()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def child_names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it doesn't exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def read_json(self) -> Any:
        """Read and parse the small JSON file at this path."""
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, document: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        file_system, path = self.resolve()
        temp_path = path.suffix(".draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
