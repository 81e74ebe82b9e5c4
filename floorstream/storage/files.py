"""Read and write small text files on any file system Spark is configured for."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        jvm_path,
    )


class Folder:
    """A directory of small text files, accessed through the Hadoop ``FileSystem`` API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._file_system, self._path = hadoop_path(spark, path)

    def has(self, name: str) -> bool:
        """Return whether the file exists."""
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"Another writer has already made {self._child(name)}."
            )

    def _child(self, name: str):
        return self._new_path(self._path, name)
