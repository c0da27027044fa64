"""Read and write small metadata files on any file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI. A path without a scheme resolves to the cluster's default file system."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._system.isDirectory(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(
                f"Another writer created {target_path.toString()} first"
            )

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory and delete it when the block exits."""
        temp_dir = self._child(f"scratch-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)

    def scratch_until_exit(self) -> str:
        """Create a uniquely named temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._child(f"casemill-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
