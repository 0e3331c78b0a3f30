"""File and directory utilities for any file system Spark can access. No row data is processed."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper for ``path``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI so it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def sizes(self, directory: str) -> dict[str, int]:
        """Map the name of each entry directly under ``directory`` to its size in bytes."""
        entries = self._fs.listStatus(self._path(directory))
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._path(pattern)) or []
        ]

    def make_folder(self, directory: str) -> None:
        if not self._fs.mkdirs(self._path(directory)):
            raise OSError(f"cannot create {directory}")

    def move(self, source: str, target: str) -> None:
        """Move a file or merge a directory into ``target``. A retry resumes an interrupted move."""
        if not self.exists(source):
            return
        if not self.exists(target):
            if not self._fs.rename(self._path(source), self._path(target)):
                raise OSError(f"cannot move {source} to {target}")
        elif self.is_folder(source):
            for name in self.names(source):
                self.move(f"{source}/{name}", f"{target}/{name}")

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named directory under ``parent``."""
        path = self.qualified(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder(path)
        return OwnFolder(path, self._fs, self._path(path))


class OwnFolder:
    """A directory created by this process. Only these directories can be deleted."""

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
