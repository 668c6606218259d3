"""Folder operations on any file system that Spark is configured to use."""

import re
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import SparkContext

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems that both support.
_ARROW_SCHEMES = {
    name: name for name in ("file", "hdfs", "s3", "gs", "abfs", "abfss")
} | {"s3a": "s3"}


class SharedPath:
    """A local, HDFS or object store path, resolved with Spark's Hadoop configuration."""

    def __init__(self, context: SparkContext, path: str):
        self._jvm = context._jvm
        self._path_class = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def resolved(self) -> str:
        """The qualified path with any mount points resolved. The path must exist."""
        return self._files.resolvePath(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match ``pattern``."""
        matches = self._files.globStatus(self._path_class(self._path, pattern))
        return [match.getPath().toString() for match in matches or ()]

    def names(self) -> list[str]:
        """Return this folder's entry names from a single listing, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        if not self._files.rename(self._path, self._path_class(target)):
            raise OSError(f"could not move {self.qualified} to {target}")


class ManagedFolder(SharedPath):
    """A new folder created and owned by this instance. Only managed folders support deletion."""

    def __init__(self, context: SparkContext, path: str):
        super().__init__(context, path)
        if self.exists():
            raise FileExistsError(self.qualified)
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


@dataclass(frozen=True)
class TaskFolder:
    """A shared folder that Python tasks access directly through Arrow, using credentials from their environment."""

    uri: str

    @classmethod
    def at(cls, folder: SharedPath) -> "TaskFolder":
        """Create an instance for ``folder``, failing fast on the driver if Arrow cannot open its file system."""
        scheme, host, path = re.fullmatch(
            r"([\w+.-]+):(?://([^/]*))?(.*)", folder.resolved, re.DOTALL
        ).groups("")
        if scheme not in _ARROW_SCHEMES:
            raise ValueError(
                f"tasks cannot open {folder.qualified}: use one of {', '.join(_ARROW_SCHEMES)}"
            )
        task_folder = cls(f"{_ARROW_SCHEMES[scheme]}://{host}{quote(path)}")
        task_folder.open()
        return task_folder

    def open(self) -> tuple[FileSystem, str]:
        """Return the Arrow file system and the folder's path within it."""
        return FileSystem.from_uri(self.uri)
