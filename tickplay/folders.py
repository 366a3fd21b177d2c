"""File operations needed for commits, on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Self

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Write options for rename-based commits: disable _SUCCESS markers and checksum files.
DATA_FILES_ONLY_CONF = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(self._configuration)
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            # Use the raw file system so hidden checksum files don't accompany published files.
            self._fs = self._fs.getRawFileSystem()

    def uri(self) -> str:
        """Return the folder's absolute, percent-encoded URI."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString()

    def resolved_uri(self) -> str:
        """Return the folder's URI after resolving mount points. The folder must exist."""
        return self._fs.resolvePath(self._at("")).toUri().toASCIIString()

    def locate(self, name: str) -> str:
        """Return the fully qualified path of `name` for Spark. It may be outside the folder."""
        return self._fs.makeQualified(self._at(name)).toString()

    def create(self) -> Self:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._at(""))
        return self

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a folder."""
        return self._fs.getFileStatus(self._at("")).isFile()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._name_of(status, pattern) for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last result of `glob(pattern)` without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return self._name_of(statuses[len(statuses) - 1], pattern) if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_new(self, source: str, target: str) -> None:
        """Rename `source` to `target`, creating parent folders. Fail if `target` exists."""
        target_path = self._at(target)
        if not self._fs.exists(target_path.getParent()):
            self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._at(source), target_path
        ):
            raise FileExistsError(f"another writer has taken {self.path}/{target}")

    def graft(self, source: str, target: str = ".") -> None:
        """Recursively merge `source` into `target`, with one rename per new file or subtree."""
        for child in self._fs.listStatus(self._at(source)):
            name = child.getPath().getName()
            move = self.graft if self.exists(f"{target}/{name}") else self.move_new
            move(f"{source}/{name}", f"{target}/{name}")

    def move_over(self, source: str, target: str) -> None:
        """Rename the file `source` to `target`, overwriting any existing file in one operation."""
        # A plain rename overwrites on POSIX; HDFS returns false and object stores raise an error.
        with suppress(Py4JJavaError):
            if self._fs.rename(self._at(source), self._at(target)):
                return
        hadoop = self._jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._configuration
        )
        context.rename(self._at(source), self._at(target), options)

    @contextmanager
    def staging(self, parent: str = ".") -> Iterator[str]:
        """Yield a unique hidden staging path, and delete anything left there on exit."""
        name = posixpath.normpath(f"{parent}/_staging-{uuid.uuid4().hex}")
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []

    @staticmethod
    def _name_of(status, pattern: str) -> str:
        parts = status.getPath().toString().split("/")
        return "/".join(parts[-1 - pattern.count("/") :])

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")
