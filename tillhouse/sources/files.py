"""File utilities for any file system accessible to the Spark session."""

import json
import os
from collections.abc import Iterator
from typing import Any
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, including its scheme."""
        return self._system.makeQualified(self._path).toUri().toString().rstrip("/")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def local_path(self) -> str | None:
        """Return the OS path if the location is on a local or mounted disk, otherwise None."""
        uri = urlsplit(self.uri())
        return unquote(uri.path) if uri.scheme == "file" else None

    def matches(self, *, files_only: bool = False) -> Iterator[str]:
        """Expand the path as a glob and return the matching paths in name order."""
        statuses = self._system.globStatus(self._path) or ()
        return (
            status.getPath().toString()
            for status in statuses
            if not files_only or status.isFile()
        )

    def last_match(self) -> str | None:
        """Return the last path from :meth:`matches`, or None if nothing matches."""
        statuses = self._system.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Rename to ``path``, which must not already exist."""
        target = Location(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        if not self._system.rename(self._path, target._path):
            raise (
                FileExistsError(path)
                if target.exists()
                else OSError(f"could not move {self._text} to {path}")
            )

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a JSON file atomically, without overwriting an existing file.

        Only one concurrent writer succeeds on HDFS and on file systems that support hard links. On an object
        store, the existence check and the rename are separate steps, so more than one may succeed.
        """
        temp_file = Location(self._spark, f"{self._text}.{uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._link_to(temp_file):
            temp_file.remove()
        else:
            temp_file.move_to(self._text)

    def _link_to(self, source: "Location") -> bool:
        """Hard-link this path to ``source``, or return False if unsupported. Unlike a rename, this never overwrites."""
        if not (path := self.local_path()):
            return False
        try:
            os.link(source.local_path(), path)
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
