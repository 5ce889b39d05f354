"""Helpers for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import csv
import io
import json
import uuid
from importlib import resources
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, for manifests, summaries and settings."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._location(self.path or "/").getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def url(self) -> str:
        """Return the fully qualified URI, for programs that do not know Spark's default file system."""
        return (
            self._files.makeQualified(self._location(self.path or "/"))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        )

    def read_text(self, name: str) -> str:
        """Read a UTF-8 text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        return json.loads(self.read_text(name))

    def create_json(self, name: str, content: Any) -> None:
        """Write a new JSON file; see `create`."""
        self.create(name, json.dumps(content, indent=1, default=str).encode("utf-8"))

    def create(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(self.path_of(name))

    def _at(self, name: str):
        return self._location(self.path_of(name))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    parent, separator, name = str(path).rpartition("/")
    return HadoopDirectory(spark, parent if separator else ".").read_text(name)


def read_settings(
    spark: SparkSession, path: str | None, default_resource: str
) -> list[dict[str, str]]:
    """Read the rows of the CSV config file at `path`, or of the packaged default if no path is given."""
    if path:
        text = read_text(spark, path)
    else:
        text = (
            resources.files("lorehouse")
            .joinpath(default_resource)
            .read_text(encoding="utf-8")
        )
    return list(csv.DictReader(io.StringIO(text)))
