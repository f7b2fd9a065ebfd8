"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths that match a glob pattern, in descending name order."""
    fs, hadoop_path = locate(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def get_size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Fails if the destination already exists."""
    fs, hadoop_path = locate(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, locate(spark, new_path)[1]
    ):
        raise FileExistsError(f"Cannot rename {path} to {new_path}.")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file and its parent folders. Fails if the file already exists."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(json.dumps(content, indent=2), "utf-8"))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
