"""Versioned storage: data is replaced by committing a new version, without deleting old ones."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from staycast.sources import files


class Version(NamedTuple):
    number: int
    path: str


class VersionedFolder:
    """A location with one subdirectory per version. Concurrent writers are not supported.

    A version becomes visible when it is added to the commit log, after all its data is written.
    Each attempt writes to a unique subdirectory, so an interrupted run is invisible to readers
    and needs no cleanup before the next run. Log entries are numbered consecutively, so lookups
    use binary search and never require a directory listing.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def newest_first(self) -> Iterator[Version]:
        return map(self._entry, reversed(range(self._log_length())))

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def find(self, number: int) -> Version | None:
        indices = range(self._log_length())
        index = bisect_left(
            indices, number, key=lambda index: self._entry(index).number
        )
        version = self._entry(index) if index in indices else None
        return version if version and version.number == number else None

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[Version]:
        """Yield a version to write (the next by default) and commit it if the block succeeds."""
        index = self._log_length()
        latest = self._entry(index - 1) if index else None
        if number is None:
            number = latest.number + 1 if latest else 1
        elif latest and number <= latest.number:
            raise ValueError(
                f"Cannot write version {number} of {self.location} after version {latest.number}."
            )
        dir_name = f"v{number:09d}-{uuid.uuid4().hex[:8]}"
        yield Version(number, f"{self.location}/{dir_name}")
        # Write to a temporary file and rename it so readers never see a partial log entry.
        temp_path = f"{self.location}/_log/{dir_name}.draft"
        files.write_json(self.spark, temp_path, {"version": number, "folder": dir_name})
        files.rename(self.spark, temp_path, self._entry_path(index))

    def _log_length(self) -> int:
        def is_missing(index: int) -> bool:
            return not files.exists(self.spark, self._entry_path(index))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _entry(self, index: int) -> Version:
        entry = files.read_json(self.spark, self._entry_path(index))
        return Version(entry["version"], f"{self.location}/{entry['folder']}")

    def _entry_path(self, index: int) -> str:
        return f"{self.location}/_log/{index:09d}.json"
