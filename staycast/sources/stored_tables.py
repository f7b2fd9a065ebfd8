"""Parquet tables written incrementally by batch and streaming jobs.

The caller gives each write a batch ID: a load, run or micro-batch number. Repeating an ID is a
no-op, so writes are idempotent and at-least-once execution gives exactly-once results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.sources import files
from staycast.sources.versions import VersionedFolder

DEFAULT_MAX_PARTS = 16


class _StoredTable:
    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, location)
        self._settings = VersionedFolder(spark, f"{location}/settings")

    def exists(self) -> bool:
        return self.folder.latest() is not None

    def has_applied(self, batch_id: int) -> bool:
        return self.folder.find(batch_id) is not None

    def applied(self) -> list[int]:
        """Return the batch IDs of all committed writes, in ascending order."""
        return sorted(version.number for version in self.folder.newest_first())

    def settings(self) -> dict[str, Any]:
        """Return the pinned settings, or an empty dict if there are none."""
        latest = self._settings.latest()
        return (
            files.read_json(self.spark, f"{latest.path}/settings.json")
            if latest
            else {}
        )

    def pin(self, settings: dict[str, Any]) -> None:
        """Persist the settings the data depends on. Raises if different ones are already pinned."""
        pinned = self.settings()
        if not pinned:
            with self._settings.commit() as version:
                files.write_json(self.spark, f"{version.path}/settings.json", settings)
        elif pinned != settings:
            raise ValueError(
                f"{self.folder.location} was built with {pinned}, not {settings}."
            )

    def _require_written(self) -> None:
        if not self.exists():
            raise FileNotFoundError(
                f"Nothing has been written to {self.folder.location} yet."
            )


class _PartsTable(_StoredTable, ABC):
    """A table stored in parts, so that write cost scales with batch size, not table size.

    Each write adds a part and a manifest of the live parts. Above ``max_parts``, the newest parts
    are compacted, along with each preceding part that is at most twice their total size.
    A large part is therefore rewritten only once newer parts add up to half its size.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_parts: int = DEFAULT_MAX_PARTS
    ) -> None:
        super().__init__(spark, location)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        self._require_written()
        return self._combine(self._scan(self._live_parts()))

    def superseded(self) -> list[str]:
        """Return the version folders that no longer hold a live part and can be deleted."""
        live_folders = {name.partition("/")[0] for name, _ in self._live_parts()}
        return [
            v.path
            for v in self.folder.newest_first()
            if v.path.rpartition("/")[2] not in live_folders
        ]

    @abstractmethod
    def _combine(self, parts: Sequence[DataFrame]) -> DataFrame:
        """Merge consecutive parts, given oldest first, into one DataFrame."""

    def _write(self, df: DataFrame, batch_id: int) -> None:
        if self.has_applied(batch_id):
            return
        parts = self._live_parts()
        with self.folder.commit(batch_id) as version:
            parts.append(self._store(df, f"{version.path}/rows"))
            start = len(parts) - 1
            while start > 0 and parts[start - 1][1] <= 2 * sum(
                size for _, size in parts[start:]
            ):
                start -= 1
            if len(parts) > self.max_parts and start < len(parts) - 1:
                compacted = self._combine(self._scan(parts[start:])).hint("rebalance")
                parts[start:] = [self._store(compacted, f"{version.path}/combined")]
            files.write_json(self.spark, f"{version.path}/parts.json", parts)

    def _live_parts(self) -> list[tuple[str, int]]:
        """Return each live part's path, relative to the table location, and its size in bytes."""
        latest = self.folder.latest()
        return (
            files.read_json(self.spark, f"{latest.path}/parts.json") if latest else []
        )

    def _store(self, df: DataFrame, path: str) -> tuple[str, int]:
        df.write.parquet(path)
        return path.removeprefix(f"{self.folder.location}/"), files.get_size_in_bytes(
            self.spark, path
        )

    def _scan(self, parts: Sequence[tuple[str, int]]) -> list[DataFrame]:
        paths = [f"{self.folder.location}/{name}" for name, _ in parts]
        schema = self.spark.read.parquet(paths[0]).schema
        return [self.spark.read.schema(schema).parquet(path) for path in paths]


class AppendTable(_PartsTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, batch_id)

    def _combine(self, parts: Sequence[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts)


class TotalsTable(_PartsTable):
    """A table of totals per key. Increments are stored as is and aggregated by ``add_up``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        add_up: Callable[[DataFrame], DataFrame],
        max_parts: int = DEFAULT_MAX_PARTS,
    ) -> None:
        super().__init__(spark, location, max_parts)
        self.add_up = add_up

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Add ``totals``, which must have at most one row per key."""
        self._write(totals, batch_id)

    def _combine(self, parts: Sequence[DataFrame]) -> DataFrame:
        return (
            self.add_up(reduce(DataFrame.unionByName, parts)) if parts[1:] else parts[0]
        )


class UpsertTable(_PartsTable):
    """A table with one row per key, where keys are compared with null-safe equality.

    ``previous`` maps a column written as null to the non-null column whose previous value it
    should hold. It is populated on read and during compaction, so a write needs no lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        max_parts: int = DEFAULT_MAX_PARTS,
        previous: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, location, max_parts)
        self.keys = list(keys)
        self.previous = dict(previous or {})

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in ``df``, which must have at most one row per key."""
        self._write(df, batch_id)

    def _combine(self, parts: Sequence[DataFrame]) -> DataFrame:
        """Merge the newer parts into the oldest, the large base part that need not be shuffled."""
        if len(parts) == 1:
            return parts[0]
        base, *deltas = (
            part.withColumn("_version", F.lit(i)) for i, part in enumerate(parts)
        )
        changed = reduce(DataFrame.unionByName, deltas)
        join_condition = [base[key].eqNullSafe(changed[key]) for key in self.keys]
        unchanged = base.join(changed, join_condition, "left_anti")
        if self.previous:
            changed = changed.unionByName(
                base.join(changed, join_condition, "left_semi")
            )
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        previous_values = {
            name: F.coalesce(name, F.lead(column).over(newest_first))
            for name, column in self.previous.items()
        }
        ranked = changed.withColumns(
            {**previous_values, "_age": F.row_number().over(newest_first)}
        )
        return unchanged.unionByName(ranked.filter("_age = 1").drop("_age")).drop(
            "_version"
        )


class SnapshotTable(_StoredTable):
    """A table partitioned by ``as_of`` date, where a write overwrites only its own partitions."""

    def replace(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, emptying any date it lacks."""
        manifest = {
            "dates": [day.isoformat() for day in dates],
            "schema": df.schema.jsonValue(),
        }
        with self.folder.commit() as version:
            df.write.partitionBy("as_of").parquet(f"{version.path}/rows")
            files.write_json(self.spark, f"{version.path}/manifest.json", manifest)

    def read(self) -> DataFrame:
        self._require_written()
        parts, seen_dates = [], set()
        for version in self.folder.newest_first():
            manifest = files.read_json(self.spark, f"{version.path}/manifest.json")
            live_dates = {
                date.fromisoformat(day) for day in manifest["dates"]
            } - seen_dates
            seen_dates |= live_dates
            if live_dates:
                reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
                df = reader.parquet(f"{version.path}/rows")
                parts.append(df.filter(F.col("as_of").isin(sorted(live_dates))))
        snapshots = reduce(DataFrame.unionByName, parts)
        return snapshots.select("as_of", *snapshots.drop("as_of").columns)
