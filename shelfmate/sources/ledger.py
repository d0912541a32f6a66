"""Parquet tables with atomic, exactly-once batch commits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmate.sources.buckets import BucketedTable, write_buckets
from shelfmate.sources.files import Folder
from shelfmate.sources.scratch import Table, as_dataframe

MergeFunction = Callable[[DataFrame], DataFrame]


def sum_by_key(keys: list[str], value_col: str) -> MergeFunction:
    """Return a merge function that sums signed deltas per key and drops zero totals."""
    return (
        lambda df: df.groupBy(*keys)
        .agg(F.sum(value_col).alias(value_col))
        .where(f"{value_col} != 0")
    )


def latest_by_key(keys: list[str], *order_cols: str) -> MergeFunction:
    """Return a merge function that keeps the row with the greatest ``order_cols`` values for each key."""

    def keep_latest(df: DataFrame) -> DataFrame:
        value_cols = [
            *order_cols,
            *(name for name in df.columns if name not in (*keys, *order_cols)),
        ]
        latest = df.groupBy(*keys).agg(F.max(F.struct(*value_cols)).alias("winner"))
        return latest.select(
            *(name if name in keys else f"winner.{name}" for name in df.columns)
        )

    return keep_latest


class VersionedTableStore:
    """A group of tables that are updated together in atomic commits.

    A commit writes only its own rows, as new Parquet folders, and then publishes a numbered manifest that
    lists the folders of every table. A failure before that leaves the previous version current. Reads apply
    the table's merge function, which must give the same result however the rows are grouped. Every ``fan_in``
    folders of one level are compacted into one of the next, so a row is rewritten only O(log n) times.
    A table that has a column in ``keys`` is bucketed by that column. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_functions: Mapping[str, MergeFunction] | None = None,
        keys: Mapping[str, str] | None = None,
        fan_in: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self._folds = dict(merge_functions or {})
        self._keys = dict(keys or {})
        self._fan_in = fan_in
        self._manifests = Folder(spark, f"{path}/manifests")
        self._known: dict[str, Any] = {"number": 0, "tables": {}, "facts": {}}
        if manifest_names := [
            name for name in self._manifests.names() if name.endswith(".json")
        ]:
            self._known = self._manifests.read_json(manifest_names[-1])

    def _next_name(self) -> str:
        return f"{self._known['number'] + 1:012d}.json"

    def _manifest(self) -> dict[str, Any]:
        while self._manifests.exists(self._next_name()):
            self._known = self._manifests.read_json(self._next_name())
        return self._known

    def fact(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as the last batch ID."""
        return self._manifest()["facts"].get(name, default)

    def has(self, table: str) -> bool:
        return table in self._manifest()["tables"]

    def changes(self, table: str, keys: Table | None = None) -> DataFrame:
        """Read a table's unmerged rows, optionally limited to ``keys``, for callers that filter before merging."""
        return (
            self._stored(table).read()
            if keys is None
            else self._stored(table).matching(keys)
        )

    def fold(self, table: str, df: DataFrame) -> DataFrame:
        return self._folds[table](df) if table in self._folds else df

    def read(self, table: str) -> DataFrame:
        """Read a table as of the last commit."""
        return self.fold(table, self.changes(table))

    def matching(self, table: str, keys: Table) -> DataFrame:
        """Read the rows that match ``keys``, scanning only their buckets."""
        return self.fold(table, self.changes(table, keys))

    def commit(
        self,
        merge: Mapping[str, Table] | None = None,
        replace: Mapping[str, Table] | None = None,
        **facts: Any,
    ) -> None:
        """Atomically merge rows into some tables, replace others and record ``facts`` as metadata."""
        manifest = self._manifest()
        manifest_name = self._next_name()
        tables = dict(manifest["tables"])
        for table, rows in (replace or {}).items():
            tables[table] = self._add(table, rows, {})
        for table, rows in (merge or {}).items():
            tables[table] = self._add(
                table, rows, tables[table]["parts"] if table in tables else {}
            )
        self._manifests.publish_json(
            manifest_name,
            {
                "number": manifest["number"] + 1,
                "tables": tables,
                "facts": {**manifest["facts"], **facts},
            },
        )

    def _add(self, table: str, rows: Table, parts: dict[str, int]) -> dict[str, Any]:
        """Write rows to a new folder, compacting full levels into it. ``parts`` maps folders to compaction levels."""
        level = 0
        while list(parts.values()).count(level) >= max(self._fan_in - 1, 1):
            level += 1
        retained = {
            part: part_level
            for part, part_level in parts.items()
            if part_level >= level
        }
        if level:
            rows = self.fold(
                table,
                self._stored(table, parts.keys() - retained.keys())
                .read()
                .unionByName(as_dataframe(rows)),
            )
        part = uuid.uuid4().hex
        if table in self._keys:
            write_buckets(rows, f"{self.path}/{table}/{part}", self._keys[table])
        else:
            as_dataframe(rows).write.parquet(f"{self.path}/{table}/{part}")
        return {
            "schema": as_dataframe(rows).schema.jsonValue(),
            "parts": {**retained, part: level},
        }

    def _stored(self, table: str, parts: Iterable[str] | None = None) -> BucketedTable:
        entry = self._manifest()["tables"][table]
        folders = [f"{self.path}/{table}/{part}" for part in parts or entry["parts"]]
        return BucketedTable(
            self.spark,
            folders,
            self._keys.get(table),
            StructType.fromJson(entry["schema"]),
        )

    def retired_folders(self) -> list[str]:
        """List the folders that the current manifest does not reference, for the caller's retention policy."""
        return [
            f"{self.path}/{table}/{part}"
            for table, entry in self._manifest()["tables"].items()
            for part in Folder(self.spark, f"{self.path}/{table}").names()
            if part not in entry["parts"]
        ]
