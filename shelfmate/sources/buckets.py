"""Parquet tables hash-bucketed by key, so that a lookup reads only the buckets that can contain its keys.

The bucket count is a power of two near the square root of the table size, which limits both the file size and the
fraction scanned per lookup. Folders written at different times may have different counts and still form one table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmate import limits
from shelfmate.operators.joins import lookup
from shelfmate.sources.files import Folder, VersionedOutput
from shelfmate.sources.scratch import Table, as_dataframe, store

MAX_BUCKETS = 1 << 16

# An index is written once and read often, so even a small one is worth bucketing.
INDEX_BUCKETS = 32

_LAYOUT_FILE = "_buckets.json"
_BUCKET_COLUMN = "key_bucket"

# Key sets up to this size are pushed down to the Parquet reader, which can then skip most pages within a bucket.
_MAX_PUSHDOWN_KEY_BYTES = 16 << 10


@dataclass(frozen=True)
class BucketedTable:
    """A table spanning ``folders``, each either written by :func:`write_buckets` or plain Parquet (one bucket)."""

    spark: SparkSession
    folders: Sequence[str]
    key: str | None
    schema: StructType

    @classmethod
    def write(cls, table: Table, path: str, key: str) -> BucketedTable:
        """Write a table bucketed for repeated lookups, replacing any previous version."""
        spark = as_dataframe(table).sparkSession
        with VersionedOutput(spark, path).staged() as staging_path:
            write_buckets(table, staging_path, key, INDEX_BUCKETS)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BucketedTable:
        layout = Folder(spark, path).read_json(_LAYOUT_FILE)
        return cls(spark, [path], layout["key"], StructType.fromJson(layout["schema"]))

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._scan(self.folders)

    def matching(self, keys: Table) -> DataFrame:
        """Return the rows whose key appears in the same-named column of ``keys``, without listing other buckets."""
        key_col = (
            F.col(self.key).try_cast(self.schema[self.key].dataType).alias(self.key)
        )
        lookup_keys = store(as_dataframe(keys).select(key_col).distinct())
        if lookup_keys.nbytes <= _MAX_PUSHDOWN_KEY_BYTES:
            bucket_by_key = dict(
                lookup_keys.frame.select(
                    self.key, _bucket_id(self.key, MAX_BUCKETS)
                ).collect()
            )
            # Invalid UTF-8 would not survive the round trip through Python.
            if not any(
                "\N{REPLACEMENT CHARACTER}" in str(value) for value in bucket_by_key
            ):
                return self._scan(self._holding(set(bucket_by_key.values()))).where(
                    F.col(self.key).isin(list(bucket_by_key))
                )
        bucket_ids = {
            row[0]
            for row in lookup_keys.frame.select(_bucket_id(self.key, MAX_BUCKETS))
            .distinct()
            .collect()
        }
        return lookup(
            self._scan(self._holding(bucket_ids)), lookup_keys, self.key, "semi"
        ).select(*self.schema.names)

    def _holding(self, bucket_ids: set[int]) -> list[str]:
        """Return the paths to scan for ``bucket_ids``, which are computed modulo ``MAX_BUCKETS``."""
        paths = []
        for folder in (Folder(self.spark, path) for path in self.folders):
            if not folder.exists(_LAYOUT_FILE):
                paths.append(folder.path)
                continue
            layout = folder.read_json(_LAYOUT_FILE)
            buckets_to_scan = {
                bucket_id % layout["buckets"] for bucket_id in bucket_ids
            } - set(layout["empty"])
            paths += [
                f"{folder.path}/{_BUCKET_COLUMN}={bucket_id}"
                for bucket_id in sorted(buckets_to_scan)
            ]
        return paths

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def write_buckets(table: Table, path: str, key: str, min_buckets: int = 1) -> None:
    """Write a table to a new folder, bucketed and sorted by key. A hot key's bucket is written by multiple tasks."""
    table = store(table)
    target_buckets = max(
        math.sqrt(table.nbytes / limits.get_max_bucket_bytes(table.spark)), min_buckets
    )
    num_buckets = min(2 ** math.ceil(math.log2(target_buckets)), MAX_BUCKETS)
    num_partitions = (
        limits.estimate_task_count(table.spark, table.rows) if num_buckets > 1 else 1
    )
    bucketed = table.frame.withColumn(_BUCKET_COLUMN, _bucket_id(key, num_buckets))
    bucketed = bucketed.repartitionByRange(
        num_partitions, _BUCKET_COLUMN, key, F.xxhash64(*table.frame.columns)
    )
    bucketed.sortWithinPartitions(_BUCKET_COLUMN, key).write.partitionBy(
        _BUCKET_COLUMN
    ).parquet(path)

    folder = Folder(table.spark, path)
    entries = set(folder.names())
    empty_buckets = [
        bucket_id
        for bucket_id in range(num_buckets)
        if f"{_BUCKET_COLUMN}={bucket_id}" not in entries
    ]
    layout = {
        "key": key,
        "buckets": num_buckets,
        "empty": empty_buckets,
        "schema": table.frame.schema.jsonValue(),
    }
    folder.write_json(_LAYOUT_FILE, layout)


def _bucket_id(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))
