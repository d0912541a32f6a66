"""Size thresholds used to choose between physical execution strategies. They never affect results."""

from __future__ import annotations

import math
import re

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.sql.autoBroadcastJoinThreshold"
TASK_ROWS_KEY = "spark.shelfmate.taskRows"
LONG_COLUMN_KEY = "spark.shelfmate.longColumn"
PRUNING_PAIRS_KEY = "spark.shelfmate.pruningPairs"
BUCKET_BYTES_KEY = "spark.shelfmate.bucketBytes"
BLOCK_CELLS_KEY = "spark.shelfmate.blockCells"

MAX_TASKS = 100_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a broadcast table: the session's threshold, or 64 MiB if unset."""
    number, unit = re.match(
        r"(-?\d+)([kmgt]?)", spark.conf.get(BROADCAST_BYTES_KEY, "64m").strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to produce or hold. Larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "2000000"))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the largest group size whose pairs fit in one task. Larger groups are treated as skewed."""
    return math.isqrt(get_rows_per_task(spark))


def get_long_column_threshold(spark: SparkSession) -> int:
    """Return the entry count above which a matrix column is worth excluding from pair generation."""
    return int(spark.conf.get(LONG_COLUMN_KEY, "64"))


def get_pruning_threshold(spark: SparkSession) -> int:
    """Return the number of pairs in long columns above which pruning is worth its extra passes."""
    return int(spark.conf.get(PRUNING_PAIRS_KEY, "15000000"))


def get_min_block_cells(spark: SparkSession) -> int:
    """Return the minimum cell count at which a matrix is multiplied in packed blocks instead of with a join."""
    return int(spark.conf.get(BLOCK_CELLS_KEY, "100000"))


def get_max_bucket_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a single-bucket table. The bucket count doubles each time the size quadruples."""
    return int(spark.conf.get(BUCKET_BYTES_KEY, "65536"))


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the task count for a stage producing ``row_count`` rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, math.ceil(row_count / get_rows_per_task(spark) / cores))
    return min(waves * cores, MAX_TASKS)


def require_positive(**settings: int | None) -> None:
    """Raise ``ValueError`` if any setting is below 1. ``None`` means unset and is skipped."""
    for name, value in settings.items():
        if value is not None and value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")
