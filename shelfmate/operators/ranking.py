"""Ranking operators that avoid sorting an entire table or hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.functions.scores import DECIMALS, quantize_score
from shelfmate.limits import require_positive
from shelfmate.operators.joins import Keys, as_key_list, lookup
from shelfmate.sources.scratch import MaterializedFrame, Table, materialize, store

Order = Sequence[Column | str]


def score_desc_order(
    score: Column | str, *tiebreakers: str, decimals: int | None = DECIMALS
) -> list[Column | str]:
    """Return the standard sort order for scores: rounded score descending, then ``tiebreakers`` ascending."""
    return [quantize_score(score, decimals).desc(), *tiebreakers]


def top_k(
    df: DataFrame, keys: Keys, order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1.

    Each map task keeps at most ``k`` rows per key before the shuffle. Spark does this automatically for small
    ``k`` (window group limit); for larger ``k``, a salted pre-ranking pass has the same effect.
    """
    require_positive(k=k)
    conf = df.sparkSession.conf

    def rank_and_limit(frame: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return frame.withColumn(rank_col, row_number).where(f"{rank_col} <= {k}")

    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*df.columns),
            F.lit(int(conf.get("spark.sql.shuffle.partitions"))),
        )
        df = rank_and_limit(df, *as_key_list(keys), salt).drop(rank_col)
    return rank_and_limit(df, *as_key_list(keys))


def top_k_with_cutoff(
    df: DataFrame, keys: Keys, order: Order, k: int, value_col: str
) -> DataFrame:
    """Run :func:`top_k` and add ``cutoff``, each key's last-ranked ``value_col``, which a new candidate must beat."""
    last_value = F.max_by(value_col, "rank").over(
        Window.partitionBy(*as_key_list(keys))
    )
    return top_k(df, keys, order, k).withColumn("cutoff", last_value)


def limit_per_key(
    table: Table, keys: Keys, order: Order, limit: int
) -> MaterializedFrame:
    """Keep the first ``limit`` rows per key in ``order``. Only keys that exceed the limit are ranked."""
    require_positive(limit=limit)
    table = store(table)
    keys_over_limit = store(
        table.frame.groupBy(*as_key_list(keys))
        .count()
        .where(f"count > {limit}")
        .drop("count")
    )
    if not keys_over_limit.rows:
        return table
    top_rows = top_k(
        lookup(table, keys_over_limit, keys, "semi"), keys, order, limit, "_rank"
    ).drop("_rank")
    return store(lookup(table, keys_over_limit, keys, "anti").unionByName(top_rows))


def global_rank(df: DataFrame, order: Order, rank_col: str = "rank") -> DataFrame:
    """Add a global row number in ``order``, starting at 1."""
    return running_total(df, order, "1", rank_col)


def running_total(
    df: DataFrame, order: Order, count: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer SQL expression ``count`` over all rows in ``order``.

    Rows are range-partitioned. Each partition sums its own rows, offset by the total of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    # Collects only one row per partition to the driver.
    totals = dict(partitioned.groupBy("_range").agg(F.expr(f"sum({count})")).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        output_col, offset + F.sum(F.expr(count)).over(window)
    ).drop("_range")
