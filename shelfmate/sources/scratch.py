"""Intermediate results stored in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfmate import limits
from shelfmate.sources.files import Folder
from shelfmate.sources.tables import write_table

_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="shelfmate-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def temporary_scratch(spark: SparkSession, folder: str | None = None) -> Iterator[str]:
    """Write this thread's intermediate results to a new subfolder of a shared ``folder``, and delete it on exit.

    Results are written as Parquet, since the checkpoint folder is application-wide. DataFrames materialised inside
    the block cannot be used after it, so the block must write its output elsewhere.
    """
    with Folder(
        spark, folder or _run_folder.get() or get_scratch_root(spark)
    ).temporary() as path:
        token = _run_folder.set(path)
        try:
            yield path
        finally:
            _run_folder.reset(token)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_run_folder.get() or get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage."""
    if _run_folder.get():
        return _checkpoint_to_parquet(frame)
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialised DataFrame with the size and aggregate metrics observed while it was written."""

    frame: DataFrame
    rows: int
    nbytes: int
    facts: dict[str, Any] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    @property
    def broadcastable(self) -> bool:
        return self.nbytes <= limits.get_broadcast_threshold(self.spark)

    def project(self, *expressions: str) -> MaterializedFrame:
        """Rename or drop columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def where(self, condition: Column | str) -> MaterializedFrame:
        """Filter rows. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.where(condition), facts={})


Table = DataFrame | MaterializedFrame


def as_dataframe(table: Table) -> DataFrame:
    return table.frame if isinstance(table, MaterializedFrame) else table


def store(table: Table, *, as_parquet: bool = False, **facts: str) -> MaterializedFrame:
    """Materialise a DataFrame, computing its size and the SQL aggregates in ``facts`` in the same pass.

    A checkpoint inherits the planner's size estimate, which compounds in a loop that joins its own result
    more than once. Such loops should set ``as_parquet`` so that each iteration starts from actual file sizes.
    """
    if isinstance(table, MaterializedFrame):
        missing_exprs = [
            f"{sql} AS {name}" for name, sql in facts.items() if name not in table.facts
        ]
        if missing_exprs:
            return replace(
                table,
                facts={
                    **table.facts,
                    **table.frame.selectExpr(*missing_exprs).first().asDict(),
                },
            )
        return table
    return _measure(table, _checkpoint_to_parquet if as_parquet else materialize, facts)


def materialize_to_path(frame: DataFrame, path: str, **facts: str) -> MaterializedFrame:
    """Like :func:`store`, but overwrite the job's output table at ``path``."""
    return _measure(frame, lambda observed: write_table(observed, path), facts)


def wrap_table_scan(frame: DataFrame) -> MaterializedFrame:
    """Measure a DataFrame that is a plain table scan, without copying it."""

    def scan(observed: DataFrame) -> DataFrame:
        observed.write.format("noop").mode("overwrite").save()
        return frame

    return _measure(frame, scan, {})


def _measure(
    table: DataFrame, action: Callable[[DataFrame], DataFrame], facts: dict[str, str]
) -> MaterializedFrame:
    row_size_sql = " + ".join(
        [
            "8L",
            *(_bytes(f"`{column.name}`", column.dataType) for column in table.schema),
        ]
    )
    metric_exprs = {
        **facts,
        "_rows": "count(*)",
        "_bytes": f"coalesce(sum({row_size_sql}), 0)",
    }
    observation = Observation()
    observed = table.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )
    frame = action(observed)
    metrics = dict(observation.get)
    return MaterializedFrame(
        frame, metrics.pop("_rows"), metrics.pop("_bytes"), metrics
    )


def project(table: Table, *expressions: str) -> Table:
    """Rename or drop columns of a DataFrame or MaterializedFrame, returning the same type."""
    return (
        table.project(*expressions)
        if isinstance(table, MaterializedFrame)
        else table.selectExpr(*expressions)
    )


def _checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    path = new_scratch_path(frame.sparkSession, "intermediate")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _bytes(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size within a row, in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"(16 + coalesce(octet_length({value}), 0))"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _bytes(f"{value}.`{subfield.name}`", subfield.dataType)
                    for subfield in kind
                ),
            ]
        )
    if isinstance(kind, MapType):
        keys_size = _bytes(f"map_keys({value})", ArrayType(kind.keyType))
        return (
            f"{keys_size} + {_bytes(f'map_values({value})', ArrayType(kind.valueType))}"
        )
    if isinstance(kind, ArrayType):
        element_size = _bytes("element", kind.elementType)
        if element_size.isdigit():
            return f"(24 + {element_size}L * coalesce(array_size({value}), 0))"
        return f"coalesce(aggregate({value}, 24L, (total, element) -> total + {element_size}), 8)"
    return "8"
