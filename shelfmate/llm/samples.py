"""Size-bounded sampling of training data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.llm.columns import null_to_empty
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import store

# A text is considered very long if this many texts of its size would exceed the per-class byte budget.
_MIN_TEXTS = 32


def is_held_out(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Return whether a document is in the one fold out of ``folds`` that is held out from training."""
    return F.crc32(F.col(id_column).cast("string")) % folds == 0


def sample_by_hash(df: DataFrame, count: int, sample_size: int) -> DataFrame:
    """Uniformly sample at most ``sample_size`` of the ``count`` rows, using the hash column ``draw``.

    Rows are prefiltered within their partitions, so only about twice the sample size is sorted.
    """
    return (
        df.where(f"pmod(draw, {max(count, 1)}) < {2 * sample_size + 32}")
        .orderBy("draw")
        .limit(sample_size)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample (label, draw, text) of at most ``per_class`` documents per label, and the class sizes.

    ``docs`` has doc_id and text; ``labels`` has doc_id and label. Sampling depends only on the ids. Null ids,
    labels other than 0 and 1, and labels without a matching document are ignored. An id with both labels is labelled
    1, and an id with multiple texts uses the lexicographically largest.
    """
    require_positive(per_class=per_class)
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = lookup(
        docs.select("doc_id"), valid_labels, "doc_id", even_keys=True
    ).distinct()
    candidates = store(
        matched_labels.withColumn("draw", F.xxhash64("doc_id")),
        positives="count_if(label = 1)",
    )
    class_sizes = np.array(
        [candidates.rows - candidates.facts["positives"], candidates.facts["positives"]]
    )
    class_samples = (
        sample_by_hash(
            candidates.frame.where(f"label = {label}"), class_sizes[label], per_class
        )
        for label in (0, 1)
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(DataFrame.union(*class_samples)), "doc_id"
    )
    return texts.groupBy("label", "draw").agg(F.max("text").alias("text")), class_sizes


def limit_to_byte_budget(texts: DataFrame, bytes_per_class: int) -> DataFrame:
    """Select distinct texts from a sample in ``draw`` order, up to ``bytes_per_class`` bytes per label.

    Texts that do not fit are skipped. Very long texts are considered last, so they only use leftover budget.
    """
    texts = store(texts.where(F.octet_length("text") <= bytes_per_class)).frame
    text_sizes = texts.groupBy("label", F.xxhash64("text")).agg(
        F.min("draw").alias("draw"), F.max(F.octet_length("text")).alias("size")
    )
    remaining_bytes = {0: bytes_per_class, 1: bytes_per_class}
    selected_draws = []
    for row in sorted(
        text_sizes.collect(),
        key=lambda row: (row.size * _MIN_TEXTS > bytes_per_class, row.draw),
    ):
        if row.size <= remaining_bytes[row.label]:
            remaining_bytes[row.label] -= row.size
            selected_draws.append(row.draw)
    return texts.where(
        f"draw IN ({', '.join(f'{draw}L' for draw in selected_draws) or 'NULL'})"
    )


def collect_sample(texts: DataFrame, value: Column) -> tuple[pa.Array, np.ndarray]:
    """Collect ``value`` and the label of each sampled text to the driver, in deterministic order."""
    table = (
        texts.select("draw", "label", value.alias("value")).toArrow().sort_by("draw")
    )
    return table["value"].combine_chunks(), table["label"].to_numpy()
