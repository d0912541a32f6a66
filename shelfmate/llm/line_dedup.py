"""Line-level deduplication using sliding windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.llm.bloom import seen_filter
from shelfmate.llm.columns import wrap_rows, document_key, unwrap_rows, hash128
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import store

_SPANS_TYPE = "array<struct<start: int, length: int>>"


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate windows of ``window_lines`` consecutive lines, keeping the first occurrence of each.

    Texts are split on line feeds and compared without normalization. Occurrences are ordered by id and then position,
    both across and within documents. Whitespace-only windows are treated as formatting, never as duplicates.

    Every row is returned with its deduplicated text and all other columns. ``removed_spans`` (zero-based start line,
    line count) and their total ``removed_lines`` are added, overwriting any existing columns with those names.

    Null texts, empty texts and texts shorter than a window are unchanged. Null ids sort last, different texts with
    the same id are ordered by hash, and rows with the same id and text count as one document and get the same result.
    Empty input returns an empty result.
    """
    require_positive(window_lines=window_lines)
    rows = wrap_rows(
        docs, key=document_key(id_column, text_column), text=F.col(text_column)
    )
    spans = store(
        _merge_windows(_find_duplicate_windows(rows, window_lines), window_lines)
    )

    # Prefilter with a Bloom filter so that only texts that may lose lines are shuffled for the join.
    key_hash = F.xxhash64("key")
    may_have_spans = seen_filter(spans.frame.select(key_hash), spans.rows)(key_hash)
    joined = lookup(
        rows.where(may_have_spans).drop("text"), spans, "key", "left", even_keys=True
    )
    with_spans = joined.unionByName(
        rows.where(~may_have_spans).drop("text"), allowMissingColumns=True
    )

    text = F.col("row")[text_column]
    removed_spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    with_lines = with_spans.withColumn(
        "lines", F.when(F.isnotnull("spans"), F.split(text, "\n"))
    )
    return unwrap_rows(
        with_lines,
        **{
            text_column: F.when(F.isnull("lines"), text).otherwise(
                _text_without_spans()
            )
        },
        removed_spans=removed_spans,
        removed_lines=F.aggregate(
            removed_spans, F.lit(0), lambda acc, span: acc + span.length
        ),
    )


def _find_duplicate_windows(rows: DataFrame, window_lines: int) -> DataFrame:
    """Return (key, position) for every window that duplicates an earlier one."""
    lines = rows.select("key", F.split("text", "\n").alias("lines"))
    positions_sql = f"if(size(lines) >= {window_lines}, sequence(0, size(lines) - {window_lines}), NULL)"
    windows = store(
        lines.selectExpr("*", f"explode({positions_sql}) AS position")
        .selectExpr(
            "struct(key, position) AS place",
            f"slice(lines, position + 1, {window_lines}) AS content",
        )
        .where(F.array_join("content", "").rlike(r"(?U)\S"))
        .select("place", hash128("content").alias("content"))
    )
    content_stats = windows.frame.groupBy("content").agg(
        F.min("place").alias("first"), F.count("*").alias("occurrences")
    )
    duplicates = content_stats.where("occurrences > 1").drop("occurrences")
    return (
        lookup(windows, duplicates, "content").where("place != first").select("place.*")
    )


def _merge_windows(windows: DataFrame, window_lines: int) -> DataFrame:
    """Merge overlapping or adjacent windows into spans and return (key, spans)."""
    window_spec = Window.partitionBy("key").orderBy("position")
    gap = F.col("position") - F.lag("position").over(window_spec)
    with_span_ids = (
        windows.distinct()
        .withColumn("gap", gap)
        .withColumn("span", F.count_if(F.col("gap") > window_lines).over(window_spec))
    )
    extent_sql = f"struct(min(position) AS start, max(position) - min(position) + {window_lines} AS length) AS extent"
    spans = with_span_ids.groupBy("key", "span").agg(F.expr(extent_sql))
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list("extent")).alias("spans")
    )


def _text_without_spans() -> Column:
    starts = F.concat(
        F.array(F.lit(0)), F.transform("spans", lambda span: span.start + span.length)
    )
    stops = F.concat(F.col("spans.start"), F.array(F.size("lines")))
    retained_slices = F.zip_with(
        starts, stops, lambda start, stop: F.slice("lines", start + 1, stop - start)
    )
    return F.array_join(F.flatten(retained_slices), "\n")
