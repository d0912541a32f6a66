"""Readers for preference and transaction text files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.functions.dates import window_days
from shelfmate.functions.text import (
    PREFERENCE_SPLITTER,
    SPACE_SPLITTER,
    parse_decimal,
    parse_id,
    split_items,
)
from shelfmate.sources.files import Folder
from shelfmate.sources.scratch import materialize, materialize_to_path

Paths = str | Sequence[str]


@dataclass(frozen=True)
class TextFormat:
    """The line separator and encoding of text files.

    By default LF, CR and CRLF all end a line. ``encoding`` must be ASCII-compatible, such as ISO-8859-1.
    """

    line_end: str | None = None
    encoding: str = "UTF-8"


def as_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(
    spark: SparkSession, paths: Paths, text: TextFormat = TextFormat()
) -> DataFrame:
    """Recursively read the text files under ``paths`` into a single ``line`` column."""
    if not paths:
        return spark.range(0).selectExpr("'' AS line")
    lines = spark.read.text(
        as_path_list(paths), lineSep=text.line_end, recursiveFileLookup=True
    )
    if text.encoding.upper() != "UTF-8":
        lines = lines.select(F.decode(lines["value"].cast("binary"), text.encoding))
    return lines.toDF("line")


def parse_folder_date(folder: str) -> date:
    """Parse the date from a folder path such as ``logs/2024-07-28`` or ``logs/dt=2024-07-28``."""
    date_match = re.search(r"(?:^|[/=])([0-9]{4}-[0-9]{2}-[0-9]{2})/*$", folder)
    if not date_match:
        raise ValueError(f"{folder} is not named after a day (yyyy-MM-dd)")
    return date.fromisoformat(date_match.group(1))


def list_daily_folders(spark: SparkSession, latest_folder: str, days: int) -> list[str]:
    """List the existing sibling folders for the ``days`` days ending on the date of ``latest_folder``.

    Missing days are skipped, but a missing parent folder raises ``FileNotFoundError``.
    """
    end_date = parse_folder_date(latest_folder)
    parent_path, _, name = latest_folder.rstrip("/").rpartition("/")
    parent = Folder(spark, parent_path or ".")
    if not parent.exists():
        raise FileNotFoundError(f"the input folder {parent.path} does not exist")
    expected_names = {
        f"{name.removesuffix(str(end_date))}{day}"
        for day in window_days(end_date, days)
    }
    return [
        f"{parent.path}/{folder_name}"
        for folder_name in parent.names()
        if folder_name in expected_names
    ]


def parse_preferences(lines: DataFrame, *, boolean: bool = False) -> DataFrame:
    """Add ``status``, ``user_id``, ``item_id`` and ``pref`` to lines of the form ``user,item[,value]``.

    ``status`` is ``ok`` or the line's first parse error, in which case the three fields are null. A missing or
    empty value defaults to 1. In boolean mode the value is ignored and ``pref`` is always 1.
    """
    user, item, value = (F.expr(f"get(fields, {position})") for position in range(3))
    pref = (
        F.lit(1.0)
        if boolean
        else F.when(value != "", parse_decimal(value)).otherwise(1.0)
    )
    parsed = F.struct(
        parse_id(user).alias("user_id"),
        parse_id(item).alias("item_id"),
        pref.alias("pref"),
    )
    status_sql = """CASE WHEN size(fields) < 2 THEN 'too_few_fields' WHEN user_id IS NULL THEN 'bad_user'
                     WHEN item_id IS NULL THEN 'bad_item' WHEN pref IS NULL THEN 'bad_value' ELSE 'ok' END"""
    # Single-element generators stop predicate pushdown from inlining, and so re-evaluating, the split and regexes.
    return (
        lines.select(
            "*",
            F.explode(F.array(F.split("line", PREFERENCE_SPLITTER, 4))).alias("fields"),
        )
        .select("*", F.inline(F.array(parsed)))
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *lines.columns,
            "status",
            *(
                f"if(status = 'ok', {name}, NULL) AS {name}"
                for name in ("user_id", "item_id", "pref")
            ),
        )
    )


def materialize_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Materialise parsed lines so that splitting by status does not reparse them. Valid rows drop their raw text."""
    return materialize(
        parsed.withColumn("line", F.expr("if(status = 'ok', NULL, line)"))
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows of the valid lines."""
    return parsed.where("status = 'ok'").drop("line", "status")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines, unchanged, with their rejection ``reason``."""
    return (
        parsed.where("status != 'ok'")
        .drop("user_id", "item_id", "pref")
        .withColumnRenamed("status", "reason")
    )


def read_preferences(
    spark: SparkSession,
    paths: Paths,
    *,
    boolean: bool = False,
    text: TextFormat = TextFormat(),
) -> DataFrame:
    """Read and parse preference files; see :func:`parse_preferences`."""
    return parse_preferences(read_lines(spark, paths, text), boolean=boolean)


def read_valid_preferences(
    spark: SparkSession,
    paths: Paths,
    rejected_path: str,
    boolean: bool = False,
    text: TextFormat = TextFormat(),
) -> tuple[DataFrame, int]:
    """Read preference files once and quarantine malformed lines. Return the valid rows and the rejected count."""
    parsed = materialize_parsed_lines(
        read_preferences(spark, paths, boolean=boolean, text=text)
    )
    return (
        select_valid_rows(parsed),
        materialize_to_path(select_rejected_lines(parsed), rejected_path).rows,
    )


def parse_transactions(lines: DataFrame, splitter: str = SPACE_SPLITTER) -> DataFrame:
    """Parse (line_id, line) rows into baskets (basket_id, item_list)."""
    return lines.select(
        lines["line_id"].alias("basket_id"),
        split_items("line", splitter).alias("item_list"),
    )


def read_transactions(
    spark: SparkSession,
    paths: Paths,
    splitter: str = SPACE_SPLITTER,
    text: TextFormat = TextFormat(),
) -> DataFrame:
    """Read transaction files as one basket (basket_id, item_list) per line; duplicate lines are separate baskets."""
    # Assign IDs directly on the scan so they are stable: a retried task reads the same split in the same order.
    lines = read_lines(spark, paths, text).withColumn(
        "line_id", F.monotonically_increasing_id()
    )
    return parse_transactions(lines, splitter)


def read_item_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read published similar-item pairs (item_a, item_b, similarity)."""
    return spark.read.csv(
        path, schema="item_a bigint, item_b bigint, similarity double", sep="\t"
    )
