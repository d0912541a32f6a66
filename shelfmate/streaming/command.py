"""Command-line entry point for streaming jobs."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmate.sources.tables import SCHEMAS
from shelfmate.streaming.baskets import (
    BasketSuggestions,
    DailyItemFrequency,
    PairRules,
    PurchaseAttribution,
)
from shelfmate.streaming.browsing import CovisitedPairs, SessionBaskets
from shelfmate.streaming.job import StreamJob
from shelfmate.streaming.preferences import PreferenceIngest, RecentUserItems, TopItems
from shelfmate.streaming.suggestions import SuggestionUptake, VersionedSuggestions

# Maps each job name to its class and input tables.
STREAM_JOBS = {
    "ingest": (PreferenceIngest, ["pref_lines"]),
    "recent-items": (RecentUserItems, ["preferences"]),
    "top-items": (TopItems, ["preferences"]),
    "sessions": (SessionBaskets, ["preferences"]),
    "covisits": (CovisitedPairs, ["preferences"]),
    "daily-frequency": (DailyItemFrequency, ["baskets"]),
    "pair-rules": (PairRules, ["baskets"]),
    "suggestions": (BasketSuggestions, ["baskets"]),
    "versioned-suggestions": (VersionedSuggestions, ["baskets"]),
    "suggestion-uptake": (SuggestionUptake, ["baskets"]),
    "attribution": (PurchaseAttribution, ["preferences", "baskets"]),
}


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAM_JOBS)
    parser.add_argument(
        "--input", nargs="+", required=True, help="folders in which the files arrive"
    )
    parser.add_argument(
        "--folder",
        "--output",
        required=True,
        help="folder of the job's checkpoints and tables",
    )
    parser.add_argument(
        "--model",
        help="for suggestions, the table of rules to use from now on; for its versioned kinds, the folder of models",
    )
    parser.add_argument(
        "--every",
        help="keep running at an interval such as '10 minutes', instead of once",
    )


def run_stream(spark: SparkSession, args: Namespace) -> StreamJob:
    """Run the job specified by ``args`` until it terminates, and return it."""
    job_class, tables = STREAM_JOBS[args.name]
    if len(args.input) != len(tables):
        raise SystemExit(
            f"{args.name} takes one input folder for each of: {', '.join(tables)}"
        )
    job = job_class(
        spark,
        args.folder,
        trigger=(
            {"processingTime": args.every} if args.every else {"availableNow": True}
        ),
    )
    if isinstance(job, VersionedSuggestions):
        job.model_dir = args.model
        if not job.models.versions():
            raise SystemExit(
                "no model has been published; name the folder that publish-model writes in --model"
            )
    elif args.model:
        if not isinstance(job, BasketSuggestions):
            raise SystemExit(f"{args.name} takes no model")
        job.store_model(spark.read.parquet(args.model))
    job.run(
        *(
            spark.readStream.schema(SCHEMAS[table]).parquet(folder)
            for table, folder in zip(tables, args.input)
        )
    )
    return job


def run_command(spark: SparkSession, argv: Sequence[str]) -> StreamJob:
    """Parse the arguments of the ``stream`` subcommand and call :func:`run_stream`."""
    parser = ArgumentParser(prog="shelfmate stream")
    add_arguments(parser)
    return run_stream(spark, parser.parse_args(argv))
