"""Command-line entry points for the jobs."""

from __future__ import annotations

import json
import logging
import pkgutil
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    BooleanOptionalAction,
    Namespace,
)
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfmate.functions.scores import RULE_SCORES
from shelfmate.functions.text import DELIMITED_SPLITTER, SPACE_SPLITTER
from shelfmate.mining.miners import MINERS
from shelfmate.mining.rules import RuleSettings
from shelfmate.operators.baskets import explode_distinct_items, create_item_table
from shelfmate.operators.matrices import explode_sparse_vectors
from shelfmate.operators.preferences import PreparationSettings, holdings
from shelfmate.plans import item_similarity, related_items, row_similarity
from shelfmate.plans.bundle_index import BundleIndex, extract_candidate_bundles
from shelfmate.plans.crawlers import RateLimit, run_quarantine
from shelfmate.plans.inverted_index import search_index, write_inverted_index
from shelfmate.plans.phases import PhaseRange
from shelfmate.plans.preference_matrix import run_preparation
from shelfmate.plans.releases import ReleaseStore
from shelfmate.plans.restatement import MonthlyRelatedProducts
from shelfmate.plans.substitutes import run_substitutes
from shelfmate.queries.catalogue import STANDARD_RUNS
from shelfmate.recommend.allocation import plan_mailing
from shelfmate.session import build_session
from shelfmate.similarity.index import Comparison
from shelfmate.similarity.measures import MEASURES
from shelfmate.sources.buckets import BucketedTable
from shelfmate.sources.files import VersionedOutput
from shelfmate.sources.scratch import materialize_to_path, temporary_scratch
from shelfmate.sources.text import TextFormat, read_transactions
from shelfmate.streaming import command as stream_command
from shelfmate.streaming.suggestions import RuleModelRegistry

Report = Mapping[str, Any]
RegisterJob = Callable[
    [str, Callable[[SparkSession, Namespace], Report]], ArgumentParser
]

_SPLITTERS = {"space": SPACE_SPLITTER, "delimited": DELIMITED_SPLITTER}


def _run_prepare_matrix(spark: SparkSession, args: Namespace) -> Report:
    """Build a rating matrix, an item index and user vectors from preference text files."""
    return run_preparation(
        spark,
        args.input,
        args.output,
        _build_preparation_settings(args),
        _build_text_format(args),
    )


def _run_item_similarity(spark: SparkSession, args: Namespace) -> Report:
    """Compute similar item pairs from preference text files, in resumable phases."""
    report = item_similarity.run_item_similarity(
        spark,
        args.input,
        args.output,
        args.work_dir,
        _build_item_similarity_settings(args),
        _build_phase_range(args),
        text=_build_text_format(args),
    )
    return report._asdict()


def _run_daily_similarity(spark: SparkSession, args: Namespace) -> Report:
    """Retrain on a trailing window of daily folders and publish the pairs as yesterday's version."""
    paths = args.newest_folder, args.result_dir, args.temp_dir
    training_args = (
        args.days,
        _build_item_similarity_settings(args),
        _build_text_format(args),
    )
    return {
        "version": item_similarity.run_daily_similarity(
            spark, *paths, args.run_date, *training_args
        )
    }


def _run_release(spark: SparkSession, args: Namespace) -> Report:
    """Retrain on a trailing window of daily folders and promote the result if it covers enough of the live items."""
    release_store = ReleaseStore(spark, args.result_dir, args.min_coverage)
    return release_store.retrain(
        args.newest_folder,
        args.days,
        _build_item_similarity_settings(args),
        _build_text_format(args),
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> Report:
    """Backfill missed nightly versions from the typed preference log."""
    log_df = spark.read.parquet(args.log)
    settings = _build_item_similarity_settings(args)
    return {
        "built": item_similarity.backfill_versions(
            log_df, args.versions, args.result_dir, args.days, settings
        )
    }


def _run_row_similarity(spark: SparkSession, args: Namespace) -> Report:
    """Find the most similar rows of a stored sparse matrix, in resumable phases."""
    comparison = Comparison(
        args.measure,
        args.threshold,
        args.num_columns,
        include_self=not args.exclude_self,
    )
    report = row_similarity.run_row_similarity(
        spark,
        args.matrix,
        args.output,
        args.work_dir,
        comparison,
        args.list_size,
        _build_phase_range(args),
    )
    return report._asdict()


def _run_pattern_mining(spark: SparkSession, args: Namespace) -> Report:
    """Mine transaction text files and write item frequencies and the top patterns per item."""
    return {
        "patterns": related_items.run_mining(
            spark, args.input, args.output, _build_mining_settings(args)
        ).patterns.count()
    }


def _rules(spark: SparkSession, args: Namespace) -> Report:
    """Build related-item lists from stored patterns."""
    mining_result = related_items.read_mined(spark, args.patterns)
    rules_df = related_items.run_rules(
        mining_result,
        args.output,
        _build_rule_settings(args),
        _build_exceptions_df(spark, args),
        args.min_support,
    )
    return {"rules": rules_df.count()}


def _run_related_items(spark: SparkSession, args: Namespace) -> Report:
    """Mine transaction text files with the selected miner and build related-item lists from the patterns."""
    rules_df = related_items.run_related_items(
        spark,
        args.input,
        args.output,
        _build_mining_settings(args),
        _build_rule_settings(args),
        _build_exceptions_df(spark, args),
    )
    return {"rules": rules_df.count()}


def _run_related_products(spark: SparkSession, args: Namespace) -> Report:
    """Compute related products for every product in the transaction text files."""
    return {
        "rules": related_items.run_related_products(
            spark, args.input, args.output, _build_text_format(args)
        ).count()
    }


def _run_restatement(spark: SparkSession, args: Namespace) -> Report:
    """Ingest a batch of the order feed and publish related products for the affected months."""
    monthly_products = MonthlyRelatedProducts(spark, args.result_dir)
    return {
        "published": monthly_products.restate(
            spark.read.parquet(args.input), args.temp_dir
        )
    }


def _run_substitutes(spark: SparkSession, args: Namespace) -> Report:
    """Find items in transaction text files that co-occur with the same items but never with each other."""
    settings = _build_mining_settings(args)
    substitutes_df = run_substitutes(
        settings.read_items(spark, args.input),
        args.output,
        settings.miner,
        args.list_size,
    )
    return {"substitutes": substitutes_df.count()}


def _run_index_bundles(spark: SparkSession, args: Namespace) -> Report:
    """Index transaction text files so that the support of any itemset can be looked up."""
    return {
        "items": BundleIndex.write(
            explode_distinct_items(_load_transactions(spark, args)), args.output
        )
        .items.read()
        .count()
    }


def _run_bundle_supports(spark: SparkSession, args: Namespace) -> Report:
    """Look up the support of the itemset on each input line."""
    supports_df = BundleIndex.open(spark, args.index).supports(
        extract_candidate_bundles(_load_transactions(spark, args))
    )
    return {"bundles": materialize_to_path(supports_df, args.output).rows}


def _run_index_matrix(spark: SparkSession, args: Namespace) -> Report:
    """Write the inverted index of a sparse matrix."""
    index = write_inverted_index(
        explode_sparse_vectors(spark.read.parquet(args.matrix)),
        args.output,
        args.segment_size,
    )
    return {"segments": index.read().count()}


def _run_search_matrix(spark: SparkSession, args: Namespace) -> Report:
    """Search the index for the nearest neighbours of each matrix row by cosine similarity."""
    index = BucketedTable.open(spark, args.index)
    query_df = explode_sparse_vectors(spark.read.parquet(args.matrix))
    return {
        "neighbours": materialize_to_path(
            search_index(index, query_df, args.list_size), args.output
        ).rows
    }


def _run_quarantine(spark: SparkSession, args: Namespace) -> Report:
    """Split the preference log into clean rows and quarantined rows from users who exceed the rate limit."""
    rate_limit = RateLimit(args.max_items, timedelta(seconds=args.seconds))
    users_df, quarantine_df, clean_df = run_quarantine(
        spark.read.parquet(args.log), args.output, rate_limit
    )
    return {
        "crawlers": users_df.where("is_crawler").count(),
        "quarantined": quarantine_df.count(),
        "clean": clean_df.count(),
    }


def _run_mailing(spark: SparkSession, args: Namespace) -> Report:
    """Allocate new items to users, best matches first, subject to per-user and per-item quotas."""
    user_items_df = holdings(spark.read.parquet(args.log))
    neighbours_df = spark.read.parquet(args.neighbours)
    return {
        "offers": materialize_to_path(
            plan_mailing(user_items_df, neighbours_df, args.per_user, args.per_item),
            args.output,
        ).rows
    }


def _run_publish_model(spark: SparkSession, args: Namespace) -> Report:
    """Train a daily rule model on the order feed for use by the versioned suggestion streams."""
    registry = RuleModelRegistry(spark, args.model_dir)
    registry.retrain(spark.read.parquet(args.baskets), args.version, args.days)
    return {"versions": registry.versions()}


def _run_stream(spark: SparkSession, args: Namespace) -> Report:
    """Run a streaming job on incoming Parquet files, resuming from its checkpoint."""
    return {"folder": stream_command.run_stream(spark, args).path}


def _run_rollback(spark: SparkSession, args: Namespace) -> Report:
    """Restore the most recently replaced version of an output folder."""
    output = VersionedOutput(spark, args.folder)
    output.roll_back()
    return {"replaced": output.replaced_versions()}


def _run_standard_job(spark: SparkSession, args: Namespace) -> Report:
    """Write the result of a standard run as a Parquet table."""
    return {
        "rows": materialize_to_path(
            STANDARD_RUNS[args.name](spark, args.data), args.output
        ).rows
    }


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _parse_limit(text: str) -> int | None:
    return None if text == "none" else _parse_positive_int(text)


def _plugin_option_kwargs(registry: Mapping[str, Any]) -> dict[str, Any]:
    """Return the ``type`` and ``metavar`` for an option that accepts a built-in name or ``module:attribute``."""

    def resolve(name: str) -> Any:
        try:
            return pkgutil.resolve_name(name) if ":" in name else registry[name]
        except (KeyError, ImportError, AttributeError) as error:
            raise ArgumentTypeError(f"unknown name {name!r}") from error

    return {"type": resolve, "metavar": f"{{{','.join(registry)},module:attribute}}"}


def _add_text_format_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--encoding", default="UTF-8", help="encoding of the input files"
    )
    parser.add_argument(
        "--lf-only",
        action="store_true",
        help="take CR for part of a line, not for its end",
    )


def _build_text_format(args: Namespace) -> TextFormat:
    return TextFormat("\n" if args.lf_only else None, args.encoding)


def _add_text_job_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", nargs="+", required=True, help="text files or folders"
    )
    parser.add_argument("--output", required=True, help="result folder")
    _add_text_format_args(parser)


def _add_preparation_args(
    parser: ArgumentParser, defaults: PreparationSettings
) -> None:
    parser.add_argument(
        "--max-items",
        type=_parse_limit,
        default=defaults.max_items,
        help="items sampled per user, or 'none'",
    )
    parser.add_argument(
        "--min-items",
        type=_parse_positive_int,
        default=1,
        help="leave out users with fewer items",
    )
    parser.add_argument(
        "--boolean",
        action=BooleanOptionalAction,
        default=defaults.boolean,
        help="ignore the values",
    )
    parser.add_argument(
        "--shift", type=float, default=0.0, help="add this to every value"
    )
    parser.add_argument(
        "--seed",
        type=int,
        help="seed of the sample; without one, the MD5 of 'user,item' decides",
    )


def _build_preparation_settings(args: Namespace) -> PreparationSettings:
    return PreparationSettings(
        args.max_items, args.min_items, args.boolean, args.shift, args.seed
    )


def _add_comparison_args(
    parser: ArgumentParser, measure: str | None = None, list_size: int = 100
) -> None:
    parser.add_argument(
        "--measure",
        default=measure,
        required=measure is None,
        **_plugin_option_kwargs(MEASURES),
    )
    parser.add_argument(
        "--list-size",
        type=_parse_positive_int,
        default=list_size,
        help="neighbours kept per item or row",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        help="lowest similarity kept; without one, any positive value",
    )


def _build_item_similarity_settings(
    args: Namespace,
) -> item_similarity.ItemSimilaritySettings:
    return item_similarity.ItemSimilaritySettings(
        args.measure, args.list_size, args.threshold, _build_preparation_settings(args)
    )


def _add_similarity_args(parser: ArgumentParser, phases: Sequence[str]) -> None:
    _add_comparison_args(parser)
    parser.add_argument(
        "--work-dir", required=True, help="folder for the results of the phases"
    )
    parser.add_argument(
        "--first-phase",
        choices=phases,
        help="start here; earlier phases must be finished",
    )
    parser.add_argument("--last-phase", choices=phases, help="stop after this phase")
    parser.add_argument(
        "--overwrite", action="store_true", help="run finished phases again"
    )


def _build_phase_range(args: Namespace) -> PhaseRange:
    return PhaseRange(args.first_phase, args.last_phase, args.overwrite)


def _add_splitter_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--splitter",
        type=lambda name: _SPLITTERS.get(name, name),
        default="space",
        help="'space', 'delimited' (comma, bar, tab) or a pattern",
    )


def _load_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_transactions(spark, args.input, args.splitter, _build_text_format(args))


def _add_mining_args(parser: ArgumentParser) -> None:
    _add_splitter_arg(parser)
    parser.add_argument(
        "--miner", choices=MINERS, default="pairs", help="kind of patterns"
    )
    parser.add_argument(
        "--min-support",
        type=_parse_positive_int,
        help="without one, 2 for pairs and 3 for itemsets",
    )
    parser.add_argument(
        "--patterns-per-item",
        type=_parse_positive_int,
        default=50,
        help="patterns kept per item",
    )
    parser.add_argument(
        "--once-per-basket",
        action="store_true",
        help="ignore repeats of an item within a line",
    )


def _build_mining_settings(args: Namespace) -> related_items.MiningSettings:
    miner_cls = MINERS[args.miner]
    miner = miner_cls(args.min_support or miner_cls.min_support, args.patterns_per_item)
    return related_items.MiningSettings(
        miner, args.splitter, not args.once_per_basket, _build_text_format(args)
    )


def _add_rule_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--score",
        default="damped",
        help="rule score",
        **_plugin_option_kwargs(RULE_SCORES),
    )
    parser.add_argument(
        "--min-frequency",
        type=_parse_positive_int,
        default=1,
        help="ignore rarer items",
    )
    parser.add_argument(
        "--min-confidence", type=float, default=0.0, help="lowest confidence of a rule"
    )
    parser.add_argument(
        "--min-loyalty", type=float, default=0.0, help="lowest loyalty of a rule"
    )
    parser.add_argument(
        "--list-size", type=_parse_positive_int, default=100, help="rules kept per item"
    )
    parser.add_argument(
        "--exceptions", help="comma-separated items to recommend only from each other"
    )


def _build_rule_settings(args: Namespace) -> RuleSettings:
    return RuleSettings(
        args.score,
        args.min_frequency,
        args.min_confidence,
        args.min_loyalty,
        args.list_size,
    )


def _build_exceptions_df(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        create_item_table(spark, args.exceptions.split(","))
        if args.exceptions
        else None
    )


def _register_similarity_jobs(job: RegisterJob) -> None:
    prepare_parser = job("prepare-matrix", _run_prepare_matrix)
    _add_text_job_args(prepare_parser)
    _add_preparation_args(prepare_parser, PreparationSettings())

    item_parser = job("item-similarity", _run_item_similarity)
    _add_text_job_args(item_parser)
    _add_preparation_args(
        item_parser, item_similarity.ItemSimilaritySettings.preparation
    )
    _add_similarity_args(item_parser, item_similarity.PHASES)

    daily_parser = job("daily-similarity", _run_daily_similarity)
    release_parser = job("release", _run_release)
    for parser in (daily_parser, release_parser):
        parser.add_argument(
            "newest_folder", help="the newest input folder, named yyyy-MM-dd"
        )
        parser.add_argument("result_dir", help="folder of the versions")
        _add_text_format_args(parser)
    daily_parser.add_argument(
        "temp_dir", help="folder in which the run makes its own temporary one"
    )
    daily_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="without one, today in UTC"
    )
    release_parser.add_argument(
        "--min-coverage",
        type=Fraction,
        default="0.9",
        help="share of the live items to keep",
    )

    backfill_parser = job("backfill", _run_backfill)
    backfill_parser.add_argument(
        "log", help="Parquet table with user_id, item_id and dt"
    )
    backfill_parser.add_argument("result_dir", help="folder of the versions")
    backfill_parser.add_argument(
        "versions",
        nargs="+",
        type=date.fromisoformat,
        help="days to build, as yyyy-MM-dd",
    )
    defaults = item_similarity.NIGHTLY
    for parser in (daily_parser, release_parser, backfill_parser):
        _add_comparison_args(parser, defaults.measure.name, defaults.list_size)
        _add_preparation_args(parser, defaults.preparation)
        parser.add_argument(
            "--days",
            type=_parse_positive_int,
            default=item_similarity.TRAINING_DAYS,
            help="window length",
        )

    row_parser = job("row-similarity", _run_row_similarity)
    row_parser.add_argument(
        "--matrix", required=True, help="Parquet table with row_id, num_cols and cells"
    )
    row_parser.add_argument("--output", required=True, help="result folder")
    row_parser.add_argument(
        "--num-columns",
        type=_parse_positive_int,
        help="without one, the declared length of the vectors",
    )
    row_parser.add_argument(
        "--exclude-self",
        action="store_true",
        help="do not list a row as its own neighbour",
    )
    _add_similarity_args(row_parser, row_similarity.PHASES)


def _register_rule_jobs(job: RegisterJob) -> None:
    mine_parser = job("mine", _run_pattern_mining)
    _add_text_job_args(mine_parser)
    _add_mining_args(mine_parser)

    rules_parser = job("rules", _rules)
    rules_parser.add_argument(
        "--patterns", required=True, help="output folder of the mine job"
    )
    rules_parser.add_argument("--output", required=True, help="result folder")
    rules_parser.add_argument(
        "--min-support",
        type=_parse_positive_int,
        default=1,
        help="ignore rarer patterns",
    )
    _add_rule_args(rules_parser)

    related_parser = job("related-items", _run_related_items)
    _add_text_job_args(related_parser)
    _add_mining_args(related_parser)
    _add_rule_args(related_parser)

    _add_text_job_args(job("related-products", _run_related_products))

    restate_parser = job("restate-related-products", _run_restatement)
    restate_parser.add_argument(
        "input", help="Parquet table with basket_id, item_list and event_time"
    )
    restate_parser.add_argument("result_dir", help="folder of the months")
    restate_parser.add_argument(
        "temp_dir", help="shared folder in which the run makes its own temporary one"
    )

    substitutes_parser = job("substitutes", _run_substitutes)
    _add_text_job_args(substitutes_parser)
    _add_mining_args(substitutes_parser)
    substitutes_parser.add_argument(
        "--list-size",
        type=_parse_positive_int,
        default=100,
        help="substitutes kept per item",
    )


def _register_index_jobs(job: RegisterJob) -> None:
    index_bundles_parser = job("index-bundles", _run_index_bundles)
    supports_parser = job("bundle-supports", _run_bundle_supports)
    for parser in (index_bundles_parser, supports_parser):
        _add_text_job_args(parser)
        _add_splitter_arg(parser)
    index_matrix_parser = job("index-matrix", _run_index_matrix)
    search_parser = job("search-matrix", _run_search_matrix)
    for parser in (index_matrix_parser, search_parser):
        parser.add_argument(
            "--matrix", required=True, help="Parquet table with row_id and cells"
        )
        parser.add_argument("--output", required=True, help="result folder")
    index_matrix_parser.add_argument(
        "--segment-size",
        type=_parse_positive_int,
        default=1000,
        help="rows of a column per record",
    )
    search_parser.add_argument(
        "--list-size",
        type=_parse_positive_int,
        default=100,
        help="neighbours kept per lookup",
    )
    for parser in (supports_parser, search_parser):
        parser.add_argument("--index", required=True, help="folder of the index")


def _register_operational_jobs(job: RegisterJob) -> None:
    quarantine_parser = job("quarantine-crawlers", _run_quarantine)
    mailing_parser = job("mailing", _run_mailing)
    for parser in (quarantine_parser, mailing_parser):
        parser.add_argument(
            "--log", required=True, help="the preference log as a Parquet table"
        )
        parser.add_argument("--output", required=True, help="result folder")
    quarantine_parser.add_argument(
        "--max-items",
        type=_parse_positive_int,
        default=RateLimit.max_items,
        help="items that a person sees",
    )
    quarantine_parser.add_argument(
        "--seconds",
        type=_parse_positive_int,
        default=RateLimit.span.seconds,
        help="within this time",
    )
    mailing_parser.add_argument(
        "--neighbours",
        required=True,
        help="Parquet table with item_id, neighbour_id and similarity",
    )
    mailing_parser.add_argument(
        "--per-user",
        type=_parse_positive_int,
        default=3,
        help="items offered to one user",
    )
    mailing_parser.add_argument(
        "--per-item",
        type=_parse_positive_int,
        default=20,
        help="users to whom one item is offered",
    )

    model_parser = job("publish-model", _run_publish_model)
    model_parser.add_argument(
        "baskets", help="Parquet table with basket_id, item_list and dt"
    )
    model_parser.add_argument("model_dir", help="folder of the models")
    model_parser.add_argument(
        "version",
        type=date.fromisoformat,
        help="last day of the training window, as yyyy-MM-dd",
    )
    model_parser.add_argument(
        "--days",
        type=_parse_positive_int,
        default=item_similarity.TRAINING_DAYS,
        help="window length",
    )

    stream_command.add_arguments(job("stream", _run_stream))
    job("roll-back", _run_rollback).add_argument(
        "folder", help="a result folder that a rerun has replaced"
    )

    run_parser = job("run", _run_standard_job)
    run_parser.add_argument(
        "name", choices=STANDARD_RUNS, metavar="name", help="one of: %(choices)s"
    )
    run_parser.add_argument("--data", required=True, help="folder of the shop's tables")
    run_parser.add_argument("--output", required=True, help="result folder")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfmate", description="Similar items and related products on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--temp-dir",
        help="shared folder for intermediate results; without one, spark.checkpoint.dir",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def register_job(
        name: str, handler: Callable[[SparkSession, Namespace], Report]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    for register_group in (
        _register_similarity_jobs,
        _register_rule_jobs,
        _register_index_jobs,
        _register_operational_jobs,
    ):
        register_group(register_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, print its report as a single JSON line, and clean up its intermediate results."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfmate").setLevel(logging.INFO)
    spark = build_session(args.master)
    with temporary_scratch(spark, args.temp_dir):
        print(json.dumps(args.run(spark, args), default=str))
