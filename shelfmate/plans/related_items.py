"""Jobs that mine frequent patterns from transaction text files and publish related-item lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmate.functions.scores import linear_score
from shelfmate.functions.text import SPACE_SPLITTER
from shelfmate.mining.miners import Mined, Miner, PairMiner
from shelfmate.mining.rules import (
    RuleSettings,
    flatten_patterns,
    score_rules,
    with_rec_times,
)
from shelfmate.operators.baskets import (
    count_units,
    explode_distinct_items,
    explode_items,
)
from shelfmate.sources.scratch import materialize_to_path
from shelfmate.sources.sinks import format_related_lists, write_lines
from shelfmate.sources.tables import write_table
from shelfmate.sources.text import Paths, TextFormat, read_transactions


@dataclass(frozen=True)
class MiningSettings:
    """Mining configuration: the miner, the item delimiter regex, and whether to count repeated items in a line."""

    miner: Miner = PairMiner()
    splitter: str = SPACE_SPLITTER
    count_repeats: bool = True
    text: TextFormat = TextFormat()

    def read_items(self, spark: SparkSession, input_paths: Paths) -> DataFrame:
        """Read transaction text files into the (basket_id, item[, units]) rows that the miner expects."""
        baskets = read_transactions(spark, input_paths, self.splitter, self.text)
        return (
            count_units(explode_items(baskets))
            if self.count_repeats
            else explode_distinct_items(baskets)
        )


def run_mining(
    spark: SparkSession,
    input_paths: Paths,
    output_dir: str,
    settings: MiningSettings = MiningSettings(),
) -> Mined:
    """Mine the transactions, write ``frequencies`` and ``patterns`` under ``output_dir``, and read both back."""
    mined = settings.miner(settings.read_items(spark, input_paths))
    patterns = write_table(mined.patterns, f"{output_dir}/patterns")
    return Mined(write_table(mined.frequencies, f"{output_dir}/frequencies"), patterns)


def read_mined(spark: SparkSession, output_dir: str) -> Mined:
    """Read the frequencies and patterns that :func:`run_mining` wrote to ``output_dir``."""
    return Mined(
        spark.read.parquet(f"{output_dir}/frequencies"),
        spark.read.parquet(f"{output_dir}/patterns"),
    )


def run_rules(
    mined: Mined,
    output_dir: str,
    settings: RuleSettings = RuleSettings(),
    exception_items: DataFrame | None = None,
    min_support: int = 1,
) -> DataFrame:
    """Write ``counted_pairs``, ``rules`` and ``related_lists`` (as text) under ``output_dir``; return the rules.

    ``min_support`` applies a higher support threshold to the stored patterns without mining again.
    """
    pairs = flatten_patterns(mined.patterns.where(f"support >= {min_support}"))
    counted_pairs = materialize_to_path(
        with_rec_times(pairs), f"{output_dir}/counted_pairs"
    )
    rules = write_table(
        score_rules(counted_pairs, mined.frequencies, settings, exception_items),
        f"{output_dir}/rules",
    )
    write_lines(format_related_lists(rules), f"{output_dir}/related_lists")
    return rules


def run_related_items(
    spark: SparkSession,
    input_paths: Paths,
    output_dir: str,
    mining_settings: MiningSettings = MiningSettings(),
    rule_settings: RuleSettings = RuleSettings(),
    exception_items: DataFrame | None = None,
) -> DataFrame:
    """Mine and persist patterns, then generate association rules from them. If mining fails, no rules are written."""
    return run_rules(
        run_mining(spark, input_paths, output_dir, mining_settings),
        output_dir,
        rule_settings,
        exception_items,
    )


def run_related_products(
    spark: SparkSession,
    input_paths: Paths,
    output_dir: str,
    text: TextFormat = TextFormat(),
) -> DataFrame:
    """Run the related-items job with the linear score, treating every co-purchased pair as a candidate."""
    mining_settings = MiningSettings(PairMiner(min_support=1), text=text)
    return run_related_items(
        spark, input_paths, output_dir, mining_settings, RuleSettings(linear_score)
    )
