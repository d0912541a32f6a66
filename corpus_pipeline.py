"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py /data/corpus /data/sequences

Each stage takes the previous stage's output and the data directory, which holds the labels used to train the two
classifiers. Every stage except the last preserves its input columns.

Null text is treated as empty, text is never truncated, rows with null or duplicate ids are processed like any
other row, and empty input produces empty output. See the operator docstrings for details.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.llm import queries
from shelfmate.llm.columns import set_default_arrow_batch_size, unwrap_rows
from shelfmate.llm.line_dedup import remove_repeated_lines
from shelfmate.llm.near_dedup import drop_near_duplicates
from shelfmate.llm.packing import pack_pieces
from shelfmate.session import build_session
from shelfmate.sources.files import VersionedOutput
from shelfmate.sources.scratch import new_scratch_path, temporary_scratch
from shelfmate.sources.tables import write_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score meets the threshold."""
    return docs.where(queries.quality_score(spark, sf_dir) >= queries.QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    return docs.where(
        queries.toxicity_score(spark, sf_dir) < queries.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines, update ``n_chars`` if present, and drop documents that become empty."""
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", row_struct)).where(
        "removed_lines = 0 OR text != ''"
    )
    updates = {
        "text": F.col("text"),
        "n_chars": F.expr("if(removed_lines = 0, row.n_chars, length(text))"),
    }
    return unwrap_rows(
        deduped_df,
        **{name: value for name, value in updates.items() if name in docs.columns},
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and assign each chunk a position in a training sequence."""
    set_default_arrow_batch_size(spark)
    return pack_pieces(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", drop_junk),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run_stages(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """Return the input documents and each stage's output by name, materializing the outputs to shared storage."""
    docs = queries.load_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    results = {"documents": docs}
    for name, stage in STAGES:
        results[name] = docs = write_table(
            stage(spark, docs, sf_dir), f"{scratch_dir}/{name}"
        )
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    return run_stages(spark, sf_dir)["packing"]


def main() -> None:
    """Write the training sequences and print the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack documents into training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the sequences")
    parser.add_argument(
        "--temp-dir",
        help="shared folder for the stages' results; without one, spark.checkpoint.dir",
    )
    args, spark = parser.parse_args(), build_session()
    VersionedOutput(spark, args.output).claim()
    with temporary_scratch(spark, args.temp_dir):
        results = run_stages(spark, args.data)
        results["sequences"] = write_table(
            queries.training_sequences(results["packing"]), args.output
        )
        print(json.dumps({name: df.count() for name, df in results.items()}))


if __name__ == "__main__":
    main()
