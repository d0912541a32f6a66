"""Tests for bucket pruning: lookups and small batches must succeed even when all other buckets are unreadable."""

import json
import random
from datetime import timedelta
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.plans import bundle_index
from shelfmate.plans.bundle_index import BundleIndex, extract_candidate_bundles
from shelfmate.plans.incremental_similarity import IncrementalSimilarity
from shelfmate.plans.inverted_index import search_index, write_inverted_index
from shelfmate.sources.buckets import BucketedTable
from shelfmate.sources.ledger import VersionedTableStore, sum_by_key
from shelfmate.sources.tables import SCHEMAS
from shelfmate.streaming.browsing import CovisitedPairs
from tests.support import make_basket_rows, get_physical_plan, rows, write_text
from tests.test_streaming import make_timestamp, deliver, view


@pytest.fixture(scope="module")
def bucketing_spark(spark):
    """Create a session that splits even small tables into many buckets."""
    session = spark.newSession()
    session.conf.set(limits.BUCKET_BYTES_KEY, 32)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def corrupt_other_buckets(spark, table, keys):
    """Corrupt the files in all buckets that cannot contain the keys and return the fraction of files corrupted."""
    hashes = [
        row[0]
        for row in spark.createDataFrame([(key,) for key in keys])
        .select(F.xxhash64("_1"))
        .collect()
    ]
    files = list(Path(table).rglob("*.parquet"))
    num_corrupted = 0
    for file in files:
        num_buckets = json.loads((file.parent.parent / "_buckets.json").read_text())[
            "buckets"
        ]
        if file.parent.name not in {
            f"key_bucket={key_hash % num_buckets}" for key_hash in hashes
        }:
            file.write_text("made-up damage")
            num_corrupted += 1
    return num_corrupted / len(files)


def test_bucket_lookup_matches_small_and_large_key_sets(
    bucketing_spark, tmp_path, capsys
):
    session = bucketing_spark
    input_df = session.range(6000).selectExpr(
        "id AS value", "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    table = BucketedTable.write(input_df, f"{tmp_path}/table", "key")
    assert table.read().exceptAll(input_df).isEmpty() and table.read().count() == 6000
    large_lookup_df = table.matching(session.range(3000).selectExpr("int(id) AS key"))
    assert rows(large_lookup_df) == rows(input_df.where("key < 3000"))
    assert table.matching(input_df.limit(0)).isEmpty()

    small_lookup_df = table.matching(
        session.createDataFrame([(5,), (5,), (7000,), (None,)], "key int")
    )
    assert len(
        small_lookup_df.inputFiles()
    ) <= 4 and "PushedFilters: [In(key" in get_physical_plan(small_lookup_df, capsys)
    assert corrupt_other_buckets(session, tmp_path / "table", [5, 7000, None]) > 0.9
    assert rows(small_lookup_df) == [(5, 5)]


def test_hot_key_bucket_is_written_by_multiple_tasks(splitting_spark, tmp_path):
    table = BucketedTable.write(
        splitting_spark.range(900).selectExpr("id", "0 AS key"),
        f"{tmp_path}/table",
        "key",
    )
    assert len(table.read().inputFiles()) >= 8


def test_versioned_store_finds_keys_across_commit_sizes_and_compaction(
    bucketing_spark, tmp_path
):
    session = bucketing_spark
    reducers = {"totals": sum_by_key(["key"], "n")}
    VersionedTableStore(session, str(tmp_path), reducers).commit(
        {"totals": session.range(2).selectExpr("id AS key", "1L AS n")}
    )
    table_store = VersionedTableStore(
        session, str(tmp_path), reducers, {"totals": "key"}, fan_in=3
    )
    lookup_keys = [(1,), (400,)]
    for size, expected in [
        (500, [(1, 2), (400, 1)]),
        (0, [(1, 2), (400, 1)]),
        (3, [(1, 3), (400, 1)]),
    ]:
        table_store.commit(
            {"totals": session.range(size).selectExpr("id AS key", "1L AS n")}
        )
        assert (
            rows(
                table_store.matching(
                    "totals", session.createDataFrame(lookup_keys, ["key"])
                )
            )
            == expected
        )


def test_small_similarity_update_reads_only_affected_buckets(bucketing_spark, tmp_path):
    session = bucketing_spark
    model = IncrementalSimilarity(bucketing_spark, str(tmp_path))
    # Users 2n and 2n + 1 both have items 2n and 2n + 1.
    model.update(
        session.range(400).selectExpr(
            "id AS user_id", "explode(array(id, id ^ 1)) AS item_id"
        )
    )
    for table, keys in {
        "holdings": [0, 1],
        "overlaps": [8],
        "audiences": [0, 1, 8, 9],
    }.items():
        assert corrupt_other_buckets(session, tmp_path / table, keys) > 0.8
    model.update(
        session.createDataFrame([(0, 8), (1, 8), (1, 1)], ["user_id", "item_id"])
    )
    actual = rows(model.similarities().where("item_a IN (0, 1, 8)"))
    assert actual == [(0, 1, 2, 1.0), (0, 8, 2, 0.5), (1, 8, 2, 0.5), (8, 9, 2, 0.5)]


def test_small_view_batch_reads_only_covisits_of_affected_users(
    bucketing_spark, tmp_path
):
    job = CovisitedPairs(bucketing_spark, str(tmp_path))
    deliver(
        job,
        preferences=[
            view(user, item, make_timestamp(1), 1)
            for user in range(300)
            for item in (10, 11)
        ],
    )
    assert (
        corrupt_other_buckets(job.spark, tmp_path / "tables" / "counted", [5, 300])
        > 0.8
    )
    next_batch = [
        view(user, item, make_timestamp(2) + timedelta(minutes=item), 2)
        for user in (5, 300)
        for item in (10, 11)
    ]
    deliver(job, preferences=next_batch)
    assert rows(job.result()) == [(10, 11, 301)]


def test_matrix_lookup_reads_only_buckets_of_queried_columns(spark, tmp_path):
    cells_df = spark.range(400).selectExpr(
        "id AS row_id", "inline(array(struct(id, 3D), struct(id + 1 AS id, 4D)))"
    )
    index = write_inverted_index(
        cells_df.toDF("row_id", "col_id", "weight"), f"{tmp_path}/index"
    )
    assert corrupt_other_buckets(spark, tmp_path / "index", [7]) > 0.9
    queries_df = spark.createDataFrame([(-1, 7, 2.0)], ["row_id", "col_id", "weight"])
    assert rows(search_index(index, queries_df)) == [(-1, 6, 1, 0.8), (-1, 7, 2, 0.6)]


def reference_supports(transactions, bundles):
    results = []
    for bundle in {frozenset(filter(None, bundle or [])) for bundle in bundles} - {
        frozenset()
    }:
        support = sum(bundle <= transaction for transaction in transactions)
        max_item_support = max(
            sum(item in transaction for transaction in transactions) for item in bundle
        )
        results.append(
            (
                sorted(bundle),
                support,
                max_item_support,
                support / max_item_support if max_item_support else None,
            )
        )
    return sorted(results)


def lookup_supports(session, index, bundles):
    bundles_df = session.createDataFrame(
        [(bundle,) for bundle in bundles], "item_list array<string>"
    )
    return rows(index.supports(extract_candidate_bundles(bundles_df)))


@pytest.mark.parametrize("session_name", ["spark", "large_data_spark"])
def test_supports_match_reference_for_any_bundle_size(session_name, request, tmp_path):
    session = request.getfixturevalue(session_name)
    rng = random.Random(0)
    catalogue = [f"i{i}" for i in range(300)]
    weights = [1 / (rank + 1) for rank in range(300)]
    transactions = [
        set(rng.choices(catalogue, weights, k=rng.randint(1, 12))) for _ in range(600)
    ]
    transactions += [set(catalogue[20:]), *transactions[:40]]
    bundles = [
        rng.sample(sorted(transaction), rng.randint(1, len(transaction)))
        for transaction in transactions
    ]
    bundles += [rng.choices(catalogue, weights, k=3) for _ in range(200)]
    bundles += [
        catalogue[20:],
        catalogue[19:],
        ["i0", "unsold"],
        ["unsold"],
        ["i1", None, "", "i1"],
        [],
        None,
    ]
    index = BundleIndex.write(
        make_basket_rows(session, transactions), f"{tmp_path}/index"
    )
    assert lookup_supports(session, index, bundles) == reference_supports(
        transactions, bundles
    )

    assert (
        corrupt_other_buckets(session, tmp_path / "index", ["i25", "i200", "i299"])
        > 0.8
    )
    query_bundles = [["i25", "i200", "i299"], ["i25"]]
    assert lookup_supports(
        session, BundleIndex.open(session, f"{tmp_path}/index"), query_bundles
    ) == reference_supports(transactions, query_bundles)


def test_frequent_item_bundles_avoid_transaction_scan(spark, tmp_path, matches_of):
    transactions = [{"a", *"bc"[: i % 3], f"rare{i}"} for i in range(3000)]
    index = BundleIndex.write(
        make_basket_rows(spark, transactions), f"{tmp_path}/index"
    )
    join_sizes = matches_of(bundle_index)
    bundles = [
        list(bundle) for size in (1, 2, 3) for bundle in combinations("abc", size)
    ]
    assert lookup_supports(spark, index, bundles) == reference_supports(
        transactions, bundles
    )
    assert sum(join_sizes) == len(bundles)
    empty_index = BundleIndex.write(make_basket_rows(spark, []), f"{tmp_path}/index")
    assert lookup_supports(spark, empty_index, [["a"]]) == [(["a"], 0, 0, None)]


def test_cli_builds_and_queries_bundle_and_matrix_indexes(spark, job, tmp_path):
    baskets_dir = write_text(tmp_path / "bought", ["a b c", "a b", "a"])
    queries_dir = write_text(tmp_path / "asked", ["b|a"])
    assert job(f"index-bundles --input {baskets_dir} --output {tmp_path}/bundles") == {
        "items": 3
    }
    job(
        f"bundle-supports --index {tmp_path}/bundles --input {queries_dir} --splitter delimited --output {tmp_path}/supports"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/supports")) == [
        (["a", "b"], 2, 3, 2 / 3)
    ]

    vectors = [(1, 9, [(7, 3.0), (8, 4.0)]), (2, 9, [(7, 1.0)])]
    spark.createDataFrame(vectors, SCHEMAS["matrix_rows"]).write.parquet(
        f"{tmp_path}/matrix"
    )
    assert job(
        f"index-matrix --matrix {tmp_path}/matrix --output {tmp_path}/columns"
    ) == {"segments": 2}
    job(
        f"search-matrix --index {tmp_path}/columns --matrix {tmp_path}/matrix --output {tmp_path}/found"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/found").where("rank = 2")) == [
        (1, 2, 2, 0.6),
        (2, 1, 2, 0.6),
    ]
