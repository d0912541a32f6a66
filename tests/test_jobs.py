"""The batch jobs from their entry points: files in, files out, reruns and resumed runs."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfmate.cli import main
from shelfmate.models.embeddings import write_embedding_matrix
from shelfmate.operators import preferences
from shelfmate.operators.preferences import (
    PreparationSettings,
    prepare_cells_for_write,
    prepare_cells,
)
from shelfmate.plans.indexed_similarity import export_indexed_model, write_indexed_model
from shelfmate.plans.inverted_index import search_index, write_inverted_index
from shelfmate.plans.phases import Phase, PhaseRange, run_phases
from shelfmate.plans.preference_matrix import (
    read_item_index,
    read_rating_matrix,
    validate_lines,
)
from shelfmate.plans.reconciliation import reconcile_feeds
from shelfmate.plans.related_items import MiningSettings, run_related_items
from shelfmate.plans.releases import ReleaseStore
from shelfmate.plans.row_similarity import read_similarity_matrix
from shelfmate.similarity.index import Comparison
from shelfmate.similarity.measures import Measure
from shelfmate.sources.scratch import store
from shelfmate.sources.tables import SCHEMAS
from shelfmate.streaming.baskets import BasketSuggestions
from tests.support import run_in_parallel, read_text, rows, write_text


def support_alone(support, idf, loyalty):
    return support


def test_preparation_filters_before_sampling_and_reports_both(spark, job, tmp_path):
    write_text(
        tmp_path / "in",
        ["1,1,5", f"1,{2**32},4", "2,1,4", "2,2,4", "2,3,4", "3,1,5", "3,2,3", "junk"],
    )
    report = job(
        f"prepare-matrix --input {tmp_path}/in --output {tmp_path}/out --min-items 2 --max-items 2 --shift -3"
    )
    assert report == {
        "lines_rejected": 1,
        "ratings_used": 4,
        "ratings_neglected": 1,
        "num_users": 2,
    }
    first_user = read_rating_matrix(spark, f"{tmp_path}/out").where("user_id = 1")
    assert rows(first_user) == [(1, 1, 2.0, 1, 2), (2**32, 1, 1.0, 1, 2)]
    assert rows(read_item_index(spark, f"{tmp_path}/out"))[0] == (1, 1, 2)
    assert rows(spark.read.parquet(f"{tmp_path}/out/user_vectors"))[0] == (
        1,
        0,
        [1, 2**32],
        [2.0, 1.0],
    )


def make_skewed_log(spark):
    """Many users with up to 5 rows, one with 40 items, one with 40 rows of 2 items, and 40 rows of no user."""
    chance = random.Random(0)
    events = [
        (user, chance.randrange(30)) for user in range(100) for _ in range(user % 6)
    ]
    events += [
        (user, item % items)
        for user, items in [(-1, 40), (-2, 2), (None, 40)]
        for item in range(40)
    ]
    log = [(*event, chance.choice([None, 1.0, 3.0, 5.0])) for event in events]
    return spark.createDataFrame(log, "user_id bigint, item_id bigint, pref double")


def test_cells_written_directly_equal_those_prepared_step_by_step(
    spark, shuffling_spark
):
    def check(case):
        log = make_skewed_log(case[0])
        preparation = case[1]
        (cells, neglected), expected = prepare_cells_for_write(
            log, preparation
        ), prepare_cells(log, preparation)
        assert (rows(cells), neglected) == (
            rows(expected.cells.frame),
            expected.neglected,
        )

    cases = [
        PreparationSettings(),
        PreparationSettings(40),
        PreparationSettings(5, 3, shift=-3),
        PreparationSettings(2, 4, boolean=True, seed=7),
    ]
    run_in_parallel(
        check,
        [*((spark, case) for case in cases), (shuffling_spark, PreparationSettings(3))],
    )


def test_only_the_cells_of_heavy_users_are_stored_on_the_way(spark, monkeypatch):
    def recorded(table):
        stored.append(store(table))
        return stored[-1]

    stored = []
    monkeypatch.setattr(preferences, "store", recorded)
    prepare_cells_for_write(make_skewed_log(spark), PreparationSettings(max_items=5))
    assert [table.rows for table in stored] == [2, 40 + 2, 5 + 2]


@pytest.mark.parametrize(
    "options", ["--measure nearest", "--measure cosine --list-size 0"]
)
def test_bad_options_are_refused(options):
    with pytest.raises(SystemExit):
        main(f"item-similarity --input a --output b --work-dir c {options}".split())


def test_a_repeated_or_failed_phase_outdates_the_later_ones(spark, tmp_path):
    def fail():
        raise OSError("lost")

    phases = [Phase(name, f"{tmp_path}/{name}", None, dict) for name in ("one", "two")]
    with pytest.raises(FileNotFoundError):
        run_phases(spark, phases, PhaseRange(first="two"))
    assert run_phases(spark, phases).ran == ["one", "two"]
    assert run_phases(spark, phases).ran == []
    assert run_phases(spark, phases, PhaseRange(last="one", overwrite=True)).ran == [
        "one"
    ]
    assert run_phases(spark, phases).ran == ["two"]
    with pytest.raises(OSError, match="lost"):
        run_phases(spark, [phases[0]._replace(run=fail)], PhaseRange(overwrite=True))
    assert run_phases(spark, phases).ran == ["one", "two"]


def test_daily_retrain_replaces_only_its_own_version(job, tmp_path):
    write_text(tmp_path / "in" / "2024-03-01", ["9,10", "9,99"])
    write_text(tmp_path / "in" / "2024-03-02", ["1,10", "2,12"])
    others = [tmp_path / "result" / "2024-03-03", tmp_path / "temp" / "another-job"]
    for folder in others:
        write_text(folder, ["untouched"])
    command = (
        f"daily-similarity {tmp_path}/in/2024-03-04 {tmp_path}/result {tmp_path}/temp"
    )
    for partner in ("11", "13"):
        write_text(tmp_path / "in" / "2024-03-04", [f"1,{partner},not-a-number"])
        assert job(f"{command} --run-date 2024-03-05 --days 3") == {
            "version": "2024-03-04"
        }
        assert [
            line.split("\t")[:2]
            for line in read_text(tmp_path / "result" / "2024-03-04")
        ] == [["10", partner]]
    assert all((folder / "lines.txt").exists() for folder in others)
    assert list((tmp_path / "temp").iterdir()) == others[1:]


def test_row_similarity_reads_stored_embeddings_and_counts_its_work(
    spark, job, tmp_path
):
    embeddings = spark.createDataFrame(
        [("a", [0.6, 0.8]), ("b", [1.0, 0.0]), ("c", [0.0, 1.0])], ["item", "vector"]
    )
    write_embedding_matrix(embeddings, f"{tmp_path}/matrix")
    command = f"row-similarity --matrix {tmp_path}/matrix --output {tmp_path}/out --work-dir {tmp_path}/work"
    command += " --measure cosine"
    counters = {
        "rows": 3,
        "cells": 4,
        "cell_bytes": 160,
        "cooccurrences": 6,
        "pruned": 0,
        "pairs": 5,
    }
    assert job(f"{command} --last-phase pairwise")["counters"] == counters
    assert job(command)["ran"] == ["best_per_row"]
    assert read_similarity_matrix(spark, f"{tmp_path}/out").count() == 7
    job(f"{command} --exclude-self --list-size 1 --threshold 0.7 --overwrite")
    assert rows(read_similarity_matrix(spark, f"{tmp_path}/out")) == [
        (1, 3, 1, 0.8),
        (3, 1, 1, 0.8),
    ]


def test_related_products_publishes_ranked_lines_and_a_rerun_replaces_them(
    job, tmp_path
):
    command = f"related-products --input {tmp_path}/in --output {tmp_path}/out"
    write_text(tmp_path / "in", ["old stale"])
    job(command)
    write_text(tmp_path / "in", ["a c", "a c", "a b", "lonely"])
    assert job(command) == {"rules": 4}
    lines = read_text(tmp_path / "out" / "related_lists")
    assert [[entry.split(":")[0] for entry in line.split(",")] for line in lines] == [
        ["a_c", "b"],
        ["b_a"],
        ["c_a"],
    ]
    assert float(lines[1].split(":")[1]) == pytest.approx(
        math.log(1 + math.log(4 / 2) / 3)
    )


def test_rules_come_from_stored_patterns_alone(job, tmp_path):
    write_text(tmp_path / "in", ["a, b|gift", "a,b,gift", "a,b"])
    assert job(
        f"mine --input {tmp_path}/in --output {tmp_path}/mined --splitter delimited"
    ) == {"patterns": 6}
    write_text(tmp_path / "in", [])
    job(
        f"rules --patterns {tmp_path}/mined --output {tmp_path}/out --exceptions gift --score {__name__}:support_alone"
    )
    assert read_text(tmp_path / "out" / "related_lists") == [
        "a_b:3.0",
        "b_a:3.0",
        "gift_a:2.0,b:2.0",
    ]


def test_the_miner_is_a_setting(job, tmp_path):
    write_text(tmp_path / "in", ["a b b", "a b", "a c"])
    options = f"--miner itemsets --min-support 2 --score {__name__}:support_alone"
    job(f"related-items --input {tmp_path}/in --output {tmp_path}/out {options}")
    assert read_text(tmp_path / "out" / "related_lists") == ["a_b:2.0", "b_a:2.0"]


def test_a_stream_and_a_standard_run_from_the_command_line(spark, job, tmp_path):
    lines = spark.createDataFrame(
        [(1, "2024-01-09", "1,2"), (2, "2024-01-09", "3")],
        ["line_id", "folder", "line"],
    )
    lines.write.parquet(f"{tmp_path}/pref_lines.parquet")
    job(
        f"stream ingest --input {tmp_path}/pref_lines.parquet --folder {tmp_path}/ingest"
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/ingest/preferences"), "user_id", "item_id"
    ) == [(1, 2)]
    assert job(
        f"run training_window_audit --data {tmp_path} --output {tmp_path}/audit"
    ) == {"rows": 180}


def test_no_rules_are_written_if_mining_fails(spark, tmp_path):
    def broken_miner(items):
        raise MemoryError

    with pytest.raises(MemoryError):
        run_related_items(
            spark,
            write_text(tmp_path / "in", ["a b"]),
            f"{tmp_path}/out",
            MiningSettings(broken_miner),
        )
    assert not (tmp_path / "out").exists()


def test_bad_lines_are_quarantined_unchanged(spark, tmp_path):
    lines = spark.createDataFrame(
        [(1, "tmp", "1,2,0"), (2, "tmp", " 1,2")], ["line_id", "folder", "line"]
    )
    validate_lines(lines, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/preferences")) == [
        (1, "tmp", 1, 2, 0.0)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (2, "tmp", " 1,2", "bad_user")
    ]


def test_a_wrong_path_or_an_empty_window_keeps_the_published_version(job, tmp_path):
    write_text(tmp_path / "in" / "2024-03-04", ["1,10", "1,11,3", "1,12", "2,11,4"])
    (tmp_path / "empty").mkdir()
    rest = f"2024-03-04 {tmp_path}/result {tmp_path}/temp --run-date 2024-03-05"
    job(
        f"daily-similarity {tmp_path}/in/{rest} --measure cosine --no-boolean --max-items none --list-size 1"
    )
    with pytest.raises(FileNotFoundError, match="does not exist"):
        job(f"daily-similarity {tmp_path}/mistyped/{rest}")
    with pytest.raises(ValueError, match="no pairs"):
        job(f"daily-similarity {tmp_path}/empty/{rest}")
    assert read_text(tmp_path / "result" / "2024-03-04") == [
        "10\t11\t0.6",
        "10\t12\t1.0",
    ]


def test_a_version_goes_live_only_with_nine_tenths_of_the_live_items(
    spark, job, tmp_path
):
    for day, (items, released) in enumerate(
        [(0, False), (10, True), (8, False), (9, True)], start=1
    ):
        folder = write_text(
            tmp_path / "in" / f"2024-03-0{day}", [f"1,{item}" for item in range(items)]
        )
        assert (
            job(f"release {folder} {tmp_path}/out --days 1 --measure tanimoto")[
                "released"
            ]
            == released
        )
        if items == 8:
            assert ReleaseStore(spark, f"{tmp_path}/out").live_lists().count() == 90
    last = date(2024, 3, 4)
    assert rows(ReleaseStore(spark, f"{tmp_path}/out").decisions())[-1] == (
        last,
        9,
        72,
        9,
        72,
        True,
        last,
    )


def test_a_changed_formula_is_not_mistaken_for_the_old_one(spark, tmp_path):
    def phases(factor):
        def similarity(dot, *_):
            return F.transform(F.array(dot), lambda value: value * factor)[0]

        return [
            Phase(
                "one",
                f"{tmp_path}/one",
                Comparison(Measure("mine", F.least, similarity)),
                dict,
            )
        ]

    assert [run_phases(spark, phases(2)).ran for _ in range(2)] == [["one"], []]
    with pytest.raises(FileExistsError, match="other input or settings"):
        run_phases(spark, phases(3))


def test_line_ends_do_not_change_the_rules(job, tmp_path):
    for name, end in {"lf": "\n", "crlf": "\r\n"}.items():
        (tmp_path / name).write_bytes(end.join(["a b", "b a", "c b", ""]).encode())
        assert job(
            f"related-products --input {tmp_path}/{name} --output {tmp_path}/{name}-out"
        ) == {"rules": 4}
    assert read_text(tmp_path / "lf-out" / "related_lists") == read_text(
        tmp_path / "crlf-out" / "related_lists"
    )


def test_suggestions_stream_from_the_rules_of_another_job(spark, job, tmp_path):
    job(
        f"related-products --input {write_text(tmp_path / 'in', ['a b', 'a'])} --output {tmp_path}/model"
    )
    baskets = spark.createDataFrame(
        [(1, None, ["a"], None, date(2024, 1, 1))], SCHEMAS["baskets"]
    )
    baskets.write.parquet(f"{tmp_path}/baskets")
    job(
        f"stream suggestions --input {tmp_path}/baskets --folder {tmp_path}/job --model {tmp_path}/model/rules"
    )
    assert rows(BasketSuggestions(spark, f"{tmp_path}/job").result()) == [
        (1, "b", "a", 0.5)
    ]


def test_the_row_job_counts_kept_and_pruned_cooccurrences(spark, job, tmp_path):
    # Rows of 1, 2 and 4 columns. Column 0 makes six co-occurrences, column 1 three, and the others one each.
    vectors = [
        (size, 9, [(column, 1.0) for column in range(size)]) for size in (0, 1, 2, 4)
    ]
    spark.createDataFrame(vectors, SCHEMAS["matrix_rows"]).write.parquet(
        f"{tmp_path}/matrix"
    )
    command = f"row-similarity --matrix {tmp_path}/matrix --output {tmp_path}/out --work-dir {tmp_path}/work"
    for measure, threshold, expected in [
        ("cooccurrence", 2, [4, 8, 3, 1]),
        ("tanimoto", 0.5, [4, 10, 1, 2]),
    ]:
        options = f"--measure {measure} --threshold {threshold} --exclude-self --overwrite --last-phase pairwise"
        counters = job(f"{command} {options}")["counters"]
        assert [
            counters[name] for name in ("rows", "cooccurrences", "pruned", "pairs")
        ] == expected


def test_indexes_are_exported_under_the_smallest_of_their_ids(spark, tmp_path):
    # The ids 1 and 2**32 share the index 1, and -7 has the index 6.
    held = spark.createDataFrame(
        [(1, 1), (1, 2**32), (1, -7), (2, 2**32)], "user_id bigint, item_id bigint"
    )
    write_indexed_model(held, str(tmp_path), Comparison("tanimoto"))
    assert rows(export_indexed_model(spark, str(tmp_path), f"{tmp_path}/pairs")) == [
        (-7, 1, 6, 1, 0.5)
    ]
    assert read_text(tmp_path / "pairs") == ["-7\t1\t0.5"]


def test_an_index_in_segments_answers_lookups(spark, tmp_path):
    cells = spark.createDataFrame(
        [(3, 7, 2.0), (1, 7, 3.0), (1, 8, 4.0), (2, 7, -1.0)],
        ["row_id", "col_id", "weight"],
    )
    index = write_inverted_index(cells, f"{tmp_path}/index", segment_size=2)
    assert rows(index.read()) == [
        (7, 0, 3, [1, 2], [0.6, -1.0]),
        (7, 1, 3, [3], [1.0]),
        (8, 0, 1, [1], [0.8]),
    ]
    lookups = spark.createDataFrame(
        [(50, 7, 4.0), (50, 99, 3.0), (51, 99, 1.0)], cells.columns
    )
    assert rows(search_index(index, lookups)) == [(50, 1, 2, 0.48), (50, 3, 1, 0.8)]
    with pytest.raises(ValueError, match="segment_size"):
        write_inverted_index(cells, f"{tmp_path}/index", segment_size=0)


def test_feeds_are_reconciled_whatever_ends_their_lines(spark, tmp_path):
    (tmp_path / "preferences").write_bytes(b"1,07\r1,7,0\r\n2,8\n2,8,x\r")
    (tmp_path / "baskets").write_bytes(b"7 7 07\r\n7\r")
    report = reconcile_feeds(
        spark,
        *(f"{tmp_path}/{name}" for name in ("preferences", "baskets", "rejected")),
    )
    assert rows(report) == [("07", 0, 0, 1, 1), ("7", 2, 1, 3, 2), ("8", 1, 1, 0, 0)]
    assert rows(spark.read.parquet(f"{tmp_path}/rejected")) == [("2,8,x", "bad_value")]
