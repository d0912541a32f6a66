import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmate.llm.kernels import statistics
from shelfmate.llm.kernels.recurrent import backward, forward, init_weights
from shelfmate.llm.kernels.statistics import STATISTICS, text_statistics
from shelfmate.llm.kernels.texts import split_words
from shelfmate.llm.kernels.toxicity import NetworkSettings, fit_network
from shelfmate.llm.kernels.trees import BoostingSettings, fit_forest
from shelfmate.llm.quality import QualityModel
from shelfmate.llm.samples import sample_labelled_texts, limit_to_byte_budget
from shelfmate.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    add_toxic_words,
    make_labelled_corpus,
    collect_sorted,
    generate_text,
    words,
)

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, quality int, toxic int"
LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def models(spark):
    docs = spark.createDataFrame(
        make_labelled_corpus(600), LABELLED_SCHEMA
    ).withColumns({"label": F.lit("x"), "draw": F.lit(0)})
    model_classes = {"quality": QualityModel, "toxic": ToxicityModel}
    return {
        name: cls.fit(docs, docs.selectExpr("doc_id", f"{name} AS label"))
        for name, cls in model_classes.items()
    }


def score_texts(spark, model, texts):
    docs = spark.createDataFrame([(None, text) for text in texts], DOCUMENTS_SCHEMA)
    return [row[0] for row in docs.select(model.score("text")).collect()]


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_classifies_held_out_documents_accurately(spark, models, name):
    held_out = spark.createDataFrame(make_labelled_corpus(400, seed=1), LABELLED_SCHEMA)
    assert (
        held_out.where(
            (models[name].score("text") >= 0.5).cast("int") != F.col(name)
        ).count()
        <= 4
    )


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_saved_model_gives_same_scores_and_is_not_overwritten(
    spark, models, name, tmp_path
):
    model = models[name]
    texts = [text for _, text, _, _ in make_labelled_corpus(20, seed=2)]
    model.save(spark, tmp_path)
    assert score_texts(spark, type(model).load(spark, tmp_path), texts) == score_texts(
        spark, model, texts
    )
    with pytest.raises(FileExistsError):
        model.save(spark, tmp_path)


def test_detects_toxic_passage_anywhere_in_long_text(spark, models):
    rng = random.Random(2)
    long_text = generate_text(rng, 5000)
    passage = add_toxic_words(rng, " ".join(words(rng, 22)))
    texts = [
        long_text,
        f"{passage} {long_text}",
        f"{long_text} {passage} {long_text}",
        f"{long_text} {passage}",
    ]
    assert [score >= 0.5 for score in score_texts(spark, models["toxic"], texts)] == [
        False,
        True,
        True,
        True,
    ]


def test_toxicity_score_is_max_of_window_scores(models):
    network = models["toxic"].network
    rng = random.Random(4)
    width = network.settings.window_words
    stride = network.settings.stride_words
    for size in (1, width, width + 1, width + stride, 1000):
        tokens = add_toxic_words(rng, " ".join(words(rng, size))).split()[:size]
        starts = [*range(0, size - width, stride), max(size - width, 0)]
        window_scores = [
            network.score(pa.array([" ".join(tokens[start : start + width])]))[0]
            for start in starts
        ]
        assert network.score(pa.array(["other text", " ".join(tokens)]))[
            1
        ] == pytest.approx(max(window_scores), abs=1e-5)


def test_stem_learned_from_three_texts_generalizes_to_unseen_forms():
    rng = random.Random(3)

    def make_text(n_insults):
        # Any word starting with this synthetic stem is a placeholder for an insult.
        tokens = [
            *words(rng, 150),
            *(f"zorgw{suffix}" for suffix in words(rng, n_insults)),
        ]
        return " ".join(rng.sample(tokens, len(tokens)))

    train_labels = np.array([1] * 3 + [0] * 60)
    test_labels = np.array([1, 0] * 50)
    network = fit_network(
        pa.array([make_text(8 * label) for label in train_labels]),
        train_labels,
        NetworkSettings(),
    )
    assert (
        np.mean(
            (
                network.score(pa.array([make_text(8 * label) for label in test_labels]))
                >= 0.5
            )
            == test_labels
        )
        >= 0.98
    )


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_scores_are_bounded_and_independent_of_other_rows(spark, models, name):
    texts = [
        None,
        "",
        "same",
        "same",
        " \n\t",
        "\x00😀",
        "x" * 3_000_000,
        "a b " * 100_000,
        "same",
    ]
    scores = score_texts(spark, models[name], texts)
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[2] == pytest.approx(
        scores[-1], abs=1e-6
    )
    assert score_texts(spark, models[name], []) == []


@pytest.mark.parametrize(
    "kind, without_labels", [(QualityModel, 0.5), (ToxicityModel, 1 / 3)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, kind, without_labels):
    docs = spark.createDataFrame([(1, "one"), (2, None)], DOCUMENTS_SCHEMA)
    empty_model = kind.fit(docs.limit(0), spark.createDataFrame([], LABELS_SCHEMA))
    assert score_texts(spark, empty_model, ["a", "b c"]) == pytest.approx(
        [without_labels] * 2
    )
    assert (
        min(
            score_texts(
                spark,
                kind.fit(docs, spark.createDataFrame([(1, 1), (2, 1)], LABELS_SCHEMA)),
                ["a", None],
            )
        )
        > 0.5
    )


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = spark.createDataFrame(
        [(n, f"text {n:03}") for n in range(100)] + [(0, "z"), (None, "x")],
        DOCUMENTS_SCHEMA,
    )
    edge_cases = [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (500, 1)]
    texts, class_counts = sample_labelled_texts(
        docs,
        spark.createDataFrame(
            edge_cases + [(n, 0) for n in range(10, 100)], LABELS_SCHEMA
        ),
        20,
    )
    assert class_counts.tolist() == [90, 1]
    assert texts.count() == 21 and collect_sorted(texts.where("label = 1"), "text") == [
        ("z",)
    ]
    assert collect_sorted(limit_to_byte_budget(texts, 40).groupBy("label").count()) == [
        (0, 5),
        (1, 1),
    ]


def test_oversized_text_does_not_evict_others_from_sample(spark):
    rows = [
        (1, draw, "x" * 9990 if draw == 3 else f"text {draw:03}")
        for draw in range(1000)
    ] + [(0, -1, "y" * 9990)]
    sample = limit_to_byte_budget(
        spark.createDataFrame(rows, "label int, draw bigint, text string"), 10_000
    )
    assert collect_sorted(sample.groupBy("label").count()) == [(0, 1), (1, 999)]


def test_building_score_column_does_not_modify_spark_conf(spark, models, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "set", lambda *args: pytest.fail(f"changed {args}")
    )
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    models["quality"].score("text")


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(STATISTICS, text_statistics(pa.array(["zz", "Go go GO 12!\nno\nno"]))[1])
    )
    expected = {
        "characters": 18,
        "upper_share": 3 / 18,
        "upper_runs": 1 / 18,
        "digit_share": 2 / 18,
        "word_count": 6,
    }
    expected |= {
        "word_distinct": 0.5,
        "word_commonest": 0.5,
        "word_echoes": 0.5,
        "line_repeated": 2 / 16,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_chunking_does_not_change_words_or_statistics(monkeypatch):
    rng = random.Random(5)
    texts = pa.array(
        "".join(rng.choices("aB7é語 \n\u3000\xa0.!", k=size))
        for size in [0, 300, 1, 0, 9] * 12
    )
    actual = split_words(texts, piece_bytes=5)
    expected = [text.lower().split() or [""] for text in texts.to_pylist()]
    assert actual.spellings.take(actual.codes).to_pylist() == [
        word for text in expected for word in text
    ]
    assert actual.counts.tolist() == list(map(len, expected))
    unchunked_stats = text_statistics(texts)
    monkeypatch.setattr(statistics, "_CHARACTERS_AT_ONCE", 7)
    assert (text_statistics(texts) == unchunked_stats).all()


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    forest = fit_forest(
        features[:2000], labels[:2000], np.ones(2000), BoostingSettings()
    )
    assert np.mean((forest.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.98


def test_trees_match_exhaustive_split_search_and_reference_traversal():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 30, (400, 3)).astype(float)
    labels = (features @ [1, -2, 1] + rng.normal(0, 8, 400) > 0).astype(int)
    forest = fit_forest(
        features,
        labels,
        np.ones(400),
        BoostingSettings(trees=5, depth=3, feature_share=1),
    )
    prior = 1 / (1 + np.exp(-forest.base))

    def split_gain(right_mask):
        sides = labels[right_mask], labels[~right_mask]
        return sum(
            np.sum(prior - side) ** 2 / (len(side) * prior * (1 - prior) + 1)
            for side in sides
        )

    def traverse(row, tree, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + int(row[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    best_gain = max(
        split_gain(column > threshold)
        for column in features.T
        for threshold in range(30)
    )
    assert split_gain(
        features[:, forest.features[0, 0]] > forest.thresholds[0, 0]
    ) == pytest.approx(best_gain)
    margins = np.array(
        [
            forest.base + sum(traverse(row, tree) for tree in range(5))
            for row in features
        ]
    )
    assert forest.predict(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([1.0, -2.0])
    gradients, d_inputs = backward(weights, forward(weights, inputs, mask), d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        base_logits = forward(weights, inputs, mask).logits
        values += perturbation
        finite_difference = (
            forward(weights, inputs, mask).logits - base_logits
        ) @ d_logits
        assert finite_difference == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )
