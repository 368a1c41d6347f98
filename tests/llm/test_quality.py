"""Tests for the label model and quality classifier. The junk text is synthetic and deliberately corrupted."""

import math
import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from leaksift.llm import characters
from leaksift.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    fit_scorer,
    score_quality,
)
from leaksift.llm.weak_labels import fit_label_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, create_df, get_physical_plan, rows

JUNK_TRANSFORMS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words[:12] * 5),
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(word for word in words[:8] for _ in range(9)),
]


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)
    texts = [generate_prose(rng, rng.randint(60, 200)) for _ in range(count)]
    return [
        (text, True) if i % 5 else (rng.choice(JUNK_TRANSFORMS)(text.split()), False)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [text for text, _ in generate_labelled_texts(1, 400)] + EDGE_CASE_TEXTS
    return fit_quality_model(
        add_conflicting_columns(
            create_documents_df(spark, enumerate(texts + texts[1:2] * 200))
        ),
        max_training_rows=300,
    )


def test_expectation_maximisation_recovers_labelling_function_accuracies(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.6, 0.95])
    accuracy_on_bad = np.array([0.7, 0.9, 0.6, 0.5, 0.85])
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    votes_df = create_df(
        spark,
        zip(votes.tolist(), is_good.ravel().tolist()),
        "votes array<int>, is_good boolean",
    )

    label_model = fit_label_model(votes_df, col("votes"), 5)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    n_correct = votes_df.filter(
        (label_model.posterior(col("votes")) > 0.5) == col("is_good")
    ).count()
    assert n_correct > np.sum((votes.sum(axis=1, keepdims=True) >= 0) == is_good)


def test_drops_junk_and_keeps_prose_on_held_out_data(spark, model):
    held_out = generate_labelled_texts(2, 200)
    docs = add_conflicting_columns(
        create_documents_df(spark, enumerate(text for text, _ in held_out))
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, (_, is_good) in enumerate(held_out) if is_good],
    )


def test_scores_edge_case_rows_and_tail_of_long_text(spark, model):
    prefix = generate_prose(random.Random(3), 60_000)
    texts = [
        *EDGE_CASE_TEXTS[:4],
        prefix,
        f"{prefix} {JUNK_TRANSFORMS[0](prefix.split() * 3)}",
    ]
    records = [*enumerate(texts), (None, "one"), (None, "one")]
    scored_df = filter_and_drop_conflicting_columns(
        score_quality(
            add_conflicting_columns(
                create_documents_df(spark, records), "KEEP", "quality_score"
            ),
            model,
        )
    )
    assert len(scored_df.columns) == 5
    expected_keep = [False, False, False, True, True, False]
    assert_rows_equal(
        scored_df.select("doc_id", "keep"),
        [*enumerate(expected_keep), (None, True), (None, True)],
    )
    assert_rows_equal(
        scored_df.filter("doc_id < 3").select("quality_score"), [(0.0,)] * 3
    )


def test_saved_model_preserves_scores_and_cannot_be_overwritten(spark, model, tmp_path):
    docs = create_documents_df(
        spark, enumerate(text for text, _ in generate_labelled_texts(5, 20))
    )
    path = f"{tmp_path}/model"
    with pytest.raises(FileNotFoundError):
        QualityModel.load(spark, path)
    model.save(spark, path)
    loaded = QualityModel.load(spark, path)
    assert rows(score_quality(docs, loaded)) == rows(score_quality(docs, model))
    assert np.array_equal(
        loaded.label_model.accuracy_on_bad, model.label_model.accuracy_on_bad
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)


@pytest.mark.parametrize("count", [0, 1, 80])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    rng = random.Random(4)
    docs = create_documents_df(
        spark,
        [(doc_id, generate_prose(rng, rng.randint(1, 300))) for doc_id in range(count)],
    )
    assert len(rows(drop_low_quality(docs, fit_quality_model(docs)))) == count


def test_word_hash_covers_whole_word_and_ignores_position():
    def hash_words(*texts: str) -> list[int]:
        block = characters.TextBlock(
            [None, *(text.encode() for text in texts), b"\xff"]
        )
        words = block.words(block.kinds >= characters.LETTER)
        return block.hasher()(words.start, words.end).tolist()

    assert hash_words("Élan, élan", "", "x ÉLAN") == hash_words("élan élan x élan")
    assert len(set(hash_words("ab ba a aa", "x" * 5000 + "a", "x" * 5000 + "b"))) == 6


def test_drops_long_gibberish_but_keeps_urls_and_cjk_text(spark, model):
    rng = random.Random(6)
    gibberish = "".join(rng.choices(ascii_lowercase, k=3000))
    texts = [
        gibberish,
        f"See {gibberish}",
        f"{generate_prose(rng, 400)} http://a.test/{gibberish[:220]}",
        "日本語の文" * 600,
    ]
    assert_rows_equal(
        drop_low_quality(create_documents_df(spark, enumerate(texts)), model).select(
            "doc_id"
        ),
        [(2,), (3,)],
    )


def test_label_model_matches_python_reference(spark):
    rng = random.Random(7)
    vote_weights = [[8, 1, 1] if rng.random() < 0.7 else [2, 2, 6] for _ in range(150)]
    votes = [rng.choices([1, 0, -1], weights, k=4) for weights in vote_weights]
    prior, accuracies = 0.8, {1: [0.99] * 4, -1: [0.4] * 4}

    def likelihood(row, label):
        return math.prod(
            p if vote == label else 1 - p
            for vote, p in zip(row, accuracies[label])
            if vote
        )

    def estimate_accuracy(weights, i, label, prior_accuracy):
        weighted_votes = [
            (weight, row[i]) for weight, row in zip(weights, votes) if row[i]
        ]
        return (
            sum(w for w, vote in weighted_votes if vote == label) + 20 * prior_accuracy
        ) / (sum(w for w, _ in weighted_votes) + 20)

    for _ in range(200):
        p_good = [
            1 / (1 + (1 - prior) * likelihood(row, -1) / (prior * likelihood(row, 1)))
            for row in votes
        ]
        prior, p_bad = (sum(p_good) + 20 * 0.8) / (len(votes) + 20), [
            1 - p for p in p_good
        ]
        accuracies[1] = [estimate_accuracy(p_good, i, 1, 0.99) for i in range(4)]
        accuracies[-1] = [estimate_accuracy(p_bad, i, -1, 0.4) for i in range(4)]

    votes_df = create_df(spark, [(row,) for row in votes], "votes array<int>")
    label_model = fit_label_model(votes_df, col("votes"), 4)
    assert [
        *label_model.accuracy_on_good,
        *label_model.accuracy_on_bad,
    ] == pytest.approx([*accuracies[1], *accuracies[-1]], abs=1e-6)
    posteriors = rows(votes_df.select(label_model.posterior(col("votes"))))
    assert [p for (p,) in posteriors] == pytest.approx(p_good, abs=1e-6)


def test_scorer_converges_to_same_optimum_as_gradient_descent():
    rng = random.Random(8)
    points = [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(60)]
    soft_labels = [
        1 / (1 + math.exp(-(2 * x - y + 0.5 + rng.gauss(0, 1)))) for x, y, _ in points
    ]
    expected_weights = [0.0] * 4
    for _ in range(1500):
        errors = [
            1 / (1 + math.exp(-math.sumprod([*x, 1], expected_weights))) - label
            for x, label in zip(points, soft_labels)
        ]
        gradient = [
            sum(error * [*x, 1][i] for error, x in zip(errors, points)) / 60
            for i in range(4)
        ]
        expected_weights = [
            weight - 2 * (gradient[i] + 1e-4 * weight * (i < 3))
            for i, weight in enumerate(expected_weights)
        ]
    features = [
        [{"bucket": i, "value": value} for i, value in enumerate(x)] for x in points
    ]
    weights, intercept = fit_scorer(
        pa.table({"good": soft_labels, "features": features})
    )
    assert [*weights[:3], intercept] == pytest.approx(expected_weights, abs=1e-4)


def test_scorer_uses_last_example_of_large_training_set():
    features = [[{"bucket": int(i == 44_999), "value": 1.0}] for i in range(45_000)]
    weights, _ = fit_scorer(
        pa.table({"good": [1.0] * 44_999 + [0.0], "features": features})
    )
    assert weights[1] < 0 == weights[2]
