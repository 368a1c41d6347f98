"""Tests for the toxicity model, evaluated by held-out accuracy. The insults are synthetic and aimed at nobody."""

import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from leaksift.llm.characters import TextBlock
from leaksift.llm.lexicons import Lexicon, learn_lexicons
from leaksift.llm.toxicity import (
    ToxicityModel,
    extract_dense_features,
    fit_toxicity_model,
    score_toxicity,
    toxicity_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, create_df, rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Words that do not appear in any predefined lexicon.
SLANG = ["zorblat", "quixnerd", "grümpf", "wazzock"]


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng, examples = random.Random(seed), []
    for i in range(count):
        words = generate_prose(rng, rng.randint(10, 150)).split()
        toxic = int(i % 5 == 0)
        for _ in range(toxic * rng.randint(2, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(SLANG))
        examples.append((" ".join(words), toxic))
    return examples


def fit_model(spark, n_partitions: int):
    examples = [
        *generate_labelled_texts(1, 400),
        *((text, 0) for text in EDGE_CASE_TEXTS),
    ]
    examples += examples[:1] * 200
    docs = create_documents_df(
        spark, enumerate(text for text, _ in examples)
    ).repartition(n_partitions)
    labels = [
        *enumerate(toxic for _, toxic in examples),
        (None, 1),
        (1, None),
        (9999, 1),
        (0, 1),
    ]
    return fit_toxicity_model(
        add_conflicting_columns(docs, "toxic"),
        add_conflicting_columns(create_df(spark, labels, LABEL_SCHEMA)),
        n_trees=5,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, 2)


def test_held_out_scores_are_calibrated_and_reproducible_after_refit(spark, model):
    held_out = generate_labelled_texts(2, 200)
    docs = create_documents_df(spark, enumerate(text for text, _ in held_out))
    scores = rows(score_toxicity(docs, model).select("doc_id", "toxicity"))
    assert sum((score >= 0.5) == held_out[doc_id][1] for doc_id, score in scores) >= 197
    assert (
        sum((score - held_out[doc_id][1]) ** 2 for doc_id, score in scores)
        / len(scores)
        < 0.02
    )
    assert_rows_equal(
        score_toxicity(docs, fit_model(spark, 3)).select("doc_id", "toxicity"), scores
    )


def test_scores_edge_case_rows_obfuscated_words_and_tail_of_long_text(spark, model):
    prefix = "the plain word " * 30_000
    records = [(0, text) for text in [*EDGE_CASE_TEXTS, prefix]] + [(None, "one")] * 2
    records += [(1, "Z0RBL@T and w4zz0ck"), (1, prefix + " ".join(SLANG * 800))]
    scored_df = filter_and_drop_conflicting_columns(
        score_toxicity(
            add_conflicting_columns(create_documents_df(spark, records), "toxicity"),
            model,
        )
    )
    scores = rows(scored_df.select("doc_id", "text", "toxicity"))
    assert len(scores) == len(records) and len(scored_df.columns) == 4
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id == 1)
        for doc_id, _, score in scores
    )
    assert len({score for _, text, score in scores if not text}) == 1


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [([], [1], 0.0), (["a"], [], 0.0), (["a", "b"], [1, 1], 1.0)],
)
def test_single_class_or_empty_training_set_gives_constant_model(
    spark, texts, labels, score
):
    docs = create_documents_df(spark, enumerate(texts))
    constant_model = fit_toxicity_model(
        docs, create_df(spark, enumerate(labels), LABEL_SCHEMA)
    )
    assert_rows_equal(
        score_toxicity(docs, constant_model).select("toxicity"), [(score,)] * len(texts)
    )


def test_saved_model_preserves_scores(spark, model, tmp_path):
    docs = create_documents_df(
        spark, enumerate(text for text, _ in generate_labelled_texts(3, 20))
    )
    for name, original in {"trees": model, "constant": ToxicityModel(1.0)}.items():
        original.save(spark, f"{tmp_path}/{name}")
        loaded = ToxicityModel.load(spark, f"{tmp_path}/{name}")
        assert rows(score_toxicity(docs, loaded)) == rows(
            score_toxicity(docs, original)
        )


def test_features_match_hand_computed_values():
    block = TextBlock([b"YOU sooo big f00l!!", None, b"fool", b"you a b c"])
    features = extract_dense_features(
        block, {"insults": Lexicon.of(["fool"])}, Lexicon.of([]), Lexicon.of(["you"])
    )
    expected = {
        "insults_density": [1 / 4, 0, 1, 0],
        "second_person_proximity": [1 / 3, 0, 0, 0],
        "capital_rate": [3 / 12, 0, 0, 0],
        "exclamation_rate": [2 / 4, 0, 0, 0],
        "disguised_letter_rate": [2 / 4, 0, 0, 0],
        "stretched_letter_rate": [1 / 4, 0, 0, 0],
        "spaced_letter_rate": [0, 0, 0, 2 / 4],
    }
    assert {name: features[name].tolist() for name in expected} == expected
    assert not any(values[1] for values in features.values())


def test_features_match_python_reference():
    rng = random.Random(4)
    vocabulary = [
        "you",
        "YOU",
        "fool",
        "Fool",
        "f00l",
        "a",
        "b",
        "sooo",
        "word",
        "stop!",
        "well,",
        "#",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(25))) for _ in range(300)]

    def expected_features(text):
        words = re.findall("[a-z]+", text.lower().replace("0", "o"))
        n_words = max(len(words), 1)
        positions = {
            term: [i for i, word in enumerate(words) if word == term]
            for term in ("you", "fool")
        }
        proximities = [
            1 / abs(pronoun_pos - insult_pos)
            for pronoun_pos in positions["you"]
            for insult_pos in positions["fool"]
        ]
        return {
            "insults_density": len(positions["fool"]) / n_words,
            "second_person_density": len(positions["you"]) / n_words,
            "second_person_proximity": max(proximities, default=0),
            "capital_rate": sum(map(str.isupper, text))
            / max(sum(map(str.isalpha, text)), 1),
            "exclamation_rate": text.count("!") / n_words,
            "punctuation_rate": text.count(",") / n_words,
            "symbol_rate": text.count("#") / n_words,
            "disguised_letter_rate": text.count("0") / n_words,
            "stretched_letter_rate": text.count("ooo") / n_words,
            "spaced_letter_rate": sum(
                len(left) == len(right) == 1 for left, right in pairwise(words)
            )
            / n_words,
        }

    block = TextBlock([text.encode() for text in texts])
    expected = list(map(expected_features, texts))
    features = extract_dense_features(
        block, {"insults": Lexicon.of(["fool"])}, Lexicon.of([]), Lexicon.of(["you"])
    )
    for name in expected[0]:
        assert features[name].tolist() == pytest.approx(
            [row[name] for row in expected]
        ), name


def test_score_applies_isotonic_calibration_to_tree_probability(spark, model):
    docs = create_documents_df(
        spark, enumerate(text for text, _ in generate_labelled_texts(5, 40))
    )
    boundaries = model.calibration.boundaries.toArray()
    predictions = model.calibration.predictions.toArray()
    assert all(0 <= low <= high <= 1 for low, high in pairwise(predictions))
    feature_rows = docs.select(
        "doc_id", toxicity_features(col("text"), model.lexicon)
    ).collect()
    raw_scores = [
        (doc_id, float(model.trees.predictProbability(vector)[1]))
        for doc_id, vector in feature_rows
    ]
    expected = [
        (
            doc_id,
            0.999 * float(np.interp(raw_score, boundaries, predictions))
            + 0.001 * raw_score,
        )
        for doc_id, raw_score in raw_scores
    ]
    assert_rows_equal(
        score_toxicity(docs, model).select("doc_id", "toxicity"), expected
    )


def test_lexicon_keeps_all_discriminative_terms(spark):
    slang = " ".join(f"z{i}" for i in range(30_000))
    examples_df = create_df(
        spark,
        [(slang, True, 0)] * 8 + [("fine", False, 0)],
        "text string, toxic boolean, fold int",
    )
    lexicon = learn_lexicons(examples_df, toxic_share=0.1, n_folds=1)[-1]
    assert lexicon.weigh(Lexicon.of(slang.split()).terms).all()
