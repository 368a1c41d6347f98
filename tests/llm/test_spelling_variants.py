"""Tests for spelling neighbours, forms and roots against a brute-force search of all edits. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from leaksift.llm import jobs
from leaksift.llm.kd_tree import KdForest
from leaksift.llm.spelling_variants import (
    count_words,
    group_spelling_variants,
    letter_runs,
)
from leaksift.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, create_df, rows

SCHEMA = "word string, n long"


def expected_variants(counts, min_ratio=10):
    alphabet = {letter for word in counts for letter in word}
    neighbours = {}
    for word in counts:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            left + char + right[skip:]
            for left, right in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }
        neighbours[word] = sorted(
            filter(counts.get, edits - {word}),
            key=lambda neighbour: (-counts[neighbour], neighbour),
        )
    forms = {
        word: ranked[0]
        for word, ranked in neighbours.items()
        if ranked and counts[ranked[0]] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def random_word_counts(rng, alphabet, lengths, count):
    words = (
        "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)
    )
    return {word: rng.choice([1, 2, 10, 20, 100, 1000, 10_000]) for word in words}


@pytest.mark.parametrize(
    ("cell_words", "sample_words"),
    [(20_000, 100_000), (40, 100_000), (60, 150), (5, 0)],
)
def test_groups_match_brute_force_for_any_cell_size(
    spark, many_partitions, cell_words, sample_words
):
    rng = random.Random(cell_words)
    # "a", "A" and "á" map to the same dimension, and the key emoji is outside the Basic Multilingual Plane.
    counts = random_word_counts(
        rng, "abcdAá🔑", range(1, 7), 3000
    ) | random_word_counts(rng, "xy", [11, 12], 700)
    variants_df = group_spelling_variants(
        create_df(spark, counts.items(), SCHEMA),
        10,
        "word",
        "n",
        cell_words,
        sample_words,
    )
    assert_rows_equal(variants_df, expected_variants(counts))


def test_sharding_large_anagram_groups_preserves_all_pairs(spark):
    rng = random.Random(0)
    words = [
        "".join(permutation)
        for letters in ("abcdefg", "abcdef", "abcdefh")
        for permutation in permutations(letters)
    ]
    counts = {word: rng.choice([2, 30, 400]) for word in rng.sample(words, 7000)}
    assert_rows_equal(
        group_spelling_variants(
            create_df(spark, counts.items(), SCHEMA), cell_words=200
        ),
        expected_variants(counts),
    )


def test_variant_chains_tie_breaking_and_min_ratio(spark):
    chain = {"k" * length: 10 ** (18 - length) for length in range(3, 18)}
    counts = chain | {
        "cart": 2,
        "card": 20,
        "care": 20,
        "mist": 3,
        "must": 29,
        "form": 1,
        "from": 100,
    }
    variants_by_word = {
        row[0]: row[1:]
        for row in rows(
            group_spelling_variants(create_df(spark, counts.items(), SCHEMA))
        )
    }
    assert variants_by_word["k" * 17] == ("k" * 16, "kkk", 10, 1, 100)
    assert variants_by_word["cart"] == ("card", "card", 2, 2, 20)
    assert variants_by_word["mist"] == (None, "mist", 3, 1, None)
    assert variants_by_word["form"] == (None, "form", 1, 0, None)


def test_edge_case_rows_and_very_long_words(spark):
    long_word = "ab" * 100_000
    records = [
        (None, 5),
        ("", 5),
        ("lost", None),
        ("none", 0),
        ("twice", 1),
        ("twice", 1),
        ("twine", 20),
    ]
    records += [
        (long_word, 50),
        (long_word[1:], 2),
        (long_word[:70_001] + "c" + long_word[70_002:], 3),
        (long_word[::-1], 1),
    ]
    expected = [
        ("twice", "twine", "twine", 2, 1, 20),
        ("twine", None, "twine", 20, 1, None),
    ]
    expected += [
        (long_word, None, long_word, 50, 2, None),
        (long_word[1:], long_word, long_word, 2, 2, 50),
    ]
    expected += [
        (records[-2][0], long_word, long_word, 3, 1, 50),
        (long_word[::-1], None, long_word[::-1], 1, 1, None),
    ]
    assert_rows_equal(
        group_spelling_variants(
            add_conflicting_columns(create_df(spark, records, SCHEMA), "form", "root")
        ),
        expected,
    )
    assert (
        rows(
            group_spelling_variants(
                count_words(letter_runs(create_documents_df(spark, [])))
            )
        )
        == []
    )


def test_extracts_long_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCRITURE, Écriture; écriture",
        "writing2writing short short",
        "x" * 300_000,
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [(None, text, "s") for text in [*texts, texts[-1]]]),
        "word",
    )
    assert_rows_equal(
        count_words(letter_runs(docs)),
        [("Écriture", 2), ("writing", 2), (texts[-1], 2)],
    )


@pytest.mark.parametrize("may_gain", [True, False])
def test_kd_tree_search_finds_all_points_in_range_and_prunes_most_others(may_gain):
    rng = np.random.default_rng(0)
    points, queries = (
        rng.multinomial(n, [1 / 12] * 12, 1500).astype(np.uint8)
        for n in (7, 8 - may_gain)
    )
    tree_ids = np.zeros(1500, np.int64)
    tree = KdForest.build(points, tree_ids)
    leaf_ids = tree.home(points, tree_ids)
    candidates = set(zip(*tree.search(queries, tree_ids, may_gain)))
    distances = np.abs(queries[:, None].astype(np.int16) - points).sum(axis=2)
    in_range = {
        (query, leaf_ids[point])
        for query, point in np.argwhere(distances <= 1 + may_gain)
    }
    assert (
        in_range and in_range <= candidates and len(candidates) < 0.05 * distances.size
    )


def test_job_groups_words_from_all_documents(spark, data_dir):
    texts = (
        text
        for (text,) in rows(read_table(spark, data_dir, "documents").select("text"))
    )
    raw_counts = Counter(
        word.encode().lower().decode()
        for text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", text)
    )
    counts = {word: n for word, n in raw_counts.items() if len(word) >= 7 and n >= 2}
    assert_rows_equal(
        jobs.spelling_variants(spark, data_dir), expected_variants(counts)
    )
