"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from leaksift.llm.decontamination import (
    benchmark_windows,
    drop_contaminated,
    find_contamination,
)
from leaksift.llm.word_automaton import WordAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, create_df, get_physical_plan, rows

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_overlap(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(len(item_words), 13)
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "max_automaton_bytes", [4_000_000, 3_000], ids=["one automaton", "in blocks"]
)
def test_overlap_matches_brute_force(spark, max_automaton_bytes):
    rng = random.Random(1)
    passages = [
        generate_prose(rng, n_words) for n_words in (12, 13, 14, 30, 45, 60)
    ] + ["go go", "É é", "one"]
    items = [
        *enumerate(passages, 6),
        (2, passages[3]),
        (2, passages[3]),
        (None, "two words"),
        (3, None),
        (4, "?!"),
    ]

    def sample_excerpt() -> str:
        words = rng.choice(passages).split()[rng.choice([0, 0, 1, 9]) :][
            : rng.choice([12, 13, 20, 99])
        ]
        return rng.choice([" ", " -_\n"]).join(
            rng.choice([word, word.upper()]) for word in words
        )

    texts = [
        rng.choice(" x").join(
            [
                generate_prose(rng, rng.choice([0, 5, 400])),
                sample_excerpt(),
                sample_excerpt(),
            ]
        )
        for _ in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "go go go ago go",
        "one" + " x" * 19,
        "one" + " x" * 20,
        "pad " * 30_000 + passages[4],
    ]
    records = [*enumerate(texts), (None, texts[0]), (None, texts[1]), (0, texts[0])]
    windows = benchmark_windows(
        add_conflicting_columns(create_df(spark, items, ITEM_SCHEMA))
    )
    docs = add_conflicting_columns(create_documents_df(spark, records), "n_hit")
    result = filter_and_drop_conflicting_columns(
        find_contamination(docs, windows, max_automaton_bytes=max_automaton_bytes)
    )
    expected = [(doc_id, *expected_overlap(text, items)) for doc_id, text in records]
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = create_df(
        spark,
        [("q1", "What is ünusual?", "Forty-two")],
        "name string, question string, answer string",
    )
    text = "🔑🔑 ... WHAT  is\n(ünusual)?! Well: forty, TWO."
    result = find_contamination(
        create_documents_df(spark, [(1, text)]),
        benchmark_windows(items, "name", ["question", "answer"]),
    )
    assert "Exchange" not in get_physical_plan(result)
    [(spans,)] = rows(result.select("spans"))
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "WHAT  is\n(ünusual",
        "forty, TWO",
    ]


@pytest.mark.parametrize(
    ("texts", "items", "kept"),
    [(["a b", None], ["A"], [1]), (["a"], [], [0]), ([], ["a"], [])],
)
def test_drops_contaminated_documents_and_handles_empty_input(
    spark, texts, items, kept
):
    docs = add_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "contaminated"
    )
    clean = drop_contaminated(
        docs, benchmark_windows(create_df(spark, enumerate(items), ITEM_SCHEMA))
    )
    assert clean.columns == docs.columns
    assert_rows_equal(clean.select("doc_id"), [(doc_id,) for doc_id in kept])


def test_automaton_finds_nested_overlapping_and_repeated_phrases():
    rng = random.Random(2)
    for _ in range(40):
        phrases = [
            rng.choices(range(3), k=rng.randint(1, 9))
            for _ in range(rng.randint(1, 60))
        ]
        text = rng.choices([-1, 0, 1, 2], [1, 20, 8, 3], k=rng.choice([0, 5, 256, 900]))
        automaton = WordAutomaton.of(pa.array(phrases, pa.list_(pa.int32())))
        ends, ranks = automaton.matches(np.array(text, np.int32))
        matches = sorted(
            (end, tuple(phrases[i]))
            for end, i in zip(ends.tolist(), automaton.phrase_no[ranks])
        )
        windows = (
            (end, tuple(text[max(end - n, 0) : end]))
            for end in range(len(text) + 1)
            for n in range(1, 10)
        )
        assert matches == sorted(
            {(end, window) for end, window in windows if list(window) in phrases}
        )


def test_large_benchmark_uses_single_automaton_and_scan(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=40))) for i in range(20_000)]
    leaked_items = rng.sample(items, 30)
    texts = [
        f"{generate_prose(rng, 200)} {text[7 * i :]} {leaked_items[i - 1][1]}"
        for i, (_, text) in enumerate(leaked_items)
    ]
    result = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        benchmark_windows(create_df(spark, items, ITEM_SCHEMA)),
    )
    assert (
        not re.search("Exchange|Join", plan := get_physical_plan(result))
        and plan.count("ArrowEvalPython") == 1
    )
    expected = [
        (i, *expected_overlap(text, leaked_items)) for i, text in enumerate(texts)
    ]
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )
