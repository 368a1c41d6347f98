"""Test Merkle fingerprints against a pure-Python reference implementation."""

import hashlib
import random
import re
from itertools import accumulate

from pyspark.sql.functions import col

from leaksift.llm.merkle import compare_trees, fingerprint_documents, merkle_tree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, create_df, get_physical_plan


def digest(level: str, content: str) -> str:
    return hashlib.sha256(f"{level} {content}".encode()).hexdigest()


def split_sentences(paragraph: str) -> list[str]:
    return re.findall("(?s).*?(?:[.!?] |。)|.+", paragraph)


def split_sections(text: str | None) -> list[list[str]]:
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(paragraph)
        if not paragraph or digest("paragraph", paragraph) < "2":
            sections.append([])
    return list(filter(None, sections))


def root(text: str | None) -> str:
    hashes = (
        digest("section", "".join(digest("paragraph", p) for p in section))
        for section in split_sections(text)
    )
    return digest("document", "".join(hashes))


def find_unmatched(text: str | None, other: str | None) -> list[tuple]:
    other_paragraphs = set((other or "").split("\n"))
    unmatched = []
    start = 0
    other_sentences = {
        sentence
        for paragraph in other_paragraphs
        for sentence in split_sentences(paragraph)
    }
    section_paragraphs = [
        (section_no, paragraph)
        for section_no, section in enumerate(split_sections(text))
        for paragraph in section
    ]
    for paragraph_no, (section_no, paragraph) in enumerate(section_paragraphs):
        if paragraph not in other_paragraphs:
            sentences = split_sentences(paragraph)
            offsets = accumulate(map(len, sentences), initial=start)
            changed = [
                (offset, len(sentence))
                for offset, sentence in zip(offsets, sentences)
                if sentence not in other_sentences
            ]
            spans = (
                changed if len(changed) < len(sentences) else [(start, len(paragraph))]
            )
            unmatched.append((section_no, paragraph_no, start, len(paragraph), spans))
        start += len(paragraph) + 1
    return unmatched


def test_root_hashes_match_iff_texts_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "a\r\nb",
        "a\nb",
        "\n".join(map(str, range(40_000))),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "tree",
        "fingerprint",
    )
    result = filter_and_drop_conflicting_columns(fingerprint_documents(docs))
    assert not re.search("Python|Exchange", get_physical_plan(result))
    assert_rows_equal(
        result.select("text", "fingerprint"), [(text, root(text)) for text in texts]
    )
    assert len(set(map(root, texts))) == len({text or "" for text in texts})


def test_tree_diff_locates_edits(spark):
    rng = random.Random(1)
    long_doc = [f"paragraph é {i}" for i in range(20_000)]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "One. Two! . ",
        "Two! 🔑? One. \r",
        "一。二。",
        "二。三。。",
    ]
    pairs = [(left, right) for left in edge_cases for right in edge_cases]
    for paragraphs in [
        long_doc,
        *(
            [generate_prose(rng, rng.randrange(6)) for _ in range(rng.randint(1, 40))]
            for _ in range(60)
        ),
    ]:
        edited = list(paragraphs)
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(edited))
            edited[index : index + rng.randrange(2)] = rng.choice(
                [[], ["🔑 new"], paragraphs[:2]]
            )
        pairs.append(("\n".join(paragraphs), "\n".join(edited)))

    expected = []
    for old, new in pairs:
        removed, added = find_unmatched(old, new), find_unmatched(new, old)
        n_chars = len(f"{old or ''}{new or ''}".replace("\n", ""))
        similarity = 1 - sum(
            n for change in removed + added for _, n in change[4]
        ) / max(n_chars, 1)
        expected.append((((old or "") == (new or ""), similarity, removed, added),))
    comparison = compare_trees(merkle_tree(col("old")), merkle_tree(col("new")))
    assert_rows_equal(
        create_df(spark, pairs, "old string, new string").select(comparison), expected
    )


def test_tree_diff_locates_edited_sentence_in_long_paragraph(spark):
    old = "".join(f"Sentence é {i}. " for i in range(30_000))
    pair = create_df(
        spark, [(old, old.replace(" 29000.", " edited."))], "old string, new string"
    )
    comparison = pair.select(
        compare_trees(merkle_tree(col("old")), merkle_tree(col("new")))
    ).first()[0]
    [[(start, n_chars)]] = [paragraph.spans for paragraph in comparison.removed]
    assert (
        old[start : start + n_chars] == "Sentence é 29000. "
        and 0.999 < comparison.likeness < 1
    )


def test_handles_empty_input(spark):
    assert_rows_equal(fingerprint_documents(create_documents_df(spark, [])), [])
