"""Test token alignments, links and link counts against an unchunked Python reference."""

import hashlib
import random
import struct
from collections import Counter
from functools import cache

import numpy as np
import pytest

from leaksift.llm import jobs
from leaksift.llm.alignment import Fragment, align_tokens, count_links, score_links
from leaksift.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.llm.tokenizing import (
    BYTES,
    PIECES,
    WORDS,
    generate_edge_case_texts,
    encoder,
    library,
    encode_with_library,
)
from tests.support.frames import (
    assert_rows_equal,
    count_shuffled_rows_with_column,
    rows,
)

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + i): byte
    for i, byte in enumerate(byte for byte in range(256) if byte not in PRINTABLE_BYTES)
}


@pytest.fixture
def both():
    return encoder(BYTES, True), encoder(PIECES, True)


@cache
def spelling(name, token):
    if name == BYTES:
        return bytes(CHAR_TO_BYTE[char] for char in library(BYTES).id_to_token(token))
    piece = library(PIECES).id_to_piece(token)
    return (
        bytes([int(piece[3:5], 16)])
        if library(PIECES).is_byte(token)
        else piece.replace("▁", " ").encode()
    )


def by_hand(text):
    """Return the expected alignment groups and links by mapping each byte to its token in both tokenizers."""
    encodings = {
        BYTES: encode_with_library(BYTES, f" {text}", True),
        PIECES: encode_with_library(PIECES, text or ""),
    }
    if not text or any(
        b"".join(spelling(name, t) for t in ids) != f" {text}".encode()
        for name, ids in encodings.items()
    ):
        return [], []
    byte_to_token = (
        [(i, t) for i, t in enumerate(ids) for _ in spelling(name, t)]
        for name, ids in encodings.items()
    )
    groups, links, previous = [], [], (None, None)
    for a, b in dict.fromkeys(zip(*byte_to_token)):
        if a != previous[0] and b != previous[1]:
            groups.append(([], []))
        for side, token in enumerate((a, b)):
            if token != previous[side]:
                groups[-1][side].append(token[1])
        links.append((a[1], b[1]))
        previous = a, b
    return groups, links


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def expected_alignment(doc_id, text):
    groups, _ = by_hand(text)
    ids = [[token for group in groups for token in group[side]] for side in (0, 1)]
    sizes = ([len(group[side]) for group in groups] for side in (0, 1))
    return (
        doc_id,
        *ids,
        *sizes,
        serialize_groups(groups),
        *(struct.pack(f"<{len(side)}H", *side) for side in ids),
    )


def expected_scores(links_per_text):
    counts = Counter(link for links in links_per_text for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    count_rows = [
        (*link, count, count == max_counts[link[1]]) for link, count in counts.items()
    ]
    return count_rows, [
        (
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
        )
        for links in links_per_text
    ]


@pytest.mark.parametrize(("chunk_bytes", "fan_in"), [(1 << 20, 16), (501, 16), (29, 5)])
def test_alignment_is_independent_of_chunking(spark, both, chunk_bytes, fan_in):
    records = [
        (i % 7 or None, text, "s")
        for i, text in enumerate([*EDGE_CASE_TEXTS, *generate_edge_case_texts(40)])
    ]
    records += records[-3:] + records[:3]
    docs = add_conflicting_columns(
        create_documents_df(spark, records), "a_ids", "groups", "text_no"
    )
    aligned = align_tokens(docs, *both, chunk_bytes=chunk_bytes, fan_in=fan_in)
    assert_rows_equal(
        aligned, [expected_alignment(doc_id, text) for doc_id, text, _ in records]
    )


def test_long_text_alignments_are_not_shuffled(spark, both, many_partitions):
    records = [(i or None, f"text {i} goes on " * 50, "s") for i in range(5)]
    aligned = align_tokens(create_documents_df(spark, records), *both, chunk_bytes=501)
    assert count_shuffled_rows_with_column(aligned, "groups") == 0
    assert_rows_equal(
        aligned, [expected_alignment(doc_id, text) for doc_id, text, _ in records]
    )


def test_fragments_form_a_monoid():
    rng = random.Random(0)

    def make_fragment(ends, start, stop):
        ends_in_range = [
            np.array([end for end in side if start < end <= stop], np.int32)
            for side in ends
        ]
        return Fragment.of(*ends_in_range, *ends_in_range)

    def to_lists(fragment):
        return fragment.a_ids.tolist(), fragment.b_ids.tolist(), fragment.sizes.tolist()

    for _ in range(500):
        ends = [
            sorted({30, *rng.sample(range(1, 30), rng.randint(0, 12))})
            for _ in range(2)
        ]
        low, high = sorted(rng.choices(range(31), k=2))
        x, y, z, identity = (
            make_fragment(ends, *bounds)
            for bounds in [(0, low), (low, high), (high, 30), (0, 0)]
        )
        assert (
            to_lists((x + y) + z)
            == to_lists(x + (y + z))
            == to_lists(make_fragment(ends, 0, 30))
        )
        assert to_lists(identity + y) == to_lists(y) == to_lists(y + identity)


@pytest.mark.parametrize("max_broadcast_pairs", [1, 50, 1_000_000])
def test_link_counts_and_scores_are_independent_of_broadcast_limit(
    spark, both, max_broadcast_pairs
):
    texts = [*EDGE_CASE_TEXTS, *generate_edge_case_texts(30, seed=3), "one"]
    aligned = align_tokens(
        create_documents_df(
            spark, [(i % 9, text, "s") for i, text in enumerate(texts)]
        ),
        *both,
    )
    expected_counts, scores = expected_scores([by_hand(text)[1] for text in texts])
    assert_rows_equal(counts := count_links(aligned, *both), expected_counts)
    input_df = add_conflicting_columns(
        aligned.select("doc_id", "a_packed", "b_packed"), "n_best", "rare"
    )
    scored = filter_and_drop_conflicting_columns(
        score_links(input_df, counts, *both, max_broadcast_pairs)
    )
    assert_rows_equal(
        scored, [(i % 9, "mine", *score) for i, score in enumerate(scores)]
    )


def test_handles_megabyte_text_and_invalid_utf8(spark, both):
    long_text = " ".join(generate_edge_case_texts(300, seed=2)[:301]) * 4
    docs = create_documents_df(spark, [(0, long_text, "s")]).union(
        spark.sql("SELECT 1L, string(X'61FF62'), 's'")
    )
    assert_rows_equal(
        align_tokens(docs, *both).select("doc_id", "groups"),
        [(0, serialize_groups(by_hand(long_text)[0])), (1, "")],
    )


def test_handles_empty_input_and_rejects_lossy_tokenizer(spark, both):
    aligned = align_tokens(create_documents_df(spark, []), *both)
    assert rows(score_links(aligned, count_links(aligned, *both), *both)) == []
    with pytest.raises(ValueError, match="every byte"):
        align_tokens(create_documents_df(spark, []), encoder(WORDS), both[1])


def test_job_aligns_every_document(spark, data_dir):
    docs = dict(rows(read_table(spark, data_dir, "documents").select("doc_id", "text")))
    groups, links = zip(*map(by_hand, docs.values()))
    expected = [
        (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            *score,
        )
        + (
            (
                hashlib.sha256(serialize_groups(doc_groups).encode()).hexdigest()
                if doc_groups
                else ""
            ),
        )
        for doc_id, doc_groups, score in zip(docs, groups, expected_scores(links)[1])
    ]
    assert_rows_equal(jobs.tokenizer_alignment(spark, data_dir), expected)
