"""Tests for SimHash fingerprints, Golay keys and near-duplicate groups against a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from leaksift.llm import golay
from leaksift.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, create_df, rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def groups(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(map(frozenset, component_by_node.values()))


def expected_near_duplicate_groups(
    fingerprints: set[int], max_distance: int = 3
) -> set[frozenset]:
    pairs = combinations(fingerprints, 2)
    return groups(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A  B\tC d",
        "p q r " * 30_000 + "x y z " * 40_000,
    ]
    for _ in range(12):
        words = generate_prose(rng, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = "edited"
            texts.append(" ".join(words))
    ids = rng.sample(range(-500, 500), len(texts))
    return [
        *zip(ids, texts),
        (None, texts[-1]),
        (None, "nobody's text"),
        *[(-900, "the same row")] * 3,
    ]


def test_segment_has_one_or_six_codewords():
    assert Counter(map(len, golay.index_corrections())) == {1: 277, 6: 1771}


def test_fingerprints_within_hamming_distance_three_share_a_key(spark):
    rng = random.Random(2)
    error_masks = [
        sum(1 << bit for bit in bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ]
    centres = [rng.getrandbits(64) for _ in range(500)]
    pairs = [
        (to_signed_int64(centre), to_signed_int64(centre ^ mask))
        for mask, centre in zip(error_masks, rng.choices(centres, k=50_000))
    ]
    key_table = golay.fuzzy_keys(
        create_df(
            spark, {(value,) for pair in pairs for value in pair}, "fingerprint long"
        )
    ).toArrow()
    keys = defaultdict(set)
    for value, key in zip(
        *(column.to_numpy().tolist() for column in key_table.columns)
    ):
        keys[value].add(key)
    assert all(keys[left] & keys[right] for left, right in pairs)
    assert not any(
        keys[to_signed_int64(left)] & keys[to_signed_int64(right)]
        for left, right in combinations(centres, 2)
    )


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(3, 1024), (3, 16), (1, 16)])
def test_skewed_buckets_preserve_connected_components(
    spark, many_partitions, max_distance, max_bucket
):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    fingerprints = {
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(range(42, 64), rng.randrange(7)))
        )
        for _ in range(500)
    }
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = expected_near_duplicate_groups(fingerprints, max_distance)
    assert (
        groups(
            fingerprints,
            rows(link_fingerprints(fingerprints_df, max_distance, max_bucket)),
        )
        == expected
    )
    assert 1 < len(expected) < len(fingerprints) - 50


def test_groups_match_brute_force(spark, records):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in records]
    expected_groups = expected_near_duplicate_groups({bits for _, bits in fingerprints})
    assert max(map(len, expected_groups)) > 3
    expected = []
    for group in expected_groups:
        members = [(doc_id, bits) for doc_id, bits in fingerprints if bits in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{bits:016x}", min_doc_id) for doc_id, bits in members]

    docs = add_conflicting_columns(
        create_documents_df(spark, records), "fingerprint", "component_id"
    )
    assert_rows_equal(near_duplicate_groups(docs), expected)
    deduplicated_df = drop_near_duplicates(docs, max_broadcast_rows=0)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        filter_and_drop_conflicting_columns(deduplicated_df).select("doc_id"),
        {(min_doc_id,) for _, _, min_doc_id in expected},
    )


def test_empty_input(spark):
    assert_rows_equal(drop_near_duplicates(create_documents_df(spark, [])), [])
