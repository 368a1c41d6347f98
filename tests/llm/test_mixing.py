"""Test source mixing against a sequential Python reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from leaksift.llm import mixing
from leaksift.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def expected_targets(sizes: Counter, weights: dict, total: float) -> dict:
    shares = {
        source: total * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2.0 * sizes[source]
        for source in weights
        if shares[source] > 2 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped | expected_targets(sizes, uncapped_weights, total - sum(capped.values()))
        if capped
        else shares
    )


def test_each_source_is_sampled_to_exact_budget_in_hash_order(spark):
    rng = random.Random(1)
    names = ["B", "a", "blank", "hot", "z", "～", "🔑", None]
    sources = rng.choices(names, [1, 20, 0, 60, 12, 25, 3, 30], k=400)
    records = [
        (i, generate_prose(rng, rng.randrange(600)), source)
        for i, source in enumerate(sources)
    ]
    records += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        (400, None, "blank"),
        (401, "long " * 20_000, "hot"),
    ]
    docs = create_documents_df(spark, records)

    sizes = Counter()
    for _, text, source in records:
        sizes[source] += size(text)
    targets = expected_targets(
        sizes, dict(zip(names, [3, 1, 2] * 3)), 1.5 * sizes.total()
    )
    remaining = {
        source: round(targets[source]) % max(sizes[source], 1) for source in names
    }
    expected = []
    for doc_id, text, source in rows(docs.orderBy(xxhash64(lit(0), "doc_id", "text"))):
        partial_epoch_size = min(size(text), remaining[source])
        remaining[source] -= partial_epoch_size
        taken = (
            round(targets[source]) // max(sizes[source], 1) * size(text)
            + partial_epoch_size
        )
        expected.append((doc_id, size(text), sizes[source], targets[source], taken))

    planned = plan_mix(
        add_conflicting_columns(docs.repartition(5), "size", "taken"),
        cyclic_weights([3, 1, 2]),
        1.5,
    )
    assert_rows_equal(
        filter_and_drop_conflicting_columns(planned).select(
            "doc_id", "size", "source_size", "target", "taken"
        ),
        expected,
    )
    assert (
        0
        < sum(targets[source] == 2 * sizes[source] for source in names)
        < len(names) - 1
    )


@pytest.mark.parametrize("max_sources", [1_000, 0], ids=["broadcast", "shuffled"])
def test_mix_repeats_epochs_truncates_text_and_splits_budget_across_duplicates(
    spark, monkeypatch, max_sources
):
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_SOURCES", max_sources)
    records = [
        (1, " a  b\nc d ", "one"),
        *[(2, "p q r s", None)] * 3,
        (3, "w x y z", "unnamed"),
        (4, None, "one"),
    ]
    planned = plan_mix(
        add_conflicting_columns(create_documents_df(spark, records)),
        named_weights({"one": 11, None: 9}),
        max_epochs=3,
    )
    expected = [
        (1, " a  b\nc d ", 0, 4),
        (1, " a  b\nc d ", 1, 4),
        (1, " a  b\nc", 2, 3),
        *[(2, "p q r", 0, 3)] * 3,
    ]
    assert_rows_equal(
        filter_and_drop_conflicting_columns(apply_mix(planned)).select(
            "doc_id", "text", "epoch", "taken"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("records", "taken"),
    [([], []), ([(1, "a b", "x"), (2, None, "y")], [(1, 4), (2, 0)])],
)
def test_handles_empty_input_and_budget_exceeding_all_caps(spark, records, taken):
    planned = plan_mix(
        create_documents_df(spark, records), cyclic_weights([1]), total_share=9
    )
    assert_rows_equal(planned.select("doc_id", "taken"), taken)
