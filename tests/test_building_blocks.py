"""Test the core distributed operators against brute-force results, using multiple partitions."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count_if

from leaksift.operators.bloom import BloomFilter, required_blocks, bloom_join
from leaksift.operators.graph import connected_components, shortest_hops
from leaksift.operators.literal_search import find_literals, literal_occurrences
from leaksift.operators.ordering import Ordered, exact_median
from tests.support import model
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    count_shuffled_rows_with_column,
    create_text_df,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_values_propagate_across_range_partitions(spark):
    numbers = [None] * 60 + [3, None, 4] + [None] * 200 + [5] * 40
    ordered = (
        Ordered.by(
            create_df(spark, reversed(list(enumerate(numbers))), "i bigint, n bigint"),
            "i",
        )
        .with_position("position")
        .with_total_before("total", col("n"))
        .with_last_before("last", col("n"))
    )
    totals = accumulate((n or 0 for n in numbers), initial=0)
    last_values = accumulate([None, *numbers], lambda last, n: n or last)
    assert_rows_equal(
        ordered.rows,
        [
            (i, n, i, *preceding)
            for i, (n, *preceding) in enumerate(zip(numbers, totals, last_values))
        ],
    )


def test_exact_median(spark):
    rng = random.Random(7)
    groups = {
        name: [float(rng.randrange(50)) for _ in range(n)]
        for name, n in {"a": 1, "b": 2, None: 501, "d": 80}.items()
    }
    df = create_df(
        spark,
        [(name, value) for name in groups for value in [*groups[name], None]],
        "name string, value double",
    )
    expected = [
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    ]
    assert_rows_equal(exact_median(df, ["name"], "value"), expected)


def test_connected_components_handles_chains_stars_and_isolated_nodes(spark):
    nodes = random.Random(8).sample(range(-500, 500), 400)
    chain = nodes[:250]
    star = nodes[250:397]
    pair = nodes[397:399]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        pair,
        pair[::-1],
        (nodes[-1],) * 2,
    ]
    components_df = connected_components(
        create_df(spark, map(tuple, edges), "a bigint, b bigint"), edges_per_block=5
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(group))
            for group in (chain, star, pair)
            for node in group
            if node != min(group)
        ],
    )


def test_shortest_hops_finds_shortest_paths_and_terminates_on_cycles(spark):
    edges = [
        (2, 5),
        (1, 5),
        (1, 5),
        (5, 6),
        (6, 5),
        (6, 7),
        (2, 7),
        (7, 1),
        (6, 0),
        (0, 0),
        (8, 9),
        (9, 1),
    ]
    sources_df = create_df(spark, [(1,), (2,), (3,)], "node bigint")
    hops_df = shortest_hops(
        create_df(spark, edges, "via bigint, node bigint"), sources_df
    )
    assert_rows_equal(hops_df, [(1, 0), (2, 0), (3, 0), (5, 1), (7, 1), (6, 2), (0, 3)])


def test_shortest_hops_matches_bfs_on_connected_chains(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(80) if node % 20 != 19] + [
        (100, 101),
        (101, 100),
        (101, 5),
    ]
    edges += [(rng.randrange(80), rng.randrange(80)) for _ in range(12)]
    hops = {0: 0, 30: 0}
    for _ in edges:
        hops |= {
            dst: hops[src] + 1 for src, dst in edges if src in hops and dst not in hops
        }
    sources_df = create_df(spark, [(0,), (30,), (30,)], "node bigint")
    assert_rows_equal(
        shortest_hops(create_df(spark, edges, "via bigint, node bigint"), sources_df),
        hops.items(),
    )


def test_shortest_hops_traverses_long_chain_without_python_udfs(spark, monkeypatch):
    edges_df = create_df(
        spark,
        [(node, (node + 1) % 25) for node in range(25)],
        "via bigint, node bigint",
    )
    monkeypatch.setattr("pyspark.sql.udf.UserDefinedFunction.__init__", None)
    assert_rows_equal(
        shortest_hops(edges_df, create_df(spark, [(0,)], "node bigint")),
        [(node, node) for node in range(25)],
    )


@pytest.mark.parametrize(
    ("max_blocks", "most_shuffled"),
    [(1000, 320), (1, 20_001)],
    ids=["roomy", "saturated"],
)
def test_bloom_join_shuffles_only_candidates_and_preserves_all_rows(
    spark, max_blocks, most_shuffled
):
    records = [(key, str(key)) for key in [None, *range(20_000)]]
    lookup_df = create_df(
        spark, [(key, -key) for key in range(300)], "id bigint, mark bigint"
    )
    joined_df = bloom_join(
        create_df(spark, records, "id bigint, text string"),
        lookup_df,
        "id",
        300,
        True,
        max_blocks,
    )
    assert 300 <= count_shuffled_rows_with_column(joined_df, "text") <= most_shuffled
    assert_rows_equal(
        joined_df,
        [(key, text, -key if key in range(300) else None) for key, text in records],
    )


def test_literal_search_matches_brute_force(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("aab.é\n🔑", k=rng.randrange(90))) for _ in range(150)]
    needles = [text[rng.randrange(30) :][: rng.randrange(60)] for text in texts * 2] + [
        "a" * 200,
        "absent",
        None,
    ]
    expected = {
        (i, model.fingerprint(needle))
        for i, text in enumerate(texts)
        for needle in needles
        if needle and needle in text
    }
    df = create_text_df(spark, [*texts, None])
    matches_df = find_literals(
        df.union(df), "text", ["id"], create_text_df(spark, needles), "text"
    )
    assert_rows_equal(matches_df, expected)


def test_literal_search_finds_matches_at_end_of_long_text(spark):
    needles = ["short one", "a needle of more than twenty bytes"]
    df = create_text_df(spark, ["var é=1;" * 400_000 + "".join(needles)])
    matches_df = find_literals(
        df, "text", ["id"], create_text_df(spark, needles), "text"
    )
    assert_rows_equal(
        matches_df, [(0, model.fingerprint(needle)) for needle in needles]
    )


def test_literal_search_shuffles_only_candidate_texts(spark):
    df = create_text_df(
        spark, ["é needle-in-hay", *(f"nothing but hay, bale {i}" for i in range(1000))]
    )
    with literal_occurrences(
        df, "text", ["id"], create_text_df(spark, ["needle-in-hay"]), "text"
    ) as matches_df:
        assert count_shuffled_rows_with_column(matches_df, "text") == 1
        assert_rows_equal(matches_df, [(0, model.fingerprint("needle-in-hay"), 3, 16)])


@pytest.mark.parametrize(
    ("common", "margins"),
    [
        ("refresh", range(3, 7)),
        ("issued by login.corp.example for a day", range(20, 60)),
    ],
    ids=["short values", "long values"],
)
def test_literal_search_prunes_texts_matching_only_a_common_substring(
    spark, common, margins
):
    # These credentials are synthetic.
    rng = random.Random(4)
    needles = [
        common.join(rng.randbytes(30).hex()[: rng.choice(margins)] for _ in range(2))
        for _ in range(200)
    ]
    df = create_text_df(
        spark,
        [
            f"é {needles[0]}",
            *(f"{'.' * (i % 8 + 60)} {common} {'.' * 60}" for i in range(200)),
        ],
    )
    with literal_occurrences(
        df, "text", ["id"], create_text_df(spark, needles), "text"
    ) as matches_df:
        assert count_shuffled_rows_with_column(matches_df, "text") == 1
        assert_rows_equal(
            matches_df, [(0, model.fingerprint(needles[0]), 3, 3 + len(needles[0]))]
        )


def test_literal_search_does_not_shuffle_candidates_that_differ_outside_anchor(spark):
    needle = random.Random(5).randbytes(50).hex()
    df = create_text_df(
        spark, [needle, *(f"{needle[:25]}#{i:03}{needle[29:]}" for i in range(200))]
    )
    with literal_occurrences(
        df, "text", ["id"], create_text_df(spark, [needle]), "text"
    ) as matches_df:
        assert count_shuffled_rows_with_column(matches_df, "start") == 1
        assert_rows_equal(matches_df, [(0, model.fingerprint(needle), 0, 100)])


def test_literal_search_ignores_null_and_empty_literals(spark):
    assert_rows_equal(
        find_literals(
            create_text_df(spark, ["abc"]),
            "text",
            ["id"],
            create_text_df(spark, [None, ""]),
            "text",
        ),
        [],
    )


@pytest.mark.parametrize("n_members", [0, 3, 50_000])
def test_saved_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path, n_members
):
    BloomFilter.build(spark.range(n_members), "id", required_blocks(n_members)).save(
        str(tmp_path / "filter")
    )
    assert (
        sum(path.stat().st_size for path in (tmp_path / "filter").iterdir())
        <= 4 * n_members + 4096
    )
    probed_df = BloomFilter.load(spark, str(tmp_path / "filter")).probe(
        spark.range(n_members + 50_000), "id", "maybe"
    )
    is_member = col("id") < n_members
    n_true_positives, n_false_positives = (
        probed_df.filter("maybe").agg(count_if(is_member), count_if(~is_member)).first()
    )
    assert n_true_positives == n_members
    assert n_false_positives <= 50
