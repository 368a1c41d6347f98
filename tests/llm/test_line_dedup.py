"""Test boilerplate removal against exact distinct-site counts."""

import random
from collections import defaultdict

import pytest

from leaksift.llm.line_dedup import find_boilerplate_lines, remove_boilerplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, create_df, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def expected_deduplicated_rows(records: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, site in records:
        for line in (text or "").split("\n"):
            sites_by_line[line.encode().strip()] |= {site} - {None}
    sites_by_line[b""] = set()
    result = []
    for doc_id, text, site in records:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.encode().strip()]) < min_sites
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                site,
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize("max_broadcast_lines", [1000, 0], ids=["broadcast", "joined"])
def test_removal_matches_brute_force(spark, max_broadcast_lines):
    rng = random.Random(1)
    lines = ["", "  ", "Home", " Home\r", *(f"line {i}" for i in range(400))]
    weights = [1 / (rank + 1) for rank in range(len(lines))]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9))) for _ in range(300)
    ]
    records = [
        (i % 290, text, rng.choice([*"abcdefgh", "a", "a", None]))
        for i, text in enumerate(texts)
    ]
    records += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        (1000, "one site only\nHome", "a")
    ] * 50
    records.append((1001, "\n".join(f"own {i}\nHome" for i in range(30_000)), None))
    docs = add_conflicting_columns(create_documents_df(spark, records), "n_lines")
    result = filter_and_drop_conflicting_columns(
        remove_boilerplate(docs, min_sites=4, max_broadcast_lines=max_broadcast_lines)
    )
    assert ("Exchange" in get_physical_plan(result)) == (max_broadcast_lines == 0)
    assert_rows_equal(result, expected_deduplicated_rows(records, 4))


@pytest.mark.parametrize("spare_copies", [False, True])
def test_spare_copies_preserves_duplicate_content_but_removes_boilerplate(
    spark, spare_copies
):
    sites = [f"site {i}" for i in range(12)]
    duplicates = [(1, "A story.\nIts end.\nHome", site) for site in sites] * 3
    pages = [(2, f"News from {site}\nHome", site) for site in sites[:3]]
    notices = [(3, f"Notice {i}\nSigned", "site 0") for i in range(20)]
    result = remove_boilerplate(
        create_documents_df(spark, duplicates + pages + notices),
        min_sites=4,
        spare_copies=spare_copies,
    )
    story = "A story.\nIts end." if spare_copies else ""
    expected = [story] * 36 + [
        text.removesuffix("\nHome") for _, text, _ in pages + notices
    ]
    assert_rows_equal(result.select("text"), [(text,) for text in expected])


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [5, *range(90, 111), 600]
    lines = create_df(
        spark,
        [(n, n * 1000 + site) for n in site_counts for site in range(n)] * 2,
        "line_hash long, site long",
    )
    actual = {
        line: (n, is_exact)
        for line, n, is_exact in rows(find_boilerplate_lines(lines, 100, sketch_bits=6))
    }
    assert actual.pop(600)[1] is False
    assert actual == {n: (n, True) for n in range(100, 111)}


def test_handles_empty_input(spark):
    assert_rows_equal(remove_boilerplate(create_documents_df(spark, [])), [])
