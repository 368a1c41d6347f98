"""Tests for triage and reports on small tables with edge cases. All credentials are made up for the tests."""

import random
from datetime import date

import pytest

import leaksift
from leaksift.operators import allowlist, inventory, reports, triage, vault
from tests.support import model
from tests.support.frames import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    create_table_df,
)

FINDING_SCHEMA = (
    "n int, repo_id bigint, rule_id string, fingerprint string, file_path string"
)


def create_duplicated_logs_df(spark, *lines):
    """Create two log rows per (received_at, service, message) tuple to simulate redelivery by the collector."""
    records = [
        dict(zip(("log_id", "received_at", "service", "message"), (i, *line)))
        for i, line in enumerate(lines)
    ]
    return create_table_df(spark, "log_lines", records * 2)


def entry_matches_finding(entry, finding):
    _, repo_id, rule_id, fingerprint, path = finding
    return (
        entry["repo_id"] in (None, repo_id)
        and entry["rule_id"] in (None, rule_id)
        and (entry["fingerprint"] or fingerprint).lower() == fingerprint
        and path.startswith(entry["path_prefix"] or "")
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_entries", [0, 60])
def test_allowlist_matches_brute_force_comparison(spark, n_entries):
    rng = random.Random(11)
    conditions = {
        "repo_id": [None, *range(12)],
        "rule_id": [None, "a", "A", "b"],
        "fingerprint": [None, "ab12", "AB12", "cd34"],
        "path_prefix": [None, "", "s", "src/", "src/é", "sr_/", "%", "src/é/longer"],
    }
    entries = [
        {
            "allow_id": i,
            "expires_at": rng.choice([None, timestamp_at(), timestamp_at(seconds=1)]),
        }
        | {
            name: rng.choice(values) if i else None
            for name, values in conditions.items()
        }
        for i in range(n_entries)
    ]
    paths = ["src/é", "src/a", "sr_/a", "%x", ""]
    findings = [
        (
            n,
            rng.randrange(12),
            rng.choice("ab"),
            rng.choice(["ab12", "cd34"]),
            rng.choice(paths),
        )
        for n in range(200)
    ]
    findings += findings[:20]
    active_entries = [
        e
        for e in entries
        if e["expires_at"] != timestamp_at()
        and any(e[name] is not None for name in conditions)
    ]
    args = (
        create_df(spark, findings, FINDING_SCHEMA),
        create_table_df(spark, "allowlist", entries),
        timestamp_at(),
    )
    expected_findings = [
        (
            *finding,
            min(
                (
                    e["allow_id"]
                    for e in active_entries
                    if entry_matches_finding(e, finding)
                ),
                default=None,
            ),
        )
        for finding in findings
    ]
    assert_rows_equal(allowlist.apply_allowlist(*args), expected_findings)
    expected_usage = [
        (
            entry["allow_id"],
            sum(entry_matches_finding(entry, finding) for finding in findings),
        )
        for entry in active_entries
    ]
    assert_rows_equal(allowlist.allowlist_usage(*args), expected_usage)


def test_filtering_by_confidence_rule_or_both(spark):
    findings_df = create_df(
        spark,
        [("a", 0.9), ("a", None), ("a ", 0.95), (None, 0.3)],
        "rule_id string, confidence double",
    )
    assert_rows_equal(
        leaksift.filter_findings(findings_df, 0.9), [("a", 0.9), ("a ", 0.95)]
    )
    assert_rows_equal(
        leaksift.filter_findings(findings_df, rule_ids=["a"]), [("a", 0.9), ("a", None)]
    )
    assert_rows_equal(leaksift.filter_findings(findings_df, 0.9, ["a"]), [("a", 0.9)])


def test_summaries_keep_null_group_and_always_include_grand_total(spark):
    schema = "origin string, rule_id string, confidence double, start_offset int"
    levels = {"origin": ["origin"], "all": []}
    findings_df = create_df(
        spark,
        [
            ("x", "a", 0.9, 1),
            ("x", None, 0.3, 0),
            (None, "b", 0.95, None),
            ("y", "b", 0.95, 0),
        ],
        schema,
    )
    expected = [
        ("origin", "x", 2, True, True),
        ("origin", None, 1, False, None),
        ("origin", "y", 1, False, False),
        ("all", None, 4, True, False),
    ]
    assert_rows_equal(leaksift.summarize_findings(findings_df, levels, "a"), expected)
    assert_rows_equal(
        leaksift.summarize_findings(create_df(spark, [], schema), levels, "a"),
        [("all", None, 0, False, None)],
    )


def test_triage_queue_groups_unknown_teams(spark):
    occurrences_df = create_df(
        spark,
        [
            (1, 1, "a", 0.5),
            (2, 9, "a", 0.5),
            (3, 9, "b", 0.95),
            (4, 9, "c", 0.5),
            (4, 9, "c", 0.6),
            (5, 2, "c", 0.5),
        ],
        "file_id bigint, repo_id bigint, fingerprint string, confidence double",
    )
    repos_df = create_table_df(
        spark, "repos", [{"repo_id": 1, "is_public": True}, {"repo_id": 2, "team": "t"}]
    )
    expected = [
        (None, 1, "b", True, False, 1),
        (None, 2, "a", False, True, 2),
        ("t", 1, "c", False, False, 1),
    ]
    assert_rows_equal(triage.triage_queue(occurrences_df, repos_df, size=2), expected)


def test_leak_spread_breaks_ties_by_name_and_ignores_null_timestamps(spark):
    occurrences_df = create_df(
        spark,
        [
            ("x", "b", timestamp_at()),
            ("x", "a", timestamp_at()),
            ("y", "a", timestamp_at()),
            ("y", "b", timestamp_at(seconds=2.5)),
            ("y", "b", timestamp_at(days=1)),
            ("y", "c", None),
        ],
        "fingerprint string, source string, seen_at timestamp",
    )
    assert_rows_equal(inventory.leak_spread(occurrences_df), [("a", "b", 2, 1.25)])


def test_leak_cluster_counts_include_unshared_secrets(spark):
    occurrences_df = create_df(
        spark,
        [(5, "x"), (3, "x"), (3, "x"), (5, "y"), (9, "y"), (9, "z"), (1, "w")],
        "repo_id bigint, fingerprint string",
    )
    assert_rows_equal(
        inventory.leak_clusters(occurrences_df),
        [(3, 3, 3, 3), (5, 3, 3, 3), (9, 3, 3, 3), (1, 1, 1, 1)],
    )


def test_blast_radius_traverses_long_chain_and_stops_at_revoked_credential(spark):
    occurrences_df = create_df(
        spark,
        [(i, model.fingerprint(f"opens {i + 1}")) for i in range(500)],
        "repo_id bigint, fingerprint string",
    )
    entries = [
        {
            "secret_value": f"opens {i}",
            "grants_repo_id": i,
            "revoked_at": timestamp_at() if i == 400 else None,
        }
        for i in range(500)
    ]
    entries += [{"secret_value": "opens 1"}, {"grants_repo_id": 999}]
    repos_df = create_table_df(
        spark, "repos", [{"repo_id": 0, "is_public": True}, {"repo_id": 450}]
    )
    reachable_df = vault.blast_radius(
        occurrences_df, create_table_df(spark, "vault_entries", entries), repos_df
    )
    assert_rows_equal(
        reachable_df, [(0, 0, None), *((i, i, i - 1) for i in range(1, 400))]
    )


def test_blast_radius_breaks_shortest_path_ties_by_lowest_predecessor_id(spark):
    repo_secrets = [
        (12, "shared"),
        (11, "shared"),
        (5, "shared"),
        (12, "own"),
        (6, "deep"),
        (5, "deep"),
        (0, "back"),
    ]
    grants = [
        ("shared", 5),
        ("shared", 6),
        ("own", 6),
        ("own", 7),
        ("deep", 7),
        ("deep", 0),
        ("back", 11),
    ]
    occurrences_df = create_df(
        spark,
        [(repo_id, model.fingerprint(secret)) for repo_id, secret in repo_secrets],
        "repo_id bigint, fingerprint string",
    )
    entries_df = create_table_df(
        spark,
        "vault_entries",
        [
            {"secret_value": secret, "grants_repo_id": repo_id}
            for secret, repo_id in grants
        ],
    )
    repos_df = create_table_df(
        spark,
        "repos",
        [{"repo_id": repo_id, "is_public": True} for repo_id in (11, 12, 13)],
    )
    expected = [
        (11, 0, None),
        (12, 0, None),
        (13, 0, None),
        (5, 1, 11),
        (6, 1, 11),
        (7, 1, 12),
        (0, 2, 5),
    ]
    assert_rows_equal(
        vault.blast_radius(occurrences_df, entries_df, repos_df), expected
    )


def test_first_commits_prefers_earliest_non_null_timestamp(spark):
    occurrences_df = create_df(
        spark,
        [
            ("x", "*", 1, 7, "ann", None),
            ("x", "*", 3, 8, "bo", timestamp_at()),
            ("x", "*", 2, 8, None, timestamp_at()),
            ("y", "*", 1, 7, "ann", None),
        ],
        "fingerprint string, masked string, commit_id bigint, repo_id bigint, author string, committed_at timestamp",
    )
    expected = [
        ("x", "*", 2, 8, None, timestamp_at(), 3, 2),
        ("y", "*", 1, 7, "ann", None, 1, 1),
    ]
    assert_rows_equal(inventory.first_commits(occurrences_df), expected)
