"""Test learning from labels, finding contexts and vault entries. All credentials are synthetic."""

import random
import re
import shutil
from collections import Counter, defaultdict
from string import ascii_letters, digits

import pyarrow.parquet as pq
import pytest

from leaksift import BUILTIN
from leaksift.operators import labels
from leaksift.operators.context_clusters import cluster_leak_contexts
from leaksift.plans import learning, rule_packs
from leaksift.plans.learning import learn_false_positives
from leaksift.sources.tables import read_table
from tests.support.frames import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    rows,
    create_table_df,
    create_text_df,
)

LABELLED_SCHEMA = "confidence double, is_leak boolean"


def random_word(rng, length, alphabet=ascii_letters + digits):
    return "".join(rng.choices(alphabet, k=length))


def test_threshold_sweep_is_inclusive_and_returns_null_for_zero_denominators(spark):
    df = create_df(
        spark,
        [(0.3, False), (0.6 - 1e-12, True), (0.5, True), (None, True), (0.95, None)],
        LABELLED_SCHEMA,
    )
    expected = [(30, 3, 2, 2 / 3, 1.0), (60, 1, 1, 1.0, 0.5), (95, 0, 0, None, 0.0)]
    assert_rows_equal(labels.threshold_sweep(df, [30, 60, 95]), expected)
    assert_rows_equal(
        labels.threshold_sweep(create_df(spark, [], LABELLED_SCHEMA), [30]),
        [(30, 0, 0, None, None)],
    )


def test_calibration_pools_non_monotonic_bins_by_weight(spark):
    df = create_df(
        spark,
        [(0.3, False), (0.57, True), *[(0.6, False)] * 3, (0.95, True), (None, True)],
        LABELLED_SCHEMA,
    )
    assert_rows_equal(
        labels.calibrate_confidence(df),
        [(30, 1, 0, 0.0), (57, 1, 1, 0.25), (60, 3, 0, 0.25), (95, 1, 1, 1.0)],
    )
    assert_rows_equal(
        labels.calibrate_confidence(create_df(spark, [], LABELLED_SCHEMA)), []
    )


def test_model_meets_minimum_auc_on_held_out_findings(spark, data_dir, tmp_path):
    scores = dict(rows(learn_false_positives(spark, data_dir, str(tmp_path))))
    past_findings = rows(
        read_table(spark, data_dir, "past_findings").select(
            "finding_id", "found_at", "is_leak"
        )
    )
    held_out = {
        i: label
        for i, found_at, label in past_findings
        if label is None or found_at is None or found_at >= timestamp_at(days=23)
    }
    assert set(scores) == set(held_out)
    assert all(0 <= score <= 1 for score in scores.values())
    positives, negatives = (
        [scores[i] for i in held_out if held_out[i] is label] for label in (True, False)
    )
    auc = (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
    assert auc >= 0.8
    assert rows(spark.read.parquet(str(tmp_path / "quality"))) == [
        (len(positives + negatives), pytest.approx(auc, abs=0.005))
    ]


@pytest.mark.parametrize("n_examples", [0, 40])
def test_model_scores_null_and_unseen_values(spark, tmp_path, n_examples):
    examples = [
        {"file_path": "src/a" if i % 2 else "test/a", "is_leak": bool(i % 2)}
        for i in range(n_examples)
    ]
    labels.train_leak_model(
        create_table_df(spark, "past_findings", examples), str(tmp_path / "model")
    )
    unseen = [
        {"file_path": "src/b"},
        {},
        {"rule_id": "é", "entropy": float("nan")},
        {"file_path": "test/b"},
    ]
    scored_df = labels.score_findings(
        create_table_df(spark, "past_findings", unseen), str(tmp_path / "model")
    )
    scores = [score for (score,) in rows(scored_df.select("leak_score"))]
    assert scores == pytest.approx(
        [1, 0.5, 0.5, 0] if n_examples else [0.5] * 4, abs=0.1
    )


def test_similar_contexts_are_clustered_with_secrets_redacted(spark):
    rng = random.Random(15)
    templates = [
        "export DEPLOY {n} with {key} for staging",
        "🔑 client.login(user{n}, '{key}', {other})",
    ]
    lines = [
        templates[i % 2].format(n=i, key=f"AKIA{i:016}", other=random_word(rng, 20))
        + rng.choice(["", " now"])
        for i in range(60)
    ]
    clustered_df = cluster_leak_contexts(
        create_text_df(spark, [*lines, None]), "text", ["id"], n_clusters=2
    )
    findings = rows(clustered_df.select("id", "cluster_id", "cluster_size", "context"))
    assert sorted(i for i, *_ in findings) == list(range(60))
    assert len({(i % 2, cluster_id) for i, cluster_id, *_ in findings}) == 2
    assert {size for _, _, size, _ in findings} == {30}
    contexts = {context.removesuffix(" now") for *_, context in findings}
    assert contexts == {
        "export deploy # with <secret> for staging",
        "🔑 client.login(#, '<secret>', #)",
    }


@pytest.mark.parametrize(("values", "expected"), [([None, "clean"], [])])
def test_clustering_handles_too_few_contexts(spark, values, expected):
    clustered_df = cluster_leak_contexts(create_text_df(spark, values), "text", ["id"])
    assert_rows_equal(
        clustered_df.select("cluster_id", "cluster_size", "typical_context"), expected
    )


def test_sample_data_clusters_have_high_purity(spark, data_dir):
    findings = rows(
        learning.cluster_leak_contexts(spark, data_dir).select("cluster_id", "context")
    )
    word_sets = [
        set(re.findall(r"[^\W\d_]+", context.replace("<secret>", " "))) or {context}
        for _, context in findings
    ]

    def compute_purity(cluster_ids):
        """Return the fraction of findings with their cluster's most common word. A wordless context counts as one word."""
        clusters = defaultdict(Counter)
        for cluster_id, words in zip(cluster_ids, word_sets):
            clusters[cluster_id].update(words)
        return sum(
            max(word_counts.values()) for word_counts in clusters.values()
        ) / len(word_sets)

    cluster_ids = [cluster_id for cluster_id, *_ in findings]
    assert compute_purity(cluster_ids) >= 0.9
    assert compute_purity(random.Random(0).sample(cluster_ids, len(findings))) < 0.6


def test_learned_rules_match_held_out_vault_secrets(spark, data_dir, tmp_path):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    entries = pq.read_table(f"{large_data_dir}/vault_entries.parquet")
    pq.write_table(entries[::2], tmp_path / "vault_entries.parquet")
    for name in ("rule_packs", "source_files"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    rules = rows(
        rule_packs.learn_rule_patterns(spark, str(tmp_path)).select(
            "keyword", "pattern"
        )
    )
    train_set, test_set = (
        set(split["secret_value"].drop_null().to_pylist())
        for split in (entries[::2], entries[1::2])
    )
    held_out = [
        value
        for value in test_set - train_set
        if value.startswith(tuple(keyword for keyword, _ in rules))
    ]
    n_matched = sum(
        any(re.search(pattern, value) for _, pattern in rules) for value in held_out
    )
    assert n_matched >= 0.9 * len(held_out) > 20
