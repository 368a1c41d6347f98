"""Test that each estimate stays within its documented error bound. All credentials are synthetic."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from leaksift.operators import estimates
from leaksift.plans.estimates import sampled_leak_rate
from leaksift.plans.vault import approx_vault_screen
from leaksift.sources.tables import SCHEMAS
from tests.support import model
from tests.support.frames import create_arrow_table, assert_rows_equal, create_df, rows


def write_tables(folder, **records):
    for name in records:
        pq.write_table(
            create_arrow_table(records[name], SCHEMAS[name]), folder / f"{name}.parquet"
        )


def test_distinct_secrets_per_day_and_trailing_week(spark):
    start_date = date(2025, 3, 1)
    secrets_by_day = {
        start_date + timedelta(days): range(start, stop)
        for days, start, stop in [
            (0, 0, 30_000),
            (6, 20_000, 45_000),
            (7, 0, 3),
            (20, 0, 1),
        ]
    }
    findings_df = create_df(
        spark,
        [
            (day, str(secret))
            for day in secrets_by_day
            for secret in [*secrets_by_day[day], secrets_by_day[day][0]]
        ],
        "day date, fingerprint string",
    )
    estimated = rows(
        estimates.distinct_secrets(
            estimates.daily_secret_sketches(findings_df, "day"), "day"
        )
    )
    assert {day for day, *_ in estimated} == set(secrets_by_day)
    for day, n_day, n_week in estimated:
        weekly_secrets = {
            secret
            for other in secrets_by_day
            if 0 <= (day - other).days < 7
            for secret in secrets_by_day[other]
        }
        assert (n_day, n_week) == pytest.approx(
            (len(secrets_by_day[day]), len(weekly_secrets)), rel=0.05
        )


def test_entropy_quantiles_are_input_values_within_one_percent_rank_error(spark):
    rng = random.Random(13)
    groups = {
        "a": [rng.gauss(4, 1) for _ in range(30_000)],
        None: [1.0, 2.0, 2.0],
        "single": [3.0],
    }
    invalid_rows = [
        (rule_id, value)
        for rule_id in ("a", "junk")
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    findings_df = create_df(
        spark,
        [(name, value) for name in groups for value in groups[name]] + invalid_rows,
        "rule_id string, entropy double",
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimated = rows(estimates.entropy_quantiles(findings_df.repartition(5), quantiles))
    assert {rule_id: n for rule_id, n, *_ in estimated} == {
        name: len(values) for name, values in groups.items()
    }
    for rule_id, n, *values in estimated:
        for probability, value in zip(quantiles.values(), values):
            assert value in groups[rule_id]
            assert (
                sum(other < value for other in groups[rule_id])
                <= (probability + 0.01) * n
            )
            assert (
                sum(other <= value for other in groups[rule_id])
                >= (probability - 0.01) * n
            )


def test_frequent_secrets_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {"flood": 30_000, "just enough": 1000, "too rare": 499}
        | {f"rare {i}": 1 for i in range(68_501)}
    )
    secrets = random.Random(14).sample(list(counts.elements()), counts.total())
    findings_df = create_df(
        spark,
        [(model.fingerprint(secret), secret) for secret in secrets],
        "fingerprint string, masked string",
    )
    reported = rows(estimates.frequent_secrets(findings_df.repartition(3)))
    assert {masked for _, masked, _ in reported} == {"flood", "just enough"}
    for fingerprint, masked, n_estimate in reported:
        assert fingerprint == model.fingerprint(masked)
        assert abs(n_estimate - counts[masked]) <= 0.005 * counts.total()
    assert_rows_equal(
        estimates.frequent_secrets(findings_df.filter("masked = 'absent'")), []
    )


def test_vault_screen_has_no_false_negatives(spark, tmp_path):
    keys = [f"AKIA{i:016}" for i in range(2000)]
    vault_secrets = [*keys[:500], keys[0], f"{keys[500]}\n", "", None]
    write_tables(
        tmp_path,
        source_files=[
            {"file_id": i, "body": f"{key} {key}"} for i, key in enumerate(keys * 2)
        ],
        vault_entries=[
            {"entry_id": i, "secret_value": value}
            for i, value in enumerate(vault_secrets)
        ],
    )
    results = {
        fingerprint: rest
        for fingerprint, *rest in rows(approx_vault_screen(spark, str(tmp_path)))
    }
    assert all(results[model.fingerprint(key)] == [2, True] for key in keys[:500])
    assert (
        sum(results[model.fingerprint(key)] != [2, False] for key in keys[500:])
        <= 0.01 * 1500 + 3
    )
