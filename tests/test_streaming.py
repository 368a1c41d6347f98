"""Streaming tests for restarts, crashes, duplicates and late data. All credentials are made up for the tests."""

import random
from datetime import timedelta

import pytest

import leaksift
from leaksift import RulePack
from leaksift.streaming import throttle
from tests.support.frames import timestamp_at, create_df, rows, create_table_df
from tests.support.streams import FileStreamSource


@pytest.fixture
def logs(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "log_lines")


@pytest.mark.parametrize("n_slots", [1, 7, 8640])
def test_downsampling_occurrences_does_not_change_alerts(spark, n_slots):
    rng = random.Random(12)
    cooldown = timedelta(seconds=100)
    secrets = rng.choices("abcde", weights=[200, 30, 8, 2, 0.3], k=3000)
    occurrences = sorted(
        (timestamp_at(seconds=rng.randrange(3000)), log_id, secret)
        for log_id, secret in enumerate(secrets)
    )
    expected = []
    next_alert_at = {}
    suppressed_counts = {}
    for received_at, log_id, secret in occurrences:
        if received_at >= next_alert_at.get(secret, timestamp_at()):
            expected.append(
                (secret, log_id, received_at, suppressed_counts.get(secret, 0))
            )
            next_alert_at[secret], suppressed_counts[secret] = received_at + cooldown, 0
        else:
            suppressed_counts[secret] += 1

    alerts, state_df = [], None
    for batch in (occurrences[:1400], occurrences[1400:1410], occurrences[1410:]):
        batch_df = create_df(
            spark, batch, "received_at timestamp, log_id bigint, fingerprint string"
        )
        state_df = spark.createDataFrame(
            throttle.advance_throttle(batch_df, state_df, cooldown, n_slots).toArrow()
        )
        alerts += rows(throttle.get_new_alerts(state_df))
    assert sorted(alerts) == sorted(expected)
