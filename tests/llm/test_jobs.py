"""Test the corpus jobs on the sample tables against DuckDB SQL and human labels."""

import pytest

from leaksift.llm import duckdb_sql, jobs
from tests.support.frames import assert_matches_sql, rows


def test_boilerplate_removal_matches_sql(spark, data_dir):
    cleaned = jobs.texts_without_boilerplate(spark, data_dir)
    assert assert_matches_sql(cleaned, duckdb_sql.TEXTS_WITHOUT_BOILERPLATE, data_dir)


def test_contamination_matches_sql(spark, data_dir):
    assert assert_matches_sql(
        jobs.contamination_report(spark, data_dir),
        duckdb_sql.CONTAMINATION_REPORT,
        data_dir,
    )


@pytest.mark.parametrize(
    ("job", "flagged", "is_bad", "min_recall"),
    [
        (jobs.quality_scores, "NOT keep", "quality = 0", 0.9),
        (jobs.toxicity_scores, "predicted = 1", "if(held_out, toxic = 1, NULL)", 0.6),
    ],
)
def test_predictions_match_held_out_labels(
    spark, data_dir, job, flagged, is_bad, min_recall
):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    outcomes = rows(
        job(spark, data_dir).join(labels, "doc_id").selectExpr(flagged, is_bad).dropna()
    )
    assert (
        outcomes.count((True, True))
        >= min_recall * sum(label for _, label in outcomes)
        > 0
    )
    assert outcomes.count((True, False)) <= 0.02 * len(outcomes)
