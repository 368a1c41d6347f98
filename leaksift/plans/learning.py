"""Jobs that learn from labelled findings or support manual labelling."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leaksift.operators import context_clusters, labels
from leaksift.operators.triage import confidence_score
from leaksift.plans.dates import LAST_WEEK_START
from leaksift.sources.folders import new_folder
from leaksift.sources.storage import store
from leaksift.sources.tables import read_table, read_texts


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of each confidence threshold against the labels."""
    return labels.threshold_sweep(
        confidence_score(read_table(spark, data_dir, "past_findings"))
    )


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate heuristic confidence scores to the empirical probability of a true leak."""
    return labels.calibrate_confidence(
        confidence_score(read_table(spark, data_dir, "past_findings"))
    )


def learn_false_positives(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = LAST_WEEK_START,
) -> DataFrame:
    """Train on labelled findings from before ``train_before`` and score all others with the saved model.

    Writes ``model``, ``scores`` and ``quality`` (metrics on the held-out labels) to the output folder.
    """
    path = output or new_folder(spark, "leak-model")
    findings = read_table(spark, data_dir, "past_findings")
    is_training = col("is_leak").isNotNull() & (
        col("found_at") < lit(train_before)
    ).eqNullSafe(True)
    labels.train_leak_model(findings.filter(is_training), f"{path}/model")
    predictions = labels.score_findings(findings.filter(~is_training), f"{path}/model")
    scores = store(
        predictions.select("finding_id", "leak_score", "is_leak"), f"{path}/scores"
    )
    store(labels.evaluate_model(scores), f"{path}/quality")
    return scores.drop("is_leak")


def cluster_leak_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the findings in files, commits and all ticket text fields by their redacted context."""
    texts = read_texts(
        spark, data_dir, "source_files", "commit_messages", "tickets", every_field=True
    )
    return context_clusters.cluster_leak_contexts(
        texts, "text", ["source", "row_id", "field"]
    )
