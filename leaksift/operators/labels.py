"""Train and evaluate models on findings manually labelled as real leaks or false positives in ``is_leak``."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    rint,
    struct,
    trim,
    try_divide,
    when,
)

from leaksift.operators.rows import local_table
from leaksift.rules.model import GENERIC_ID_WORDS
from leaksift.sources.storage import materialize

THRESHOLD_PERCENTS = tuple(range(30, 100, 5))
# Floating-point error can put a confidence just below a threshold that it should equal.
_THRESHOLD_TOLERANCE = 1e-9
_PERCENT_TOLERANCE = 1e-6

_HASHED_FEATURES = 1 << 13


def threshold_sweep(
    findings: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute precision and recall for findings at or above each confidence threshold, in one pass."""
    counts_by_confidence = (
        findings.dropna(subset=["confidence", "is_leak"])
        .groupBy("confidence")
        .agg(count("*").alias("n_kept"), count_if("is_leak").alias("n_leaks"))
    )

    def count_at_threshold(percent: int) -> Column:
        is_kept = (col("confidence") >= percent / 100 - _THRESHOLD_TOLERANCE).cast(
            "int"
        )
        totals = (
            coalesce(F.sum(is_kept * col(name)), lit(0)).alias(name)
            for name in ("n_kept", "n_leaks")
        )
        return struct(lit(percent).alias("threshold_pct"), *totals)

    return (
        counts_by_confidence.agg(
            array(*map(count_at_threshold, percents)).alias("sweep"),
            F.sum("n_leaks").alias("all_leaks"),
        )
        .select(inline("sweep"), "all_leaks")
        .withColumn("leak_precision", try_divide("n_leaks", "n_kept"))
        .withColumn("leak_recall", try_divide("n_leaks", "all_leaks"))
        .drop("all_leaks")
    )


def calibrate_confidence(findings: DataFrame) -> DataFrame:
    """Estimate ``leak_chance`` for each 1% confidence bin by isotonic regression on the observed leak rates."""
    percent = (
        floor(col("confidence") * 100 + _PERCENT_TOLERANCE)
        .cast("int")
        .alias("confidence_pct")
    )
    bins = materialize(
        findings.dropna(subset=["confidence", "is_leak"])
        .groupBy(percent)
        .agg(count("*").alias("n_labelled"), count_if("is_leak").alias("n_leaks"))
    )
    points = bins.withColumns(
        {
            "features": col("confidence_pct").cast("double"),
            "label": col("n_leaks") / col("n_labelled"),
        }
    )
    model = IsotonicRegression(weightCol="n_labelled", predictionCol="leak_chance").fit(
        points
    )
    return model.transform(points).drop("features", "label")


def train_leak_model(labelled: DataFrame, path: str) -> None:
    """Fit a logistic regression to labelled findings and save it to a new folder.

    Findings with the same features and label are aggregated into weighted rows, so the optimizer iterates
    over few rows. One empty example per class acts as a prior, so single-class or empty input also works.
    """
    prior_rows = [{"facts": [], "label": label, "count": 1} for label in (0, 1)]
    prior = local_table(
        labelled.sparkSession,
        prior_rows,
        "facts array<string>, label int, count bigint",
    )
    label = col("is_leak").cast("int").alias("label")
    examples = materialize(
        labelled.dropna(subset="is_leak")
        .groupBy(_feature_tokens(), label)
        .count()
        .unionByName(prior)
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.001, standardization=False, maxIter=25, tol=1e-4
    )
    regression.fit(_with_features(examples)).save(path)


def score_findings(findings: DataFrame, model_path: str) -> DataFrame:
    """Add ``leak_score``, the saved model's probability that the finding is a real leak. It is never null."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(findings.select("*", _feature_tokens()))
    )
    return scored.select(
        *findings.columns, vector_to_array("probability")[1].alias("leak_score")
    )


def evaluate_model(scored: DataFrame) -> DataFrame:
    """Return one row with the number of labelled findings in ``scored`` and the area under their ROC curve."""
    labelled = scored.dropna(subset="is_leak").withColumn(
        "label", col("is_leak").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="leak_score").evaluate(
        labelled
    )
    has_both_labels = bool_or("is_leak") & ~bool_and("is_leak")
    return labelled.agg(
        count("*").alias("n_labelled"),
        when(has_both_labels, auc).alias("area_under_roc"),
    )


def _feature_tokens() -> Column:
    """Encode a finding as an array of categorical feature tokens. A missing value gets its own token."""
    is_generic = col("rule_id").rlike("(?i)" + "|".join(GENERIC_ID_WORDS))
    features = {
        "rule": [trim("rule_id")],
        "origin": [col("origin")],
        "assigned to": [regexp_extract("match_redacted", r"^([\w.-]+)\W*[=:]", 1)],
        "half-bits of entropy": [is_generic, rint(col("entropy") * 2)],
        "extension": [regexp_extract("file_path", r"\.\w+$", 0)],
    }
    folders = regexp_extract_all(coalesce("file_path", lit("")), lit("[^/]+/"), 0)
    tokens = array(
        *(concat_ws(":", lit(name), *values) for name, values in features.items())
    )
    return concat(tokens, folders).alias("facts")


def _with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Feature hashing needs no vocabulary, so it handles values unseen in training."""
    return HashingTF(
        inputCol="facts",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    ).transform(df)
