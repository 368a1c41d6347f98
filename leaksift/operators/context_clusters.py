"""Cluster findings by their surrounding text so that similar findings can be triaged in bulk."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    concat,
    count,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    translate,
    trim,
)

from leaksift.operators.locate import finding_context
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.storage import materialize

_HASHED_FEATURES = 1 << 11

# Anything but a plain word could be an id or a secret that no rule caught.
_PLAIN_WORD = (
    r"(?:[A-Z]?[a-z]{1,12}(?:[A-Z][a-z]{2,12}){0,3}|[A-Z]{1,12})(?![A-Za-z0-9])"
)
_NON_WORD_TOKEN = rf"(?<![A-Za-z0-9])(?!{_PLAIN_WORD})[A-Za-z0-9]++"


def cluster_leak_contexts(
    df: DataFrame,
    text: Column | str,
    keys: Sequence[str],
    pack: RulePack = BUILTIN,
    n_clusters: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Return one row per finding with its ``context`` and its cluster's id, size and most frequent context.

    A context is the finding's line with secrets replaced by ``<secret>`` and non-word tokens by ``#``.
    Contexts are deduplicated, weighted by count and clustered with k-means on normalised bag-of-words
    vectors, so the cost scales with the number of distinct contexts and needs no pairwise comparison.
    """
    located = finding_context(
        df,
        text,
        keys,
        pack,
        fields=["rule_id", "match_redacted", "masked"],
        with_lead_out=True,
    )
    findings = materialize(
        located.select(
            *keys,
            "rule_id",
            "line_no",
            "column_no",
            _redacted_context().alias("context"),
        )
    )
    contexts = _with_cluster(
        findings.groupBy("rule_id", "context").agg(count("*").alias("weight")),
        n_clusters,
        seed,
    )
    clusters = contexts.groupBy("cluster_id").agg(
        F.sum("weight").alias("cluster_size"),
        F.max(struct("weight", "context"))["context"].alias("typical_context"),
    )
    return (
        findings.join(contexts, ["rule_id", "context"])
        .join(broadcast(clusters), "cluster_id")
        .select(*findings.columns, *clusters.columns)
    )


def _redacted_context() -> Column:
    match = replace("match_redacted", "masked", lit("*"))
    line = regexp_replace(concat("lead_in", match, "lead_out"), _NON_WORD_TOKEN, "#")
    line = translate(
        regexp_replace(line, r"\*+", "<secret>"), ascii_uppercase, ascii_lowercase
    )
    return trim(regexp_replace(line, r"\s+", " "))


def _with_cluster(contexts: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster_id``, fitting k-means on deduplicated feature vectors.

    Spark's k-means fails with fewer distinct points than clusters, so ``k`` is capped at their count.
    """
    words = regexp_extract_all(
        replace("context", lit("<secret>"), lit(" ")), lit(r"\p{L}+|[^\p{L}\s]+"), 0
    )
    tokenized = materialize(contexts).withColumn(
        "words", array_append(words, col("rule_id"))
    )
    hashed = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_HASHED_FEATURES, binary=True
    ).transform(tokenized)
    normalized = Normalizer(inputCol="counts", outputCol="features").transform(hashed)
    points = materialize(
        normalized.groupBy("features").agg(F.sum("weight").alias("weight"))
    )
    if (n_points := points.count()) < 2:
        return tokenized.drop("words").withColumn("cluster_id", lit(0))
    kmeans = KMeans(
        k=n_clusters,
        weightCol="weight",
        predictionCol="cluster_id",
        maxIter=10,
        seed=seed,
    )
    if n_points <= n_clusters:
        kmeans.setParams(k=n_points, initMode="random")
    return (
        kmeans.fit(points).transform(normalized).select(*contexts.columns, "cluster_id")
    )
