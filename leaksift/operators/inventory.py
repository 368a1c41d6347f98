"""Track each distinct secret across sources and repos.

The operators take *occurrences*: findings with a ``fingerprint`` and the location where they were found.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    size,
    sort_array,
    struct,
    unix_micros,
)

from leaksift.operators.graph import connected_components
from leaksift.operators.ordering import exact_median
from leaksift.operators.skew import join_per_key
from leaksift.sources.snapshots import SnapshotTable
from leaksift.sources.storage import materialize, replace_partitions

INVENTORY_FIELDS = ("fingerprint", "masked", "rule_id", "confidence")


def merge_into_inventory(
    occurrences: DataFrame, sources: Collection[str], path: str
) -> DataFrame:
    """Merge a full scan of ``sources`` into the stored inventory and return the result.

    ``occurrences`` has ``source``, ``row_id``, ``seen_at`` and :data:`INVENTORY_FIELDS`. Each source's
    aggregates overwrite its partition and the inventory is rebuilt from all partitions, so the merge
    is idempotent and sources can be merged separately or together, in any order.
    """
    rule_rank = struct((-col("confidence")).alias("doubt"), "rule_id")
    source_stats = occurrences.groupBy("fingerprint", "masked", "source").agg(
        F.min(rule_rank).alias("best"),
        count("*").alias("n_findings"),
        count_distinct("row_id").alias("n_rows"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    secrets = (
        replace_partitions(source_stats, f"{path}/by_source", "source", covered=sources)
        .groupBy("fingerprint", "masked")
        .agg(
            F.min("best")["rule_id"].alias("rule_id"),
            (-F.min("best")["doubt"]).alias("confidence"),
            F.sum("n_findings").alias("n_findings"),
            F.sum("n_rows").alias("n_rows"),
            count("*").cast("int").alias("n_sources"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return SnapshotTable(occurrences.sparkSession, f"{path}/secrets").replace(secrets)


def first_commits(occurrences: DataFrame) -> DataFrame:
    """Return the commit that introduced each secret, and the number of commits and repos that contain it.

    ``occurrences`` has one row per commit and secret, with ``fingerprint``, ``masked``, ``commit_id``,
    ``repo_id``, ``author`` and ``committed_at``. Null timestamps sort last; ties go to the smallest id.
    """
    commit = struct(
        col("committed_at").isNull(), "committed_at", "commit_id", "repo_id", "author"
    )
    secrets = occurrences.groupBy("fingerprint", "masked").agg(
        F.min(commit).alias("first"),
        count("*").alias("n_commits"),
        count_distinct("repo_id").alias("n_repos"),
    )
    first_commit_cols = (
        f"first.{column}"
        for column in ("commit_id", "repo_id", "author", "committed_at")
    )
    return secrets.select(
        "fingerprint", "masked", *first_commit_cols, "n_commits", "n_repos"
    )


def leak_spread(occurrences: DataFrame) -> DataFrame:
    """For each pair of sources, count the secrets seen first in one and later in the other, with the median lag.

    ``occurrences`` has ``source``, ``seen_at`` and ``fingerprint``; rows with a null timestamp are ignored.
    The array collected for each secret has one element per source, so it stays small.
    """
    first = col("arrivals")[0]
    later = col("later")
    lags = (
        occurrences.dropna(subset="seen_at")
        .groupBy("fingerprint", "source")
        .agg(unix_micros(F.min("seen_at")).alias("micros"))
        .groupBy("fingerprint")
        .agg(sort_array(collect_list(struct("micros", "source"))).alias("arrivals"))
        .withColumn("later", explode(F.slice("arrivals", 2, size("arrivals"))))
        .select(
            first["source"].alias("first_source"),
            later["source"].alias("later_source"),
            ((later["micros"] - first["micros"]) / 1e6).alias("lag"),
        )
    )
    medians = exact_median(lags, ["first_source", "later_source"], "lag")
    return medians.withColumnsRenamed(
        {"n_values": "n_secrets", "median": "median_lag_seconds"}
    )


def leak_clusters(occurrences: DataFrame) -> DataFrame:
    """Cluster repos that share secrets, directly or transitively. ``cluster_id`` is the smallest ``repo_id``.

    ``occurrences`` has ``repo_id`` and ``fingerprint``. Each repo containing a secret is linked only to
    the smallest ``repo_id`` with that secret, so a secret in n repos produces n edges, not n^2.
    """
    repo_secrets = materialize(occurrences.select("repo_id", "fingerprint").distinct())
    anchors = repo_secrets.groupBy("fingerprint").agg(F.min("repo_id").alias("anchor"))
    edges = join_per_key(repo_secrets, anchors, "fingerprint")
    components = connected_components(edges.select("repo_id", "anchor")).toDF(
        "repo_id", "component"
    )
    members = materialize(
        edges.groupBy("repo_id")
        .agg(count_if(col("repo_id") == col("anchor")).alias("n_anchored"))
        .join(components, "repo_id", "left")
        .withColumn("cluster_id", coalesce("component", "repo_id"))
    )
    sizes = members.groupBy("cluster_id").agg(
        count("*").alias("n_repos"), F.sum("n_anchored").alias("n_secrets")
    )
    return join_per_key(members, sizes, "cluster_id").select(
        "repo_id", "cluster_id", "n_repos", "n_secrets"
    )
