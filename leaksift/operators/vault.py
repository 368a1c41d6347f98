"""Match leaked secrets to company-issued credentials.

``vault`` holds the credentials as plaintext in the ``secret_value`` column. Every operator fingerprints
the value in the task that reads it, so no credential is shuffled, broadcast or stored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    struct,
    unix_micros,
    when,
)

from leaksift.functions.columns import fingerprint
from leaksift.operators.bloom import BloomFilter, required_blocks
from leaksift.operators.graph import shortest_hops
from leaksift.operators.literal_search import find_literals
from leaksift.operators.ordering import exact_median
from leaksift.operators.skew import join_per_key
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.storage import materialize

# Shorter values, such as PINs, match by chance and cause false positives.
MIN_SEARCHED_LENGTH = 9


def fingerprint_entries(vault: DataFrame, *columns: str) -> DataFrame:
    """Return the ``fingerprint`` and the given columns for each entry with a non-empty value."""
    return vault.filter(col("secret_value") != "").select(
        fingerprint("secret_value").alias("fingerprint"), *columns
    )


def values_to_redact(vault: DataFrame) -> DataFrame:
    """Return the whitespace-trimmed current and previous values that are long enough to search for."""
    values = vault.select(
        explode(array("secret_value", "previous_value")).alias("value")
    )
    trimmed = values.select(btrim("value", lit(" \t\n\x0b\x0c\r")).alias("value"))
    return trimmed.filter(length("value") >= MIN_SEARCHED_LENGTH)


def vault_value_search(
    df: DataFrame,
    text: Column | str,
    row_id: str,
    vault: DataFrame,
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Return one row per text and vault entry found in it, with ``detected`` set if the rules also match it."""
    occurrences = _with_detections(df, text, row_id, vault, {"detected": pack})
    return occurrences.join(
        fingerprint_entries(vault, "entry_id"), "fingerprint"
    ).select(row_id, "entry_id", "detected")


def detector_recall(
    df: DataFrame,
    text: Column | str,
    row_id: str,
    vault: DataFrame,
    packs: Mapping[str, RulePack],
) -> DataFrame:
    """Count the cases (``n_cases``) per credential ``kind`` and how many of them each pack detects in full.

    A case is a pair of an entry and a text that contains its value. Both sides are counted per value
    and then multiplied, so the pairs are never materialized.
    """
    per_value = (
        _with_detections(df, text, row_id, vault, packs)
        .groupBy("fingerprint")
        .agg(
            count("*").alias("n_cases"), *(count_if(name).alias(name) for name in packs)
        )
    )
    entries = (
        fingerprint_entries(vault, "kind")
        .groupBy("fingerprint", "kind")
        .agg(count("*").alias("n_entries"))
    )
    return (
        per_value.join(entries, "fingerprint")
        .groupBy("kind")
        .agg(
            *(
                F.sum(col(name) * col("n_entries")).alias(name)
                for name in ["n_cases", *packs]
            )
        )
    )


def vault_exposure(
    vault: DataFrame,
    occurrences: DataFrame,
    repos: DataFrame,
    counts: Mapping[str, str],
) -> DataFrame:
    """Count the rows per source that contain each entry's value, and flag entries found in a public repo.

    ``occurrences`` has ``source``, ``row_id``, ``repo_id`` and ``fingerprint``. ``counts`` maps each output
    column to its source. Occurrences are aggregated to one row per secret before the join with the vault.
    """
    exposure = (
        occurrences.groupBy("fingerprint", "source", "repo_id")
        .agg(count_distinct("row_id").alias("n_rows"))
        .join(
            repos.filter("is_public").select("repo_id", "is_public"), "repo_id", "left"
        )
        .groupBy("fingerprint")
        .agg(
            *(
                F.sum(when(col("source") == source, col("n_rows"))).alias(name)
                for name, source in counts.items()
            ),
            bool_or("is_public").alias("in_public_repo"),
        )
    )
    entries = vault.select(
        "entry_id", "team", fingerprint("secret_value").alias("fingerprint")
    )
    entry_exposure = join_per_key(entries, exposure, "fingerprint", "left").drop(
        "fingerprint"
    )
    return entry_exposure.fillna({**dict.fromkeys(counts, 0), "in_public_repo": False})


def revocation_lag(vault: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Count each team's leaked credentials by revocation status, with the median lag since the first leak.

    ``occurrences`` has ``fingerprint`` and ``seen_at``. A credential revoked at or before its first leak
    is harmless and excluded from the median. One seen only without a timestamp, such as in a file, is
    also excluded: it counts in ``n_leaked`` and in either ``n_unrevoked`` or ``n_revoked_undated``.
    """
    first_leaks = occurrences.groupBy("fingerprint").agg(
        F.min("seen_at").alias("leaked_at")
    )
    entries = fingerprint_entries(vault, "team", "revoked_at")
    lag_seconds = (unix_micros("revoked_at") - unix_micros("leaked_at")) / 1e6
    leaks = join_per_key(entries, first_leaks, "fingerprint")
    lags = materialize(
        leaks.select(
            "team",
            isnotnull("revoked_at").alias("is_revoked"),
            lag_seconds.alias("lag"),
        )
    )
    lag = col("lag")
    is_revoked = col("is_revoked")
    counts = lags.groupBy("team").agg(
        count("*").alias("n_leaked"),
        count_if(~is_revoked).alias("n_unrevoked"),
        count_if(lag <= 0).alias("n_revoked_before"),
        count_if(lag > 0).alias("n_revoked_after"),
        count_if(is_revoked & lag.isNull()).alias("n_revoked_undated"),
    )
    medians = exact_median(lags.filter(lag > 0), ["team"], "lag").toDF(
        "owner", "n_values", "median_lag_seconds"
    )
    return counts.join(medians, col("team").eqNullSafe(col("owner")), "left").drop(
        "owner", "n_values"
    )


def blast_radius(
    occurrences: DataFrame, vault: DataFrame, repos: DataFrame
) -> DataFrame:
    """Return the repos reachable from a public repo through leaked, unrevoked credentials.

    A repo reaches another if it contains (``occurrences``: ``repo_id``, ``fingerprint``) a credential that
    grants access to it. Credentials are never used to authenticate. They are separate nodes in the graph,
    so one that appears in n repos and grants access to m repos creates n + m edges rather than n * m.
    """
    active_entries = fingerprint_entries(
        vault.filter(col("revoked_at").isNull()), "grants_repo_id"
    )
    grants = active_entries.toDF("fingerprint", "repo_id").dropna()
    leaks = materialize(
        occurrences.select("repo_id", "fingerprint")
        .distinct()
        .join(grants, "fingerprint", "semi")
    )
    public_repos = repos.filter("is_public").select("repo_id")

    repo_node = col("repo_id").cast("string")
    edges = (
        leaks.select(repo_node, "fingerprint")
        .union(grants.select("fingerprint", repo_node))
        .toDF("via", "node")
    )
    reachable = shortest_hops(edges, public_repos.select(repo_node.alias("node")))

    # Each repo-to-repo hop is two edges: repo -> credential -> the repo it grants access to.
    path = expr(
        "named_struct('hops', cast(hops / 2 + 1 AS int), 'via_repo_id', repo_id)"
    )
    shortest = (
        leaks.join(reachable, repo_node == col("node"))
        .groupBy("fingerprint")
        .agg(F.min(path).alias("way_in"))
    )
    credential_paths = join_per_key(grants, shortest, "fingerprint").select(
        "repo_id", "way_in.*"
    )
    access_paths = credential_paths.unionByName(
        public_repos.withColumn("hops", lit(0)), allowMissingColumns=True
    )
    best_path = F.min(struct("hops", "via_repo_id")).alias("best")
    return access_paths.groupBy("repo_id").agg(best_path).select("repo_id", "best.*")


def write_bloom_filter(vault: DataFrame, path: str) -> None:
    """Write a Bloom filter of the vault's fingerprints, which scanners can use instead of the vault."""
    fingerprints = fingerprint_entries(vault)
    BloomFilter.build(
        fingerprints, "fingerprint", required_blocks(fingerprints.count())
    ).save(path)


def screen_with_bloom_filter(secrets: DataFrame, path: str) -> DataFrame:
    """Add ``maybe_ours`` by probing the saved Bloom filter with ``fingerprint``. There are no false negatives."""
    return BloomFilter.load(secrets.sparkSession, path).probe(
        secrets, "fingerprint", "maybe_ours"
    )


def _with_detections(
    df: DataFrame,
    text: Column | str,
    row_id: str,
    vault: DataFrame,
    packs: Mapping[str, RulePack],
) -> DataFrame:
    """Return one row per text and vault value in it, with a flag per pack for whether it detects that exact value."""
    searchable_entries = vault.filter(length("secret_value") >= MIN_SEARCHED_LENGTH)
    return find_literals(df, text, [row_id], searchable_entries, "secret_value", packs)
