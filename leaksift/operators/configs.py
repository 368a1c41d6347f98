"""Track secrets through the change feed of a configuration store.

The operators expect the ``config_blobs`` schema. A configuration's changes are ordered by
``revision`` and then ``change_id``, regardless of arrival order. Deletions contain no secrets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    inline,
    min_by,
    struct,
    when,
)

from leaksift.functions.columns import secret_findings
from leaksift.functions.findings import BRIEF_FIELDS
from leaksift.operators.ordering import Ordered
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.keyed import KeyedTable

_CHANGE_ORDER = ("revision", "change_id")


def live_body() -> Column:
    """Return the body of a change, or null for a deletion."""
    return when(~col("is_deleted"), col("body"))


def current_changes(changes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return the latest change for each configuration across the new ``changes`` and previously ``stored`` ones.

    Unlike a window function, ``max`` uses partial aggregation, so a configuration with many
    revisions does not cause skew. It also makes replays and late-arriving changes safe.
    """
    payload_cols = [
        name for name in changes.columns if name not in ("config_id", *_CHANGE_ORDER)
    ]
    latest = F.max(struct(*_CHANGE_ORDER, *payload_cols)).alias("latest")
    all_changes_df = changes if stored is None else changes.unionByName(stored)
    return (
        all_changes_df.groupBy("config_id").agg(latest).select("config_id", "latest.*")
    )


def upsert_config_findings(
    table: KeyedTable, batch_df: DataFrame, pack: RulePack = BUILTIN
) -> DataFrame:
    """Upsert a batch of changes into a table keyed by ``config_id``, and return the current findings.

    Only the batch is scanned. The table also keeps rows for clean and deleted configurations, so a
    late-arriving older revision cannot restore stale findings. Bodies are not stored, and each batch
    writes only the rows for its own configurations.
    """
    findings = secret_findings(live_body(), pack, BRIEF_FIELDS).alias("findings")
    table.merge(batch_df.select("config_id", *_CHANGE_ORDER, findings), current_changes)
    return table.read().select("config_id", "change_id", "revision", inline("findings"))


def config_leak_spans(changes: DataFrame, pack: RulePack = BUILTIN) -> DataFrame:
    """Return one row per span of a configuration's consecutive changes containing a secret, with its closing change.

    Uses the gaps-and-islands technique: all changes are numbered in order, as are the changes containing
    each secret. The difference between the two numbers is constant within a span, so it serves as a grouping key.
    """
    secrets = array_distinct(
        secret_findings(live_body(), pack, ["fingerprint"])["fingerprint"]
    ).alias("secrets")
    scanned_df = changes.select(
        "config_id", *_CHANGE_ORDER, "changed_at", secrets
    ).distinct()
    history_df = (
        Ordered.by(scanned_df, "config_id", *_CHANGE_ORDER)
        .with_position("position")
        .rows
    )
    occurrences_df = history_df.withColumn("fingerprint", explode("secrets")).drop(
        "revision", "secrets"
    )
    spans_df = (
        Ordered.by(occurrences_df, "config_id", "fingerprint", "position")
        .with_position("holding_no")
        .rows.groupBy("config_id", "fingerprint", col("position") - col("holding_no"))
        .agg(
            min_by("change_id", "position").alias("opened_change_id"),
            min_by("changed_at", "position").alias("opened_at"),
            count("*").alias("n_changes"),
            (F.max("position") + 1).alias("position"),
        )
    )
    return spans_df.join(history_df, ["config_id", "position"], "left").select(
        "config_id",
        "fingerprint",
        "opened_change_id",
        col("change_id").alias("closed_change_id"),
        "n_changes",
        "opened_at",
        col("changed_at").alias("closed_at"),
    )
