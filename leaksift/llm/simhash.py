"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so exact duplicates add no further cost. Distinct fingerprints are
bucketed by the fuzzy keys of :mod:`leaksift.llm.golay`, and Hamming distances are verified within each bucket.
Oversized buckets are split without losing an edge, and each task emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lower,
    lpad,
    struct,
)

from leaksift.llm.golay import MAX_ERRORS, fuzzy_keys
from leaksift.llm.rows import column, to_udf_bytes, row_key, unique_column_name
from leaksift.operators.graph import connected_components, local_components
from leaksift.operators.skew import join_per_key
from leaksift.sources.folders import intermediate_folder, scratch_folder
from leaksift.sources.storage import materialize, store, store_observed

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a bigint.

    The text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 of
    more than half of the shingles, counting duplicates. A text shorter than a shingle is treated as one
    shingle. Null, empty and blank texts have fingerprint 0.
    """

    def compute_fingerprint(text_bytes: bytes | None) -> int:
        words = (text_bytes or b"").lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)),
            np.uint64,
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py()) for text in texts], pa.int64()
        )

    return fingerprints(to_udf_bytes(text))


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    max_bucket_size: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` as 16 hex digits, and ``component_id``, the minimum id in its group.

    A group is a connected component of the graph that links fingerprints within Hamming distance
    ``max_distance``. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if every id in
    the group is null. Long texts are not truncated, and empty input gives empty output. Other columns
    are ignored. For ``max_bucket_size`` see :func:`link_fingerprints`.
    """
    grouped_df = _group_near_duplicates(
        docs, max_distance, shingle_words, max_bucket_size, doc_id, text
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped_df.select(
        col("row.id").alias(doc_id),
        fingerprint_hex.alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    max_bucket_size: int = 1024,
    max_broadcast_rows: int = 2_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, leaving the columns unchanged.

    The row with the minimum id is kept, with nulls last. Ties are broken by text hash, then arbitrarily
    among rows with the same id and text. The keys of the duplicates are broadcast if there are at most
    ``max_broadcast_rows`` of them; otherwise the texts are shuffled once.
    """
    grouped_df = _group_near_duplicates(
        docs, max_distance, shingle_words, max_bucket_size, doc_id, text
    )
    row_counts_df = grouped_df.groupBy(
        "row", (col("row") == col("first.row")).alias("is_first")
    ).count()
    folder = intermediate_folder(docs.sparkSession, "surplus")
    duplicates_df, metrics = store_observed(
        row_counts_df.filter("NOT is_first OR count > 1"),
        folder,
        n_rows=F.count("*"),
        has_first=bool_or("is_first"),
    )
    key_col = unique_column_name(docs, "row")

    def join_on_row_key(right_df: DataFrame, how: str) -> DataFrame:
        keys_df = right_df.select(col("row").alias(key_col))
        keys_df = (
            broadcast(keys_df) if metrics["n_rows"] <= max_broadcast_rows else keys_df
        )
        return docs.join(keys_df, row_key(doc_id, text) == col(key_col), how)

    unique_df = join_on_row_key(duplicates_df, "left_anti")
    if not metrics["has_first"]:
        return unique_df
    canonical_copies_df = join_on_row_key(
        duplicates_df.filter("is_first"), "left_semi"
    ).withColumn(key_col, row_key(doc_id, text))
    return unique_df.union(canonical_copies_df.dropDuplicates([key_col]).drop(key_col))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values with the same connectivity as all pairs within ``max_distance``.

    Pairwise comparison is limited to buckets of at most ``max_bucket_size`` fingerprints. In a larger bucket, the
    varying bits are assigned round-robin to ``max_distance + 1`` groups. Matching fingerprints agree on at least
    one group, so the bucket is split by each group separately. ``max_bucket_size`` thus never changes the result.
    """
    if not 0 <= max_distance <= MAX_ERRORS or max_bucket_size < 2 ** (MAX_ERRORS + 1):
        raise ValueError(
            f"max_distance must be 0 to {MAX_ERRORS}, and max_bucket {2 ** (MAX_ERRORS + 1)} or more"
        )
    spark = fingerprints.sparkSession
    bucketed_df = fuzzy_keys(fingerprints)
    within_limit_df = bucketed_df.limit(0)
    with scratch_folder(spark, "buckets") as folder:
        for level in count():
            varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
            bucket_stats_df = bucketed_df.groupBy("key").agg(
                F.count("*").alias("size"), varying_bits.alias("varying")
            )
            masks = _round_robin_bit_masks(max_distance + 1).alias("masks")
            hot_keys_df = bucket_stats_df.filter(col("size") > max_bucket_size).select(
                "key", masks
            )
            hot_keys_df, metrics = store_observed(
                hot_keys_df, f"{folder}/crowded-{level}", n_keys=F.count("*")
            )
            if not metrics["n_keys"]:
                return materialize(
                    _verified_links(
                        within_limit_df.unionByName(bucketed_df), max_distance
                    )
                )
            within_limit_df = within_limit_df.unionByName(
                bucketed_df.join(hot_keys_df, "key", "left_anti")
            )
            exploded_df = bucketed_df.join(hot_keys_df, "key").select(
                "*", explode("masks").alias("mask")
            )
            rekeyed_df = exploded_df.selectExpr(
                "fingerprint", "xxhash64(key, mask, fingerprint & mask) AS key"
            )
            bucketed_df = store(rekeyed_df, f"{folder}/members-{level}")


def _group_near_duplicates(
    docs: DataFrame,
    max_distance: int,
    shingle_words: int,
    max_bucket_size: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return each ``row`` key with its ``fingerprint``, its group's canonical row (``first``), and that row's id."""
    fingerprint = simhash(column(text), shingle_words)
    rows_df = materialize(
        docs.select(
            row_key(doc_id, text).alias("row"), fingerprint.alias("fingerprint")
        )
    )
    sort_key = struct(isnull("row.id").alias("has_no_id"), "row")
    fingerprints_df = materialize(
        rows_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance, max_bucket_size)
    )
    assignments_df = fingerprints_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    assignments_df = materialize(
        assignments_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_df = assignments_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    canonical_lookup_df = join_per_key(
        assignments_df.drop("first"), canonical_df, "component"
    )
    return rows_df.join(canonical_lookup_df, "fingerprint").withColumn(
        "component_id", col("first.row.id")
    )


def _round_robin_bit_masks(n_groups: int) -> Column:
    """Distribute the set bits of ``varying`` round-robin across an array of ``n_groups`` masks."""
    bits = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (varying & bit) != 0)"
    group_bits = f"filter({bits}, (bit, turn) -> turn % {n_groups} = group)"
    return expr(
        f"transform(sequence(0, {n_groups - 1}), group -> reduce({group_bits}, 0L, (mask, bit) -> mask | bit))"
    )


def _verified_links(bucketed_df: DataFrame, max_distance: int) -> DataFrame:
    """Self-join the fingerprints on ``key``, and reduce the pairs within ``max_distance`` to a spanning forest."""

    def link_within_buckets(
        keys: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        matched_pairs = [np.empty((2, 0), np.int64)]
        left_idx = np.arange(len(keys))
        for offset in count(1):
            left_idx = left_idx[left_idx + offset < len(keys)]
            left_idx = left_idx[keys[left_idx] == keys[left_idx + offset]]
            if not len(left_idx):
                return local_components(*np.concatenate(matched_pairs, axis=1))
            pairs = np.stack([fingerprints[left_idx], fingerprints[left_idx + offset]])
            matched_pairs.append(
                pairs[
                    :,
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= max_distance,
                ]
            )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_bucket = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate(
                [
                    last_bucket,
                    [batch["key"].to_numpy(), batch["fingerprint"].to_numpy()],
                ],
                axis=1,
            )
            complete_buckets, last_bucket = np.split(
                rows, np.searchsorted(rows[0], rows[0, -1:]), axis=1
            )
            yield link_within_buckets(*complete_buckets)
        yield link_within_buckets(*last_bucket)

    return (
        bucketed_df.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(link_partition, "node long, parent long")
    )
