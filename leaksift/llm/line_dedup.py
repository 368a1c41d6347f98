"""Remove boilerplate: lines that occur on many distinct sites.

A line's distinct site count is estimated with a HyperLogLog sketch, which tasks merge in constant space
however common the line is. Only lines whose estimate is too close to the threshold are counted exactly.
Lines are compared by a 64-bit hash, after trimming leading and trailing whitespace.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from leaksift.llm.rows import (
    WHITE_SPACE,
    column,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from leaksift.operators.rows import compute_once
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import materialize, store

MIN_SITES = 10

_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = 12,
    max_broadcast_lines: int = 10_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every text.

    All rows are kept. ``n_lines`` (before removal) and ``n_removed`` are added, replacing columns of those names.
    Lines are split on line feeds. Retained lines keep their order and content, and blank lines are never removed. An
    all-boilerplate text becomes empty; null stays null, with zero lines. Repeats within one site, including
    duplicate rows, do not increase a line's site count. Nor does a null site, though its texts are still
    cleaned. Ids may be null or duplicated. Texts and lines are never truncated, and empty input gives empty output.

    An article republished in full by ``min_sites`` sites would lose every line. With ``spare_copies``, a line is
    removed only if it also occurs in that many distinct texts, leaving exact copies to document deduplication.

    Up to ``max_broadcast_lines`` boilerplate hashes are broadcast, at eight bytes each, and the texts are
    cleaned without a shuffle. Above that limit, the result is the same but the texts are shuffled once.
    """
    distinct_cols = (
        {"site": site, "whole_text": text} if spare_copies else {"site": site}
    )
    origin = struct(
        *(
            xxhash64(column(input_col)).alias(name)
            for name, input_col in distinct_cols.items()
        )
    )
    occurrences = explode_line_hashes(
        docs.filter(column(site).isNotNull()), text, origin, "place"
    ).select("line_hash", "place.*")
    with scratch_folder(docs.sparkSession, "lines") as folder:
        boilerplate = find_boilerplate_lines(
            store(occurrences, folder), min_sites, sketch_bits, list(distinct_cols)
        )
    removal_col = unique_column_name(docs, "removal")
    if boilerplate.count() <= max_broadcast_lines:
        marked = _mark_by_broadcast(
            docs, boilerplate.select("line_hash"), text, removal_col
        )
    else:
        marked = _mark_by_join(docs, boilerplate, doc_id, text, removal_col)
    removed_indices = coalesce(col(removal_col), array())

    def drop_marked_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), removed_indices
        )
        return struct(
            array_join(transform(retained_indices, lambda i: lines[i]), "\n").alias(
                text
            ),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            array_size(removed_indices).cast("long").alias("n_removed"),
        )

    return with_struct_fields(
        marked, transform(array(split(column(text), "\n")), drop_marked_lines)[0]
    ).drop(removal_col)


def explode_line_hashes(
    docs: DataFrame, text: str, doc_key: Column, key_col: str
) -> DataFrame:
    """Return ``line_no`` and ``line_hash`` for every non-blank line, with its ``doc_key`` in column ``key_col``."""
    keyed = docs.select(
        compute_once(doc_key).alias(key_col), column(text).alias("text")
    )
    lines = keyed.select(
        key_col, posexplode(_line_hashes(col("text"))).alias("line_no", "line_hash")
    )
    return lines.filter(col("line_hash") != xxhash64(lit("")))


def find_boilerplate_lines(
    lines: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = 12,
    distinct_cols: Sequence[str] = ("site",),
) -> DataFrame:
    """Return each ``line_hash`` found on at least ``min_sites`` sites, with ``n_sites`` and an ``is_exact`` flag.

    A sketch has ``2 ** sketch_bits`` registers. Estimates within six standard errors plus one site of
    ``min_sites`` are replaced by exact counts. With several ``distinct_cols``, a line's ``n_sites``
    is the minimum of their distinct counts.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = 1 + min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    occurrences = lines.select("line_hash", *distinct_cols).dropna()
    estimates = array(
        *(
            hll_sketch_estimate(hll_sketch_agg(name, sketch_bits))
            for name in distinct_cols
        )
    )
    approx_counts = occurrences.groupBy("line_hash").agg(
        array_min(estimates).alias("n_sites")
    )
    candidates = materialize(approx_counts.filter(col("n_sites") >= min_sites - margin))

    is_above_margin = col("n_sites") > min_sites + margin
    borderline = occurrences.join(
        candidates.filter(~is_above_margin), "line_hash", "left_semi"
    )
    values = borderline.select(
        "line_hash", posexplode(array(*distinct_cols)).alias("column_no", "value")
    )
    # Deduplicating on a single struct lets Spark still split a skewed line hash in the upstream join.
    pairs = values.select(struct("*").alias("pair")).distinct().select("pair.*")
    counts = array(
        *(count_if(col("column_no") == i) for i in range(len(distinct_cols)))
    )
    exact_counts = pairs.groupBy("line_hash").agg(array_min(counts).alias("n_sites"))
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return materialize(
        candidates.filter(is_above_margin)
        .withColumn("is_exact", lit(False))
        .unionByName(confirmed)
    )


def _line_hashes(text: Column) -> Column:
    return transform(
        split(text, "\n"), lambda line: xxhash64(btrim(line, lit(WHITE_SPACE)))
    )


def _mark_by_broadcast(
    docs: DataFrame, boilerplate: DataFrame, text: str, output_col: str
) -> DataFrame:
    """Add the indices of each text's boilerplate lines, looked up in a broadcast array of hashes."""
    lookup = docs.sparkSession.sparkContext.broadcast(
        np.sort(boilerplate.toArrow()["line_hash"].to_numpy())
    )

    @arrow_udf("array<int>")
    def find_boilerplate_indices(hashes: pa.Array) -> pa.Array:
        flat = hashes.flatten().to_numpy()
        bounds = hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
        hits = np.flatnonzero(
            np.searchsorted(lookup.value, flat)
            < np.searchsorted(lookup.value, flat, side="right")
        )
        offsets = np.searchsorted(hits, bounds).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, (hits - np.repeat(bounds[:-1], np.diff(offsets))).astype(np.int32)
        )

    hashed = docs.select(
        "*",
        compute_once(_line_hashes(coalesce(column(text), lit("")))).alias(output_col),
    )
    return hashed.withColumn(output_col, find_boilerplate_indices(output_col))


def _mark_by_join(
    docs: DataFrame, boilerplate: DataFrame, doc_id: str, text: str, output_col: str
) -> DataFrame:
    """Add the indices of each text's boilerplate lines (null if none) by joining on line hash, then on row key."""
    matched_lines = explode_line_hashes(docs, text, row_key(doc_id, text), "row").join(
        boilerplate, "line_hash", "left_semi"
    )
    removals = (
        matched_lines.groupBy("row")
        .agg(collect_set("line_no").alias("line_nos"))
        .select(struct("*").alias(output_col))
    )
    marked = docs.join(
        materialize(removals), row_key(doc_id, text) == col(output_col).row, "left"
    )
    return marked.withColumn(output_col, col(output_col).line_nos)
