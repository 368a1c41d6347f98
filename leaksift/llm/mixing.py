"""Mix sources to target weights with word-level precision.

Every document gets a pseudorandom hash key. Only keys and sizes, not texts, are range-sorted within their
source, so a huge source is spread over many tasks, and a distributed prefix sum finds the key at which
the source's budget is exhausted. This gives one cutoff per source, which is applied without shuffling the texts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from leaksift.llm.rows import column, unique_column_name, with_struct_fields, word_count
from leaksift.operators.ordering import Ordered
from leaksift.operators.rows import compute_once, local_table
from leaksift.operators.skew import join_per_key
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import materialize, store

# Adds ``weight`` to a table with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Above this many sources, texts are shuffle-joined to their cutoffs and Spark splits any skewed source.
_MAX_BROADCAST_SOURCES = 1_000_000
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights to sources by name. Unlisted sources are excluded from the mix."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rows = [
            {"name": name, "weight": float(weight)} for name, weight in weights.items()
        ]
        lookup = local_table(sources.sparkSession, rows, "name string, weight double")
        return sources.join(lookup, col("source").eqNullSafe(col("name")), "left").drop(
            "name"
        )

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = Ordered.by(
            sources.withColumn("unnamed", isnull("source")), "unnamed", "source"
        )
        weight = lit([float(weight) for weight in cycle])[
            (col("place") % len(cycle)).cast("int")
        ]
        return (
            ordered.with_position("place")
            .rows.withColumn("weight", weight)
            .drop("unnamed", "place")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and ``taken`` to every row, all as word counts.

    A budget of ``total_share`` times the corpus word count is split across sources by weight. Each target is capped
    at ``max_epochs`` times its source size, and the excess is redistributed by weight. A source is sampled in full
    epochs, then in key order up to its target rounded to a word, so one document may be truncated.
    ``taken`` includes repeats. The result is deterministic for the same rows and ``seed``, whatever their layout.

    Null and blank texts have size 0. Null is treated as a regular source. A null, zero or negative weight
    gives target 0. Ids may be null or duplicated: every row counts, and rows with the same id and text at the
    cutoff split the remaining words evenly, rounded down. A very long text is counted in full, and may be the one
    truncated. Empty input gives empty output. Existing columns with the output names are replaced.
    """
    if total_share < 0 or max_epochs < 0:
        raise ValueError("total_share and max_epochs must not be negative")
    unit_col = unique_column_name(docs, "own")
    cutoff_col = unique_column_name(docs, "cut")
    key = xxhash64(lit(seed), column(doc_id), column(text))
    unit = struct(
        column(source).alias("source"),
        key.alias("key"),
        word_count(column(text)).alias("size"),
    )
    sized = docs.select("*", compute_once(unit).alias(unit_col))

    with scratch_folder(docs.sparkSession, "mix") as folder:
        units = (
            sized.select(f"{unit_col}.*")
            .groupBy("source", "key")
            .agg(F.sum("size").alias("size"))
        )
        units = store(units, f"{folder}/units")
        sources = weight_fn(
            units.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = _allocate_targets(
            store(sources, f"{folder}/sources"), total_share, max_epochs
        )
        cutoffs = materialize(_cuts(units, targets)).select(
            struct("*").alias(cutoff_col)
        )
    if cutoffs.count() <= _MAX_BROADCAST_SOURCES:
        cutoffs = broadcast(cutoffs)

    row, cutoff = col(unit_col), col(cutoff_col)
    partial_size = expr(
        f"cast({unit_col}.size AS decimal(19)) * {cutoff_col}.words_at_cut DIV {cutoff_col}.size_at_cut"
    )
    last_epoch_words = (
        when(row.key < cutoff.key, row["size"])
        .when(row.key == cutoff.key, partial_size)
        .otherwise(0)
    )
    plan_cols = {
        "size": row["size"],
        "source_size": cutoff.source_size,
        "target": cutoff.target,
        "taken": cutoff.epochs * row["size"] + last_epoch_words,
    }
    return (
        sized.join(cutoffs, row.source.eqNullSafe(cutoff.source))
        .withColumns(plan_cols)
        .drop(unit_col, cutoff_col)
    )


def apply_mix(planned: DataFrame, text: str = "text") -> DataFrame:
    """Expand the output of :func:`plan_mix` into one row per document and ``epoch`` in which it is sampled.

    ``taken`` becomes the word count of that row, and a text at the cutoff is truncated to that many words.
    Documents with no sampled words, including empty ones, are dropped.
    """
    epoch_col = unique_column_name(planned, "epoch_no")
    epochs = explode(expr("sequence(0, int((taken - 1) DIV size))"))
    exploded = planned.filter("taken > 0").select("*", epochs.alias(epoch_col))
    n_words = least("size", col("taken") - col(epoch_col) * col("size"))
    sampled_text = when(
        n_words < col("size"), _truncate_to_words(column(text), n_words.cast("int"))
    ).otherwise(column(text))
    fields = struct(
        sampled_text.alias(text), col(epoch_col).alias("epoch"), n_words.alias("taken")
    )
    return with_struct_fields(exploded, fields).drop(epoch_col)


def _allocate_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``: its weight times a common rate, capped at its limit.

    Uses water-filling: capped sources leave more budget for the rest, raising the rate until no more are capped.
    """
    weight = greatest("weight", lit(0.0))
    limit = col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = weight * rate >= limit
        remaining_words = F.sum("source_size") * float(total_share) - F.sum(
            when(is_capped, limit).otherwise(0.0)
        )
        next_rate = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate * (1 + 1e-12):
            return sources.select(
                "source", "source_size", least(weight * rate, limit).alias("target")
            )
        rate = next_rate


def _cuts(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's number of full ``epochs`` and the cutoff ``key`` of its final, partial epoch."""
    prefix_sums = (
        Ordered.by(units, "source", "key").with_total_before("before", col("size")).rows
    )
    prefix_sums = prefix_sums.withColumn("group", struct("source")).drop("source")
    starts = prefix_sums.groupBy("group").agg(
        F.min("before").alias("start"), F.min("key").alias("first_key")
    )
    budgets = targets.selectExpr(
        "*",
        "struct(source) AS group",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )
    words_at_cut = col("start") + col("rest") - col("before")
    has_no_words = (col("source_size") == 0) & (col("key") == col("first_key"))
    return (
        join_per_key(prefix_sums, starts.join(budgets, "group"), "group")
        .filter(words_at_cut.between(0, col("size") - 1) | has_no_words)
        .withColumns(
            {"words_at_cut": words_at_cut, "size_at_cut": greatest("size", lit(1))}
        )
        .select(
            "source",
            "source_size",
            "target",
            "epochs",
            "key",
            "words_at_cut",
            "size_at_cut",
        )
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    return array_join(
        F.slice(split(text, _WORD_END_PATTERN, n_words + 1), 1, n_words), ""
    )
