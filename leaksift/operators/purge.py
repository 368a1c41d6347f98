"""Mask every known secret in every text, regardless of where or when it was detected.

Plain redaction masks a secret only in the text where a rule matched it. Here secrets from any table are
searched for in all tables. They are hashed in the task that detects them, so no plaintext list is created.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from leaksift.functions import findings, masking, matching
from leaksift.functions.sqltext import apply, count_up_to, let
from leaksift.functions.text_fields import TextFields
from leaksift.operators.bloom import bloom_join
from leaksift.operators.literal_search import literal_occurrences
from leaksift.operators.rows import TEXT, compute_once, prefilter_rows
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.folders import intermediate_folder
from leaksift.sources.storage import store, store_observed

# Broadcast a table's spans up to this limit, so the table is rewritten in one pass without shuffling any text.
MAX_BROADCAST_SPANS = 500_000


class TextTable(NamedTuple):
    """A table with its bigint row id column and text fields. Rows that share an id must be exact duplicates.

    Set ``has_copies`` to false if ids are unique, to skip the shuffle that deduplicates the changed texts.
    """

    rows: DataFrame
    row_id: str
    fields: TextFields
    has_copies: bool = True


def purge_known_secrets(
    tables: Mapping[str, TextTable],
    known_secrets_df: DataFrame,
    path: str,
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Write a copy of each table under ``path`` with all known secrets masked.

    Known secrets are the values in the single column of ``known_secrets_df``, plus everything ``pack`` matches
    in any text of any table. Every literal occurrence is masked, even inside a word, and overlaps are merged.
    All rows and other fields are preserved. The result has one row per changed text: its ``source``, ``row_id``
    and ``field``, the ``scrubbed`` text as written, and ``n_spans``.
    """
    texts_df = _union_texts(tables)
    detected_secret = explode(
        expr(findings.distinct_secrets(matching.matches(TEXT, pack.rules)))
    ).alias("secret")
    secrets_df = (
        prefilter_rows(texts_df, "text", [], pack.rules)
        .select(detected_secret)
        .union(known_secrets_df)
    )
    keys = ["source", "row_id", "text_no"]
    with literal_occurrences(
        texts_df, "text", keys, secrets_df, "secret"
    ) as occurrences_df:
        spans_df = occurrences_df.groupBy(*keys).agg(
            collect_set(struct("start", "stop")).alias("spans")
        )
        spans_df, span_counts = store_observed(
            spans_df.withColumn("spans", apply(masking.merged_spans, "spans")),
            intermediate_folder(texts_df.sparkSession, "spans"),
            **{
                name: F.sum(when(col("source") == name, size("spans")))
                for name in tables
            },
        )

    def write_scrubbed_table(name: str, table: TextTable) -> DataFrame:
        table_spans_df = spans_df.filter(col("source") == name)
        n_spans = span_counts[name] or 0
        scrubbed_table = table._replace(
            rows=store(_scrub_table(table, table_spans_df, n_spans), f"{path}/{name}")
        )
        text_key = struct("row_id", "text_no").alias("text_key")
        counts_df = table_spans_df.select(
            text_key, size("spans").cast("bigint").alias("n_spans")
        )
        changed_df = _join_spans(
            _union_texts({name: scrubbed_table}).select("*", text_key),
            counts_df,
            "text_key",
            n_spans,
            "inner",
        )
        report_df = changed_df.select(
            "source", "row_id", "field", col("text").alias("scrubbed"), "n_spans"
        )
        return report_df.distinct() if table.has_copies else report_df

    return reduce(
        DataFrame.union,
        [write_scrubbed_table(name, table) for name, table in tables.items()],
    )


def _join_spans(
    df: DataFrame, spans_df: DataFrame, join_key: str, n_spans: int, how: str
) -> DataFrame:
    if n_spans <= MAX_BROADCAST_SPANS:
        return df.join(broadcast(spans_df), join_key, how)
    return bloom_join(df, spans_df, join_key, n_spans, keep_others=how == "left")


def _union_texts(tables: Mapping[str, TextTable]) -> DataFrame:
    def explode_texts(name: str, table: TextTable) -> DataFrame:
        indexed_texts = posexplode(table.fields.gathered()).alias("text_no", "text")
        texts_df = table.rows.select(
            lit(name).alias("source"), col(table.row_id).alias("row_id"), indexed_texts
        )
        return texts_df.withColumn("field", table.fields.name_of(col("text_no")))

    return reduce(
        DataFrame.union, (explode_texts(name, table) for name, table in tables.items())
    )


def _scrub_table(table: TextTable, spans_df: DataFrame, n_spans: int) -> DataFrame:
    row_spans_df = spans_df.groupBy(col("row_id").alias(table.row_id)).agg(
        sort_array(collect_list(struct("text_no", "spans"))).alias("_marks")
    )
    joined_df = _join_spans(table.rows, row_spans_df, table.row_id, n_spans, "left")
    masked_df = joined_df.withColumn(
        "_texts", compute_once(_mask_texts(table.fields.gathered(), col("_marks")))
    )
    return masked_df.withColumns(table.fields.scattered(col("_texts"))).select(
        *table.rows.columns
    )


def _mask_texts(texts: Column, spans_by_text: Column) -> Column:
    def build_mask_sql(texts_sql: str, spans_sql: str, text_indices_sql: str) -> str:
        masked_text_sql = let(
            mark=f"get({spans_sql}, {count_up_to(text_indices_sql, 'post_no')} - 1)",
            result=f"IF(mark.text_no = post_no, {masking.mask_spans('post', 'mark.spans')}, post)",
        )
        return f"transform({texts_sql}, (post, post_no) -> {masked_text_sql})"

    return when(spans_by_text.isNull(), texts).otherwise(
        apply(build_mask_sql, texts, spans_by_text, spans_by_text["text_no"])
    )
