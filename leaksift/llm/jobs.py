"""Ready-made jobs that apply the corpus operators to the tables in a folder."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, when

from leaksift.llm.alignment import align_tokens, count_links, score_links
from leaksift.llm.decontamination import benchmark_windows, find_contamination
from leaksift.llm.encoders import Encoder, load_encoder
from leaksift.llm.line_dedup import remove_boilerplate
from leaksift.llm.mixing import cyclic_weights, plan_mix
from leaksift.llm.pseudonyms import pseudonymise
from leaksift.llm.quality import fit_quality_model, score_quality
from leaksift.llm.simhash import near_duplicate_groups
from leaksift.llm.spelling_variants import (
    count_words,
    group_spelling_variants,
    letter_runs,
)
from leaksift.llm.token_counts import count_tokens
from leaksift.llm.toxicity import fit_toxicity_model, score_toxicity
from leaksift.llm.warc import list_captures, read_warc, write_warc
from leaksift.session import set_default_batch_size
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import materialize_wide
from leaksift.sources.tables import read_table, table_path

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.leaksift.pseudonym.secret"

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on weak labels, and flag whether to keep it."""
    docs = _read_input_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    planned = plan_standard_mix(_read_input_table(spark, data_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources from every document."""
    return remove_boilerplate(_read_input_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. The labels of a fifth of the ids are held out for evaluation."""
    docs = _read_input_table(spark, data_dir, "documents")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    score = col("toxicity")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with pseudonyms.

    The key is read from the session's :data:`PSEUDONYM_KEY_SETTING`. If it is unset, the job warns and falls
    back to a public key, which is fine for a trial run but lets anyone reverse the pseudonyms.
    """
    if not (key := spark.conf.get(PSEUDONYM_KEY_SETTING, None)):
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    pseudonymised = pseudonymise(
        _read_input_table(spark, data_dir, "documents"), key or "public trial key"
    )
    return pseudonymised.select("doc_id", "text", "n_replaced", "spans")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_input_table(spark, data_dir, "documents"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    contamination = find_contamination(
        _read_input_table(spark, data_dir, "documents"),
        read_benchmark_windows(spark, data_dir),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write every page to WARC archives, read them back, and list their captures.

    The archives are written to the new folder ``archive_dir``. If it is omitted, they are deleted after listing.
    """
    with scratch_folder(spark, "archives") as scratch:
        write_warc(_read_input_table(spark, data_dir, "pages"), archive_dir or scratch)
        return list_captures(read_warc(spark, archive_dir or scratch))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed :data:`CONTEXT_TOKENS`."""
    counts = count_tokens(
        _read_input_table(spark, data_dir, "documents"),
        _load_named_encoder(PIECE_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    a, b = (
        _load_named_encoder(name, tokenizer_dir, plain_specials=True)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    aligned = align_tokens(_read_input_table(spark, data_dir, "documents"), a, b)
    sizes = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    digest = (
        when(col("groups") != "", sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    size_cols = (
        size(array_col).cast("long").alias(name) for name, array_col in sizes.items()
    )
    materialized = materialize_wide(
        aligned.select("doc_id", "a_packed", "b_packed", *size_cols, digest)
    )
    scored = score_links(materialized, count_links(materialized, a, b), a, b)
    return scored.select(
        "doc_id", *sizes, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every long word that occurs at least twice in the documents to its canonical spelling."""
    return group_spelling_variants(
        count_words(letter_runs(_read_input_table(spark, data_dir, "documents")))
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 3, 1 and 2 and at most two epochs."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), total_share=1.5, max_epochs=2)


def read_benchmark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark_windows(spark.read.parquet(table_path(data_dir, "benchmark")))


def _read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    set_default_batch_size(spark)
    return read_table(spark, data_dir, name)


def _load_named_encoder(
    name: str, folder: str | None, plain_specials: bool = False
) -> Encoder:
    """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_encoder(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name), plain_specials
    )
