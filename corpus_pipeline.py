"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a session, the previous stage's output, and the table directory.
All but the last return exactly the columns of ``documents``; any other column is dropped. See the
operators' docstrings for how null, empty and duplicate rows are handled. Every stage processes the
full text regardless of length, and empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from leaksift.llm.decontamination import drop_contaminated
from leaksift.llm.jobs import plan_standard_mix, read_benchmark_windows
from leaksift.llm.line_dedup import remove_boilerplate
from leaksift.llm.mixing import apply_mix
from leaksift.llm.quality import drop_low_quality, fit_quality_model
from leaksift.llm.rows import WORD
from leaksift.llm.simhash import drop_near_duplicates
from leaksift.session import set_default_batch_size
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import materialize, store
from leaksift.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents, then drop those it rejects and those with no words.

    Long texts are scored on all their words and are never truncated.
    """
    return drop_low_quality(_select_document_columns(docs), fit_quality_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by distinct texts across many sources, and drop boilerplate-only documents.

    Duplicates of a text are left intact so the next stage can keep one of them. Long texts are processed in full.
    """
    cleaned_df = remove_boilerplate(_select_document_columns(docs), spare_copies=True)
    return _recompute_n_chars(
        cleaned_df.filter((col("n_removed") == 0) | col("text").rlike(WORD))
    ).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the lowest document id per group. SimHash is computed over the full text."""
    return drop_near_duplicates(
        _select_document_columns(docs), max_distance=3, shingle_words=3
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, regardless of length."""
    return drop_contaminated(
        _select_document_columns(docs), read_benchmark_windows(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard mix, returning one row per document and ``epoch`` with the number of words ``taken``.

    Only the text that crosses a source's budget is truncated; the others are kept in full.
    """
    return _recompute_n_chars(
        apply_mix(plan_standard_mix(_select_document_columns(docs)))
    ).select(*COLUMNS, "epoch", "taken")


STAGES = [
    ("quality_classifier", keep_good_prose),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared folder as Parquet and read back.

    A stage's output is deleted once the next is written, so at most two copies of the corpus exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = store(
                    stage(spark, docs, sf_dir),
                    cleanup_stack.enter_context(scratch_folder(spark, name)),
                )
        return materialize(last_stage(spark, docs, sf_dir))


def _select_document_columns(docs: DataFrame) -> DataFrame:
    set_default_batch_size(docs.sparkSession)
    return docs.select(*COLUMNS)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
