"""Tests that token counts and chunked encodings match the tokenizer libraries' output for whole texts."""

import random
import sys
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from leaksift.llm import jobs
from leaksift.llm.encoders import load_encoder
from leaksift.llm.token_counts import (
    count_tokens,
    encode_in_chunks,
    materialise_with_text_no,
)
from leaksift.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)
from tests.llm.tokenizing import (
    BYTES,
    PIECES,
    WORDS,
    generate_edge_case_texts,
    encoder,
    encode_with_library,
)
from tests.support.frames import assert_rows_equal, rows, create_text_df


def encode_chunked(spark, name, texts, chunk_bytes):
    """Encode texts in chunks and return the concatenated token IDs and chunk count for each text."""
    model = encoder(name)
    normalised_text = concat(lit(model.prefix), model.normalised(col("text")))
    materialised_df, _ = materialise_with_text_no(
        create_text_df(spark, texts).withColumn("text", normalised_text)
    )
    chunks_df = encode_in_chunks(
        materialised_df, [model], chunk_bytes, overlap_bytes=0
    ).join(materialised_df, "text_no")
    chunks_by_text = groupby(
        sorted(rows(chunks_df.selectExpr("id", "chunk_no", "runs[0].ids"))),
        lambda chunk: chunk[0],
    )
    chunk_token_ids = [
        [ids for _, _, ids in text_chunks] for _, text_chunks in chunks_by_text
    ]
    return [sum(ids, []) for ids in chunk_token_ids], list(map(len, chunk_token_ids))


@pytest.mark.parametrize("name", [BYTES, PIECES, WORDS])
def test_counts_match_library_on_edge_case_rows(spark, name):
    records = [
        (i % 7 or None, text, "s")
        for i, text in enumerate([*EDGE_CASE_TEXTS, *generate_edge_case_texts(120)])
    ]
    records += records[-3:] + records[:3]
    docs = add_conflicting_columns(
        create_documents_df(spark, records), "n_bytes", "text_no"
    )
    counts_df = count_tokens(docs, encoder(name), chunk_bytes=701)
    expected = [
        (i, len((text or "").encode()), len(encode_with_library(name, text or "")))
        for i, text, _ in records
    ]
    assert_rows_equal(counts_df, expected)
    assert encoder(name).is_local == (name != WORDS)


@pytest.mark.parametrize("name", [BYTES, PIECES])
def test_chunked_encoding_matches_whole_text_encoding(spark, name):
    texts = generate_edge_case_texts(60, seed=1)
    ids, _ = encode_chunked(spark, name, texts, chunk_bytes=37)
    assert ids == [encode_with_library(name, text) for text in texts]


def test_overlap_grows_only_for_text_with_mismatched_chunks(spark):
    texts = ["plain words here " * 1200, "x" + "=" * 3000 + " and plain words" * 1100]
    ids, n_chunks = encode_chunked(spark, BYTES, texts, chunk_bytes=1001)
    assert ids == [encode_with_library(BYTES, text) for text in texts]
    assert n_chunks[0] == 21 and 1 < n_chunks[1] < 21


@pytest.mark.parametrize("name", [BYTES, PIECES])
def test_unicode_characters_round_trip_through_tokens(name):
    model = encoder(name)
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1, 17)]
    text = "".join(
        chr(code_point) for code_point in code_points if code_point != 0x2581
    )
    assert (
        b"".join(
            model.spellings.take(model.encode(pa.array([text])).flatten()).to_pylist()
        )
        == text.encode()
    )


def test_multi_megabyte_text_and_invalid_utf8(spark):
    large_text = " ".join(generate_edge_case_texts(300, seed=2)[:301]) * 10
    docs = create_text_df(spark, [large_text]).union(
        spark.sql("SELECT 1L, string(X'61FF62')")
    )
    expected = [
        (0, len(large_text.encode()), len(encode_with_library(PIECES, large_text))),
        (1, 3, len(encode_with_library(PIECES, "a\ufffdb"))),
    ]
    assert len(large_text) > 2_000_000
    assert_rows_equal(count_tokens(docs, encoder(PIECES), doc_id="id"), expected)


def test_empty_input_and_unsupported_tokenizer_format(spark):
    counts_df = count_tokens(create_documents_df(spark, []), encoder(PIECES))
    assert (
        counts_df.columns == ["doc_id", "n_bytes", "n_tokens"] and rows(counts_df) == []
    )
    with pytest.raises(ValueError, match="neither"):
        load_encoder("ranks.tiktoken")


def test_job_counts_tokens_for_every_document(spark, data_dir):
    docs = rows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    sizes = [
        (i, len(text.encode()), len(encode_with_library(PIECES, text)))
        for i, text in docs
    ]
    assert_rows_equal(
        jobs.token_counts(spark, data_dir), [(*size, size[2] > 4096) for size in sizes]
    )


def test_single_task_writes_chunks_in_small_row_groups(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    words = [
        word.decode()
        for word in encoder(BYTES).spellings.to_pylist()
        if word[:1] == b" " and word[1:].isalpha()
    ]
    long_texts_df = create_text_df(
        session, ["".join(rng.choices(words, k=100_000)) for _ in range(30)]
    )
    chunks_df = encode_in_chunks(
        materialise_with_text_no(long_texts_df)[0], [encoder(BYTES)], 32 << 10, 512
    )
    footers = [pq.read_metadata(path) for path in chunks_df.inputFiles()]
    row_group_sizes = [
        footer.row_group(i).total_byte_size
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert max(row_group_sizes) < 3 << 20 < 5 << 20 < sum(row_group_sizes)
