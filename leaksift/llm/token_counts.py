"""Encode documents of any length and count their tokens, exactly matching whole-text tokenization.

Normal-sized texts are encoded without a shuffle. Very long texts are split into overlapping chunks, which are
distributed across the cluster and encoded with byte offsets. Tokens near a chunk boundary may be wrong, so
adjacent chunks are merged only at a token that both produced at the same offsets.

This merge is provably exact. A token sequence is the byte-pair encoding of its text if and only if every adjacent
token pair is the encoding of its own text (Berglund and van der Merwe, 2023), and after the merge every adjacent
pair comes from a single chunk's encoding. If two chunks disagree, which can happen deep inside a run of one
repeated character, the text is re-chunked with a larger overlap.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaksift.llm.encoders import Encoder, CachingWordEncoder
from leaksift.llm.rows import column, split_batches
from leaksift.operators.rows import compute_once
from leaksift.sources.storage import materialize_observed, materialize_wide

CHUNK_BYTES, OVERLAP_BYTES = 32 << 10, 512
# Splitting texts into words and encoding them uses many times the memory of the raw text.
TEXT_BYTES_PER_BATCH = 2 << 20

_WIDENING_FACTOR = 16
# One run per encoder: `first` and `next` are the offsets of the tokens covering the first byte of the chunk's
# range and the first byte after it. `ids` holds the token ids from `first` (inclusive) to `next` (exclusive).
_CHUNK_SCHEMA = "text_no long, chunk_no long, runs array<struct<first array<long>, next array<long>, ids array<int>>>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size) and ``n_tokens`` for each input row.

    Only texts larger than ``chunk_bytes`` are chunked and shuffled. ``chunk_bytes`` and ``overlap_bytes`` do not
    affect the counts. Chunk merges cannot be proven exact for a non-local tokenizer, so it always gets whole texts.

    Null text is treated as empty and has zero tokens. Ids may be null or duplicated, and duplicate rows are
    preserved. All other columns are dropped. Empty input gives empty output.
    """
    n_bytes = coalesce(octet_length(column(text)), lit(0)).cast("long")
    input_text = when(
        n_bytes > 0, concat(lit(encoder.prefix), encoder.normalised(column(text)))
    ).otherwise("")
    texts_df = docs.select(
        column(doc_id).alias("doc_id"),
        n_bytes.alias("n_bytes"),
        input_text.alias("text"),
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        caching_encoder = CachingWordEncoder([encoder])
        for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
            n_tokens = (
                caching_encoder.encode(batch["text"])[0]
                .value_lengths()
                .cast(pa.int64())
            )
            yield batch.drop_columns("text").append_column("n_tokens", n_tokens)

    schema = StructType(texts_df.drop("text").schema.fields[:]).add("n_tokens", "long")
    if not encoder.is_local:
        return texts_df.mapInArrow(count_batch_tokens, schema)
    is_long = col("n_bytes") > chunk_bytes
    short_counts_df = texts_df.where(~is_long).mapInArrow(count_batch_tokens, schema)
    long_texts_df, max_text_bytes = materialise_with_text_no(texts_df.where(is_long))
    if not max_text_bytes:
        return short_counts_df
    chunks_df = encode_in_chunks(long_texts_df, [encoder], chunk_bytes, overlap_bytes)
    long_counts_df = chunks_df.groupBy("text_no").agg(
        F.sum(size(col("runs")[0].ids)).alias("n_tokens")
    )
    return short_counts_df.union(
        long_texts_df.join(long_counts_df, "text_no").select(*short_counts_df.columns)
    )


def materialise_with_text_no(texts: DataFrame) -> tuple[DataFrame, int]:
    """Materialise rows with a unique ``text_no``; return them and the maximum ``text`` size in bytes (0 if empty)."""
    numbered_df = texts.withColumn("text_no", monotonically_increasing_id())
    stored_df, metrics = materialize_observed(
        numbered_df, longest=F.max(octet_length("text"))
    )
    return stored_df, metrics["longest"] or 0


def encode_in_chunks(
    texts: DataFrame, encoders: Sequence[Encoder], chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Encode texts with local tokenizers, returning rows of ``text_no``, ``chunk_no`` and ``runs``.

    ``texts`` comes from :func:`materialise_with_text_no`. Each text's chunks are numbered from 0 and cover
    equal-sized byte ranges. For each encoder, ``runs`` holds the ``ids`` of the tokens that end in the range, with
    the first token's offsets in ``first``. Concatenating the ids in chunk order gives the whole text's encoding.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk must hold at least one byte")
    overlap_bytes = max(overlap_bytes, *(encoder.reach for encoder in encoders))
    prev_boundary = lag("runs.next").over(
        Window.partitionBy("text_no").orderBy("chunk_no")
    )
    valid_dfs = []
    while True:
        chunks_df = materialize_wide(
            _encode_chunks(texts, encoders, chunk_bytes, overlap_bytes)
        )
        checks_df = chunks_df.select(
            "text_no", (prev_boundary != col("runs.first")).alias("is_torn")
        )
        retry_df, metrics = materialize_observed(
            checks_df.where("is_torn").select("text_no").distinct(), n=count("*")
        )
        if not metrics["n"]:
            return reduce(DataFrame.unionByName, valid_dfs, chunks_df)
        valid_dfs.append(chunks_df.join(retry_df, "text_no", "left_anti"))
        texts = texts.join(retry_df, "text_no", "left_semi")
        overlap_bytes *= _WIDENING_FACTOR
        chunk_bytes = max(chunk_bytes, 2 * overlap_bytes)


def _encode_chunks(
    texts: DataFrame, encoders: Sequence[Encoder], chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    utf8 = col("utf8")
    n_bytes = length("utf8").cast("long")

    def slice_chunk(start: Column) -> Column:
        offset = greatest(start - overlap_bytes, lit(0))
        stop = least(start + chunk_bytes + overlap_bytes, n_bytes)
        return struct(
            offset.alias("offset"),
            substring(utf8, offset + 1, stop - offset).alias("utf8"),
        )

    chunk_array = transform(
        sequence(lit(0).cast("long"), n_bytes - 1, lit(chunk_bytes)), slice_chunk
    )
    chunks_df = (
        texts.select("text_no", compute_once(col("text").cast("binary")).alias("utf8"))
        .select("text_no", posexplode(chunk_array).alias("chunk_no", "piece"))
        .select("text_no", "chunk_no", "piece.*")
        .repartition("text_no", "chunk_no")
    )
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caching_encoder = CachingWordEncoder(encoders)
        for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
            rows = list(map(_decode_chunk, batch.to_pylist()))
            encoded = caching_encoder.encode(pa.array([row["text"] for row in rows]))
            for row, *id_lists in zip(rows, *encoded):
                byte_range = (
                    row["chunk_no"] * chunk_bytes,
                    (row["chunk_no"] + 1) * chunk_bytes,
                )
                row["runs"] = [
                    _build_token_run(
                        ids.values.to_numpy(), encoder, row["offset"], byte_range
                    )
                    for ids, encoder in zip(id_lists, encoders)
                ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return chunks_df.mapInArrow(encode_batches, schema)


def _decode_chunk(chunk: dict) -> dict:
    """Decode a chunk, dropping any partial UTF-8 characters at its boundaries."""
    trimmed = chunk["utf8"].lstrip(_CONTINUATION_BYTES)
    return chunk | {
        "offset": chunk["offset"] + len(chunk["utf8"]) - len(trimmed),
        "text": trimmed.decode(errors="ignore"),
    }


def _build_token_run(
    ids: np.ndarray, encoder: Encoder, offset: int, byte_range: tuple[int, int]
) -> dict:
    token_offsets = np.cumsum(np.append(offset, encoder.n_bytes[ids]))
    start, stop = np.searchsorted(token_offsets, byte_range, side="right") - 1
    return {
        "first": token_offsets[start : start + 2],
        "next": token_offsets[stop : stop + 2],
        "ids": ids[start:stop],
    }
