"""Detect benchmark contamination in training documents using an Aho-Corasick automaton.

Texts are normalised into words: runs of ASCII letters, digits and non-ASCII characters, with only A-Z
lowercased. The automaton contains every sliding window (word n-gram) of the benchmark questions and
answers, with one symbol per distinct word. Each document is scanned once, without being shuffled,
and matches are mapped back to offsets in the original text.
"""

import math
import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leaksift.llm.rows import (
    column,
    to_udf_bytes,
    split_batches,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from leaksift.llm.word_automaton import BYTES_PER_WORD, WordAutomaton
from leaksift.operators.rows import compute_once
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import materialize, store_observed

# Fits about 1.5 million 13-word windows, or 50,000 benchmark items of typical length.
MAX_AUTOMATON_BYTES = 256 << 20

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_WORD_BYTE = np.array([bool(re.match(_WORD, chr(byte))) for byte in range(256)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SPANS_TYPE = "array<struct<first_word long, n_words long, start long, end long>>"
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    windows: DataFrame,
    min_hit_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Annotate each row with its overlap with :func:`benchmark_windows`, overwriting columns of the same name.

    ``n_words`` is the document's word count, and ``n_hit`` counts the words covered by any matched window.
    ``item_ids`` lists the distinct matched items, sorted as strings. ``spans`` lists the runs of matched
    words, with ``start`` and exclusive ``end`` as code point offsets into the original text. A document is
    ``contaminated`` if it has a match and at least ``min_hit_percent`` of its words are matched. Null and
    empty texts have no words and are clean; if ``windows`` is empty, every document is clean. Duplicate rows
    get identical results, and ids may be null or duplicated. Texts are never truncated, and empty input
    gives empty output.

    The automaton is broadcast only after its size is known to fit in ``max_automaton_bytes``. Larger
    benchmarks are split into blocks, which gives the same result but costs one corpus scan per block.
    """
    scanned, overlap_col = _with_overlap(
        docs, windows, max_automaton_bytes, doc_id, text
    )
    annotated = with_struct_fields(scanned, col(overlap_col)).drop(overlap_col)
    return annotated.withColumn(
        "contaminated", _is_contaminated(struct("n_hit", "n_words"), min_hit_percent)
    )


def drop_contaminated(
    docs: DataFrame,
    windows: DataFrame,
    min_hit_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the columns unchanged."""
    scanned, overlap_col = _with_overlap(
        docs, windows, max_automaton_bytes, doc_id, text
    )
    return scanned.where(~_is_contaminated(col(overlap_col), min_hit_percent)).drop(
        overlap_col
    )


def benchmark_windows(
    items: DataFrame,
    item_id: str = "item_id",
    texts: Sequence[str] = ("text",),
    window_words: int = 13,
) -> DataFrame:
    """Return a benchmark's distinct pairs of ``item_id`` and normalised ``window``.

    ``texts`` names the text columns, such as the question and answer. A text shorter than ``window_words``
    yields a single window, and a null text or one without words yields none. Windows of items with a null
    id are still matched, but no id is reported for them.
    """
    item_texts = items.select(
        column(item_id).cast("string").alias("item_id"),
        array(*map(column, texts)).alias("texts"),
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = item_texts.select("item_id", explode("texts").alias("text")).select(
        "item_id",
        compute_once(regexp_extract_all(lowercased, lit(_WORD), 0)).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return (
        words.where(size("words") > 0)
        .select("item_id", explode(windows).alias("window"))
        .distinct()
    )


def _is_contaminated(overlap: Column, min_hit_percent: int) -> Column:
    return (overlap.n_hit > 0) & (
        100 * overlap.n_hit >= min_hit_percent * overlap.n_words
    )


def _with_overlap(
    docs: DataFrame, windows: DataFrame, max_bytes: int, doc_id: str, text: str
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added overlap struct column, and the name of that column."""
    spark = docs.sparkSession
    overlap_col = unique_column_name(docs, "overlap")
    prior_hits_col = unique_column_name(docs, "earlier")
    null_hits = lit(None).cast(f"struct<item_ids array<string>, spans {_SPANS_TYPE}>")
    with scratch_folder(spark, "benchmark") as folder:
        windows, metrics = store_observed(
            windows, f"{folder}/windows", n_words=F.sum(size(split("window", " ")))
        )
        n_blocks = math.ceil((metrics["n_words"] or 1) * BYTES_PER_WORD / max_bytes)

        def broadcast_automaton(block_no: int) -> Broadcast:
            block = windows.where(
                pmod(xxhash64("item_id", "window"), n_blocks) == block_no
            )
            return spark.sparkContext.broadcast(_build_automaton(block))

        docs_with_hits = docs.withColumn(prior_hits_col, null_hits)
        for block_no in range(1, n_blocks):
            automaton = broadcast_automaton(block_no)
            overlap = docs.select(
                row_key(doc_id, text),
                compute_once(_compute_overlap(automaton, column(text), null_hits)),
            )
            overlap.toDF("row", "found").where("found.n_hit > 0").write.parquet(
                f"{folder}/hits", mode="append"
            )
            automaton.destroy()
        if n_blocks > 1:
            agg_exprs = (
                flatten(collect_set(f"found.{field}")).alias(field)
                for field in ("item_ids", "spans")
            )
            hits = materialize(
                spark.read.parquet(f"{folder}/hits").groupBy("row").agg(*agg_exprs)
            )
            hits = hits.select(struct("*").alias(prior_hits_col))
            docs_with_hits = docs.join(
                hits, row_key(doc_id, text) == col(prior_hits_col).row, "left"
            )
        overlap = _compute_overlap(
            broadcast_automaton(0), column(text), col(prior_hits_col)
        )
    return (
        docs_with_hits.select("*", compute_once(overlap).alias(overlap_col)).drop(
            prior_hits_col
        ),
        overlap_col,
    )


def _build_automaton(windows: DataFrame) -> tuple[dict, pa.Array, pa.DictionaryArray]:
    """Build a :class:`WordAutomaton` and return its arrays, its vocabulary, and the item id of each ``finals`` entry."""
    table = windows.select("item_id", col("window").cast("binary")).toArrow()
    # Split the windows in batches, because their words take more memory than the entire automaton.
    chunks = [
        batch["window"].cast(pa.large_binary()) for batch in table.to_batches(1 << 16)
    ]
    distinct_words = (
        pc.split_pattern(chunk, " ").flatten().unique() for chunk in chunks
    )
    vocabulary = pa.chunked_array(distinct_words, pa.large_binary()).unique()
    word_lists = (pc.split_pattern(chunk, " ") for chunk in chunks)
    phrases = (
        pa.ListArray.from_arrays(words.offsets, pc.index_in(words.values, vocabulary))
        for words in word_lists
    )
    automaton = WordAutomaton.of(
        pa.chunked_array(phrases, pa.list_(pa.int32())).combine_chunks()
    )
    return (
        vars(automaton),
        vocabulary,
        table["item_id"].combine_chunks().dictionary_encode().take(automaton.phrase_no),
    )


def _compute_overlap(automaton: Broadcast, text: Column, prior_hits: Column) -> Column:
    """Compute a text's overlap with the automaton's windows, merged with ``prior_hits`` from earlier blocks."""
    data_type = StructType.fromDDL(_OVERLAP_SCHEMA)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def scan_texts(texts: pa.Array, prior_hits_array: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch([texts, prior_hits_array], ["text", "before"])]
        )
        return pa.array(
            [
                row
                for batch in batches
                for row in _scan_batch(*automaton.value, *batch.columns)
            ],
            arrow_type,
        )

    return scan_texts(to_udf_bytes(text), prior_hits)


def _scan_batch(
    automaton_arrays: dict,
    vocabulary: pa.Array,
    items: pa.Array,
    texts: pa.Array,
    prior_hits: pa.Array,
) -> list[dict]:
    automaton = WordAutomaton(**automaton_arrays)
    raw_texts = texts.fill_null(b"").to_pylist()
    words, text_offsets = _normalised_words(raw_texts)
    match_ends, ranks = automaton.matches(
        pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    )
    text_nos = np.searchsorted(text_offsets, match_ends) - 1
    match_starts = match_ends - automaton.length[ranks]
    # The texts are concatenated for the scan, so discard matches that cross a text boundary.
    valid_matches = np.flatnonzero(match_starts >= text_offsets[text_nos])
    valid_matches = valid_matches[np.argsort(text_nos[valid_matches])]
    matches_by_text = np.split(
        valid_matches,
        np.searchsorted(text_nos[valid_matches], np.arange(1, len(raw_texts))),
    )

    results = []
    for text, start, stop, matches, prior in zip(
        raw_texts,
        text_offsets,
        text_offsets[1:],
        matches_by_text,
        prior_hits.to_pylist(),
    ):
        prior = prior or {"spans": [], "item_ids": []}
        hits = [
            (span["first_word"], span["first_word"] + span["n_words"])
            for span in prior["spans"]
        ]
        item_ids = set(prior["item_ids"])
        if len(matches):
            hits += zip(
                (match_starts[matches] - start).tolist(),
                (match_ends[matches] - start).tolist(),
            )
            item_ids.update(
                items.take(_expand_final_states(automaton.finals, ranks[matches]))
                .drop_null()
                .unique()
                .to_pylist()
            )
        spans = _merge_hit_spans(hits, text) if hits else []
        n_hit = sum(span["n_words"] for span in spans)
        results.append(
            {
                "n_words": stop - start,
                "n_hit": n_hit,
                "item_ids": sorted(item_ids),
                "spans": spans,
            }
        )
    return results


def _normalised_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the normalised words of all texts in order, and each text's word offset followed by the total count."""
    data = np.frombuffer(b" ".join([b"", *texts]), np.uint8)
    is_word_byte = _IS_WORD_BYTE.take(data)
    starts, stops = np.flatnonzero(np.diff(is_word_byte, append=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(np.append(0, (stops - starts).cumsum())),
        pa.py_buffer(_LOWER_CASE[data[is_word_byte]]),
    ]
    text_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), text_offsets


def _expand_final_states(finals: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Expand first-occurrence indices into all indices with the same ``finals`` value, as items can share a window."""
    run_starts = np.unique(ranks)
    run_lengths = np.searchsorted(finals, finals[run_starts], side="right") - run_starts
    return np.repeat(
        run_starts - run_lengths.cumsum() + run_lengths, run_lengths
    ) + np.arange(run_lengths.sum())


def _merge_hit_spans(hits: list[tuple[int, int]], text: bytes) -> list[dict]:
    """Merge overlapping or adjacent word ranges and map them to offsets in the original text."""
    merged = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    boundary_words = {word_no for start, end in merged for word_no in (start, end - 1)}
    words = enumerate(re.finditer(_WORD, text.decode(errors="replace")))
    char_spans = {
        word_no: word.span() for word_no, word in words if word_no in boundary_words
    }
    return [
        {
            "first_word": start,
            "n_words": end - start,
            "start": char_spans[start][0],
            "end": char_spans[end - 1][1],
        }
        for start, end in merged
    ]
