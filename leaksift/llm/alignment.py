"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Token boundaries shared by both tokenizers split a text into *groups*: the smallest byte spans that both encode
as whole tokens. A *link* is an A token and a B token whose byte ranges overlap. Groups transfer a teacher model's
losses to a student with a different vocabulary, and link counts map one vocabulary onto the other.

A :class:`Fragment` is the partial alignment of any byte range of a text. Fragments form a monoid, so very long
texts are aligned in parallel across tasks and merged with a tree reduction.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leaksift.llm.encoders import Encoder, CachingWordEncoder
from leaksift.llm.rows import column, split_batches
from leaksift.llm.token_counts import (
    CHUNK_BYTES,
    OVERLAP_BYTES,
    TEXT_BYTES_PER_BATCH,
    encode_in_chunks,
    materialise_with_text_no,
)
from leaksift.sources.storage import materialize, materialize_observed

_LIST_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
_LIST_COLUMNS_DDL = ", ".join(f"{name} array<int>" for name in _LIST_COLUMNS)
_FRAGMENT_SCHEMA = f"text_no long, chunk_no long, {_LIST_COLUMNS_DDL}"
_PACKED_COLUMNS = ["a_packed", "b_packed"]
_ALIGNMENT_SCHEMA = (
    f"{_LIST_COLUMNS_DDL}, groups string, a_packed binary, b_packed binary"
)
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_PARTIAL_SCORES_SCHEMA = (
    "n_links long, n_best long, count_sum long, rare array<struct<pair long, n long>>"
)
_ENDS_A, _ENDS_B = 1, 2
# Separator before an id in the groups string: within a side, starting an A side, starting a B side, starting a text.
_SEPARATORS = (",", ";", "|", "")
# Formatting groups or extracting links uses about 20x the memory of the token ids.
_ID_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Fragment:
    """Partial alignment of the tokens ending in a byte range. ``sizes`` holds the A and B token counts per segment.

    The first segment is the open prefix, which runs to the first shared token boundary. It is followed by the
    complete groups and then the open suffix, which may be empty. A range with no shared boundary is a single
    segment, open at both ends. For a complete text, the prefix is a regular group and the suffix is empty.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        a_ends: np.ndarray,
        b_ends: np.ndarray,
    ) -> "Fragment":
        """Build a fragment from token ids and their end offsets. Empty input gives the identity element."""
        a_indices = np.flatnonzero(np.isin(a_ends, b_ends))
        b_indices = np.flatnonzero(np.isin(b_ends, a_ends))
        offsets = np.zeros((len(a_indices) + 2, 2), np.int32)
        offsets[1:-1, 0], offsets[1:-1, 1], offsets[-1] = (
            a_indices + 1,
            b_indices + 1,
            (len(a_ids), len(b_ids)),
        )
        return cls(a_ids, b_ids, offsets[1:] - offsets[:-1])

    def __add__(self, right: "Fragment") -> "Fragment":
        """Concatenate with the next fragment, merging this fragment's suffix with its prefix."""
        sizes = np.vstack(
            [self.sizes[:-1], self.sizes[-1] + right.sizes[0], right.sizes[1:]]
        )
        return Fragment(
            np.append(self.a_ids, right.a_ids),
            np.append(self.b_ids, right.b_ids),
            sizes,
        )


def align_tokens(
    docs: DataFrame,
    a: Encoder,
    b: Encoder,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
    fan_in: int = 16,
) -> DataFrame:
    """Return one row per input row with its ``doc_id``, token ids (``a_ids``, ``b_ids``) and alignment groups.

    ``a_sizes`` and ``b_sizes`` hold the token counts per group, and ``groups`` formats the groups as
    ``a1,a2|b1;a3|b2,b3``. ``a_packed`` and ``b_packed`` hold the same ids packed as :attr:`Encoder.id_type` bytes.
    Prefer storing the packed columns, as Spark needs ten times the memory to read the arrays back.

    If either tokenizer adds a leading space, it is added for both. Texts longer than ``chunk_bytes`` are split
    into fragments and merged ``fan_in`` at a time per task. The size parameters do not affect the result.

    A text has no tokens or groups if it is null, empty, or would not round-trip byte for byte through both
    tokenizers. Document ids may be null or duplicated, and duplicate rows are preserved. All other columns are
    dropped, regardless of name. Empty input gives empty output.
    """
    if not (a.is_local and b.is_local):
        raise ValueError(
            "only byte-pair tokenizers that keep every byte of a text can be aligned"
        )
    if fan_in < 2:
        raise ValueError("a task must compose at least two fragments")
    text_col = column(text)
    is_alignable = (
        (text_col != "")
        & (a.normalised(text_col) == text_col)
        & (b.normalised(text_col) == text_col)
    )
    input_text = when(
        is_alignable, concat(lit(a.prefix or b.prefix), text_col)
    ).otherwise("")
    is_long = ((octet_length(text_col) > chunk_bytes) & is_alignable).eqNullSafe(True)
    fields = column(doc_id).alias("doc_id"), input_text.alias("text")
    short_texts = docs.where(~is_long).select(*fields)
    long_texts = docs.where(is_long).select(*fields)

    def align_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = CachingWordEncoder([a, b])
        finalise = _make_finaliser(a, b)
        encoded = (
            pa.record_batch(
                [batch["doc_id"], *encoder.encode(batch["text"])], ["doc_id", "a", "b"]
            )
            for batch in split_batches(batches, TEXT_BYTES_PER_BATCH)
        )
        for batch in split_batches(encoded, _ID_BYTES_PER_BATCH):
            fragment = _build_fragment(
                a, b, batch["a"].flatten().to_numpy(), batch["b"].flatten().to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **finalise(fragment, batch["a"].value_lengths()),
                }
            )

    aligned = short_texts.mapInArrow(
        align_short_texts, _aligned_schema(short_texts, "doc_id")
    )
    long_texts, max_text_bytes = materialise_with_text_no(long_texts)
    if not max_text_bytes:
        return aligned
    fragments = _chunks_to_fragments(
        encode_in_chunks(long_texts, [a, b], chunk_bytes, overlap_bytes), a, b
    )
    return aligned.unionByName(
        _tree_reduce_fragments(
            fragments,
            long_texts.drop("text"),
            a,
            b,
            -(-max_text_bytes // chunk_bytes),
            fan_in,
        )
    )


def count_links(aligned: DataFrame, a: Encoder, b: Encoder) -> DataFrame:
    """Return the link ``count`` of each ``a_id``, ``b_id`` pair linked in the output of :func:`align_tokens`.

    ``is_best`` flags the highest count per ``b_id``, including ties. Only the packed id columns are read. Counts
    are pre-aggregated map-side, so each task shuffles one row per pair regardless of its frequency.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _ID_BYTES_PER_BATCH):
            pairs, counts = np.unique(
                _extract_links(batch, a, b)[0], return_counts=True
            )
            yield pa.record_batch({"pair": pairs, "count": counts})

    partial_counts = aligned.select(*_PACKED_COLUMNS).mapInArrow(
        count_batches, "pair long, count long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.selectExpr(
        "int(pair >> 32) AS a_id", "int(pair & 4294967295) AS b_id", "count"
    )
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    a: Encoder,
    b: Encoder,
    max_broadcast_pairs: int = 2_000_000,
) -> DataFrame:
    """Replace each row's packed ids with link scores looked up in the output of :func:`count_links`.

    ``n_links`` is the number of links, ``n_best`` is the number that are the best match for their B token, and
    ``count_sum`` is the sum of their counts. Pairs missing from ``counts`` count as 0, and rows without tokens
    score zero. Existing columns with these names are overwritten.

    The most frequent pairs, up to ``max_broadcast_pairs``, are broadcast. The rest are looked up with a join,
    which has no hot keys because they are all rarer than the broadcast pairs.
    """
    counts = counts.selectExpr("bigint(a_id) << 32 | b_id AS pair", "count", "is_best")
    counts, metrics = materialize_observed(
        counts, n_pairs=count("*"), n_links=F.sum("count")
    )
    rare_threshold = (
        metrics["n_links"] // max_broadcast_pairs
        if metrics["n_pairs"] > max_broadcast_pairs
        else 0
    )
    frequent_pairs = counts.where(col("count") > rare_threshold).toArrow()
    # A zero-score sentinel that sorts last represents every pair that is not broadcast.
    sentinel = pa.Table.from_pylist(
        [{"pair": 2**63 - 1, "count": 0, "is_best": False}], frequent_pairs.schema
    )
    frequent_pairs = pa.concat_tables([frequent_pairs, sentinel]).sort_by("pair")
    frequent_pairs = aligned.sparkSession.sparkContext.broadcast(
        [values.to_numpy() for values in frequent_pairs.columns]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _ID_BYTES_PER_BATCH):
            passthrough = batch.drop_columns(_PACKED_COLUMNS)
            scores = _compute_partial_scores(
                *_extract_links(batch, a, b), *frequent_pairs.value
            )
            yield pa.record_batch(
                [*passthrough.columns, *scores],
                names=[*passthrough.schema.names, *_SCORE_COLUMNS, "rare"],
            )

    passthrough_cols = aligned.drop(*_PACKED_COLUMNS, *_SCORE_COLUMNS).columns
    input_df = aligned.select(
        *(column(name).alias(f"other_{i}") for i, name in enumerate(passthrough_cols)),
        *_PACKED_COLUMNS,
    )
    scored = input_df.mapInArrow(
        score_batches,
        StructType(
            [*input_df.schema[:-2], *StructType.fromDDL(_PARTIAL_SCORES_SCHEMA)]
        ),
    )
    if rare_threshold:
        scored = materialize(scored.withColumn("row_no", monotonically_increasing_id()))
        totals = expr(
            "named_struct('n_best', sum(if(is_best, n, 0)), 'count_sum', sum(n * count)) AS rest"
        )
        rare_scores = (
            scored.select("row_no", inline("rare"))
            .join(counts, "pair")
            .groupBy("row_no")
            .agg(totals)
        )
        combined_scores = {
            name: expr(f"{name} + coalesce(rest.{name}, 0)")
            for name in ("n_best", "count_sum")
        }
        scored = (
            scored.join(rare_scores, "row_no", "left")
            .withColumns(combined_scores)
            .drop("row_no", "rest")
        )
    return scored.drop("rare").toDF(*passthrough_cols, *_SCORE_COLUMNS)


def _build_fragment(
    a: Encoder,
    b: Encoder,
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    starts: Sequence[int] = (0, 0),
) -> Fragment:
    return Fragment.of(
        a_ids,
        b_ids,
        starts[0] + a.n_bytes[a_ids].cumsum(),
        starts[1] + b.n_bytes[b_ids].cumsum(),
    )


def _chunks_to_fragments(chunks: DataFrame, a: Encoder, b: Encoder) -> DataFrame:
    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            runs = zip(
                _to_numpy_arrays(batch["a_ids"]),
                _to_numpy_arrays(batch["b_ids"]),
                batch["starts"].to_pylist(),
            )
            fragments = _fragments_to_columns(
                [_build_fragment(a, b, *run) for run in runs]
            )
            yield pa.record_batch(
                {
                    "text_no": batch["text_no"],
                    "chunk_no": batch["chunk_no"],
                    **fragments,
                }
            )

    run_exprs = (
        "runs[0].ids AS a_ids",
        "runs[1].ids AS b_ids",
        "array(runs[0].first[0], runs[1].first[0]) AS starts",
    )
    return chunks.selectExpr("text_no", "chunk_no", *run_exprs).mapInArrow(
        convert_batches, _FRAGMENT_SCHEMA
    )


def _tree_reduce_fragments(
    fragments: DataFrame,
    doc_ids: DataFrame,
    a: Encoder,
    b: Encoder,
    max_chunks: int,
    fan_in: int,
) -> DataFrame:
    """Merge adjacent fragments, one tree level per shuffle, until each text has a single alignment.

    ``doc_id`` is joined from ``doc_ids`` in the last shuffle, so the much larger result is never sorted or shuffled.
    """
    finalise = _make_finaliser(a, b)
    id_type = to_arrow_type(doc_ids.schema["doc_id"].dataType)

    def merge_siblings(siblings: pa.Table) -> Fragment:
        sorted_siblings = siblings.sort_by("chunk_no")
        rows = zip(
            *(
                _to_numpy_arrays(sorted_siblings[name].combine_chunks())
                for name in _LIST_COLUMNS
            )
        )
        parts = (
            Fragment(a_ids, b_ids, np.column_stack(sizes))
            for a_ids, b_ids, *sizes in rows
        )
        return reduce(Fragment.__add__, parts)

    def merge_to_parent(key: tuple, siblings: pa.Table) -> pa.Table:
        return pa.table(
            {
                "text_no": [key[0].as_py()],
                "chunk_no": [key[1].as_py()],
                **_fragments_to_columns([merge_siblings(siblings)]),
            }
        )

    def merge_to_root(siblings: pa.Table) -> pa.Table:
        merged = merge_siblings(siblings)
        return pa.table(
            {
                "doc_id": siblings["doc_id"][:1].cast(id_type),
                **finalise(merged, [len(merged.a_ids)]),
            }
        )

    while max_chunks > fan_in:
        by_parent = fragments.withColumn(
            "parent_no", expr(f"chunk_no DIV {fan_in}")
        ).groupBy("text_no", "parent_no")
        fragments = by_parent.applyInArrow(merge_to_parent, _FRAGMENT_SCHEMA)
        max_chunks = -(-max_chunks // fan_in)
    return (
        fragments.join(doc_ids, "text_no")
        .groupBy("text_no")
        .applyInArrow(merge_to_root, _aligned_schema(doc_ids, "doc_id"))
    )


def _aligned_schema(df: DataFrame, key: str) -> StructType:
    return StructType([df.schema[key], *StructType.fromDDL(_ALIGNMENT_SCHEMA)])


def _make_finaliser(
    a: Encoder, b: Encoder
) -> Callable[[Fragment, Sequence[int]], dict[str, pa.Array]]:
    """Bind :func:`_finalise_alignment` to ``numerals``, a table of all separator + id strings, ordered by separator."""
    id_strings = pa.array(np.arange(max(len(a.spellings), len(b.spellings)))).cast(
        pa.string()
    )
    numerals = pa.concat_arrays(
        [
            pc.binary_join_element_wise(separator, id_strings, "")
            for separator in _SEPARATORS
        ]
    )
    return partial(_finalise_alignment, a=a, b=b, numerals=numerals)


def _finalise_alignment(
    wholes: Fragment, n_a: Sequence[int], a: Encoder, b: Encoder, numerals: pa.Array
) -> dict[str, pa.Array]:
    """Build the :func:`align_tokens` columns from a fragment of concatenated texts with ``n_a`` A tokens each.

    The texts must be complete. Each then ends on a shared token boundary, so no group spans two texts.
    """
    sizes = wholes.sizes[:-1]
    a_group_offsets, b_group_offsets = map(_sizes_to_offsets, sizes.T)
    text_group_offsets = np.searchsorted(
        a_group_offsets, _sizes_to_offsets(n_a)
    ).astype(np.int32)
    a_text_offsets = a_group_offsets[text_group_offsets]
    b_text_offsets = b_group_offsets[text_group_offsets]

    def pack_ids(ids: np.ndarray, offsets: np.ndarray, id_type: np.dtype) -> pa.Array:
        buffers = pa.py_buffer(offsets * id_type.itemsize), pa.py_buffer(
            ids.astype(id_type)
        )
        return pa.Array.from_buffers(pa.binary(), len(n_a), [None, *buffers])

    return {
        "a_ids": pa.ListArray.from_arrays(a_text_offsets, wholes.a_ids),
        "b_ids": pa.ListArray.from_arrays(b_text_offsets, wholes.b_ids),
        "a_sizes": pa.ListArray.from_arrays(text_group_offsets, sizes[:, 0]),
        "b_sizes": pa.ListArray.from_arrays(text_group_offsets, sizes[:, 1]),
        "groups": _format_groups(wholes, a_text_offsets + b_text_offsets, numerals),
        "a_packed": pack_ids(wholes.a_ids, a_text_offsets, a.id_type),
        "b_packed": pack_ids(wholes.b_ids, b_text_offsets, b.id_type),
    }


def _format_groups(
    wholes: Fragment, text_offsets: np.ndarray, numerals: pa.Array
) -> pa.StringArray:
    """Format each text's groups as a string. ``text_offsets`` is measured in A and B tokens combined."""
    side_sizes = wholes.sizes[:-1].ravel()
    is_b = np.repeat(np.tile([False, True], len(side_sizes) // 2), side_sizes)
    starts = _sizes_to_offsets(side_sizes)[:-1]
    ids = np.empty(len(is_b), np.int32)
    separators = np.zeros(len(is_b) + 1, np.int32)
    ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = wholes.a_ids, wholes.b_ids
    for separator_no, positions in enumerate(
        (starts[0::2], starts[1::2], text_offsets), 1
    ):
        separators[positions] = separator_no
    _, offsets, characters = numerals.take(
        separators[:-1] * (len(numerals) // len(_SEPARATORS)) + ids
    ).buffers()
    string_offsets = np.frombuffer(offsets, np.int32)[text_offsets]
    return pa.StringArray.from_buffers(
        len(string_offsets) - 1, pa.py_buffer(string_offsets), characters
    )


def _fragments_to_columns(fragments: Sequence[Fragment]) -> dict[str, pa.ListArray]:
    columns = zip(
        *((fragment.a_ids, fragment.b_ids, *fragment.sizes.T) for fragment in fragments)
    )
    return {
        name: _to_list_array(list(map(len, arrays)), np.concatenate(arrays))
        for name, arrays in zip(_LIST_COLUMNS, columns)
    }


def _to_list_array(sizes: Sequence[int], values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(_sizes_to_offsets(sizes), values)


def _sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    return np.cumsum(np.append(np.int32(0), sizes), dtype=np.int32)


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        lists.flatten().to_numpy(), lists.value_lengths().to_numpy().cumsum()[:-1]
    )


def _extract_links(
    batch: pa.RecordBatch, a: Encoder, b: Encoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return each link in a batch as an id pair packed into an int64, plus the row offsets into those links.

    Splitting at every token boundary gives spans that lie within one A token and one B token. Each span is a link.
    """
    a_packed, b_packed = (batch[name].to_pylist() for name in _PACKED_COLUMNS)
    a_ids = np.frombuffer(b"".join(a_packed), a.id_type)
    b_ids = np.frombuffer(b"".join(b_packed), b.id_type)
    a_offsets = np.cumsum(np.append(0, a.n_bytes[a_ids]))
    end_flags = np.zeros(a_offsets[-1] + 1, np.uint8)
    end_flags[a_offsets[1:]] = _ENDS_A
    end_flags[b.n_bytes[b_ids].cumsum()] |= _ENDS_B
    ends = np.flatnonzero(end_flags)
    a_link_counts, b_link_counts = (
        np.diff(np.flatnonzero(end_flags[ends] & flag), prepend=-1)
        for flag in (_ENDS_A, _ENDS_B)
    )
    text_offsets = a_offsets[np.cumsum([0, *map(len, a_packed)]) // a.id_type.itemsize]
    pairs = np.repeat(a_ids.astype(np.int64) << 32, a_link_counts) | np.repeat(
        b_ids, b_link_counts
    )
    return pairs, np.searchsorted(ends, text_offsets, side="right")


def _compute_partial_scores(
    pairs: np.ndarray,
    row_offsets: np.ndarray,
    frequent_pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> list:
    """Return each row's :data:`_SCORE_COLUMNS` using only the sorted ``frequent_pairs``, plus counts of its other pairs."""
    encoded = pa.array(pairs).dictionary_encode()
    lookup_indices = np.searchsorted(frequent_pairs, encoded.dictionary)
    lookup_indices = np.where(
        frequent_pairs[lookup_indices] == encoded.dictionary.to_numpy(),
        lookup_indices,
        -1,
    )[encoded.indices.to_numpy()]
    n_best, count_sum = (
        np.cumsum(np.append(0, values[lookup_indices]))[row_offsets]
        for values in (is_best, counts)
    )
    rare_indices = np.flatnonzero(lookup_indices < 0)
    row_nos = np.searchsorted(row_offsets, rare_indices, side="right") - 1
    rare_counts = pa.table({"row_no": row_nos, "pair": pairs[rare_indices]}).group_by(
        ["row_no", "pair"], use_threads=False
    )
    rare_counts = rare_counts.aggregate([([], "count_all")]).sort_by("row_no")
    rare_pairs = pa.StructArray.from_arrays(
        [rare_counts[name].to_numpy() for name in ("pair", "count_all")], ["pair", "n"]
    )
    n_rare = np.bincount(
        rare_counts["row_no"].to_numpy(), minlength=len(row_offsets) - 1
    )
    return [
        np.diff(row_offsets),
        np.diff(n_best),
        np.diff(count_sum),
        _to_list_array(n_rare, rare_pairs),
    ]
