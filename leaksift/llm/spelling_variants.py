"""Group rare words with a more frequent spelling at edit distance 1.

Each word is represented as a letter-count vector. A substitution decrements one count and increments another, and
a deletion decrements one count, so words one edit apart have an L1 distance of at most 2. Words are indexed in one
k-d tree per word length. Each word runs a range query, with bounding-box pruning, against the trees for its own
length and for length - 1. The candidates are then verified with an exact edit-distance check.

The top levels of each tree are built from a sample and sent to all tasks. Their leaves are *cells*: spatial
partitions small enough for one task. The rest of the tree is built per cell from all of that cell's words. The
sample only affects load balancing, not the resulting pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from leaksift.llm.kd_tree import KdForest
from leaksift.llm.rows import column, split_batches
from leaksift.sources.storage import materialize, materialize_observed

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7

# A-Z each get a dimension, shared with other letters, and counts are capped at 255. Neither can increase a distance.
_DIMENSIONS, _MAX_COUNT = 32, 255
_SEARCHES_PER_BATCH = 2048
# A single edit leaves either the first or the second half of the shorter word unchanged.
_WORD_HALF_EXPRS = ("left(word, length DIV 2)", "right(word, length - length DIV 2)")
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def letter_runs(
    docs: DataFrame,
    min_letters: int = MIN_LETTERS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_letters`` letters.

    Only A-Z are lowercased. Null and empty texts produce no rows. Long texts are not truncated.
    """
    runs = regexp_extract_all(column(text), lit(f"{LETTERS}{{{min_letters},}}"), 0)
    words_df = docs.select(column(doc_id).alias("doc_id"), explode(runs).alias("word"))
    return words_df.withColumn(
        "word", translate("word", ascii_uppercase, ascii_lowercase)
    )


def count_words(
    runs: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = 2,
    word: str = "word",
) -> DataFrame:
    """Return each distinct ``word`` and its row count ``n``, filtered by ``min_letters`` and ``min_count``."""
    words_df = runs.select(column(word).alias("word")).filter(
        F.length("word") >= min_letters
    )
    return (
        words_df.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_spelling_variants(
    words: DataFrame,
    min_ratio: float = 10,
    word: str = "word",
    count: str = "n",
    cell_words: int = 20_000,
    sample_words: int = 100_000,
) -> DataFrame:
    """Return one row per distinct ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is the
    word's most frequent neighbour (ties broken by code-point order), provided it is at least ``min_ratio`` times
    as frequent as the word; otherwise ``form`` and ``form_n`` are null. ``root`` is the word reached by following
    ``form`` links transitively.

    Rows with a null or empty word, or without a positive count, are ignored, and counts of duplicate words are
    summed. Words may be of any length. All other columns are dropped, and empty input gives empty output. Each
    task indexes about ``cell_words`` words, estimated from a sample of about ``sample_words``; neither setting
    affects the result.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be commoner than its variants")
    input_df = words.select(
        make_valid_utf8(column(word)).alias("word"),
        column(count).cast("long").alias("n"),
    )
    totals_df = (
        input_df.filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    vocab_df, metrics = materialize_observed(totals_df, n_words=F.count("*"))
    pairs_df = _find_near_pairs(
        vocab_df, _Cells.of(vocab_df, metrics["n_words"], cell_words, sample_words)
    )

    neighbours_df = pairs_df.selectExpr(
        "stack(2, word, -other_n, other, other, -n, word) AS (word, rank, other)"
    )
    most_frequent = F.min(struct("rank", "other")).alias("top")
    neighbour_stats_df = neighbours_df.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent
    )
    is_variant = -col("top.rank") >= min_ratio * col("n")
    forms_df = vocab_df.join(neighbour_stats_df, "word", "left").select(
        "word",
        when(is_variant, col("top.other")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, -col("top.rank")).alias("form_n"),
    )
    forms_df = materialize(forms_df)
    roots_df = forms_df.join(_resolve_roots(forms_df), "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
    return roots_df.select("word", "form", "root", "n", "n_near", "form_n")


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, doubling the hops on each iteration."""
    pointers_df = forms_df.filter("form IS NOT NULL").select(
        "word", col("form").alias("root")
    )
    n_updated = 1
    while n_updated:
        joined_df = pointers_df.join(
            pointers_df.toDF("root", "further"), "root", "left"
        )
        joined_df, metrics = materialize_observed(joined_df, n_moved=F.count("further"))
        pointers_df = joined_df.select(
            "word", coalesce("further", "root").alias("root")
        )
        n_updated = metrics["n_moved"]
    return pointers_df


class _PackedWords:
    """Words packed into a contiguous code-point array, with a letter-count vector per word."""

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._starts = self.lengths.cumsum() - self.lengths
        self._codes = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        bins = (
            np.repeat(np.arange(len(words)) * _DIMENSIONS, self.lengths)
            + self._codes % _DIMENSIONS
        )
        counts = np.bincount(bins, minlength=len(words) * _DIMENSIONS).reshape(
            -1, _DIMENSIONS
        )
        self.vectors = np.minimum(counts, _MAX_COUNT).astype(np.uint8)

    def letters(
        self, word_idx: np.ndarray, length: int, from_end: bool = False
    ) -> np.ndarray:
        """Return the first (or last, if ``from_end``) ``length`` code points of the selected words, one row each."""
        starts = self._starts[word_idx] + from_end * (self.lengths[word_idx] - length)
        return np.lib.stride_tricks.sliding_window_view(self._codes, length)[starts]


@dataclass(frozen=True)
class _Cells:
    """Spatial partitioner holding the top levels of the k-d tree for each of the sampled word ``lengths``.

    A length missing from the sample gets a single cell. Anagrams have identical letter counts, so the tree cannot
    split them. A cell skewed by anagrams is instead split into ``n_shards`` by hashing each half of its words.
    """

    lengths: np.ndarray
    tops: KdForest
    n_shards: np.ndarray

    @classmethod
    def of(
        cls, vocab_df: DataFrame, n_words: int, cell_words: int, sample_words: int
    ) -> "_Cells":
        sample_df = vocab_df.filter(
            pmod(xxhash64("word"), lit(max(n_words, 1))) < sample_words
        )
        sample = _PackedWords(sample_df.select("word").toArrow()["word"])
        lengths, tree_ids = np.unique(sample.lengths, return_inverse=True)
        leaf_size = max(cell_words * len(tree_ids) // max(n_words, 1), 1)
        forest = KdForest.build(sample.vectors, tree_ids, leaf_size)
        cell_sizes = np.bincount(
            forest.home(sample.vectors, tree_ids), minlength=len(forest.left)
        )
        return cls(lengths, forest, -(-cell_sizes // leaf_size))

    def visits(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield one row per word and cell it must search. ``is_home`` marks the one cell that indexes the word.

        Within a word length, only the lower-numbered of two cells searches the other, to avoid duplicate pairs.
        """
        words = _PackedWords(batch["word"])
        for is_same_length in (True, False):
            lengths = words.lengths - (not is_same_length)
            has_tree = np.isin(lengths, self.lengths)
            routed_idx = np.flatnonzero(has_tree)
            direct_idx = np.flatnonzero(~has_tree)
            vectors = words.vectors[routed_idx]
            tree_ids = np.searchsorted(self.lengths, lengths[routed_idx])
            query_idx, cells = self.tops.search(
                vectors, tree_ids, may_gain=is_same_length
            )
            home_cells = (
                self.tops.home(vectors, tree_ids)[query_idx]
                if is_same_length
                else np.full(len(query_idx), -1)
            )
            query_idx, cells, home_cells = (
                values[cells >= home_cells] for values in (query_idx, cells, home_cells)
            )
            word_idx = np.append(routed_idx[query_idx], direct_idx)
            routing = {
                "length": lengths[word_idx],
                "cell": np.append(cells, np.zeros_like(direct_idx)),
                "n_shards": np.append(self.n_shards[cells], np.ones_like(direct_idx)),
                "is_home": np.append(
                    cells == home_cells, np.full(len(direct_idx), is_same_length)
                ),
            }
            yield pa.record_batch(
                {
                    "word": batch["word"].take(word_idx),
                    "n": batch["n"].take(word_idx),
                    **routing,
                }
            )


def _find_near_pairs(vocab_df: DataFrame, cells: _Cells) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, with both counts."""

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            routed_batch
            for batch in split_batches(batches)
            for routed_batch in cells.visits(batch)
        )

    routed_df = vocab_df.mapInArrow(
        route_to_cells,
        "word string, n long, length long, cell long, n_shards long, is_home boolean",
    )
    half_hashes = [
        xxhash64(lit(half_idx), F.expr(expr))
        for half_idx, expr in enumerate(_WORD_HALF_EXPRS)
    ]
    # Even shards handle pairs whose first halves match, odd shards handle the rest, and shard -1 handles both.
    half_shards = array(
        *(
            2 * pmod(half, "n_shards") + half_idx
            for half_idx, half in enumerate(half_hashes)
        )
    )
    shards = when(col("n_shards") > 1, half_shards).otherwise(array(lit(-1)))
    partition_cols = ("length", "cell", "shard")
    sharded_df = (
        routed_df.withColumn("shard", explode(shards))
        .drop("n_shards")
        .repartition(*partition_cols)
    )
    hashed_df = sharded_df.withColumns(
        {f"half_{half_idx}": half for half_idx, half in enumerate(half_hashes)}
    )
    return hashed_df.groupBy(*partition_cols).applyInArrow(_search_cell, _PAIR_SCHEMA)


def _search_cell(place: tuple, visitors: pa.Table) -> pa.Table:
    length, _, shard = (part.as_py() for part in place)
    half_hashes = [visitors[f"half_{half_idx}"].to_numpy() for half_idx in range(2)]
    is_home = visitors["is_home"].to_numpy()
    words = _PackedWords(visitors["word"])
    matches = [np.zeros((2, 0), np.int64)]
    for half_idx, query_idx, candidate_idx in _iter_candidate_pairs(
        words, is_home, length, half_hashes, shard
    ):
        dedup_mask = ~is_home[query_idx] | (query_idx < candidate_idx)
        if half_idx:
            dedup_mask &= half_hashes[0][query_idx] != half_hashes[0][candidate_idx]
        pairs = np.stack([query_idx, candidate_idx])[:, dedup_mask]
        matches.append(pairs[:, _is_one_edit_apart(words, *pairs, length)])
    query_idx, candidate_idx = (
        visitors.select(["word", "n"]).take(indices) for indices in np.hstack(matches)
    )
    return pa.table(
        [*query_idx.columns, *candidate_idx.columns],
        names=["word", "n", "other", "other_n"],
    )


def _iter_candidate_pairs(
    words: _PackedWords,
    is_home: np.ndarray,
    length: int,
    half_hashes: list[np.ndarray],
    shard: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield query words paired with the cell's indexed words that are within L1 range and share a word half.

    Each leaf holds the words with one letter-count vector. They are sorted by the hash of each half, which avoids
    an all-pairs comparison of anagrams.
    """
    home_idx = np.flatnonzero(is_home)
    if not len(home_idx):
        return
    points = words.vectors[home_idx]
    tree_ids = np.zeros(len(is_home), np.int64)
    tree = KdForest.build(points, tree_ids[home_idx])
    home_leaves = tree.home(points, tree_ids[home_idx])
    leaf_points = np.zeros((len(tree.left), _DIMENSIONS), np.int16)
    leaf_points[home_leaves] = points
    index_by_half = {}
    for half_idx in range(2) if shard < 0 else [shard % 2]:
        keys = half_hashes[half_idx][home_idx] << 32 | home_leaves
        index_by_half[half_idx] = np.sort(keys), home_idx[np.argsort(keys)]

    for batch in np.array_split(
        np.arange(len(is_home)), -(-len(is_home) // _SEARCHES_PER_BATCH)
    ):
        is_same_length = words.lengths[batch] == length
        hit_idx, leaves = tree.search(
            words.vectors[batch], tree_ids[batch], is_same_length
        )
        distances = np.abs(leaf_points[leaves] - words.vectors[batch[hit_idx]]).sum(
            axis=1, dtype=np.int16
        )
        in_range = distances <= 1 + is_same_length[hit_idx]
        query_idx = batch[hit_idx[in_range]]
        leaves = leaves[in_range]
        for half_idx, (keys, word_idx) in index_by_half.items():
            query_keys = half_hashes[half_idx][query_idx] << 32 | leaves
            starts = np.searchsorted(keys, query_keys)
            sizes = np.searchsorted(keys, query_keys, side="right")
            sizes -= starts
            positions = np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(
                sizes.sum()
            )
            yield half_idx, np.repeat(query_idx, sizes), word_idx[positions]


def _is_one_edit_apart(
    words: _PackedWords, left_idx: np.ndarray, right_idx: np.ndarray, length: int
) -> np.ndarray:
    """Check whether the common prefix and suffix of two distinct words cover all but one letter of the left word.

    The right word must have ``length`` letters, and the left word ``length`` or ``length + 1``.
    """
    right_letters = words.letters(right_idx, length)
    prefix_match = words.letters(left_idx, length) == right_letters
    suffix_match = (words.letters(left_idx, length, from_end=True) == right_letters)[
        :, ::-1
    ]
    n_shared = sum(
        np.logical_and.accumulate(mask, axis=1).sum(axis=1)
        for mask in (prefix_match, suffix_match)
    )
    return n_shared >= words.lengths[left_idx] - 1
