"""A blocked Bloom filter stored as a table, so Spark can build and probe it at any scale.

Each item sets eight bits within one block of four words (Putze, Sanders and Singler, 2007). Building
therefore takes one aggregation and probing one equi-join. At 20 bits per item, the false positive
rate is about 1 in 2,000.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from leaksift.operators.skew import join_per_key

BITS_PER_ITEM = 20
# Holds 50 million items at the target false positive rate, in 128 MB of bits.
MAX_BROADCAST_BLOCKS = 4_000_000

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_BITS = 64 * len(_WORDS)
_BLOCKS_PER_FILE = 2_000_000
_STORED_SCHEMA = (
    "block_no int, " + ", ".join(f"{word} bigint" for word in _WORDS) + ", n_blocks int"
)


def required_blocks(n_items: int) -> int:
    """Return the number of blocks needed to hold ``n_items`` at the target false positive rate."""
    return n_items * BITS_PER_ITEM // _BLOCK_BITS + 1


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``n_blocks`` blocks. ``blocks`` has one row per block with at least one bit set."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(cls, df: DataFrame, item_col: str, n_blocks: int) -> "BloomFilter":
        word_aggs = (
            bit_or(mask).alias(word) for word, mask in _item_bits(item_col).items()
        )
        return cls(
            df.groupBy(_block_no(item_col, n_blocks).alias("block_no")).agg(*word_aggs),
            n_blocks,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        stored_df = spark.read.schema(_STORED_SCHEMA).parquet(path)
        first_row = stored_df.select("n_blocks").first()
        return cls(stored_df.drop("n_blocks"), first_row.n_blocks if first_row else 1)

    def save(self, path: str) -> None:
        """Write the filter to Parquet, using under 3 bytes per item and as few files as its size allows."""
        n_files = self.n_blocks // _BLOCKS_PER_FILE + 1
        self.blocks.withColumn("n_blocks", lit(self.n_blocks)).repartition(
            n_files, "block_no"
        ).write.parquet(path)

    def probe(self, df: DataFrame, item_col: str, output_col: str) -> DataFrame:
        """Add the boolean column ``output_col``, which is true for all members and for rare false positives."""
        blocks_df = (
            broadcast(self.blocks)
            if self.n_blocks <= MAX_BROADCAST_BLOCKS
            else self.blocks
        )
        all_set = reduce(
            and_,
            (
                col(word).bitwiseAND(mask) == mask
                for word, mask in _item_bits(item_col).items()
            ),
        )
        return (
            df.withColumn("block_no", _block_no(item_col, self.n_blocks))
            .join(blocks_df, "block_no", "left")
            .select(*df.columns, all_set.eqNullSafe(True).alias(output_col))
        )


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` is in ``lookup_df``, plus rare false positives, without shuffling ``df``.

    ``n_keys`` is the approximate number of keys in ``lookup_df``.
    """
    bloom_filter = BloomFilter.build(
        lookup_df, key, min(required_blocks(n_keys), MAX_BROADCAST_BLOCKS)
    )
    return (
        bloom_filter.probe(df, key, "_is_likely")
        .filter("_is_likely")
        .drop("_is_likely")
    )


def bloom_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    n_keys: int,
    keep_others: bool = False,
    max_blocks: int = MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` that matches few of its rows, shuffling only the likely matches.

    A broadcast Bloom filter of the roughly ``n_keys`` keys in ``lookup_df`` prefilters ``df`` map-side. Its
    size is capped at ``max_blocks``; beyond that capacity, more false positives reach the join, but the
    result is the same. ``keep_others`` makes it a left join, which reads ``df`` twice.
    """
    probed_df = BloomFilter.build(
        lookup_df, key, min(required_blocks(n_keys), max_blocks)
    ).probe(df, key, "_is_likely")
    joined_df = join_per_key(
        probed_df.filter("_is_likely"),
        lookup_df,
        key,
        "left" if keep_others else "inner",
    )
    if keep_others:
        joined_df = joined_df.unionByName(
            probed_df.filter("NOT _is_likely"), allowMissingColumns=True
        )
    return joined_df.drop("_is_likely")


def _block_no(item_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(item_col), lit(n_blocks)).cast("int")


def _item_bits(item_col: str) -> dict[str, Column]:
    """Return a bitmask for each word, with two bits selected by 6-bit fields of a second hash of the item."""

    def build_mask_sql(field_index: int) -> str:
        return f"shiftleft(1L, cast(shiftright(xxhash64({item_col}, 'bits'), {6 * field_index}) & 63 AS int))"

    return {
        word: expr(f"{build_mask_sql(2 * i)} | {build_mask_sql(2 * i + 1)}")
        for i, word in enumerate(_WORDS)
    }
