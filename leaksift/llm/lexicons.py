"""Weighted lexicons for the toxicity model: a few predefined ones, and one learnt from labelled texts."""

import math
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode_outer, lit, log, when

from leaksift.llm import characters as chars
from leaksift.llm.characters import TextBlock, map_text_blocks
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import store

STEM_LETTERS = 5

# Leetspeak: digits and symbols typed in place of letters to evade word filters.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "*",
}
_NORMALISATION_TABLE = chars.LOWER_CASE.copy()
_NORMALISATION_TABLE[list(map(ord, _LEET_SUBSTITUTIONS))] = list(
    map(ord, _LEET_SUBSTITUTIONS.values())
)
_IS_LEET_CHAR = np.isin(np.arange(1 << 16), list(map(ord, _LEET_SUBSTITUTIONS)))

# A learnt term must occur in at least three toxic texts and have a G statistic significant at the 0.1% level.
_MIN_TOXIC_TEXTS, _MIN_G = 3, 10.83
# A term's toxic rate is shrunk towards the overall rate using this many pseudo-counts, and must
# then still raise the odds of toxicity by a factor of e.
_SHRINKAGE_TEXTS, _MIN_WEIGHT = 10, 1.0
_PREFILTER_BITS = 18


class Terms:
    """The words and stems of a text block, hashed after lowercasing and leetspeak normalisation."""

    def __init__(self, block: TextBlock):
        is_alnum = block.kinds >= chars.DIGIT
        is_leet = _IS_LEET_CHAR.take(block.units)

        def is_adjacent_to_word(shift: int) -> np.ndarray:
            return np.roll(is_alnum | is_leet & np.roll(is_alnum, shift), shift)

        self.inside = is_alnum | is_leet & is_adjacent_to_word(1) & is_adjacent_to_word(
            -1
        )
        self.words = words = block.words(self.inside)
        hash_spans = block.hasher(_NORMALISATION_TABLE)
        self.hashes = hash_spans(words.start, words.end)
        self.stems = ~hash_spans(
            words.start, np.minimum(words.end, words.start + STEM_LETTERS)
        )

    def distinct_per_text(self) -> pa.ListArray:
        """Return the distinct word and stem hashes of each text."""
        ends = self.words.per_text.cumsum()[:-1]
        words_and_stems = zip(np.split(self.hashes, ends), np.split(self.stems, ends))
        return pa.array(
            [np.union1d(*terms).view(np.int64) for terms in words_and_stems],
            pa.list_(pa.int64()),
        )


class Lexicon:
    """A lookup table from term hash to positive weight."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(terms)
        self.terms = terms[order]
        self.weights = weights[order]
        self._may_hold = np.zeros(1 << _PREFILTER_BITS, bool)
        self._may_hold[terms >> (64 - _PREFILTER_BITS)] = True

    @classmethod
    def of(cls, words: Iterable[str]) -> "Lexicon":
        """Build a lexicon of whole words, each with weight 1."""
        terms = Terms(TextBlock([" ".join(words).encode()])).hashes
        return cls(terms, np.ones(len(terms)))

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Return the weight of each term, or 0 if it is not in the lexicon."""
        candidates = np.flatnonzero(self._may_hold[terms >> (64 - _PREFILTER_BITS)])
        indices = np.searchsorted(self.terms, terms[candidates], side="right") - 1
        weights = np.zeros(len(terms))
        weights[candidates] = self.weights[indices] * (
            self.terms[indices] == terms[candidates]
        )
        return weights


def learn_lexicons(
    examples: DataFrame, toxic_share: float, n_folds: int
) -> list[Lexicon]:
    """Learn the words and stems that predict toxicity from rows of ``text``, boolean ``toxic`` and ``fold``.

    Lexicon ``k`` is trained with fold ``k`` held out, so it performs on that fold as it will on unseen texts. The
    last lexicon is trained on all folds. Each contains every term that is significant in its training data.
    """
    terms = map_text_blocks(
        col("text"), lambda block: Terms(block).distinct_per_text(), "array<long>"
    )

    def count_excluding_each_fold(condition: Column) -> Column:
        return array(
            *(
                count_if(condition & (col("fold") != fold))
                for fold in range(n_folds + 1)
            )
        )

    counts = (
        examples.select("fold", "toxic", explode_outer(terms).alias("term"))
        .groupBy("term")
        .agg(
            count_excluding_each_fold(col("toxic")).alias("toxic"),
            count_excluding_each_fold(~col("toxic")).alias("clean"),
        )
        .filter(col("term").isNotNull() & (col("toxic")[n_folds] >= _MIN_TOXIC_TEXTS))
    )
    with scratch_folder(examples.sparkSession, "terms") as folder:
        counts = store(counts, folder)
        terms_by_fold = (
            _select_discriminative_terms(counts, fold, toxic_share)
            for fold in range(n_folds + 1)
        )
        table = reduce(DataFrame.union, terms_by_fold).toArrow()
    folds, hashes, weights = (
        table[name].to_numpy() for name in ("fold", "term", "weight")
    )
    return [
        Lexicon(hashes[folds == fold].view(np.uint64), weights[folds == fold])
        for fold in range(n_folds + 1)
    ]


def _select_discriminative_terms(
    counts: DataFrame, fold: int, toxic_share: float
) -> DataFrame:
    toxic = col("toxic")[fold]
    clean = col("clean")[fold]

    def g_contribution(observed: Column, share: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / ((toxic + clean) * share))
        ).otherwise(0.0)

    odds = (toxic + _SHRINKAGE_TEXTS * toxic_share) / (
        clean + _SHRINKAGE_TEXTS * (1 - toxic_share)
    )
    weight = log(odds) - math.log(toxic_share / (1 - toxic_share))
    g_statistic = g_contribution(toxic, toxic_share) + g_contribution(
        clean, 1 - toxic_share
    )
    selected = counts.filter(
        (toxic >= _MIN_TOXIC_TEXTS) & (weight >= _MIN_WEIGHT) & (g_statistic >= _MIN_G)
    )
    return selected.select(lit(fold).alias("fold"), "term", weight.alias("weight"))
