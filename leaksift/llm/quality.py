"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document, a label model weights them by their estimated
accuracies, and its posteriors train a linear scorer over hashed words and word shapes. The scorer
also covers documents on which the heuristics abstain, and inference is a single map over the corpus.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, transform, when, xxhash64

from leaksift.llm import characters as chars
from leaksift.llm.characters import TextBlock, map_text_blocks
from leaksift.llm.model_files import save_model, load_model_params
from leaksift.llm.rows import WORD, column, with_struct_fields
from leaksift.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import store


@dataclass(frozen=True)
class LabellingFunction:
    """Votes on one of :data:`SIGNALS`. Abstains between its two thresholds and on texts shorter than ``min_words``."""

    signal: str
    good: float
    bad: float
    min_words: int

    def vote(self, signals: Column) -> Column:
        scaled_signal = (signals[self.signal] - self.good) / (self.bad - self.good)
        too_short = signals["n_words"] < self.min_words
        return (
            when(too_short, ABSTAIN)
            .when(scaled_signal <= 0, GOOD)
            .when(scaled_signal >= 1, BAD)
            .otherwise(ABSTAIN)
        )


SIGNALS = {
    "n_words": "words between white space",
    "symbols": "share of visible characters that prose does not use",
    "letters": "share of visible characters that are letters",
    "capitals": "share of letters in upper case",
    "loose_marks": "share of words that start and end with a mark",
    "trailing_marks": "share of words that end in two marks",
    "short_words": "share of words of up to three letters, which are the function words of most languages",
    "stutter": "share of words that repeat the word before",
    "repeated_pairs": "share of word pairs seen earlier in the text",
    "repeated_phrases": "share of four-word phrases seen earlier in the text",
    "vocabulary": "logarithm of distinct words over logarithm of words (Herdan's C)",
    "unbroken": "share of visible characters that are ASCII and lie in words too long even for an address",
}
LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", good=0.02, bad=0.08, min_words=5),
    LabellingFunction("letters", good=0.9, bad=0.7, min_words=20),
    LabellingFunction("capitals", good=0.15, bad=0.6, min_words=8),
    LabellingFunction("loose_marks", good=0.05, bad=0.25, min_words=5),
    LabellingFunction("trailing_marks", good=0.05, bad=0.3, min_words=5),
    LabellingFunction("short_words", good=0.15, bad=0.05, min_words=30),
    LabellingFunction("stutter", good=0.05, bad=0.25, min_words=8),
    LabellingFunction("repeated_pairs", good=0.25, bad=0.5, min_words=15),
    LabellingFunction("repeated_phrases", good=0.1, bad=0.4, min_words=15),
    LabellingFunction("vocabulary", good=0.85, bad=0.72, min_words=15),
    LabellingFunction("unbroken", good=0.1, bad=0.5, min_words=1),
)

_WORD_BUCKETS = 1 << 14
# The word buckets are followed by one per word shape, then one each for overlong words, repeated bigrams and 4-grams.
_SHAPE_BUCKETS = 2 * chars.N_CHAR_CLASSES**3
_UNBROKEN_BUCKET = _WORD_BUCKETS + _SHAPE_BUCKETS
_N_BUCKETS = _UNBROKEN_BUCKET + 3
# Overlong words are rare and may be missing from a sample, so their weight starts at, and decays towards, a prior.
_LONGEST_WORD, _UNBROKEN_PRIOR = 200, -12.0
_SPARSE_VECTOR_TYPE = "array<struct<bucket short, value float>>"
# Added to the word count, so that the scores of very short texts shrink towards the intercept.
_WORD_PSEUDOCOUNT = 3

# Train for at least _MIN_EPOCHS. Small datasets run extra epochs to reach _MIN_STEPS.
_MIN_EPOCHS, _MIN_STEPS = 8, 600
_BATCH_ROWS = 64
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model (the labellers' accuracies) and the linear scorer trained on its posteriors."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good prose. Null, empty and blank texts score 0."""
        weights, intercept = self.weights, self.intercept

        def score_block(block: TextBlock) -> pa.Array:
            extractor = _ProseFeatures(block)
            text_idx, bucket = extractor.features()
            margin = (
                np.bincount(text_idx, weights[bucket], block.n_texts)
                * extractor.feature_value
                + intercept
            )
            return pa.array(
                np.where(extractor.words.per_text > 0, 1 / (1 + np.exp(-margin)), 0.0)
            )

        return map_text_blocks(text, score_block, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the new directory ``path``, so that later batches can be scored consistently."""
        save_model(spark, path, "quality", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model. It reproduces the original model's scores exactly."""
        params = load_model_params(spark, path, "quality")
        label_params = params["label_model"]
        accuracy_on_good = np.array(label_params["accuracy_on_good"])
        accuracy_on_bad = np.array(label_params["accuracy_on_bad"])
        label_model = LabelModel(
            label_params["good_share"],
            accuracy_on_good,
            accuracy_on_bad,
            label_params["n_rows"],
        )
        return cls(label_model, np.array(params["weights"]), params["intercept"])


def fit_quality_model(
    docs: DataFrame,
    text: str = "text",
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_rows: int = 5_000,
) -> QualityModel:
    """Estimate the labellers' accuracies on all non-blank documents, and train the scorer.

    The scorer is fitted to at most ``max_training_rows`` distinct texts, sampled by hash, so
    duplicates count as one example. With no training data, the model scores every non-blank text
    with the prior probability that a document is good.
    """
    texts_df = docs.select(column(text).alias("text")).filter(col("text").rlike(WORD))
    hashed_df = texts_df.withColumn("key", xxhash64("text"))
    votes = labeller_votes(col("text"), labellers)
    with scratch_folder(docs.sparkSession, "votes") as folder:
        votes_df = store(hashed_df.select("key", votes.alias("votes")), folder)
        label_model = fit_label_model(votes_df, col("votes"), len(labellers))
        max_sample_key = (
            votes_df.select("key")
            .distinct()
            .orderBy("key")
            .limit(max_training_rows)
            .agg(F.max("key"))
            .first()[0]
        )
    if max_sample_key is None:
        prior = label_model.good_share
        return QualityModel(
            label_model, np.zeros(_N_BUCKETS), float(np.log(prior / (1 - prior)))
        )

    features = map_text_blocks(
        col("text"), lambda block: _ProseFeatures(block).vectors(), _SPARSE_VECTOR_TYPE
    )
    # Compute both in one projection, so that each task needs one Python worker instead of two.
    votes_and_features = struct(votes.alias("votes"), features.alias("features"))
    sample_df = with_struct_fields(
        hashed_df.filter(col("key") <= max_sample_key).distinct(), votes_and_features
    )
    training_df = sample_df.select(
        "key", label_model.posterior(col("votes")).alias("good"), "features"
    )
    return QualityModel(label_model, *fit_scorer(training_df.toArrow().sort_by("key")))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and ``keep`` columns, overwriting existing columns with those names.

    The score depends only on the full text, so identical texts get identical scores. Null, empty
    and blank texts score 0. The ``min_score`` threshold is inclusive.
    """
    scored_df = with_struct_fields(
        docs, struct(model.score(column(text)).alias("quality_score"))
    )
    return scored_df.withColumn("keep", col("quality_score") >= min_score)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` flags as ``keep``, leaving the columns unchanged."""
    return docs.filter(model.score(column(text)) >= min_score)


def labeller_votes(
    text: Column, labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> Column:
    """Return an array with each labeller's vote on the text."""
    schema = ", ".join(f"{name} double" for name in SIGNALS)
    signals = map_text_blocks(
        text, lambda block: _ProseFeatures(block).signals(), schema
    )
    return transform(
        array(signals),
        lambda row_signals: array(
            *(labeller.vote(row_signals) for labeller in labellers)
        ),
    )[0]


def fit_scorer(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels with full epochs of mini-batch SGD. Return the weights and intercept.

    ``examples`` holds the probability that each text is ``good``, and its ``features`` as (bucket, value) pairs.
    """
    batches = []
    for batch_indices in np.array_split(
        np.arange(examples.num_rows), max(examples.num_rows // _BATCH_ROWS, 1)
    ):
        batch = examples.take(batch_indices)
        vectors = batch["features"].combine_chunks()
        bucket, value = (field.to_numpy() for field in vectors.flatten().flatten())
        batches.append(
            (
                vectors.value_parent_indices().to_numpy(),
                bucket,
                value,
                batch["good"].to_numpy(),
            )
        )

    schedule = batches * max(_MIN_EPOCHS, -(-_MIN_STEPS // len(batches)))
    prior = np.where(np.arange(_N_BUCKETS) == _UNBROKEN_BUCKET, _UNBROKEN_PRIOR, 0.0)
    # The last weight is the intercept.
    weights = np.append(prior, 0.0)
    velocity = np.zeros(_N_BUCKETS + 1)
    for step, (row_idx, bucket, value, labels) in enumerate(schedule):
        margin = (
            np.bincount(row_idx, weights[bucket] * value, len(labels)) + weights[-1]
        )
        error = (1 / (1 + np.exp(-margin)) - labels) / len(labels)
        gradient = np.bincount(
            bucket, error[row_idx] * value, _N_BUCKETS
        ) + _WEIGHT_DECAY * (weights[:-1] - prior)
        velocity = _MOMENTUM * velocity + np.append(gradient, error.sum())
        weights -= _LEARNING_RATE * (1 - step / len(schedule)) * velocity
    return weights[:-1], float(weights[-1])


class _ProseFeatures:
    """Extracts labeller signals and scorer features from the words in a block of texts."""

    def __init__(self, block: TextBlock):
        self.block = block
        self.words = words = block.words(block.kinds != chars.SPACE)
        self.hashes = block.hasher()(words.start, words.end)
        self.first = block.kinds[words.start]
        self.last = block.kinds[words.end - 1]
        self.last_but_one = np.where(
            words.end - words.start > 1, block.kinds[words.end - 2], chars.SPACE
        )
        self.stutters = self.hashes == words.previous(self.hashes)
        bigram_hashes = chars.mix_bits(self.hashes + 3 * words.previous(self.hashes))
        self.repeated_pairs = words.repeats(bigram_hashes)
        self.repeated_phrases = words.repeats(
            chars.mix_bits(
                bigram_hashes + 3 * words.previous(words.previous(bigram_hashes))
            )
        )
        self.feature_value = 1 / (words.per_text + _WORD_PSEUDOCOUNT)
        self.n_visible = np.maximum(words.total(words.end - words.start), 1)
        overlong_idx = np.flatnonzero(words.end - words.start > _LONGEST_WORD)
        n_ascii = [
            np.count_nonzero(block.units[words.start[i] : words.end[i]] < 128)
            for i in overlong_idx
        ]
        self.unbroken = (
            np.bincount(words.text_no[overlong_idx], n_ascii, block.n_texts)
            / self.n_visible
        )

    def signals(self) -> pa.StructArray:
        """Compute the values of :data:`SIGNALS` for each text."""
        block = self.block
        words = self.words
        char_classes = self.block.kinds
        n_words = np.maximum(words.per_text, 1)
        n_visible = self.n_visible
        n_letters = block.count(char_classes >= chars.LETTER)
        n_distinct = n_words - np.bincount(
            words.repeats(self.hashes), minlength=block.n_texts
        )
        last_is_punct = self.last < chars.DIGIT
        penultimate_is_punct = (self.last_but_one > chars.SPACE) & (
            self.last_but_one < chars.DIGIT
        )
        values = {
            "n_words": words.per_text.astype(float),
            "symbols": block.count(char_classes == chars.SYMBOL) / n_visible,
            "letters": n_letters / n_visible,
            "capitals": block.count(char_classes == chars.CAPITAL)
            / np.maximum(n_letters, 1),
            "loose_marks": words.share(last_is_punct & (self.first < chars.DIGIT)),
            "trailing_marks": words.share(last_is_punct & penultimate_is_punct),
            "short_words": words.share(
                (words.end - words.start <= 3) & (self.last >= chars.LETTER)
            ),
            "stutter": words.share(self.stutters),
            "repeated_pairs": np.bincount(self.repeated_pairs, minlength=block.n_texts)
            / n_words,
            "repeated_phrases": np.bincount(
                self.repeated_phrases, minlength=block.n_texts
            )
            / n_words,
            "vocabulary": np.log1p(n_distinct) / np.log1p(n_words),
            "unbroken": self.unbroken,
        }
        return pa.StructArray.from_arrays(
            [values[name] for name in SIGNALS], list(SIGNALS)
        )

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket of every feature occurrence."""
        shape_parts = (self.stutters, self.first, self.last_but_one, self.last)
        shapes = np.ravel_multi_index(
            shape_parts,
            (2, chars.N_CHAR_CLASSES, chars.N_CHAR_CLASSES, chars.N_CHAR_CLASSES),
        )
        overlong_counts = np.rint(self.unbroken / self.feature_value).astype(np.int64)
        overlong_text_idx = np.repeat(np.arange(self.block.n_texts), overlong_counts)
        text_indices = (
            self.words.text_no,
            self.words.text_no,
            overlong_text_idx,
            self.repeated_pairs,
            self.repeated_phrases,
        )
        buckets = (
            (self.hashes % _WORD_BUCKETS).astype(np.int64),
            _WORD_BUCKETS + shapes,
            np.full(len(overlong_text_idx), _UNBROKEN_BUCKET),
            np.full(len(self.repeated_pairs), _N_BUCKETS - 2),
            np.full(len(self.repeated_phrases), _N_BUCKETS - 1),
        )
        return np.concatenate(text_indices), np.concatenate(buckets)

    def vectors(self) -> pa.ListArray:
        """Return each text's features as a sparse vector."""
        text_idx, bucket = self.features()
        flat_indices, counts = np.unique(
            text_idx * _N_BUCKETS + bucket, return_counts=True
        )
        text_idx, bucket = np.divmod(flat_indices, _N_BUCKETS)
        values = counts * self.feature_value[text_idx]
        entries = pa.StructArray.from_arrays(
            [bucket.astype(np.int16), values.astype(np.float32)], ["bucket", "value"]
        )
        offsets = np.searchsorted(text_idx, np.arange(self.block.n_texts + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
