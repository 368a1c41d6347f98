"""Score texts for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are lexicon term densities, the proximity of those terms to second-person words, and rates of
capitals, punctuation and obfuscated spelling. In addition to the built-in English lexicons, one lexicon is
learned from the labels so that the model generalises to other languages and slang.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from leaksift.llm import characters as chars
from leaksift.llm.characters import TextBlock, Words, map_text_blocks
from leaksift.llm.lexicons import Lexicon, Terms, learn_lexicons
from leaksift.llm.model_files import save_model, load_model_params
from leaksift.llm.rows import column, unique_column_name
from leaksift.operators.rows import compute_once
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import store

# Common English insults, profanity and violent terms.
BUILTIN_LEXICONS = {
    "insults": "bastard coward creep cretin dumb fool freak idiot idiots imbecile jerk liar loser moron stupid ugly",
    "profanity": "arse ass asshole bitch bullshit crap damn fuck fucking piss shit",
    "threats": "choke die hang hurt kill murder punch shoot stab strangle",
}
# The words for "you" and "your" in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself u ur tu toi ton ta tes vous votre du dich dir dein deine tú tus usted"

_N_FOLDS = 4
_CALIBRATION_FOLD = 0
# Calibration maps whole score ranges to one value. Blending in the raw score at this weight preserves the ranking.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, GBT model and calibrator, or only ``toxic_share`` if the labels had a single class."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the new directory ``path`` so that later batches can be scored without the labels."""
        params = {"toxic_share": self.toxic_share}
        stages = {}
        if self.trees is not None:
            params |= {"terms": self.lexicon.terms, "weights": self.lexicon.weights}
            stages = {"trees": self.trees, "calibration": self.calibration}
        save_model(spark, path, "toxicity", params, **stages)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model. Its scores are identical to those of the original."""
        params = load_model_params(spark, path, "toxicity")
        if "terms" not in params:
            return cls(params["toxic_share"])
        lexicon = Lexicon(
            np.array(params["terms"], np.uint64), np.array(params["weights"])
        )
        gbt_model = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            params["toxic_share"],
            lexicon,
            gbt_model,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    n_trees: int = 15,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full text of at most ``max_training_rows`` labelled documents, sampled by hash.

    Any non-zero label means toxic. Null labels, null ids and labels without a matching document are ignored.
    Identical texts are deduplicated into one example, which is toxic if any duplicate is. The examples are
    split 75/25 between training and calibration; if either split would be missing a class, all examples are
    used for both. Training is deterministic regardless of how the examples are stored.
    """
    labels_df = labels.select(
        column(doc_id).alias("id"), (column(label).cast("int") != 0).alias("toxic")
    ).dropna()
    sample_df = (
        labels_df.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"))
        .limit(max_training_rows)
    )
    texts_df = docs.select(
        column(doc_id).alias("id"), coalesce(column(text), lit("")).alias("text")
    )
    examples_df = (
        texts_df.join(broadcast(sample_df), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples_df = examples_df.withColumn("key", xxhash64("text")).withColumn(
        "fold", pmod("key", lit(_N_FOLDS))
    )

    with scratch_folder(docs.sparkSession, "toxicity") as scratch_dir:
        examples_df = store(examples_df, f"{scratch_dir}/examples")
        # Many texts may share an id, so limiting the labels alone would not cap the number of examples.
        max_key = (
            examples_df.select("key")
            .orderBy("key")
            .limit(max_training_rows)
            .agg(F.max("key"))
            .first()[0]
        )
        examples_df = examples_df.filter(col("key") <= lit(max_key))
        is_calibration = col("fold") == _CALIBRATION_FOLD
        counts = examples_df.groupBy(is_calibration, "toxic").count().collect()
        toxic_share = sum(row["count"] for row in counts if row.toxic) / max(
            sum(row["count"] for row in counts), 1
        )
        if toxic_share in (0, 1):
            return ToxicityModel(toxic_share)

        *out_of_fold_lexicons, lexicon = learn_lexicons(
            examples_df, toxic_share, _N_FOLDS
        )
        fold_dfs = (
            examples_df.filter(col("fold") == fold).withColumn(
                "features", toxicity_features(col("text"), oof_lexicon)
            )
            for fold, oof_lexicon in enumerate(out_of_fold_lexicons)
        )
        features_df = store(
            reduce(DataFrame.union, fold_dfs).drop("text"), f"{scratch_dir}/features"
        )
        # Only a few MB, so use one sorted partition to make sums, and thus tie-breaks between splits, deterministic.
        features_df = (
            features_df.coalesce(1)
            .sortWithinPartitions("key")
            .withColumn("label", col("toxic").cast("double"))
        )
        can_split = lit(len(counts) == 4)
        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=3,
            stepSize=0.3,
            maxBins=128,
            minInstancesPerNode=10,
            seed=0,
        )
        gbt_model = gbt.fit(features_df.filter(~is_calibration | ~can_split))
        scored_df = _with_raw_probability(
            features_df.filter(is_calibration | ~can_split),
            gbt_model,
            "features",
            "rating",
        )
        calibrator = IsotonicRegression(featuresCol="rating").fit(scored_df)
    return ToxicityModel(toxic_share, lexicon, gbt_model, calibrator)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace a ``toxicity`` column holding the calibrated probability, from 0 to 1.

    The score depends only on the full text, so duplicate texts get the same score. Null is scored as empty
    text. A model trained on a single class predicts that class for every text, and one trained without labels
    predicts 0.
    """
    if model.trees is None:
        return docs.withColumn("toxicity", lit(float(model.toxic_share)))
    features_col, raw_col, calibrated_col = (
        unique_column_name(docs, name) for name in ("features", "rating", "calibrated")
    )
    features_df = docs.withColumn(
        features_col, toxicity_features(column(text), model.lexicon)
    )
    calibrator = model.calibration
    scored_df = calibrator.transform(
        _with_raw_probability(features_df, model.trees, features_col, raw_col),
        {calibrator.featuresCol: raw_col, calibrator.predictionCol: calibrated_col},
    )
    toxicity = (1 - _TIE_BREAK) * col(calibrated_col) + _TIE_BREAK * col(raw_col)
    return scored_df.withColumn("toxicity", toxicity).drop(
        features_col, raw_col, calibrated_col
    )


def toxicity_features(text: Column, learned: Lexicon) -> Column:
    """Return a vector column with the :func:`extract_dense_features` values for ``text``."""
    builtin = {
        name: Lexicon.of(words.split()) for name, words in BUILTIN_LEXICONS.items()
    }
    second_person = Lexicon.of(SECOND_PERSON.split())

    def build_feature_vectors(block: TextBlock) -> pa.ListArray:
        matrix = np.column_stack(
            list(
                extract_dense_features(block, builtin, learned, second_person).values()
            )
        )
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
        )

    return array_to_vector(
        map_text_blocks(text, build_feature_vectors, "array<double>")
    )


def extract_dense_features(
    block: TextBlock,
    builtin: dict[str, Lexicon],
    learned: Lexicon,
    second_person: Lexicon,
) -> dict[str, np.ndarray]:
    """Return the dense features of each text in a block, keyed by name. All features are 0 for empty text."""
    terms = Terms(block)
    kinds = block.kinds
    units = block.units
    words = terms.words
    n_words = np.maximum(terms.words.per_text, 1)
    builtin_hits = {
        name: lexicon.weigh(terms.hashes) > 0 for name, lexicon in builtin.items()
    }
    learned_weights = {
        "learnt_word": learned.weigh(terms.hashes),
        "learnt_stem": learned.weigh(terms.stems),
    }

    features = {"log_words": np.log1p(words.per_text)}
    features |= {
        f"{name}_density": words.share(hits) for name, hits in builtin_hits.items()
    }
    for name, weights in learned_weights.items():
        hits = np.flatnonzero(weights)
        total = np.bincount(words.text_no[hits], weights[hits], block.n_texts)
        features[f"{name}_total"] = total
        features[f"{name}_density"] = total / n_words
        features[f"{name}_peak"] = _max_per_text(words, hits, weights[hits])

    is_abusive = reduce(
        np.logical_or, builtin_hits.values(), learned_weights["learnt_word"] > 0
    )
    is_second_person = second_person.weigh(terms.hashes) > 0
    features["second_person_density"] = words.share(is_second_person)
    features["second_person_proximity"] = _proximity(
        words, is_abusive, is_second_person
    )

    is_letter = kinds >= chars.LETTER
    is_single_char = words.end - words.start == 1
    is_obfuscated_letter = (
        terms.inside & ~is_letter & (np.roll(is_letter, 1) | np.roll(is_letter, -1))
    )
    is_triple_letter = (
        is_letter & (units == np.roll(units, 1)) & (units == np.roll(units, 2))
    )
    return features | {
        "capital_rate": block.count(kinds == chars.CAPITAL)
        / np.maximum(block.count(is_letter), 1),
        "exclamation_rate": block.count(kinds == chars.EXCLAMATION) / n_words,
        "punctuation_rate": block.count(kinds == chars.PUNCTUATION) / n_words,
        "symbol_rate": block.count(kinds == chars.SYMBOL) / n_words,
        "disguised_letter_rate": block.count(is_obfuscated_letter) / n_words,
        "stretched_letter_rate": block.count(is_triple_letter) / n_words,
        "spaced_letter_rate": words.share(
            is_single_char & words.previous(is_single_char)
        ),
    }


def _max_per_text(words: Words, word_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the maximum value among the selected words of each text, with a floor of 0."""
    max_values = np.zeros(len(words.per_text))
    np.maximum.at(max_values, words.text_no[word_idx], values)
    return max_values


def _proximity(words: Words, mask_a: np.ndarray, mask_b: np.ndarray) -> np.ndarray:
    """Return the inverse of the minimum word distance between two masks per text, or 0 if either has no match."""
    positions = np.flatnonzero(mask_a | mask_b)
    left, right = positions[:-1], positions[1:]
    is_mixed_pair = (words.text_no[left] == words.text_no[right]) & (
        mask_b[left] != mask_b[right]
    )
    return _max_per_text(words, left[is_mixed_pair], 1 / (right - left)[is_mixed_pair])


def _with_raw_probability(
    df: DataFrame, model: GBTClassificationModel, features_col: str, raw_col: str
) -> DataFrame:
    """Add the GBT model's uncalibrated toxicity probability as ``raw_col``."""
    prob_col = unique_column_name(df, "chances")
    params = {model.featuresCol: features_col, model.probabilityCol: prob_col}
    scored_df = model.transform(
        df, params | {model.rawPredictionCol: "", model.predictionCol: ""}
    )
    return scored_df.select(
        "*", compute_once(vector_to_array(col(prob_col))[1]).alias(raw_col)
    ).drop(prob_col)
