"""Estimate the accuracy of overlapping labellers from their agreement alone (Dawid and Skene, 1979).

Each labeller votes good, votes bad or abstains, and has separate accuracies on good and bad rows.
Abstentions carry no information. Rows with identical votes are interchangeable, so Spark counts each
vote pattern over all rows, and expectation-maximisation runs on those counts.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Twelve labellers produce at most 3^12 vote patterns, which bounds the rows collected to the driver.
MAX_LABELLERS = 12

# Priors, each weighted as _PRIOR_PSEUDOCOUNT rows: most rows are good, and a labeller rarely rejects
# a good row but detects only some kinds of bad row. The priors also prevent label switching.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4
_PRIOR_PSEUDOCOUNT = 20
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good rows, and each labeller's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray
    n_rows: int

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        prior, good_weights, bad_weights = self._log_odds()
        log_likelihood_ratios = (
            when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return 1 / (1 + exp(-sum(log_likelihood_ratios, lit(prior))))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good row, and each labeller's log-likelihood ratios for good and bad votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )


def fit_label_model(df: DataFrame, votes: Column, n_labellers: int) -> LabelModel:
    """Fit a label model to ``votes``, an array column with one vote per labeller. Empty input returns the priors."""
    if not 0 < n_labellers <= MAX_LABELLERS:
        raise ValueError(
            f"there must be 1 to {MAX_LABELLERS} labellers, not {n_labellers}"
        )
    pattern_counts = sorted(
        df.select(votes.alias("votes")).groupBy("votes").count().collect()
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, n_labellers
    )
    counts = np.array([count for _, count in pattern_counts], np.int64)
    good_votes = patterns == GOOD
    bad_votes = patterns == BAD
    n_rows = int(counts.sum())

    ones = np.ones(n_labellers)
    model = LabelModel(
        _PRIOR_GOOD_SHARE, _PRIOR_ON_GOOD * ones, _PRIOR_ON_BAD * ones, n_rows
    )
    posterior = np.full(len(counts), np.inf)
    for _ in range(_MAX_STEPS):
        prior, good_weights, bad_weights = model._log_odds()
        prev_posterior = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        if np.all(np.abs(posterior - prev_posterior) < _TOLERANCE):
            break
        expected_good = counts * posterior
        expected_bad = counts * (1 - posterior)
        model = LabelModel(
            _smoothed_rate(expected_good.sum(), n_rows, _PRIOR_GOOD_SHARE),
            _smoothed_rate(
                expected_good @ good_votes,
                expected_good @ (good_votes | bad_votes),
                _PRIOR_ON_GOOD,
            ),
            _smoothed_rate(
                expected_bad @ bad_votes,
                expected_bad @ (good_votes | bad_votes),
                _PRIOR_ON_BAD,
            ),
            n_rows,
        )
    return model


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray | int, prior: float
) -> np.ndarray:
    return (successes + prior * _PRIOR_PSEUDOCOUNT) / (trials + _PRIOR_PSEUDOCOUNT)
