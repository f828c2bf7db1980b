"""Estimate the accuracy of labelling functions from their agreement alone, without ground-truth labels.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979). A vote is
1 (good), -1 (bad) or 0 (abstain), and votes are assumed to be conditionally independent given the true class.
"""

from typing import NamedTuple

import numpy as np

from shelfspark.llm.batches import sigmoid

# Weight of each prior, in documents. The priors assume labellers accept most good documents and reject half of the bad.
_PRIOR_PSEUDOCOUNT = 4
_PRIOR_GOOD_SHARE = 0.75
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.5
_TOLERANCE = 1e-7


class LabelModel(NamedTuple):
    """The proportion of good documents, and each labelling function's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of votes."""
        positive_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        negative_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes > 0) @ positive_log_ratio
            + (votes < 0) @ negative_log_ratio
        )


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_PSEUDOCOUNT * prior) / (trials + _PRIOR_PSEUDOCOUNT)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns and their document counts.

    A document is initially labelled bad if it has at least two negative votes. Accuracies are clamped to no worse than
    chance, which prevents label switching and ensures that a positive vote never lowers a document's posterior.
    """
    posterior = ((patterns < 0).sum(axis=1) < 2).astype(float)
    while True:
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        accuracy_on_good = _smoothed_rate(
            good_counts @ (patterns > 0), good_counts @ (patterns != 0), _PRIOR_ON_GOOD
        )
        accuracy_on_bad = _smoothed_rate(
            bad_counts @ (patterns < 0), bad_counts @ (patterns != 0), _PRIOR_ON_BAD
        )
        good_share = float(
            _smoothed_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE)
        )
        model = LabelModel(
            good_share,
            accuracy_on_good,
            np.maximum(accuracy_on_bad, 1 - accuracy_on_good),
        )
        posterior, previous_posterior = model.posterior(patterns), posterior
        if np.allclose(posterior, previous_posterior, rtol=0, atol=_TOLERANCE):
            return model
