"""Estimate the reliability of overlapping labellers from their votes alone (Dawid and Skene, 1979)."""

import logging
from dataclasses import dataclass

import numpy as np

JUNK, ABSTAIN, GOOD = 0, 1, 2
TOLERANCE = 1e-9
MAX_ITERATIONS = 2_000

# Prior probabilities of each vote (junk, abstain, good), given junk and good text. Junk fails only some heuristics,
# while good text rarely fails any. This keeps the two classes identifiable, even in a corpus with no junk.
PRIOR_VOTES = np.array([[0.5, 0.0, 0.5], [0.01, 0.0, 0.99]])
# Prior strength in pseudo-counts: a fraction of the corpus size plus a fixed number of texts.
PRIOR_SHARE, PRIOR_TEXTS = 0.003, 4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelModel:
    """Class priors for junk and good text, and vote probabilities indexed as ``confusion[truth, labeller, vote]``."""

    shares: np.ndarray
    confusion: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labeller, excluding abstentions."""
        joint = self.shares[:, None, None] * self.confusion
        return (joint[0, :, JUNK] + joint[1, :, GOOD]) / joint[:, :, [JUNK, GOOD]].sum(
            axis=(0, 2)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of good text for each row of votes. Abstentions carry no evidence."""
        log_likelihood_ratio = np.log(self.confusion[1] / self.confusion[0])[
            np.arange(votes.shape[1]), votes
        ].sum(axis=1)
        return sigmoid(log_likelihood_ratio + np.log(self.shares[1] / self.shares[0]))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation, given the distinct vote patterns and their text counts."""
    one_hot_votes = np.eye(3)[votes]
    prior = PRIOR_VOTES[:, None] * (PRIOR_SHARE * counts.sum() + PRIOR_TEXTS)
    abstain_rates = (counts @ (votes == ABSTAIN) + 1) / (counts.sum() + 2)
    # Initialise texts with two or more junk votes as junk, so one dominant junk type cannot make the others look good.
    p_good = np.maximum(1 - (votes == JUNK).sum(axis=1) / 2, 0)
    for _ in range(MAX_ITERATIONS):
        weights = np.stack([1 - p_good, p_good]) * counts
        vote_counts = (
            np.einsum("tr,rlv->tlv", weights, one_hot_votes)
            * (PRIOR_VOTES[:, None] > 0)
            + prior
        )
        confusion = (
            vote_counts
            / vote_counts.sum(axis=2, keepdims=True)
            * (1 - abstain_rates)[:, None]
        )
        confusion[:, :, ABSTAIN] = abstain_rates
        model = LabelModel((weights.sum(axis=1) + 1) / (counts.sum() + 2), confusion)
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) < TOLERANCE:
            return model
    _log.warning("The label model did not settle in %d iterations", MAX_ITERATIONS)
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))
