"""Estimate the accuracy of labelling rules that vote or abstain, without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = range(3)

# Priors: their strength as a pseudocount of documents, the fraction of good documents, and a rule's vote
# probabilities (bad, abstain, good) given a bad document and given a good one.
_PRIOR_PSEUDOCOUNT = 50
_PRIOR_GOOD_SHARE = 0.85
_PRIOR_VOTES = np.array([[0.30, 0.45, 0.25], [0.02, 0.45, 0.53]])
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """A class prior and a confusion matrix per rule.

    `good_share` is the fraction of good documents. `votes[rule, label, vote]` is the probability of a rule's
    vote given the true label, bad (0) or good (1).
    """

    good_share: float
    votes: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def evidence(self) -> np.ndarray:
        """Log-likelihood ratios of good to bad by rule and vote, clipped so no vote counts against its own label."""
        log_ratios = np.log(self.votes[:, 1] / self.votes[:, 0])
        return np.clip(log_ratios, [-np.inf, -np.inf, 0], [0, np.inf, np.inf])

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint = self.votes * np.array([1 - self.good_share, self.good_share])[:, None]
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(1, 2)
        )

    def probability_good(self, patterns: np.ndarray) -> np.ndarray:
        log_odds = self.prior_log_odds + self.evidence[
            np.arange(patterns.shape[1]), patterns
        ].sum(axis=1)
        return 1 / (1 + np.exp(-log_odds))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation over the distinct vote `patterns` (one per row) and their document `counts`.

    Documents with no BAD votes are assumed to be good. This prevents label switching and keeps a clean
    corpus from being split into two classes on an irrelevant feature.
    """
    one_hot_votes = patterns[:, :, None] == np.arange(3)
    has_bad_vote = one_hot_votes[:, :, BAD].any(axis=1)
    p_good = 0.5 ** one_hot_votes[:, :, BAD].sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        weights = np.stack([(1 - p_good) * counts, p_good * counts])
        vote_counts = (
            np.einsum("tp,prv->rtv", weights, one_hot_votes)
            + _PRIOR_PSEUDOCOUNT * _PRIOR_VOTES
        )
        good_share = (weights[1].sum() + _PRIOR_PSEUDOCOUNT * _PRIOR_GOOD_SHARE) / (
            counts.sum() + _PRIOR_PSEUDOCOUNT
        )
        model = LabelModel(
            float(good_share), vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        prev_p_good = p_good
        p_good = np.where(has_bad_vote, model.probability_good(patterns), 1.0)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            return model
    warnings.warn(
        f"the label model still moved after {_MAX_ITERATIONS} steps", stacklevel=2
    )
    return model
