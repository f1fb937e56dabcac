"""Estimate the accuracy of labelling rules from their agreement, without ground truth labels.

This is the one-coin variant of Dawid and Skene's model (1979), as used in Ratner et al., "Data
programming" (NeurIPS 2016): each rule has a single accuracy, rules are conditionally independent
given the true label, and abstentions carry no information.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log, tanh

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Smooth each estimate with this many pseudo-observations at this accuracy. This keeps low-coverage
# rules useful and prevents estimates from reaching 0 or 1.
_PRIOR_VOTES = 10
_PRIOR_ACCURACY = 0.8

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


def _logit(probability: float) -> float:
    return log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good items, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def _log_odds(self, votes: Sequence):
        evidence = (
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return sum(evidence, _logit(self.good_share))

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that an item is good, given its votes."""
        return (1 + tanh(self._log_odds(votes) / 2)) / 2

    def posterior(self, votes: Column) -> Column:
        """Compute ``probability`` for an array column of each item's votes."""
        log_odds = self._log_odds([votes[rule] for rule in range(len(self.accuracies))])
        return (1 + F.tanh(F.lit(log_odds) / 2)) / 2


def _em_step(
    model: LabelModel, patterns: Sequence[tuple[Sequence[int], int]]
) -> LabelModel:
    """Run one iteration of expectation-maximisation."""
    n_good, n_items = _PRIOR_VOTES / 2, _PRIOR_VOTES
    n_correct = [_PRIOR_VOTES * _PRIOR_ACCURACY for _ in model.accuracies]
    n_votes = [_PRIOR_VOTES for _ in model.accuracies]
    for votes, count in patterns:
        p_good = model.probability(votes)
        n_good = n_good + count * p_good
        n_items = n_items + count
        for rule, vote in enumerate(votes):
            if vote != ABSTAIN:
                n_correct[rule] += count * (p_good if vote == GOOD else 1 - p_good)
                n_votes[rule] += count
    # Clamp accuracy to at least 0.5: a rule may be uninformative, but its votes are never inverted.
    return LabelModel(
        n_good / n_items, tuple(max(c / n, 0.5) for c, n in zip(n_correct, n_votes))
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the model from the number of items with each vote pattern."""
    patterns = sorted(pattern_counts.items())
    model = LabelModel(0.5, (_PRIOR_ACCURACY,) * n_rules)
    for _ in range(_MAX_ITERATIONS):
        prev_model, model = model, _em_step(model, patterns)
        param_pairs = zip(*((m.good_share, *m.accuracies) for m in (prev_model, model)))
        if all(abs(old - new) < _TOLERANCE for old, new in param_pairs):
            break
    return model
