"""Estimate the accuracy of noisy labelling rules without ground-truth labels.

This is the two-class model of Dawid and Skene (1979): each rule has separate accuracies on good and bad rows, and
rules are conditionally independent given the class. A rule that detects only one kind of bad row therefore gets a
high weight when it votes ``BAD`` and a low weight when it votes ``GOOD``. Abstentions carry no class information.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1
# The driver collects one count per distinct vote combination, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# The priors are weighted as _PRIOR_ROWS pseudo-observations and break the symmetry between the two classes.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.35
_PRIOR_ROWS = 20
_MIN_ERROR = 1e-3
_TOLERANCE = 1e-7
_MAX_STEPS = 500

_VoteCounts = Sequence[tuple[Sequence[int], int]]


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the proportion of good rows and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, votes: Sequence[Column]) -> LabelModel:
        """Fit the model by expectation-maximisation, after aggregating all rows in Spark to counts per vote combination."""
        if not 0 < len(votes) <= MAX_RULES:
            raise ValueError(
                f"A label model takes 1 to {MAX_RULES} rules, not {len(votes)}."
            )
        vote_counts = sorted(df.groupBy(array(*votes)).count().collect())
        model = cls(
            _PRIOR_GOOD_SHARE,
            (_PRIOR_ON_GOOD,) * len(votes),
            (_PRIOR_ON_BAD,) * len(votes),
        )
        for _ in range(_MAX_STEPS):
            prev_model = model
            model = model._improved(vote_counts)
            if math.dist(prev_model._parameters(), model._parameters()) < _TOLERANCE:
                break
        return model

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a row is good given its votes."""
        log_odds = lit(self._prior_log_odds())
        for vote, weights in zip(votes, self._evidence(), strict=True):
            log_odds += (
                when(vote == GOOD, weights[GOOD])
                .when(vote == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good versus bad) for every possible vote."""
        return [
            {
                GOOD: math.log(good_accuracy / (1 - bad_accuracy)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_accuracy) / bad_accuracy),
            }
            for good_accuracy, bad_accuracy in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def _improved(self, vote_counts: _VoteCounts) -> LabelModel:
        """Run one EM iteration: compute expected class counts per vote combination, then re-estimate the parameters."""
        rule_weights = self._evidence()
        good_counts = []
        bad_counts = []
        for votes, count in vote_counts:
            log_odds = self._prior_log_odds() + sum(
                weights[vote] for weights, vote in zip(rule_weights, votes)
            )
            good_counts.append((votes, count / (1 + math.exp(-log_odds))))
            bad_counts.append((votes, count / (1 + math.exp(log_odds))))
        return LabelModel(
            _smoothed_proportion(
                sum(n for _, n in good_counts),
                sum(n for _, n in bad_counts),
                _PRIOR_GOOD_SHARE,
            ),
            tuple(
                _estimate_accuracy(good_counts, rule_index, GOOD, _PRIOR_ON_GOOD)
                for rule_index in range(len(rule_weights))
            ),
            tuple(
                _estimate_accuracy(bad_counts, rule_index, BAD, _PRIOR_ON_BAD)
                for rule_index in range(len(rule_weights))
            ),
        )


def _estimate_accuracy(
    vote_counts: _VoteCounts, rule_index: int, true_label: int, prior: float
) -> float:
    n_correct, n_incorrect = (
        sum(n for votes, n in vote_counts if votes[rule_index] == vote)
        for vote in (true_label, -true_label)
    )
    return _smoothed_proportion(n_correct, n_incorrect, prior)


def _smoothed_proportion(successes: float, failures: float, prior: float) -> float:
    proportion = (successes + _PRIOR_ROWS * prior) / (
        successes + failures + _PRIOR_ROWS
    )
    return min(max(proportion, _MIN_ERROR), 1 - _MIN_ERROR)
