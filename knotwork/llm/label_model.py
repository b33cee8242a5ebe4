"""Estimate voter accuracies from their agreement, without ground truth (Dawid and Skene 1979).

Each row has a latent label, good or bad. Each voter (labelling function) has one accuracy on good
rows and another on bad rows; abstentions carry no information. Expectation-maximisation (EM)
needs only the row count of each vote pattern, so the input is scanned once. If there are few
patterns, EM runs on the driver; otherwise each step is one aggregation over the pattern counts.
"""

from __future__ import annotations

import math
import warnings
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans.checkpoints import checkpoint_counted
from knotwork.plans.limits import RowLimit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Maximum number of vote patterns to collect to the driver. Does not affect the fitted model.
MAX_COLLECTED_PATTERNS = RowLimit("spark.knotwork.collectedPatterns", 20_000)

# Prior on voter accuracy, weighted as this many pseudo-votes per class. It assumes that a voter
# passes nearly all good rows and detects only one kind of defect.
_PRIOR_VOTES = 4
_PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.35}

_TOLERANCE = 1e-9

PatternCounts = Mapping[tuple[int, ...], int]

# Expected row counts keyed by (voter, vote, true label).
ExpectedCounts = Counter[tuple[int, int, int]]


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good rows and each voter's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        log_odds = F.lit(_logit(self.good_share))
        for voter, log_ratios in enumerate(self._evidence()):
            vote = votes[voter]
            weight = F.when(vote == GOOD, log_ratios[GOOD]).when(
                vote == BAD, log_ratios[BAD]
            )
            log_odds += weight.otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    def beliefs(self, patterns: PatternCounts) -> list[float]:
        """Compute `probability` locally for each vote pattern, for use in the E-step."""
        log_ratios = self._evidence()
        prior_log_odds = _logit(self.good_share)
        totals = (sum(map(dict.get, log_ratios, votes)) for votes in patterns)
        return [(1 + math.tanh((prior_log_odds + total) / 2)) / 2 for total in totals]

    @property
    def parameters(self) -> tuple[float, ...]:
        """The class prior and all accuracies as a flat tuple."""
        return (self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad)

    def _evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio of each possible vote, per voter."""
        return [
            {
                GOOD: math.log(good / (1 - bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good) / bad),
            }
            for good, bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]


def fit_label_model(df: DataFrame, n_voters: int, max_steps: int = 1_000) -> LabelModel:
    """Fit the model to the ``votes`` array column of all rows, for any number of voters.

    If EM has not converged after ``max_steps``, warn and return the latest model.
    """
    if n_voters < 1:
        raise ValueError("A label model needs at least one voter.")
    counted, n_patterns = checkpoint_counted(df.groupBy("votes").count())
    if n_patterns <= MAX_COLLECTED_PATTERNS.get(df.sparkSession):
        patterns = {tuple(votes): count for votes, count in sorted(counted.collect())}
        e_step = partial(_e_step_local, patterns)
    else:
        e_step = partial(_e_step_distributed, counted)

    model = _m_step(Counter(), n_voters)
    for _ in range(max_steps):
        previous_model = model
        model = _m_step(e_step(model), n_voters)
        if math.dist(previous_model.parameters, model.parameters) < _TOLERANCE:
            return model
    warnings.warn(
        f"The label model has not settled in {max_steps} steps.", stacklevel=2
    )
    return model


def _e_step_local(patterns: PatternCounts, model: LabelModel) -> ExpectedCounts:
    """Run the E-step on the driver over the collected vote patterns."""
    expected_counts: ExpectedCounts = Counter()
    for (votes, count), posterior in zip(patterns.items(), model.beliefs(patterns)):
        for voter, vote in enumerate(votes):
            expected_counts[voter, vote, GOOD] += count * posterior
            expected_counts[voter, vote, BAD] += count * (1 - posterior)
    return expected_counts


def _e_step_distributed(counted: DataFrame, model: LabelModel) -> ExpectedCounts:
    """Run the E-step as a Spark aggregation, collecting at most three rows per voter."""
    sums_df = (
        counted.withColumn("belief", model.probability(F.col("votes")))
        .select("count", "belief", F.posexplode("votes").alias("voter", "vote"))
        .groupBy("voter", "vote")
        .agg(F.expr("sum(count * belief)"), F.expr("sum(count * (1 - belief))"))
    )
    expected_counts: ExpectedCounts = Counter()
    for voter, vote, n_good, n_bad in sums_df.collect():
        expected_counts[voter, vote, GOOD], expected_counts[voter, vote, BAD] = (
            n_good,
            n_bad,
        )
    return expected_counts


def _m_step(expected_counts: ExpectedCounts, n_voters: int) -> LabelModel:
    """Run the M-step: re-estimate the parameters from the expected counts."""

    def estimate_accuracy(voter: int, label: int) -> float:
        n_correct = expected_counts[voter, label, label]
        n_votes = n_correct + expected_counts[voter, -label, label]
        return (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY[label]) / (
            n_votes + _PRIOR_VOTES
        )

    def count_rows(label: int) -> float:
        return sum(expected_counts[0, vote, label] for vote in (GOOD, ABSTAIN, BAD))

    voters = range(n_voters)
    acc_good = tuple(estimate_accuracy(voter, GOOD) for voter in voters)
    # Clamp at chance level: a voter may be uninformative, but its votes are never inverted.
    acc_bad = tuple(
        max(estimate_accuracy(voter, BAD), 1 - acc_good[voter]) for voter in voters
    )
    return LabelModel(
        (count_rows(GOOD) + 1) / (count_rows(GOOD) + count_rows(BAD) + 2),
        acc_good,
        acc_bad,
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
