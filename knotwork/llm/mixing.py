"""Resample a corpus to target domain weights when documents have soft domain assignments.

A document's tokens count towards each domain in proportion to its posterior, so upsampling one
domain also upsamples others. Each document therefore gets its own sampling rate, which is its
expected number of copies. The rates minimise the weighted squared error between the expected and
target token totals, by projected gradient descent with momentum (Beck and Teboulle 2009). Each
step is one pass over a narrow table, without a shuffle, and returns one number per domain.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.hashing import uniform_hash
from knotwork.llm.columns import document_key, unique_column_name
from knotwork.llm.domains import DomainClassifier
from knotwork.plans.checkpoints import checkpoint_with_metrics

logger = logging.getLogger(__name__)

# The fit has converged when a step shifts at most this fraction of ``tolerance * budget`` tokens.
_CONVERGENCE_THRESHOLD = 0.01

# Steps are cheap per row, so recomputing a few costs less than checkpointing every one.
_STEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token totals of each domain present.

    ``fitted`` has the columns of `DomainClassifier.posteriors` plus ``rate``.
    """

    fitted: DataFrame
    wanted: Mapping[str, float]
    expected: Mapping[str, float]

    def rates(self, seed: int = 0) -> DataFrame:
        """Return ``(doc_id, n_tokens, posteriors, rate, n_copies)`` for every fitted row."""
        exploded_df = self._drawn(seed).withColumn(
            "row_no", F.expr("explode(sequence(1L, n_rows))")
        )
        return exploded_df.select(
            "key.doc_id", "n_tokens", "posteriors", "rate", "n_copies"
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each fitted row ``n_copies`` times, preserving all columns regardless of name."""
        key_col = unique_column_name(docs, "key")
        copy_col = unique_column_name(docs, "copy")
        sampled_df = self._drawn(seed).where("n_copies > 0")
        joined_df = docs.withColumn(key_col, document_key()).join(
            sampled_df.selectExpr(f"key AS {key_col}", f"n_copies AS {copy_col}"),
            key_col,
        )
        return joined_df.withColumn(
            copy_col, F.expr(f"explode(sequence(1L, {copy_col}))")
        ).drop(key_col, copy_col)

    def _drawn(self, seed: int) -> DataFrame:
        """Add ``n_copies`` by unbiased, hash-based stochastic rounding of each rate."""
        return self.fitted.withColumn(
            "n_copies", F.floor(F.col("rate") + uniform_hash(seed, "key"))
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> Mixture:
    """Fit sampling rates in ``[0, max_rate]`` so that domain token shares match ``weights``.

    The budget defaults to the available token count. Domains missing from ``weights`` get weight
    zero. A domain that is not the most likely one for any non-empty document is treated as absent,
    and its weight is redistributed. Fitting stops when each total is within ``tolerance`` of its
    target. Failing that, it stops at the least-squares optimum or after ``max_steps``, and logs a
    warning.

    Rates depend only on the posteriors, so ties and duplicate rows get equal rates; every duplicate
    counts towards the totals. Null and empty texts have no tokens and get the rate implied by the
    priors. Null ids are allowed, and other columns are ignored.
    """
    domains = classifier.domains
    if not weights.keys() <= set(domains) or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError(
            f"Weights must be finite, not negative, and for domains among {domains}."
        )
    argmax_sql = "array_position(posteriors, array_max(posteriors)) - 1"
    indices = range(len(domains))
    state, metrics = checkpoint_with_metrics(
        classifier.posteriors(docs).selectExpr("*", "1D AS rate", "1D AS previous"),
        **_totals(indices),
        **{
            f"leads_{i}": f"count_if(n_tokens > 0 AND {argmax_sql} = {i})"
            for i in indices
        },
    )

    present_indices = [i for i in indices if metrics[f"leads_{i}"]]
    names = [domains[i] for i in present_indices]
    available_tokens = [metrics[f"total_{i}"] for i in present_indices]
    budget = sum(available_tokens) if token_budget is None else token_budget
    total_weight = sum(weights.get(name, 0) for name in names) or 1
    target_tokens = [budget * weights.get(name, 0) / total_weight for name in names]

    solver = _ProjectedGradientDescent(
        state, present_indices, available_tokens, target_tokens, max_rate
    )
    for _ in range(max_steps):
        if (
            solver.is_within(tolerance)
            or solver.step() <= _CONVERGENCE_THRESHOLD * tolerance * budget
        ):
            break
    mixture = Mixture(
        solver.state.drop("previous"),
        dict(zip(names, target_tokens)),
        dict(zip(names, solver.totals)),
    )
    if not solver.is_within(tolerance):
        logger.warning(
            "Wanted the tokens %s but reached %s.", mixture.wanted, mixture.expected
        )
    return mixture


class _ProjectedGradientDescent:
    """Optimise the sampling rates in ``state`` by projected gradient descent.

    Each domain's squared error is divided by the larger of its available and target token counts,
    and rate updates are measured in tokens. With this scaling, a unit step without momentum never
    overshoots.
    """

    def __init__(
        self,
        state: DataFrame,
        domains: Sequence[int],
        available_tokens: Sequence[float],
        target_tokens: Sequence[float],
        max_rate: float,
    ):
        self.state = state
        self.totals = self._earlier = available_tokens
        self._domains = domains
        self._wanted = target_tokens
        self._scales = list(map(max, available_tokens, target_tokens))
        self._max_rate = float(max_rate)
        self._n_gains = self._n_steps = 0

    def is_within(self, tolerance: float) -> bool:
        """Return whether every total is within the relative ``tolerance`` of its target.

        For a zero target, the tolerance is relative to the domain's available tokens.
        """
        terms = zip(self.totals, self._wanted, self._scales)
        return all(
            abs(total - target) <= tolerance * (target or scale)
            for total, target, scale in terms
        )

    def step(self) -> float:
        """Update all rates and return the total absolute change, in tokens."""
        momentum = self._n_gains / (self._n_gains + 3)
        lookahead = [
            curr + momentum * (curr - prev)
            for curr, prev in zip(self.totals, self._earlier)
        ]
        gradient = sum(
            F.col("posteriors")[domain] * ((total - target) / scale)
            for domain, total, target, scale in zip(
                self._domains, lookahead, self._wanted, self._scales
            )
        )
        updated_rate = F.col("rate") + momentum * F.expr("rate - previous") - gradient
        projected_rate = F.greatest(
            F.lit(0.0), F.least(F.lit(self._max_rate), updated_rate)
        )
        metrics = self._advance(
            self.state.withColumns({"rate": projected_rate, "previous": F.col("rate")}),
            shifted="sum(n_rows * n_tokens * abs(rate - previous))",
            **_totals(self._domains),
        )
        totals = [metrics[f"total_{domain}"] for domain in self._domains]
        # Adaptive restart: reset momentum to zero when it overshoots and the loss stops decreasing.
        self._n_gains = (
            self._n_gains + 1 if self._loss(totals) < self._loss(self.totals) else 0
        )
        self._earlier, self.totals = self.totals, totals
        return metrics["shifted"]

    def _advance(self, state: DataFrame, **aggregates: str) -> dict[str, float]:
        """Set the state and return its metrics. Steps since the last checkpoint are recomputed."""
        self._n_steps += 1
        if self._n_steps % _STEPS_PER_CHECKPOINT == 0:
            self.state, metrics = checkpoint_with_metrics(state, **aggregates)
            return metrics
        self.state = state
        return dict(zip(aggregates, state.selectExpr(*aggregates.values()).first()))

    def _loss(self, totals: Sequence[float]) -> float:
        terms = zip(totals, self._wanted, self._scales)
        return sum((total - target) ** 2 / scale for total, target, scale in terms)


def _totals(domains: Sequence[int]) -> dict[str, str]:
    """Build named SQL aggregates for the expected token total of each domain."""
    return {
        f"total_{i}": f"sum(n_rows * n_tokens * rate * posteriors[{i}])"
        for i in domains
    }
