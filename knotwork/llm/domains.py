"""A naive Bayes domain classifier, trained and applied with joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.columns import document_key, evaluate_once, text_or_empty, split_words
from knotwork.plans.checkpoints import checkpoint_with_metrics

# Words are hashed into this many features. Together the two limits keep a model within 32 MB.
N_FEATURES = 2**16
MAX_DOMAINS = 64

# Weight of the pooled word distribution when it is interpolated with each domain's distribution.
_SMOOTHING = 0.1

# Words are not independent, so a text's log-likelihood is scaled to at most this many words. This
# keeps the posterior of a long, mixed-domain text from collapsing onto its dominant domain.
_INDEPENDENT_WORDS = 6


@dataclass(frozen=True)
class DomainClassifier:
    """A trained naive Bayes model.

    ``likelihoods`` has the schema ``(feature, log_likelihoods)``, with arrays in ``domains`` order.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    likelihoods: DataFrame

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return ``(key, n_rows, n_tokens, posteriors)`` for each distinct `document_key`.

        Tokens are words, and ``n_rows`` is the number of rows with the key. Text with no known
        words, including null or empty text, gets the priors. Words are aggregated map-side, so
        only one narrow row per document is shuffled.
        """
        keyed = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
        word = F.posexplode_outer(split_words(F.col("text"))).alias("place", "word")
        words = keyed.select("key.*", "text").select("doc_id", "text_hash", word)
        indices = range(len(self.domains))
        doc_totals = (
            words.withColumn(
                "feature", F.when(F.isnotnull("word"), _feature_index("word"))
            )
            .join(F.broadcast(self.likelihoods), "feature", "left")
            .groupBy("doc_id", "text_hash")
            .agg(
                F.expr("count_if(place IS NULL OR place = 0) AS n_rows"),
                F.count("place").alias("n_words"),
                *[
                    F.sum(F.col("log_likelihoods")[i]).alias(f"evidence_{i}")
                    for i in indices
                ],
            )
        )
        discount = F.greatest("n_rows", F.col("n_words") / _INDEPENDENT_WORDS)
        scores = [
            prior + F.coalesce(F.col(f"evidence_{i}"), F.lit(0.0)) / discount
            for i, prior in enumerate(self.log_priors)
        ]
        return doc_totals.select(
            F.struct("doc_id", "text_hash").alias("key"),
            "n_rows",
            F.expr("n_words div n_rows AS n_tokens"),
            _softmax(F.array(*scores)).alias("posteriors"),
        )


def train_domain_classifier(
    examples: DataFrame, domains: Sequence[str], label: str = "domain"
) -> DomainClassifier:
    """Train on ``text`` and ``label``, ignoring rows whose label is null or not in ``domains``."""
    if not 0 < len(domains) <= MAX_DOMAINS:
        raise ValueError(f"A classifier takes from 1 to {MAX_DOMAINS} domains.")
    words = examples.where(F.col(label).isin(*domains)).select(
        F.col(label).alias("domain"),
        F.explode(split_words(text_or_empty())).alias("word"),
    )
    counts = {
        f"n_{i}": F.count_if(F.col("domain") == domain)
        for i, domain in enumerate(domains)
    }
    feature_counts, totals = checkpoint_with_metrics(
        words.groupBy(_feature_index("word").alias("feature")).agg(
            F.count("*").alias("n_all"),
            *[count.alias(name) for name, count in counts.items()],
        ),
        **{name: f"coalesce(sum({name}), 0) + 1" for name in counts},
    )
    n_all = sum(totals.values())
    # Dividing by the pooled frequency keeps the sums small without changing the posteriors.
    lifts = [F.col(name) / F.col("n_all") * (n_all / totals[name]) for name in counts]
    log_likelihoods = F.array(
        *[F.log(_SMOOTHING + (1 - _SMOOTHING) * lift) for lift in lifts]
    )
    return DomainClassifier(
        tuple(domains),
        tuple(math.log(totals[name] / n_all) for name in counts),
        feature_counts.select("feature", log_likelihoods.alias("log_likelihoods")),
    )


def _feature_index(word_col: str) -> Column:
    return F.pmod(F.xxhash64(word_col), F.lit(N_FEATURES))


def _softmax(scores: Column) -> Column:
    def normalize(exp_scores: Column) -> Column:
        total = F.aggregate(exp_scores, F.lit(0.0), lambda acc, x: acc + x)
        return evaluate_once(
            total, lambda denom: F.transform(exp_scores, lambda x: x / denom)
        )

    return evaluate_once(F.transform(scores, lambda score: F.exp(score)), normalize)
