"""Quality filtering by weak supervision: rule votes are weighted by their learned accuracies.

Requiring every rule to pass would drop good texts over a single false positive. Instead, a text is
dropped only if it is probably bad given all votes, or if it fails the base check: fewer than 20
words, or over 30% of its words in repeated passages. Null and empty texts fail that check. The
result depends on the text and not its id, so null ids are safe and duplicates get the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.columns import document_key, unique_column_name
from knotwork.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from knotwork.llm.text_measures import compute_text_metrics
from knotwork.plans.checkpoints import checkpoint_as_parquet
from knotwork.plans.joins import Lookup

_TOO_SHORT = "n_words < 20"
_BASE_FAILED = f"{_TOO_SHORT} OR 100 * n_repeat_words > 30 * n_words"


class Rule(NamedTuple):
    """Two SQL predicates over the `compute_text_metrics` columns. Abstains if neither matches."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the rule's vote for each row: `GOOD`, `BAD` or `ABSTAIN`."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words >= 50", "n_words < 30"),
    Rule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 8 * n_words",
        "word_chars < 2 * n_words OR word_chars > 10 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.05 * n_words", "n_symbols > 0.2 * n_words"),
    Rule(
        "letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.25 * word_chars",
    ),
    Rule("real_words", "n_letterless < 0.1 * n_words", "n_letterless > 0.25 * n_words"),
    Rule("capitals", "n_capitals < 0.15 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule(
        "exclamations",
        "n_exclamations < 0.05 * n_words",
        "n_exclamations > 0.25 * n_words",
    ),
    Rule(
        "stop_words",
        "n_short_words > 0.12 * n_words",
        "n_words >= 30 AND n_short_words < 0.05 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 4 * sqrt(n_words)",
        "n_words >= 20 AND n_distinct_words < least(2.5 * sqrt(n_words), 1000)",
    ),
    Rule("stutters", "n_stutters < 0.1 * n_words", "n_stutters > 0.3 * n_words"),
    Rule(
        "repeated_lines",
        "n_lines > 1 AND n_dup_lines = 0",
        "n_dup_lines > 0.4 * n_lines",
    ),
    Rule(
        "repeated_passages",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
)


class QualityAssessment(NamedTuple):
    """Per-row quality results and the fitted label model, whose voters are the rules in order."""

    verdicts: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> QualityAssessment:
    """Apply the rules to all texts, fit a label model to their votes, and classify every row.

    ``verdicts`` has ``doc_id``, the columns of `compute_text_metrics`, the ``votes`` array,
    ``quality_probability``, ``base_failed`` and ``kept``; other input columns are ignored. The
    ``min_probability`` threshold is inclusive. Texts are deduplicated for fitting, so that a large
    group of duplicates cannot bias the model. Texts under 20 words are excluded from the fit
    because ratios over so few words are too noisy.
    """
    votes = F.array(*[rule.vote() for rule in rules])
    votes_df = checkpoint_as_parquet(compute_text_metrics(docs)).withColumn(
        "votes", votes
    )
    train_df = (
        votes_df.where(f"NOT {_TOO_SHORT}").select("key.text_hash", "votes").distinct()
    )
    model = fit_label_model(train_df, len(rules))
    scored_df = votes_df.select(
        "key.doc_id",
        "*",
        model.probability(F.col("votes")).alias("quality_probability"),
        F.expr(_BASE_FAILED).alias("base_failed"),
    )
    passes_filter = ~F.col("base_failed") & (
        F.col("quality_probability") >= min_probability
    )
    return QualityAssessment(scored_df.withColumn("kept", passes_filter), model)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns regardless of name."""
    key_col = unique_column_name(docs, "key")
    assessed_df = assess_quality(docs, rules, min_probability).verdicts
    rejected_keys = Lookup.of(
        assessed_df.where("NOT kept").select(F.col("key").alias(key_col)).distinct()
    )
    return rejected_keys.join(
        docs.withColumn(key_col, document_key()), key_col, "anti"
    ).drop(key_col)
