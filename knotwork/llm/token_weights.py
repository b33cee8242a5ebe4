"""Convert token-based mixture weights to the word-based weights that mixing uses.

A tokenizer produces far more tokens per word in some languages than in others. The ratio is
computed per domain over all documents with built-in functions, so no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.columns import text_or_empty, split_words
from knotwork.llm.token_counts import count_tokens_by


def convert_to_word_weights(
    weights: Mapping[str, float], docs: DataFrame, label_col: str, tokenizer_path: str
) -> dict[str, float]:
    """Divide each weight by its domain's tokens-per-word ratio, measured on all untruncated texts.

    ``docs`` must have a ``text`` column and the column named by ``label_col``, and is scanned
    twice. Domains with no words fall back to the corpus-wide ratio.
    """
    domain = F.when(F.col(label_col).isin(*weights), F.col(label_col))
    texts = docs.select(domain.alias("domain"), text_or_empty().alias("text"))
    word_counts = dict(
        texts.groupBy("domain").agg(F.sum(F.size(split_words(F.col("text"))))).collect()
    )
    token_counts = dict(count_tokens_by(texts, "domain", tokenizer_path).collect())
    tokens_per_word = {
        name: token_counts[name] / n_words
        for name, n_words in word_counts.items()
        if n_words
    }
    overall_ratio = (
        sum(token_counts.values()) / sum(word_counts.values()) if tokens_per_word else 1
    )
    return {
        name: weight / tokens_per_word.get(name, overall_ratio)
        for name, weight in weights.items()
    }
