"""Score whole documents by their likelihood under a GRU language model.

A text is tokenized into words, with A-Z lower-cased, followed by an end token; a null or empty
text has only the end token. The network predicts each token's symbol (see
`knotwork.llm.kernels.lexicon`) from all preceding tokens in the document. Tokens that share a
symbol split its probability by their smoothed counts, which reserves mass for unknown tokens.

Counts and weights are both learned from every training token. The counts table grows with the
corpus, so only a bounded number of common tokens is broadcast. This also removes all hot keys
from the join that looks up the remaining tokens.

The texts are scanned twice: once to count tokens and once to checkpoint them as two-byte symbols.
Training and scoring read only the encoded corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.hashing import uniform_hash
from knotwork.llm.columns import select_id_and_text
from knotwork.llm.kernels.adam import Adam, Weights
from knotwork.llm.kernels.buffers import to_binary_array, to_offsets_and_bytes
from knotwork.llm.kernels.gru import init_weights, train_on_symbols, log_likelihoods
from knotwork.llm.kernels.lexicon import (
    END_TOKEN,
    N_SHAPES,
    PSEUDO_COUNT,
    Lexicon,
    get_token_shapes,
    tokenize,
)
from knotwork.llm.tasks import WorkerSingleton, limit_arrow_batch_size
from knotwork.llm.training import train_and_average
from knotwork.plans.checkpoints import checkpoint_as_parquet

# Training is one epoch, split into rounds of (cumulative fraction of documents, learning rate).
# Early rounds are short so that the replicas' hidden units align before the replicas diverge.
_TRAINING_SCHEDULE = ((0.1, 0.03), (0.3, 0.02), (0.6, 0.01), (1.0, 0.004))

# Coalesce small partitions to this many tokens per replica, or each would see few rare tokens.
_TOKENS_PER_REPLICA = 4_000_000

_SYMBOL_DTYPE = np.dtype("<i2")

_ENCODED_SCHEMA = """
    doc_id bigint, held_out boolean, symbols binary, n_known bigint, log_counts double,
    rare array<struct<token: string, n_uses: bigint>>
"""

_CONTEXT_SCORES_SCHEMA = """
    row_no bigint, doc_id bigint, n_known bigint, log_counts double, n_tokens bigint,
    log_context double
"""


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the counts of its ``n_tokens`` training tokens, and its encoded corpus."""

    weights: Weights
    lexicon: WorkerSingleton[Lexicon]
    rare_counts: DataFrame
    n_tokens: int
    n_distinct: int
    corpus: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row.

        ``score`` is the log10 probability of the whole text, ``base_score`` is the same under the
        smoothed unigram model, and ``n_known`` counts the tokens seen in training. Null ids and
        duplicate rows are scored normally, and other columns are ignored.
        """
        return self._score_encoded(
            _encode_corpus(_flag_held_out(docs, True), self.lexicon)
        )

    def score_corpus(self) -> DataFrame:
        """Score the corpus encoded by `train_language_model`, including held-out rows."""
        return self._score_encoded(self.corpus)

    def _score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        weights, lexicon = self.weights, self.lexicon

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_score_batch(weights, lexicon.get(), batch) for batch in batches)

        input_df = encoded_df.select(
            "row_no", "doc_id", "n_known", "log_counts", "symbols"
        )
        context_scores_df = input_df.mapInArrow(score_batches, _CONTEXT_SCORES_SCHEMA)
        rare_stats_df = (
            encoded_df.select("row_no", F.inline("rare"))
            .join(self.rare_counts, "token", "left")
            .groupBy("row_no")
            .agg(
                F.expr("sum(if(n IS NULL, 0, n_uses)) AS rare_known"),
                F.expr(
                    f"sum(n_uses * log10(coalesce(n, 0) + {PSEUDO_COUNT}D)) AS rare_logs"
                ),
            )
        )
        log_counts = F.expr("log_counts + coalesce(rare_logs, 0)")
        log_total = math.log10(self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1))
        return context_scores_df.join(rare_stats_df, "row_no", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + coalesce(rare_known, 0) AS n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_context")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    n_units: int = 12,
    max_common_tokens: int = 200_000,
    seed: int = 0,
    held_out: Column | bool = False,
    n_classes: int = 64,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train a network with ``n_units`` hidden units on them.

    The network has ``n_classes`` classes of ``n_classes`` symbols each. Apart from the `N_SHAPES`
    shape symbols, each symbol represents one of the most frequent tokens.

    Rows where ``held_out`` is true (null counts as false) are excluded from training but can still
    be scored. Duplicate rows count once per occurrence. ``max_common_tokens`` limits the broadcast
    size. Empty input gives an empty vocabulary. The weights depend on the input partitioning, as
    in any data-parallel training; the counts do not.
    """
    if not N_SHAPES < n_classes**2 <= np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError(
            "The symbols must outnumber the shapes and fit into two bytes."
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = _flag_held_out(docs, held_out)
    counts_df = checkpoint_as_parquet(
        texts_df.where("NOT held_out")
        .select("text")
        .mapInArrow(_count_tokens, "token string, shape int, n bigint")
        .groupBy("token", "shape")
        .agg(F.sum("n").alias("n"))
        .withColumn("band", F.expr("int(4 * log2(n))"))
    )
    # Safe to collect: at most 256 shapes by 256 frequency bands, regardless of vocabulary size.
    summary = counts_df.groupBy("shape", "band").agg(F.count("*"), F.sum("n")).collect()
    shapes, bands, n_distinct, n_tokens = np.array(summary, np.int64).reshape(-1, 4).T
    n_at_or_above_band = np.cumsum(np.bincount(bands, n_distinct)[::-1])[::-1]
    is_common = F.col("band") >= int(
        np.count_nonzero(n_at_or_above_band > max_common_tokens)
    )
    is_common |= F.col("token") == END_TOKEN

    shape_masses = np.bincount(shapes, n_tokens + PSEUDO_COUNT * n_distinct, N_SHAPES)
    lexicon_args = (
        *_rank_tokens(counts_df.where(is_common)),
        shape_masses,
        n_classes**2,
    )
    lexicon = WorkerSingleton(docs.sparkSession, Lexicon, *lexicon_args)
    corpus = _encode_corpus(texts_df, lexicon)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    coalesced_df = corpus.coalesce(
        max(n_cores, int(n_tokens.sum()) // _TOKENS_PER_REPLICA)
    )
    weights = _train(
        coalesced_df, init_weights(Lexicon(*lexicon_args).masses, n_units, seed)
    )
    rare_counts = counts_df.where(~is_common).select("token", "n")
    totals = int(n_tokens.sum()), int(n_distinct.sum())
    return LanguageModel(weights, lexicon, rare_counts, *totals, corpus)


def _flag_held_out(docs: DataFrame, held_out: Column | bool) -> DataFrame:
    return select_id_and_text(docs, F.lit(held_out).eqNullSafe(True).alias("held_out"))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = tokenize(batch["text"])[1].value_counts().flatten()
        yield pa.record_batch(
            {"token": tokens, "shape": get_token_shapes(tokens), "n": counts}
        )


def _rank_tokens(common_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect a bounded table of tokens and counts in the order that `Lexicon` expects."""
    sort_keys = [("n", "descending"), ("token", "ascending")]
    table = common_df.select("token", "n").toArrow().sort_by(sort_keys)
    counts = {END_TOKEN: 0} | dict(
        zip(table["token"].to_pylist(), table["n"].to_pylist())
    )
    return pa.array(list(counts), pa.string()), np.array(list(counts.values()))


def _encode_corpus(texts_df: DataFrame, lexicon: WorkerSingleton[Lexicon]) -> DataFrame:
    """Encode each text as model input, assign a unique ``row_no``, and checkpoint the result."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_encode_batch(lexicon.get(), batch) for batch in batches)

    encoded_df = texts_df.mapInArrow(encode_batches, _ENCODED_SCHEMA)
    return checkpoint_as_parquet(
        encoded_df.withColumn("row_no", F.monotonically_increasing_id())
    )


def _encode_batch(lexicon: Lexicon, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Encode each text as symbols, aggregate its common tokens, and list its rare tokens."""
    offsets, tokens = tokenize(batch["text"])
    symbols = lexicon.symbols(tokens)
    counts = lexicon.counts(tokens, symbols)
    packed = to_binary_array(
        _SYMBOL_DTYPE.itemsize * offsets, symbols.astype(_SYMBOL_DTYPE, copy=False)
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "symbols": packed.cast(pa.binary()),
            "n_known": sum_per_text((counts > 0).astype(np.int64)),
            "log_counts": sum_per_text(
                np.log10(np.where(counts < 0, 1, counts + PSEUDO_COUNT))
            ),
            "rare": _count_tokens_per_text(tokens, np.flatnonzero(counts < 0), offsets),
        }
    )


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text offsets and the flat array of symbols."""
    offsets, data = to_offsets_and_bytes(batch["symbols"])
    return offsets // _SYMBOL_DTYPE.itemsize, data.view(_SYMBOL_DTYPE)


def _train(corpus: DataFrame, weights: Weights) -> Weights:
    def train_batch(optimizer: Adam, batch: pa.RecordBatch) -> int:
        _, symbols = _unpack_symbols(batch)
        train_on_symbols(optimizer, symbols)
        return len(symbols)

    train_df = corpus.where("NOT held_out")
    doc_hash = uniform_hash("training slices", "doc_id")
    start = 0.0
    for end, learning_rate in _TRAINING_SCHEDULE:
        round_df = train_df.where((doc_hash >= start) & (doc_hash < end)).select(
            "symbols"
        )
        weights = train_and_average(round_df, weights, learning_rate, train_batch)
        start = end
    return weights


def _score_batch(
    weights: Weights, lexicon: Lexicon, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Replace the symbols with their count and their log10 probability, normalised by symbol mass."""
    offsets, symbols = _unpack_symbols(batch)
    log_masses = np.add.reduceat(np.log10(lexicon.masses).take(symbols), offsets[:-1])
    log_context = log_likelihoods(weights, symbols, offsets) / math.log(10) - log_masses
    return (
        batch.drop_columns("symbols")
        .append_column("n_tokens", pa.array(np.diff(offsets)))
        .append_column("log_context", pa.array(log_context))
    )


def _count_tokens_per_text(
    tokens: pa.Array, positions: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the distinct tokens at ``positions`` and their occurrence counts, grouped by text."""
    selected = tokens.take(positions).dictionary_encode()
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    packed_keys, n_uses = np.unique(
        text_indices << 32 | selected.indices.to_numpy(), return_counts=True
    )
    field_arrays = [
        selected.dictionary.take(packed_keys & 0xFFFF_FFFF),
        pa.array(n_uses),
    ]
    return pa.ListArray.from_arrays(
        pa.array(
            np.searchsorted(packed_keys >> 32, np.arange(len(offsets))), pa.int32()
        ),
        pa.StructArray.from_arrays(field_arrays, ["token", "n_uses"]),
    )
