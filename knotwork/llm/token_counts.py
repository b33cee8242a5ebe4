"""Count byte-level BPE tokens using only Spark built-in functions.

BPE never merges across the pieces produced by the pre-tokenizer pattern, so pieces are counted
first and the merges are applied once per distinct piece.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.columns import evaluate_once, text_or_empty
from knotwork.llm.kernels.pieces import BYTE_ALPHABET
from knotwork.llm.tokenizer_file import read_tokenizer

_PRETOKENIZER_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_BYTE_CHAR_TO_HEX = {
    ord(char): f"{byte:02X}" for byte, char in enumerate(BYTE_ALPHABET)
}

# Spark map lookups are linear scans, so the merges are hash-bucketed into maps of about this size.
_MERGES_PER_MAP = 8


def count_tokens_by(docs: DataFrame, by: str, tokenizer_path: str) -> DataFrame:
    """Return ``(by, n_ids)``: each group's token count, without truncation or adding special tokens.

    Groups whose texts are all null or empty are omitted.
    """
    spec = json.loads(read_tokenizer(tokenizer_path))
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
    ]
    added_tokens = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    parts = F.split(text_or_empty(), "|".join(map(re.escape, added_tokens)) or "(?!)")
    # An added token precedes every part but the first. A one-byte placeholder counts it as one id.
    pieces = F.concat(
        F.expr("if(_place = 0, array(), array('.'))"),
        F.regexp_extract_all("_part", F.lit(_PRETOKENIZER_PATTERN), 0),
    )
    return (
        docs.select(by, F.posexplode(parts).alias("_place", "_part"))
        .select(by, F.explode(pieces).alias("_piece"))
        .groupBy("_piece", by)
        .agg(F.count("*").alias("_n"))
        .withColumn("_maps", _build_merge_rank_maps(docs.sparkSession, merges))
        .select(
            by,
            "_n",
            _n_ids(F.col("_piece"), F.col("_maps"), len(merges)).alias("_each"),
        )
        .groupBy(by)
        .agg(F.expr("sum(_n * _each) AS n_ids"))
    )


def _n_ids(piece: Column, rank_maps: Column, n_merges: int) -> Column:
    """Count a piece's tokens by applying the lowest-rank merge until none applies.

    Each symbol is represented by its bytes, formatted as ``(hex)``.
    """
    get_rank = _make_rank_lookup(rank_maps, n_merges)

    def make_state(symbols: Column, is_final: bool) -> Column:
        return F.struct(symbols.alias("symbols"), F.lit(is_final).alias("is_final"))

    def find_best_merge(symbols: Column) -> Column:
        next_symbols = F.slice(symbols, 2, F.size(symbols))
        pairs = F.zip_with(
            symbols, next_symbols, lambda left, right: F.concat_ws(" ", left, right)
        )
        return F.array_min(
            F.transform(
                pairs,
                lambda pair: F.struct(get_rank(pair).alias("rank"), pair.alias("pair")),
            )
        )

    def apply_merge(symbols: Column, merge: Column) -> Column:
        new_symbol = F.replace(merge["pair"], F.lit(") ("), F.lit(""))
        merged_symbols = F.split(
            F.replace(F.array_join(symbols, " "), merge["pair"], new_symbol), " "
        )
        can_merge = merge["rank"] < n_merges
        return F.when(can_merge, make_state(merged_symbols, False)).otherwise(
            make_state(symbols, True)
        )

    def merge_step(state: Column, _: Column) -> Column:
        symbols = state["symbols"]
        next_state = evaluate_once(
            find_best_merge(symbols), lambda merge: apply_merge(symbols, merge)
        )
        return F.when(state["is_final"], state).otherwise(next_state)

    byte_symbols = F.split(F.rtrim(F.regexp_replace(F.hex(piece), "..", "($0) ")), " ")
    steps = F.sequence(F.lit(1), F.octet_length(piece))
    return F.size(
        F.aggregate(steps, make_state(byte_symbols, False), merge_step)["symbols"]
    )


def _build_merge_rank_maps(
    spark: SparkSession, merges: Sequence[Sequence[str]]
) -> Column:
    """Build an array of maps from symbol pair to merge rank.

    The result is a scalar subquery. A literal would be printed in full in every plan description,
    and the Spark driver creates and retains many of those.
    """
    rank_maps = [{} for _ in range(len(merges) // _MERGES_PER_MAP + 1)]
    for rank, tokens in enumerate(merges):
        pair = " ".join(f"({token.translate(_BYTE_CHAR_TO_HEX)})" for token in tokens)
        rank_maps[zlib.crc32(pair.encode()) % len(rank_maps)][pair] = rank
    row = pa.array([rank_maps], pa.list_(pa.map_(pa.string(), pa.int32())))
    return spark.createDataFrame(pa.table({"maps": row})).scalar()


def _make_rank_lookup(rank_maps: Column, n_merges: int) -> Callable[[Column], Column]:
    """Return a function that looks up a symbol pair's merge rank, defaulting to ``n_merges``."""

    def get_rank(pair: Column) -> Column:
        bucket = F.crc32(pair.cast("binary")) % (n_merges // _MERGES_PER_MAP + 1)
        # Reference the maps only here so that they are not copied into each row.
        ranks = F.get(rank_maps, bucket.cast("int"))
        return F.coalesce(F.try_element_at(ranks, pair), F.lit(n_merges))

    return get_rank
