"""Counts that describe a text, computed inside its row by built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.columns import document_key, evaluate_once, text_or_empty, split_words

# Must be a power of two, since windows are built by doubling.
_WINDOW_WORDS = 8


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """The `document_key` of every row as ``key``, and these counts, all zero for a null text.

    ``n_words``, ``n_distinct_words``
    ``word_chars``      code points in words
    ``n_symbols``       characters among ``#*$%&|<>``
    ``n_capitals``, ``n_non_letters``, ``n_exclamations``  such characters in words
    ``n_short_words``   words of one to three letters, which stand in for stop words
    ``n_letterless``    words without a letter
    ``n_stutters``      words that equal the word before
    ``n_lines``         lines with a word
    ``n_dup_lines``     those that equal an earlier line
    ``n_repeat_words``  words inside an eight-word window that occurs more than once
    """
    text = F.col("text")
    parts = docs.select(
        document_key().alias("key"), text_or_empty().alias("text")
    ).select(
        "key",
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Little is left of prose without small letters and white space, so it is cheap to search.
        F.regexp_replace(text, r"[a-z\s]+", "").alias("rest"),
        _count(text, r"(?<!\S)\p{L}{1,3}+(?!\S)").alias("n_short_words"),
        _count(text, r"(?<!\S)[^\s\p{L}]++(?!\S)").alias("n_letterless"),
    )
    rest = F.col("rest")
    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count(rest, "[#*$%&|<>]"),
        "n_capitals": _count(rest, r"\p{Lu}"),
        "n_non_letters": _count(rest, r"[^\p{L}\p{M}]"),
        "n_exclamations": _count(rest, "!"),
        "n_short_words": F.col("n_short_words"),
        "n_letterless": F.col("n_letterless"),
        "n_stutters": evaluate_once(F.col("words"), _count_consecutive_repeats),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": evaluate_once(
            _window_hashes(F.col("words")), _count_words_in_repeated_windows
        ),
    }
    return parts.select(
        "key", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_consecutive_repeats(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, place: word == F.get(words, place - 1)))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each window: words are hashed in pairs, then those in pairs, and so on."""

    def doubled(runs: Column, width: int) -> Column:
        def pair_up(shorter: Column) -> Column:
            n_longer = F.greatest(F.size(shorter) - width, F.lit(0))
            halves = F.slice(shorter, 1, n_longer), F.slice(
                shorter, 1 + width, n_longer
            )
            return F.zip_with(*halves, lambda first, second: F.xxhash64(first, second))

        return evaluate_once(runs, pair_up)

    runs, width = words, 1
    while width < _WINDOW_WORDS:
        runs, width = doubled(runs, width), 2 * width
    return runs


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """The number of words that repeated windows cover. Sorting brings equal windows together."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, place: F.get(starts, place + 1) - start
        )
        return F.aggregate(
            gaps, F.lit(0), lambda n, gap: n + F.least(gap, F.lit(_WINDOW_WORDS))
        )

    numbered = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    n_covered = evaluate_once(
        evaluate_once(F.sort_array(numbered), repeated_starts), covered
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        n_covered
    )
