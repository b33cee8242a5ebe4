"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters: exactly the characters that ``\s`` matches in Spark's regular expressions.
WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``(doc_id long, text, *extra_cols)``, with null text as an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def split_words(text: Column) -> Column:
    """Split text on `WHITESPACE` into an array of non-empty words."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def document_key() -> Column:
    """Return a struct key for joining narrow results back to their documents.

    The key is never null, and it distinguishes different texts with the same id or a null id.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), func)[0]
