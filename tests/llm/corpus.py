"""Texts and tables for the corpus tests. All prose and junk text here is synthetic."""

from __future__ import annotations

import random
import re
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from knotwork.llm.tables import SCHEMAS
from tests.support.frames import make_arrow_table, make_df
from tests.support.tables import get_dataset_dir

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "ung sch ein ach ber keit zu pf ö tz".split(),
    "fr": "eau oi que ment é ier aux elle è ç".split(),
    "es": "ción ado ñ rr os ez ue ja ll í".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 1, 2, 3, 3))))
        + rng.choice([" "] * 20 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    ]
    return "".join(words).strip()


def junk(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text with excessive symbols, uppercase letters or separators."""
    words = prose(seed, n_words).split()
    variants = (
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(2 * w for w in words),
    )
    return variants[seed % 3]


LONG_TEXT = prose(999, 30_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "\nÉCOLE École école İ\n\nÉCOLE École école İ\n\n",
    "no\N{NO-BREAK SPACE}  break\N{IDEOGRAPHIC SPACE} \x85 \x1c wide\N{EM SPACE}\n",
    "中文😀 nul\x00 it's 12,5 <|endoftext|> a<|endoftext|>b.,. " + chr(0x88F) + "x",
    "a b c d e f g h " * 2 + "x a b c d e f g h i",
    "w " * 9,
    "x" * 3_000,
    LONG_TEXT,
]

# Null ids, duplicate rows, and different texts with the same id.
EDGE_CASE_ROWS = [
    (1, prose(1)),
    (1, prose(1)),
    (1, prose(2, lang="de")),
    (None, prose(3)),
    (None, prose(4)),
    (5, prose(4)),
    (None, None),
    (6, ""),
    (7, LONG_TEXT),
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """key key_ KEY__ digest best place copy rate posteriors n_tokens n_rows kept votes
    fingerprint id community score token_ids decoded label word row_no count lines dropped page
    host n_lines a.b""".split()
)


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


class Corpus:
    """A directory containing the documents, labels and pages tables."""

    def __init__(self, folder: str):
        self.folder = folder
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    @classmethod
    def given(cls, name: str) -> Corpus:
        return cls(get_dataset_dir(name))

    @classmethod
    def written(cls, folder: Path, rows: dict[str, list[tuple]]) -> Corpus:
        for name, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
            )
        return cls(str(folder))

    def rows(self, query: str) -> list[tuple]:
        return self.database.sql(query).fetchall()

    @cached_property
    def texts(self) -> dict[int, str]:
        return dict(
            self.rows(
                "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
            )
        )


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build rows with edge-case texts, duplicates, whitespace variants, extreme ids and nulls."""
    texts = [*EDGE_CASE_TEXTS, "one", "o n e", "on e\n", *map(prose, range(6)), junk(0)]
    ids = [2**63 - 1, -(2**63), *range(len(texts) - 2, 0, -1)]
    return {
        "documents": [
            (n, text, (None, "en")[n % 2], None, None) for n, text in zip(ids, texts)
        ],
        "labels": [(1, 0, None), (2, 1, 0), (3, 1, 0), (4, None, None), (404, 1, 1)],
        "pages": [
            (1, None, None),
            (2, "", ""),
            (3, "http://a.example/", f"<p>{LONG_TEXT}"),
        ],
    }
