"""Per-row reports that apply each corpus operator to a full table in a data directory.

Where all or part of a result can be expressed in SQL, the equivalent DuckDB statement follows
the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm import bpe
from knotwork.llm.columns import text_or_empty, split_words
from knotwork.llm.exact_dedup import find_exact_duplicates
from knotwork.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    compute_filter_failures,
)
from knotwork.llm.html_extraction import (
    generate_synthetic_pages,
    extract_main_text,
    extract_visible_text,
    train_block_classifier,
)
from knotwork.llm.language_model import train_language_model
from knotwork.llm.line_dedup import drop_boilerplate_lines
from knotwork.llm.mixing import fit_mixture
from knotwork.llm.quality_classifier import train_quality_classifier
from knotwork.llm.quality_rules import assess_quality
from knotwork.llm.simhash import find_near_duplicates
from knotwork.llm.tables import (
    LANGUAGE_WEIGHTS,
    get_default_tokenizer_path,
    train_language_classifier,
    read_table,
)
from knotwork.llm.token_files import read_token_files, write_token_files
from knotwork.llm.warc import read_warc, resolve_revisits, write_warc
from knotwork.plans.checkpoints import checkpoint_as_parquet, new_scratch_path

END_OF_DOCUMENT_ID = 2
MIN_QUALITY_SCORE = 0.3
N_FOLDS = 5


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, get_default_tokenizer_path(), END_OF_DOCUMENT_ID)
    return read_token_files(spark, path, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that give each language its target share of tokens."""
    classifier = train_language_classifier(spark, data_dir)
    mixture = fit_mixture(
        read_table(spark, data_dir, "documents"), classifier, LANGUAGE_WEIGHTS
    )
    posteriors = [
        F.col("posteriors")[index].alias(f"posterior_{language}")
        for index, language in enumerate(classifier.domains)
    ]
    return mixture.rates().select("doc_id", "n_tokens", *posteriors, "rate", "n_copies")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the weighted rule vote."""
    return assess_quality(read_table(spark, data_dir, "documents")).verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


BASE_QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the id to keep."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digested AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM digested
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on four of five folds."""
    held_out = _in_fold(1)
    model = train_language_model(
        read_table(spark, data_dir, "documents"), held_out=held_out
    )
    return model.score_corpus().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible lines, excluding those repeated across pages of the same host."""
    # The lines are read twice, and checkpointing them is cheaper than parsing the pages again.
    visible_text = extract_visible_text(read_table(spark, data_dir, "pages")).drop(
        "html"
    )
    return drop_boilerplate_lines(checkpoint_as_parquet(visible_text))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, without menus, notices, ads, comments or markup."""
    classifier = train_block_classifier(
        checkpoint_as_parquet(generate_synthetic_pages(spark))
    )
    extracted = extract_main_text(read_table(spark, data_dir, "pages"), classifier)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = train_quality_classifier(docs, labels).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of their decoded text."""
    return with_bpe_digests(read_table(spark, data_dir, "documents")).drop("token_ids")


def with_bpe_digests(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids)`` for every row.

    The digests let callers verify the ids and a lossless round trip without needing the texts.
    """
    return bpe.encode_and_decode(
        docs.select("doc_id", "text"), get_default_tokenizer_path()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives and read back each page's record metadata."""
    archive_dir = write_warc(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    records = read_warc(spark, archive_dir).selectExpr(
        "record_type",
        "record_id",
        "refers_to",
        "page_id",
        "page_id AS payload_page",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    payload_columns = ["payload_page", "payload_bytes", "payload_digest"]
    return resolve_revisits(checkpoint_as_parquet(records), payload_columns).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', payload_page, NULL) AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH digested AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM digested
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM ranked
"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five common filters remove, by source and label, for every filter order.

    A text fails A if it is too short, B if it has too many repeated words, C if it has too many
    uppercase letters, D if it contains a symbol, and E if it is a duplicate.
    """
    text = text_or_empty()
    words = split_words(text)
    filters = {
        "A": F.size(words) < 200,
        "B": 2 * F.size(F.array_distinct(words)).cast("long") < F.size(words),
        "C": 50 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }
    failures = compute_filter_failures(
        read_table(spark, data_dir, "documents"), filters
    )
    labels = read_table(spark, data_dir, "labels")
    label_subsets = {
        "good": labels.where("quality = 1"),
        "toxic": labels.where("toxic = 1"),
    }
    return audit_filter_orders(failures, label_subsets)


def _in_fold(fold: int) -> Column:
    """Test fold membership by the CRC32 of ``doc_id``. Rows with a null id are in no fold."""
    return F.expr(f"crc32(string(doc_id)) % {N_FOLDS} <=> {fold}")
