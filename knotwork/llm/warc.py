"""Write web pages as WARC archives, and read archives of any size in parallel.

A WARC file has no index, and the record start marker can also appear inside a payload, so a task
assigned a *split* of a file cannot tell where its first record begins. Instead, it lists every
candidate record in the split along with the offset where the next record would start. The real
records are those reachable from the start of the file along this successor chain. Pointer jumping
finds the chain in a logarithmic number of steps, first within each split and then across splits.

Files are written by Spark and read on the executors through PyArrow file systems.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from knotwork.llm.columns import text_or_empty
from knotwork.llm.kernels.warc_file import RECORD_END, WarcFile
from knotwork.llm.tasks import BATCH_BYTES
from knotwork.plans.checkpoints import checkpoint_as_parquet, checkpoint_with_metrics
from knotwork.plans.joins import Lookup, KeySalter
from knotwork.sources.versions import Versions

# Standard WARC profile for a revisit whose payload is identical to that of another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

_SPLITS_PER_TASK = 16

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
    records_per_file: int = 100_000,
) -> str:
    """Publish one record per ``(page_id, url, html)`` row under ``path`` and return the directory.

    The payload is the full html in UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a ``response``,
    and the others become ``revisit`` records that refer to it and have no payload. Null ids sort
    last, ties are broken by a hash, and duplicate rows produce duplicate records. A null or empty
    url becomes ``about:blank``. Other columns are ignored, and an empty DataFrame produces an
    empty file. ``date`` defaults to the current time.
    """
    spark = pages.sparkSession
    html = text_or_empty("html")
    rows = pages.select(
        F.col("page_id").cast("long"),
        _escape_target_uri(text_or_empty("url")).alias("url"),
        html.alias("html"),
        F.sha2(html, 256).alias("digest"),
    ).withColumn("record_id", _build_record_id())
    original_id = F.expr(
        "min(struct(page_id IS NULL, page_id, record_id)).record_id AS original_id"
    )
    originals = Lookup.of(
        rows.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_id, F.count("*").alias("n_copies"))
        .where("n_copies > 1")
    )
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = originals.join(rows, "digest", "left", ["page_id", "url"]).select(
        _format_record(timestamp)
    )
    with Versions(spark, path).publish() as output_dir:
        writer = records.write.option("maxRecordsPerFile", records_per_file)
        writer.text(output_dir, compression="none", lineSep=RECORD_END)
        _rename_to_warc_extension(spark, output_dir)
    return output_dir


def read_warc(
    spark: SparkSession,
    input_dir: str,
    split_bytes: int = 2**23,
    keep_damaged: bool = False,
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files in a directory, of any size.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``page_id``, ``fields`` (all headers, keyed by lowercase name), and the content block split into
    ``http_head`` and an undecoded ``payload``. A corrupt or truncated file raises ValueError,
    unless ``keep_damaged`` is set, in which case the records before the damage are returned.
    """
    files = (
        spark.read.format("binaryFile")
        .load(input_dir, pathGlobFilter="*.{warc,warc.gz}")
        .selectExpr(
            "regexp_replace(_metadata.file_path, '^s3a:', 's3:') AS file", "length"
        )
        .where("length > 0")
    )
    boundaries = find_split_boundaries(files, split_bytes)
    if not keep_damaged:
        end_offsets = boundaries.table.groupBy("file").agg(
            F.max("offset").alias("offset")
        )
        if damaged := files.join(end_offsets, "file").where("offset < length").first():
            raise ValueError(
                f"{damaged['file']} has no whole record at byte {damaged['offset']}."
            )
    read_splits = partial(_read_records, split_bytes)
    return (
        _repartition_splits(boundaries)
        .mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))
        .selectExpr(
            "file",
            "offset",
            "fields['warc-type'] AS record_type",
            "fields['warc-record-id'] AS record_id",
            "fields['warc-refers-to'] AS refers_to",
            "fields['warc-target-uri'] AS url",
            "try_cast(fields['page-id'] AS bigint) AS page_id",
            "fields",
            "http_head",
            "payload",
        )
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill ``columns`` of each revisit from the record it refers to, or with nulls if not found.

    ``records`` should be materialized. The join is salted, so a record referenced by many revisits
    is replicated across several tasks.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*columns)
    non_revisits = records.where(~is_revisit)
    originals = (
        non_revisits.select(F.col("record_id").alias("refers_to"), *columns)
        .join(revisits.select("refers_to").distinct(), "refers_to", "semi")
        .dropDuplicates(["refers_to"])
    )
    salter = KeySalter.of(revisits, ["refers_to"])
    return non_revisits.unionByName(
        salter.join(salter.scatter(revisits), originals, "left")
    )


def find_split_boundaries(files: DataFrame, split_bytes: int) -> Lookup:
    """Return each ``(file, offset)`` at which a file's record chain enters a split or ends.

    ``files`` has the columns ``(file, length)``.
    """
    split_starts = f"explode(sequence(0L, length - 1, {split_bytes})) AS offset"
    candidates = checkpoint_as_parquet(
        _repartition_splits(
            Lookup.of(files.selectExpr("file", split_starts))
        ).mapInArrow(
            partial(_list_candidates, split_bytes),
            "file string, offset bigint, target bigint",
        )
    )
    file_starts = files.selectExpr("file", "0L AS offset")
    entry_points = (
        candidates.selectExpr("file", "target AS offset").union(file_starts).distinct()
    )
    return _find_reachable_offsets(
        file_starts, candidates.join(entry_points, ["file", "offset"], "semi")
    )


def _find_reachable_offsets(reached: DataFrame, pointers: DataFrame) -> Lookup:
    """Find all ``(file, offset)`` reachable from ``reached`` along ``(file, offset, target)``.

    Uses pointer jumping: each iteration marks the targets of the offsets reached so far, then
    doubles the distance that every pointer covers.
    """
    while True:
        nodes, metrics = checkpoint_with_metrics(
            reached.withColumn("is_reached", F.lit(True))
            .unionByName(pointers, allowMissingColumns=True)
            .groupBy("file", "offset")
            .agg(
                F.expr("max(is_reached) AS is_reached"), F.expr("max(target) AS target")
            ),
            n_reached="count(is_reached)",
            n_leading_on="count_if(is_reached AND target IS NOT NULL)",
        )
        reached = nodes.where("is_reached").select("file", "offset")
        if not metrics["n_leading_on"]:
            return Lookup(reached, metrics["n_reached"])
        hops = nodes.where("target IS NOT NULL")
        reached = reached.union(hops.where("is_reached").select("file", "target"))
        next_hops = hops.selectExpr("file", "offset AS target", "target AS further")
        salter = KeySalter.of(hops, ["target", "file"])
        two_hops = salter.join(salter.scatter(hops), next_hops)
        pointers = two_hops.selectExpr("file", "offset", "further AS target")


def _repartition_splits(splits: Lookup) -> DataFrame:
    """Repartition a table with one row per split so that reads are spread over enough tasks."""
    n_cores = splits.table.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1, min(splits.size, 2 * n_cores), math.ceil(splits.size / _SPLITS_PER_TASK)
    )
    return splits.table.repartition(n_tasks)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
    return chain.from_iterable(
        zip(b["file"].to_pylist(), b["offset"].to_pylist()) for b in batches
    )


def _list_candidates(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List candidate records, each with the ``target`` where its chain exits the split or breaks."""
    for file, start in _places(batches):
        with WarcFile(file) as archive:
            candidates = np.array(
                list(archive.candidates(start, start + split_bytes)), np.int64
            )
        if not len(candidates):
            continue
        offsets, targets = candidates.T
        while True:
            indices = np.searchsorted(offsets, targets).clip(max=len(offsets) - 1)
            has_successor = offsets[indices] == targets
            if not has_successor.any():
                break
            targets = np.where(has_successor, targets[indices], targets)
        yield pa.record_batch(
            {"file": [file] * len(offsets), "offset": offsets, "target": targets}
        )


def _read_records(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for file, start in _places(batches):
        end = (start // split_bytes + 1) * split_bytes
        with WarcFile(file) as archive:
            for offset, fields, block in archive.records(start, end):
                rows.append(
                    (
                        file,
                        offset,
                        list(fields.items()),
                        *_split_http_block(fields, block),
                    )
                )
                n_bytes += len(block) + sum(map(len, fields.values()))
                if n_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def _split_http_block(
    fields: dict[str, str], block: bytes
) -> tuple[bytes | None, bytes]:
    if not fields.get("content-type", "").startswith("application/http"):
        return None, block
    header, _, payload = block.partition(b"\r\n\r\n")
    return header, payload


def _escape_target_uri(url: Column) -> Column:
    """Percent-encode whitespace that would terminate the header field or be trimmed from it."""
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _build_record_id() -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same records."""
    name_hash = F.sha2(F.concat_ws(" ", "digest", "url", "page_id"), 256)
    uuid_pattern = r"(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _format_record(date: str) -> Column:
    """Serialize a row as a WARC record, without the trailing record separator."""
    is_revisit = F.col("original_id") != F.col("record_id")
    http_header = F.concat(
        F.lit(_HTTP_HEADER_PREFIX), F.octet_length("html"), F.lit("\r\n\r\n")
    )
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original_id")),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(payload),
    }
    # A null value makes the whole line null, so concat_ws omits that field.
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), F.concat(http_header, payload)
    )


def _rename_to_warc_extension(spark: SparkSession, output_dir: str) -> None:
    """Rename the ``.txt`` output files to ``.warc``, the extension other WARC tools expect."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hadoop_path(output_dir)):
        source_path = status.getPath()
        if (name := source_path.getName()).endswith(".txt"):
            target_path = hadoop_path(
                source_path.getParent(), f"{name.removesuffix('.txt')}.warc"
            )
            if not fs.rename(source_path, target_path):
                raise OSError(f"Could not rename {source_path.toString()}.")
