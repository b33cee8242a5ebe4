"""Tests that WARC archives round-trip regardless of split boundaries and payload content.

All records built here, including the fake and corrupt ones, are synthetic test data.
"""

import gzip
from collections import Counter
from datetime import datetime, timezone
from itertools import accumulate
from pathlib import Path

import pytest

from knotwork.llm import queries
from knotwork.llm.kernels.warc_file import WarcFile
from knotwork.llm.warc import read_warc, resolve_revisits, write_warc
from knotwork.plans.checkpoints import checkpoint
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support.checks import assert_matches_sql
from tests.support.frames import make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block, content_length=None):
    content_length = len(block) if content_length is None else content_length
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-length: {content_length}"
    return f"{header}\r\n\r\n".encode() + block + b"\r\n\r\n"


# Embeds complete fake records, one with an oversized length, and one ending at the real record's end.
FAKE_RECORD_PAYLOAD = (
    b"\r\n\r\n"
    + make_warc_record(b"false") * 9
    + make_warc_record(b"", 10**9)
    + make_warc_record(b"merging")[:-4]
)
BLOCKS = [
    b"",
    FAKE_RECORD_PAYLOAD,
    b"\xff\x00" * 900,
    gzip.compress(make_warc_record(b"false")) * 3,
    FAKE_RECORD_PAYLOAD * 5,
    b"last",
]


def write_archive(output_dir, blocks, is_zipped):
    """Write the blocks as WARC records and return the file path and record offsets."""
    records = [
        (
            gzip.compress(make_warc_record(block), 0)
            if is_zipped
            else make_warc_record(block)
        )
        for block in blocks
    ]
    path = output_dir / ("a b%.warc.gz" if is_zipped else "a b%.warc")
    path.write_bytes(b"".join(records))
    return path, [0, *accumulate(map(len, records))][:-1]


def test_query_matches_its_sql(spark, corpus):
    result_df = queries.archived_pages(spark, corpus.folder)
    assert_matches_sql(result_df, corpus, queries.ARCHIVED_PAGES_SQL)


@pytest.mark.parametrize("is_zipped", [False, True])
def test_splits_partition_candidates_including_false_positives(tmp_path, is_zipped):
    path, offsets = write_archive(tmp_path, BLOCKS, is_zipped)
    file_size = path.stat().st_size
    with WarcFile(path.as_uri()) as reader:
        all_candidates = list(reader.candidates(0, file_size))
        for split_bytes in (1, 7, 500):
            splits = (
                reader.candidates(start, start + split_bytes)
                for start in range(0, file_size, split_bytes)
            )
            assert [
                candidate for split in splits for candidate in split
            ] == all_candidates
    assert set(all_candidates) > set(zip(offsets, [*offsets[1:], file_size]))


@pytest.mark.parametrize("split_bytes", [90, 10**6])
def test_ignores_fake_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    archives = [
        write_archive(tmp_path, BLOCKS * 3, is_zipped) for is_zipped in (False, True)
    ]
    rows = read_warc(spark, str(tmp_path), split_bytes).collect()
    assert sorted(
        (row.file.endswith(".gz"), row.offset, row.payload) for row in rows
    ) == [
        (path.suffix == ".gz", *row)
        for path, offsets in archives
        for row in zip(offsets, BLOCKS * 3)
    ]
    assert {(row.record_type, row.fields["note"]) for row in rows} == {
        ("resource", "two lines")
    }


def test_corrupt_record_raises_or_truncates_read(spark, tmp_path):
    for is_zipped in (False, True):
        path, offsets = write_archive(tmp_path, BLOCKS, is_zipped)
        data = path.read_bytes()
        path.write_bytes(data[: offsets[2] + 200] + data[offsets[2] + 201 :])
    with pytest.raises(ValueError, match="has no whole record at byte"):
        read_warc(spark, str(tmp_path))
    recovered_rows = read_warc(spark, str(tmp_path), keep_damaged=True).collect()
    assert sorted(row.payload for row in recovered_rows) == sorted(BLOCKS[:2] * 2)


def test_edge_case_pages_round_trip(spark, tmp_path, large_joins):
    duplicate_html = prose(1)
    long_html = "é" * 5_000_000
    rows = [(n, f"http://a.example/{n}", duplicate_html) for n in range(-3, 40)]
    rows += [
        (None, "u", duplicate_html),
        (50, "u", "x" * 99),
        (51, "u", "x" * 99),
        (52, "u", long_html),
    ]
    rows += [(53, "u", FAKE_RECORD_PAYLOAD.decode())] * 2 + [
        (54, "u", "é" * 50),
        (55, "u", "é" * 50),
    ]
    malformed_rows = [(60, None, None), (61, "a b\r\n\r\nWARC/1.1", "")]
    pages_df = add_conflicting_columns(
        make_df(spark, rows + malformed_rows, PAGE_SCHEMA)
    )

    output_dir = write_warc(pages_df, str(tmp_path), records_per_file=5)
    actual = resolve_revisits(checkpoint(read_warc(spark, output_dir))).collect()
    expected = [*rows, (60, "about:blank", ""), (61, "a%20b%0D%0A%0D%0AWARC/1.1", "")]
    assert Counter(
        (row.page_id, row.url, row.payload.decode()) for row in actual
    ) == Counter(expected)
    page_id_by_record_id = {row.record_id: row.page_id for row in actual}
    revisits = {
        row.page_id: page_id_by_record_id[row.refers_to]
        for row in actual
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys([None, *range(-2, 40)], -3) | {55: 54}


def test_written_record_conforms_to_warc_format(spark, tmp_path):
    pages_df = make_df(spark, [(7, "http://a.example/", "é")], PAGE_SCHEMA).coalesce(1)
    date = datetime(2020, 1, 2, 3, tzinfo=timezone.utc)
    (path,) = Path(write_warc(pages_df, str(tmp_path), date=date)).glob("*.warc")
    warc_header, http_header, payload, trailing_bytes = path.read_bytes().split(
        b"\r\n\r\n"
    )
    version, *header_lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in header_lines)

    assert (version, payload.decode(), trailing_bytes) == ("WARC/1.1", "é", b"")
    assert fields["WARC-Date"] == "2020-01-02T03:00:00Z"
    assert len(fields["WARC-Record-ID"]) == len("<urn:uuid:>") + 36
    assert int(fields["Content-Length"]) == len(http_header) + 4 + len(payload)
    assert http_header.startswith(b"HTTP/1.1 200 OK") and http_header.endswith(
        b"Content-Length: 2"
    )
