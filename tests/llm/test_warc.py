"""Tests for WARC round trips, on-disk format and failure handling. All pages are synthetic."""

import gzip
import hashlib
import re

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from curbcast.llm import jobs, warc
from curbcast.llm.sql import ARCHIVE_RECORDS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_clean_text,
    table,
)
from tests.support import assert_same_rows, rows

PAGE_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
SITE_PAGES = [(n, f"http://a.org/{n}", make_clean_text(60, n % 70)) for n in range(100)]


def read_archives(directory):
    return {
        file.name: file.read_bytes() for file in sorted(directory.glob("*.warc.gz"))
    }


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    small, large = "é" * 49 + "x", "é" * 50
    cases = [
        (100 + n, None, html, None)
        for n, html in enumerate([*EDGE_CASE_TEXTS, FAKE_WARC_HEADER])
    ]
    cases += [(1, "a", small, None), (2, "b", small, None), (None, "c", large, None)]
    cases += [
        (7, FAKE_WARC_HEADER, large, None),
        (7, FAKE_WARC_HEADER, large, 7),
        (9, "é f", large, 7),
    ]
    warc.write_warc(
        table(spark, [case[:3] for case in cases], PAGE_SCHEMA), str(tmp_path)
    )
    archive_df = warc.resolve_revisits(warc.read_warc(spark, str(tmp_path)))

    def build_expected_row(page_id, _, html, refers_to):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )

    columns = (
        "page_id payload payload_bytes payload_digest record_type refers_to".split()
    )
    assert_same_rows(
        rows(archive_df, *columns), [build_expected_row(*case) for case in cases]
    )
    assert len(set(rows(archive_df, "record_id"))) == len(cases)
    assert {("about:blank",), ("%C3%A9%20f",)} <= set(rows(archive_df, "url"))


def test_files_are_sorted_size_limited_and_deterministic_across_retries(
    spark, tmp_path, monkeypatch
):
    original_write = warc._write

    def fail_first_attempt(batches, **kwargs):
        yield from original_write(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    pages_df = table(spark, SITE_PAGES, PAGE_SCHEMA)
    write_options = {"file_bytes": 4000, "min_ranges": 3}
    manifest_df = warc.write_warc(pages_df, str(tmp_path / "first"), **write_options)
    monkeypatch.setattr(warc, "_write", fail_first_attempt)
    warc.write_warc(pages_df.repartition(7), str(tmp_path / "second"), **write_options)
    files = read_archives(tmp_path / "first")
    assert files == read_archives(tmp_path / "second")
    assert any((tmp_path / "second" / "_drafts").iterdir())

    assert len(files) > 10 and max(map(len, files.values())) <= 4000
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert sorted(rows(manifest_df, "file", "file_bytes", "sha256")) == expected
    content = gzip.decompress(b"".join(files.values()))
    assert list(map(int, re.findall(rb"WARC-Page-ID: (\d+)", content))) == list(
        range(100)
    )
    assert content.count(b"WARC-Type: warcinfo") == len(files)


def test_corrupt_payload_raises_on_read(spark, tmp_path):
    warc.write_warc(table(spark, [(1, "a", "right")], PAGE_SCHEMA), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"right", b"wrong"))
    )
    with pytest.raises(PythonException, match="damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert rows(warc.write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path))) == []
    assert rows(warc.resolve_revisits(warc.read_warc(spark, str(tmp_path)))) == []


def test_sample_page_export_matches_sql(spark, sample_data):
    records_df = jobs.web_archive_export(spark, sample_data)
    assert_matches_corpus_sql(records_df, sample_data, ARCHIVE_RECORDS_SQL)
