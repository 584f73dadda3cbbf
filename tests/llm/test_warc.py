"""Test that WARC archives round-trip byte for byte, regardless of input partitioning."""

import gzip
import hashlib
import re
from random import Random

import pytest
from pyspark.errors import AnalysisException, PythonException

from shelfmark.llm import queries
from shelfmark.llm.warc import ArchiveLayout, read_archive, write_archive
from shelfmark.model import Table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, sample_data_dir, write_rows

PAGES = Table("pages", "page_id bigint, url string, html string")
SMALL_FILES = ArchiveLayout(max_file_bytes=6000, min_shards=4)


def generate_pages():
    rng = Random(6)
    bodies = [" ".join(generate_words(rng, rng.randrange(400))) for _ in range(60)]
    bodies += (
        ["é" * 500] * 30
        + ["x" * 999] * 3
        + ["a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    )
    rng.shuffle(bodies)
    return [
        (page_id, f"https://example.org/{rng.randrange(40)}", body)
        for page_id, body in enumerate(bodies)
    ]


def read_archive_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    return archive_dir, sorted(
        write_archive(
            create_df(spark, PAGES, generate_pages()), str(archive_dir), SMALL_FILES
        ).collect()
    )


def test_round_trip_in_sorted_order(spark, archive):
    records = sorted(read_archive(spark, str(archive[0])).collect())
    payloads = {
        record.page_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    restored = [
        (r.page_id, r.url, payloads.get(r.refers_to, r.payload).decode())
        for r in records
    ]
    assert restored == sorted(generate_pages(), key=lambda page: (page[1], page[0]))
    assert len(records) - len(payloads) == 29


def test_files_roll_over_by_compressed_size_and_are_valid_gzip(spark, archive):
    archive_dir, manifest = archive
    files = read_archive_files(archive_dir)
    assert {entry.file: entry.bytes for entry in manifest} == {
        name: len(content) for name, content in files.items()
    }
    assert len({entry.shard for entry in manifest}) == 4 < len(files)
    assert max(map(len, files.values())) <= SMALL_FILES.max_file_bytes
    assert not list(archive_dir.glob("_*"))
    text = gzip.decompress(b"".join(files.values()))
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", text)) < set(
        re.findall(rb"WARC-Record-ID: (\S+)", text)
    )
    for record in read_archive(spark, str(archive_dir)).collect():
        assert (
            b"Page-ID: %d\r\n" % record.page_id
            in gzip.decompress(files[record.file][record.offset :])[:400]
        )


def test_retry_after_crash_writes_identical_bytes(strained, archive, tmp_path):
    expected = read_archive_files(archive[0])
    # Simulate a crash that leaves a partial temp file and a complete file not listed in any manifest.
    (tmp_path / "_shard-00000-00000.warc.gz.draft").write_bytes(b"half")
    (tmp_path / min(expected)).write_bytes(expected[min(expected)])
    with pytest.raises(AnalysisException):
        read_archive(strained, str(tmp_path))
    pages_df = create_df(strained, PAGES, reversed(generate_pages())).repartition(5)
    write_archive(pages_df, str(tmp_path), SMALL_FILES)
    assert read_archive_files(tmp_path) == expected
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))


def test_read_fails_on_truncated_file(spark, tmp_path):
    write_archive(create_df(spark, PAGES, [(1, "u", "text")]), str(tmp_path))
    (record,) = read_archive(spark, str(tmp_path)).collect()
    # Truncate at a record boundary, so only the manifest check can detect the corruption.
    (tmp_path / record.file).write_bytes(
        (tmp_path / record.file).read_bytes()[: record.offset]
    )
    with pytest.raises(PythonException, match="does not match the manifest"):
        read_archive(spark, str(tmp_path)).collect()


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(page_id, None, text) for page_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "a b\r\nc: é", "y" * 1000),
        (-5, "", "y" * 1000),
        (-5, "", "y" * 1000),
    ]
    write_archive(
        with_conflicting_columns(create_df(spark, PAGES, rows)), str(tmp_path)
    )
    records = sorted(read_archive(spark, str(tmp_path)).collect())
    assert [record.payload.decode() for record in records[:-1]] == ["y" * 1000] * 2 + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert records[0].url == "about:blank"
    assert records[-1][2:7] == (None, "a%20b%0D%0Ac:%20é", "revisit", -5, 1000)


def test_handles_empty_input(spark, tmp_path):
    assert write_archive(create_df(spark, PAGES, []), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0


def test_query_matches_sql(spark, tmp_path):
    write_rows(tmp_path / "pages.parquet", PAGES, [*generate_pages(), (-1, None, None)])
    for data_dir in (str(tmp_path), sample_data_dir("sf0.01")):
        assert_query_matches_sql(spark, queries.archived_pages, data_dir, "pages")


def test_query_matches_python_reference(spark, tmp_path):
    pages = [*generate_pages(), (-1, None, None)]
    write_rows(tmp_path / "pages.parquet", PAGES, pages)
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    response_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in sorted(payloads.items()):
        type_and_ref = (
            ("response", None)
            if response_ids.get(payload, page_id) == page_id
            else ("revisit", response_ids[payload])
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert sorted(queries.archived_pages(spark, str(tmp_path)).collect()) == expected
