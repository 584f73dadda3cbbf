"""Tests that reloading a source never silently skips data or loads it twice."""

import os
from datetime import UTC, date, datetime, timedelta

import pytest

from shelfmark.cli import main
from shelfmark.model import (
    CATALOG_TABLES,
    PRODUCTS,
    SIMILAR_PRODUCTS,
    STAGED_PRODUCTS,
    STAGED_SIMILAR,
    STAGED_TABLES,
)
from shelfmark.plans import queries
from shelfmark.plans.load import (
    load_dump,
    load_ledger,
    load_staged,
    read_rejection_reasons,
)
from shelfmark.plans.validation import RECORD_VIOLATIONS
from shelfmark.sources.store import TableStore
from tests.small_dump import SMALL_DUMP, write_text
from tests.support import assert_same_rows, write_rows, read_committed_rows

ARRIVAL = datetime(2024, 1, 1, tzinfo=UTC)

# Synthetic dump that violates each validation rule once.
DIRTY_DUMP = f"""Id:   1
ASIN: A
similar: 3 B B ELEVEN_LONG
Id:   1
ASIN: B
title: {"t" * 501}
Id:   x
categories: 1
Id:   4
ASIN: CLEAN
"""


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "catalog")


def summarize_report(report):
    return [
        (version.note["accepted"], version.note["record_count"])
        for version in report.tried
    ], len(report.refused)


def test_incremental_load_writes_only_products_from_new_file(store, tmp_path):
    dump_dir = str(tmp_path / "dump")
    write_text(tmp_path / "dump/a.txt", SMALL_DUMP)
    (first_version,) = load_dump(dump_dir, store).tried
    write_text(tmp_path / "dump/b.txt", "Id:   9\nASIN: X9\nsimilar: 2 A1 Y1\n")
    assert summarize_report(load_dump(dump_dir, store)) == ([(True, 1)], 0)
    assert summarize_report(load_dump(dump_dir, store)) == ([], 0)

    original_segment, *new_segments = store.current().segments[PRODUCTS.name]
    assert [original_segment] == first_version.segments[PRODUCTS.name]
    assert [(segment.row_count, segment.is_patch) for segment in new_segments] == [
        (1, False),
        (1, True),
    ]
    assert set(read_committed_rows(store.folder, PRODUCTS)) > {
        ("X9", 9, None, None, None),
        ("Y1", None, None, None, None),
    }
    assert [
        row.row_count
        for row in load_ledger(store).filter("table_name = 'products'").collect()
    ] == [7, 8]


def test_rejected_file_is_reported_until_corrected(store, tmp_path):
    dump_path = write_text(tmp_path / "dump.txt", DIRTY_DUMP)
    report = load_dump(dump_path, store)
    assert summarize_report(report) == ([(False, 4)], 1)
    expected = [
        (0, "A", "repeated_key", "similar_products", 2),
        (0, "A", "too_long", "similar_asin", 1),
        (0, "A", "repeated_id", "product_id", 1),
        (1, "B", "repeated_id", "product_id", 1),
        (1, "B", "too_long", "title", 1),
        *(
            (2, None, "fault", fault, 1)
            for fault in ("no_asin", "bad_number", "path_count")
        ),
    ]
    assert_same_rows(
        [
            row[2:]
            for row in read_rejection_reasons(
                report.refused, store, RECORD_VIOLATIONS
            ).collect()
        ],
        expected,
    )

    assert summarize_report(load_dump(dump_path, store)) == ([], 1)
    assert summarize_report(
        load_dump(write_text(tmp_path / "dump.txt", DIRTY_DUMP + "\n"), store)
    ) == ([], 1)
    assert summarize_report(load_dump(dump_path, store, retry=True)) == (
        [(False, 4)],
        1,
    )
    assert summarize_report(
        load_dump(write_text(tmp_path / "dump.txt", SMALL_DUMP), store)
    ) == ([(True, 6)], 0)


def test_reload_appends_only_new_records_from_modified_and_new_files(store, tmp_path):
    write_text(tmp_path / "dump/a.txt", SMALL_DUMP)
    (first_version,) = load_dump(str(tmp_path / "dump"), store).tried
    write_text(
        tmp_path / "dump/a.txt",
        SMALL_DUMP.replace("Id:   1\n", "Id:   8\nASIN: N8\nId:   1\n"),
    )
    write_text(tmp_path / "dump/b.txt", "Id:   9\nASIN: N9\n")
    report = load_dump(str(tmp_path / "dump"), store)
    assert summarize_report(report) == ([(True, 2)], 0)
    added = {
        t.name: report.tried[0].segments[t.name][len(first_version.segments[t.name]) :]
        for t in CATALOG_TABLES
    }
    assert [(name, s.row_count, s.is_patch) for name in added for s in added[name]] == [
        (PRODUCTS.name, 2, False)
    ]


def test_reread_detects_edits_with_unchanged_file_size_and_mtime(
    spark, store, tmp_path
):
    def write_dump(title, rank):
        path = write_text(
            tmp_path / "dump.txt",
            f"Id:   1\nASIN: A\ntitle: {title}\nsalesrank: {rank}\n",
        )
        os.utime(path, (1e9, 1e9))
        return path

    load_dump(write_dump("X", 1), store)
    assert summarize_report(load_dump(write_dump("X", 1), store, reread=True)) == (
        [],
        0,
    )
    assert summarize_report(load_dump(write_dump("Y", 1), store)) == ([], 0)
    assert main(["load", write_dump("Y", 1), store.folder, "--reread"], spark) == 0
    assert read_committed_rows(store.folder, PRODUCTS) == [("A", 1, "Y", 1, None)]

    assert summarize_report(load_dump(write_dump("Z", "?"), store, reread=True)) == (
        [(False, 1)],
        1,
    )
    assert summarize_report(load_dump(write_dump("Z", "?"), store)) == ([], 1)
    assert summarize_report(load_dump(write_dump("Z", 2), store)) == ([(True, 1)], 0)
    assert read_committed_rows(store.folder, PRODUCTS) == [("A", 1, "Z", 2, None)]


def test_reloading_same_lines_from_regenerated_files_is_idempotent(
    spark, strained, awkward_dir, tmp_path
):
    ledgers = [
        queries.load_dump(session, awkward_dir, str(tmp_path)).collect()
        for session in (spark, strained)
    ]
    assert ledgers[0] == ledgers[1]


def test_late_arriving_staged_rows_are_loaded(store, tmp_path):
    def stage_rows(file_stem, table, rows):
        write_rows(
            tmp_path / f"staged/{table.name}.parquet/{file_stem}.parquet", table, rows
        )

    for table in STAGED_TABLES:
        stage_rows("first", table, [])
    stage_rows("first", STAGED_PRODUCTS, [(1, 1, ARRIVAL, "A", 1, None, None, None)])
    stage_rows("first", STAGED_SIMILAR, [("A", "B", 1, ARRIVAL)])
    staged_dir = str(tmp_path / "staged")
    assert summarize_report(load_staged(staged_dir, store)) == ([(True, 2)], 0)
    stage_rows("late", STAGED_SIMILAR, [("A", "C", 1, ARRIVAL)])
    assert summarize_report(load_staged(staged_dir, store)) == ([(True, 1)], 0)
    assert summarize_report(load_staged(staged_dir, store)) == ([], 0)
    assert_same_rows(
        read_committed_rows(store.folder, SIMILAR_PRODUCTS), [("A", "B"), ("A", "C")]
    )

    stage_rows("late", STAGED_SIMILAR, [])
    stage_rows("first", STAGED_SIMILAR, [("A", target, 1, ARRIVAL) for target in "CB"])
    assert summarize_report(load_staged(staged_dir, store)) == ([], 0)
    stage_rows("first", STAGED_SIMILAR, [("A", target, 1, ARRIVAL) for target in "BCD"])
    stage_rows(
        "first", STAGED_PRODUCTS, [(1, 1, ARRIVAL, "A", 1, "Edited", None, None)]
    )
    assert summarize_report(load_staged(staged_dir, store)) == ([(True, 2)], 0)
    stage_rows("first", STAGED_PRODUCTS, [(1, 1, ARRIVAL, "A", 1, None, None, None)])
    assert summarize_report(load_staged(staged_dir, store)) == ([(True, 1)], 0)
    assert ("A", 1, None, None, None) in read_committed_rows(store.folder, PRODUCTS)
    assert_same_rows(
        read_committed_rows(store.folder, SIMILAR_PRODUCTS),
        [("A", target) for target in "BCD"],
    )


def test_report_on_dump_prints_rejections_then_full_reports_on_rerun(
    spark, tmp_path, capsys
):
    paths = [
        write_text(tmp_path / "dump.txt", DIRTY_DUMP),
        str(tmp_path / "catalog"),
        str(tmp_path / "reports"),
    ]
    command = ["report-on-dump", *paths, "--asin", "A"]
    assert main(command, spark) == 1
    assert "repeated_id" in capsys.readouterr().out
    assert main(["refusals", paths[1], "--rows", "2"], spark) == 0
    assert capsys.readouterr().out.count("| dump.txt") == 2

    days = [str(date(2020, 1, 1) + timedelta(offset)) for offset in range(1200)]
    lines = [f"{day} customer: C rating: 5 votes: 0 helpful: 0" for day in days]
    write_text(
        tmp_path / "dump.txt",
        "Id:   1\nASIN: A\nreviews: total: 1200 downloaded: 1200\n" + "\n".join(lines),
    )
    assert main(command, spark) == 0
    assert set(capsys.readouterr().out.split()) >= set(days)
