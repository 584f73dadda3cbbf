"""Tests that load cost scales with the number of new records and is balanced across tasks."""

from shelfmark.ingest.records import parse_records
from shelfmark.plans import listings
from shelfmark.plans.batch import IncomingRows
from shelfmark.plans.load import load_dump, read_rejection_reasons, get_table_row_counts
from shelfmark.plans.validation import RECORD_VIOLATIONS
from shelfmark.sources.dump_files import read_dump
from shelfmark.sources.store import TableStore
from tests.small_dump import SMALL_DUMP, write_text
from tests.support import assert_same_rows, measure_shuffle


def records(product_ids, review_count):
    lines = f"reviews: total: {review_count} downloaded: {review_count}\n"
    lines += "2020-1-1 customer: C rating: 5 votes: 0 helpful: 0\n" * review_count
    return "".join(
        f"Id:   {product_id}\nASIN: P{product_id}\n{lines}"
        for product_id in product_ids
    )


def test_key_conflicts_do_not_shuffle_stored_reviews_when_broadcast_is_disabled(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = TableStore(session, tmp_path / "catalog")
    dump_dir = tmp_path / "dump"
    write_text(
        dump_dir / "a.txt", records(range(250), 1) + records(range(250, 300), 1000)
    )
    load_dump(str(dump_dir), store)
    write_text(dump_dir / "b.txt", records(range(250), 2) + records(range(250, 300), 0))
    shuffle = measure_shuffle(session, lambda: load_dump(str(dump_dir), store))
    expected = [
        (1, "b.txt", i, f"P{i}", "repeated_key", "reviews", 1) for i in range(250)
    ]
    assert_same_rows(
        read_rejection_reasons(
            shuffle.result.refused, store, RECORD_VIOLATIONS
        ).collect(),
        expected,
    )
    assert shuffle.rows < 25_000


def test_ledger_size_scales_with_records_not_reviews(spark, tmp_path):
    store = TableStore(spark, tmp_path / "catalog")
    (version,) = load_dump(
        write_text(tmp_path / "dump.txt", records(range(10), 100)), store
    ).tried
    rows_written = sum(
        segment.row_count
        for segments in version.segments.values()
        for segment in segments
    )
    # One row for the file, plus a listing row and a hash row per record.
    assert rows_written - sum(get_table_row_counts(version).values()) == 1 + 2 * 10


def test_record_hashes_match_row_hashes_across_fragment_boundaries(strained, tmp_path):
    parsed_df = parse_records(
        read_dump(
            strained, write_text(tmp_path / "dump.txt", SMALL_DUMP + records([99], 20))
        )
    )
    hashes_df = listings.compute_record_hashes(parsed_df).selectExpr(
        *listings.LISTING_KEY, "explode(row_hashes)"
    )
    assert_same_rows(
        hashes_df.collect(),
        listings.row_hashes(IncomingRows.from_dump(parsed_df)).collect(),
    )


def test_large_files_are_balanced_across_tasks_despite_many_small_files(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    partition_sizes = []
    parse_changes = listings.parse_changes
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    original_conf = session.conf.getAll
    for i in range(20):
        write_text(tmp_path / f"dump/{i}.txt", records([i], 18_000 if i < 4 else 0))

    def parse_changes_spy(fragments, files, rewritten, ledger):
        if str(tmp_path) in ledger.source:
            sizes_df = fragments.selectExpr(
                "spark_partition_id() AS task", "length(text) AS size"
            )
            partition_sizes.extend(
                size for _, size in sizes_df.groupBy("task").sum("size").collect()
            )
        return parse_changes(fragments, files, rewritten, ledger)

    monkeypatch.setattr(listings, "parse_changes", parse_changes_spy)
    assert not load_dump(
        str(tmp_path / "dump"), TableStore(session, tmp_path / "catalog")
    ).refused
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)
    assert session.conf.getAll == original_conf
