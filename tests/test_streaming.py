"""Tests for live tables in scenarios the standard replay does not cover, such as out-of-order data and crashes."""

import os
import shutil
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfmark.cli import main
from shelfmark.ingest.records import REJECTED_RECORDS
from shelfmark.model import (
    PRODUCTS,
    REVIEWS,
    STAGED_PRODUCTS,
    STAGED_REVIEWS,
    STAGED_SIMILAR,
)
from shelfmark.operators.skew import ROWS_PER_TASK_SETTING
from shelfmark.registry import query_sql
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import read_tables, read_table_stream
from shelfmark.streaming import products, queries, reviews
from shelfmark.streaming.live_table import LiveTable
from shelfmark.streaming.relay import StreamStage
from tests.brute_force import read_catalog_tables
from tests.small_dump import write_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    read_rows,
    count_input_rows,
    count_shuffled_rows,
    write_data_folder,
    write_rows,
)

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)

# Query name -> (live table builder, streaming input tables, static input tables).
LIVE_TABLES = {
    "stream_product_upsert": (products.live_products, [STAGED_PRODUCTS], [PRODUCTS]),
    "stream_placeholders": (
        products.live_placeholders,
        [STAGED_SIMILAR, STAGED_PRODUCTS],
        [PRODUCTS],
    ),
    "stream_listing_reviews": (
        products.live_listings,
        [STAGED_PRODUCTS, STAGED_REVIEWS],
        [PRODUCTS],
    ),
    "stream_review_dedup": (reviews.live_reviews, [STAGED_REVIEWS], []),
    "stream_daily_rating": (reviews.live_daily_ratings, [STAGED_REVIEWS], []),
    "stream_most_helpful_reviews": (reviews.live_review_panels, [STAGED_REVIEWS], []),
    "stream_top_reviewers": (
        reviews.live_leaderboard,
        [STAGED_REVIEWS],
        [REVIEWS, PRODUCTS],
    ),
    "stream_feed_health": (reviews.live_feed_health, [STAGED_REVIEWS], []),
}


def open_inbox(spark, inbox_dir, table):
    inbox_dir.mkdir()
    return read_table_stream(spark, inbox_dir, table)


def staged_review(seq, review_no, helpful, asin="A"):
    return seq, 1, NEW_YEAR, asin, date(2024, 1, 1), "C", review_no, 5, 9, helpful


def read_state_store(spark, stage, operator_name="stateStoreSave", **options):
    checkpoint_dir = f"{stage.folder}/checkpoint"
    metadata = (
        spark.read.format("state-metadata")
        .load(checkpoint_dir)
        .filter(f"operatorName = '{operator_name}'")
        .first()
    )
    return (
        spark.read.format("statestore")
        .options(operatorId=metadata.operatorId, **options)
        .load(checkpoint_dir)
    )


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_result_is_independent_of_arrival_order(spark, awkward_dir, tmp_path, name):
    build_live_table, stream_tables, static_tables = LIVE_TABLES[name]
    stream_dfs = [
        open_inbox(spark, tmp_path / table.name, table) for table in stream_tables
    ]
    live_table = build_live_table(
        *stream_dfs,
        *read_tables(spark, awkward_dir, *static_tables),
        str(tmp_path / "live"),
    )
    # A round-robin split spreads duplicates across batches and ignores seq and event-time order.
    for batch_index in range(2):
        for table in stream_tables:
            rows = [vars(row).values() for row in read_rows(awkward_dir, table)]
            write_rows(
                tmp_path / table.name / f"{batch_index}.parquet",
                table,
                rows[batch_index::2],
            )
        live_table.catch_up()
    assert_matches_sql(
        live_table.table.columns,
        live_table.read().collect(),
        query_sql(getattr(queries, name)),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "query", [queries.stream_product_upsert, queries.stream_top_reviewers]
)
def test_empty_stream_preserves_existing_rows(spark, awkward_dir, tmp_path, query):
    data_dir = write_data_folder(tmp_path, read_catalog_tables(awkward_dir))
    result_df = query(spark, data_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df.columns, result_df.collect(), query_sql(query), data_dir
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_crash_recovery_processes_rows_exactly_once(spark, tmp_path, after_commit):
    class CrashingLiveTable(LiveTable):
        def take_batch(self, batch_df, batch_id):
            if after_commit:
                super().take_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

    stream_df = open_inbox(spark, tmp_path / "inbox", STAGED_REVIEWS)
    products_df = create_df(spark, PRODUCTS, [("A", 1, None, None, "Book")])
    live_table = reviews.live_leaderboard(
        stream_df, create_df(spark, REVIEWS, []), products_df, str(tmp_path / "live")
    )
    write_rows(
        tmp_path / "inbox/0.parquet",
        STAGED_REVIEWS,
        [staged_review(1, 1, 0), staged_review(2, 2, 0)],
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingLiveTable(**vars(live_table)).catch_up()
    assert live_table.read().count() == after_commit

    write_rows(
        tmp_path / "inbox/1.parquet",
        STAGED_REVIEWS,
        [staged_review(2, 2, 0), staged_review(3, 3, 0)],
    )
    live_table.catch_up()
    assert_same_rows(live_table.read().collect(), [("C", "Book", 3, 1)])


def test_running_stream_detects_new_files_and_rejects_stale_checkpoint(spark, tmp_path):
    live_table = reviews.live_daily_ratings(
        open_inbox(spark, tmp_path / "inbox", STAGED_REVIEWS), str(tmp_path / "live")
    )
    streaming_queries = live_table.start()
    try:
        for seq in (1, 2):
            write_rows(
                tmp_path / "arriving.parquet",
                STAGED_REVIEWS,
                [staged_review(seq, seq, 0)],
            )
            (tmp_path / "arriving.parquet").rename(tmp_path / f"inbox/{seq}.parquet")
            # Wait twice: the first call can return based on a directory listing started before the file arrived.
            for query in streaming_queries:
                query.processAllAvailable()
                query.processAllAvailable()
            assert live_table.read().first().review_count == seq
    finally:
        for query in streaming_queries:
            query.stop()
    with pytest.raises(RuntimeError, match="behind its table"):
        live_table.take_batch(live_table.read(), 0)


def test_review_correction_restores_review_evicted_from_top_k(spark, tmp_path):
    stream_df = open_inbox(spark, tmp_path / "inbox", STAGED_REVIEWS)
    live_table = reviews.live_review_panels(stream_df, str(tmp_path / "live"), k=1)
    top_k_per_batch = []
    for batch_index, row in enumerate(
        [staged_review(5, 1, 4), staged_review(6, 2, 9), staged_review(1, 2, 0)]
    ):
        write_rows(tmp_path / f"inbox/{batch_index}.parquet", STAGED_REVIEWS, [row])
        live_table.catch_up()
        top_k_per_batch.append({row.review_no for row in live_table.read().collect()})
    assert top_k_per_batch == [{1}, {2}, {1}]


def test_max_state_value_size_stays_bounded_as_review_count_grows(spark, tmp_path):
    def measure_max_state_value_size(count):
        folder = tmp_path / str(count)
        rows = [
            (seq, 1, NEW_YEAR, "A", date(2024, 1, 1), f"C{seq}", 0, 5, 9, seq)
            for seq in range(count)
        ]
        write_rows(folder / "inbox/0.parquet", STAGED_REVIEWS, rows)
        live_table = reviews.live_review_panels(
            read_table_stream(spark, folder / "inbox", STAGED_REVIEWS),
            str(folder / "live"),
        )
        live_table.catch_up()
        assert {row.helpful for row in live_table.read().collect()} == set(
            range(count - 5, count)
        )
        state_dfs = [
            spark.read.format("statestore").load(str(state_dir.parent))
            for state_dir in folder.rglob("state")
        ]
        return max(
            state_df.selectExpr("max(length(to_json(value)))").first()[0]
            for state_df in state_dfs
        )

    assert measure_max_state_value_size(30_000) < 1.2 * measure_max_state_value_size(
        3_000
    )


def test_correcting_all_reviews_does_not_grow_final_top_k_state(spark, tmp_path):
    live_table = reviews.live_review_panels(
        open_inbox(spark, tmp_path / "inbox", STAGED_REVIEWS), str(tmp_path / "live")
    )
    count, state_sizes = 5_000, []
    batches = [
        (
            [staged_review(count + n, n, n) for n in range(count)],
            range(count - 5, count),
        ),
        ([staged_review(n, n, count - n) for n in range(count)], range(5)),
    ]
    for batch_index, (rows, expected_top_k) in enumerate(batches):
        write_rows(tmp_path / f"inbox/{batch_index}.parquet", STAGED_REVIEWS, rows)
        live_table.catch_up()
        assert {row.review_no for row in live_table.read().collect()} == set(
            expected_top_k
        )
        final_state_df = spark.read.format("statestore").load(
            f"{live_table.folder}/checkpoints/updates"
        )
        state_sizes.append(
            final_state_df.selectExpr("length(to_json(value))").first()[0]
        )
    assert state_sizes[1] < 1.1 * state_sizes[0]


def test_partial_top_k_preserves_edge_case_values(spark, tmp_path):
    days = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    customers = ["", 'a"\\\n\0', " é\U0001f4d6 "]
    edge_case_rows = [
        ("A", day, customer, 2**63 - 1, 0, -1, -(2**31))
        for day, customer in zip(days, customers)
    ]
    write_rows(
        tmp_path / "inbox/0.parquet",
        STAGED_REVIEWS,
        [(seq, 1, NEW_YEAR, *row) for seq, row in enumerate(edge_case_rows)],
    )
    stream_df = read_table_stream(spark, tmp_path / "inbox", STAGED_REVIEWS)
    live_table = reviews.live_review_panels(stream_df, str(tmp_path / "live"), rounds=1)
    live_table.catch_up()
    assert_same_rows(
        live_table.read().select(*REVIEWS.columns).collect(), edge_case_rows * 2
    )


def test_leaderboard_deduplicates_state_and_spreads_hot_key_across_partitions(
    spark, tmp_path
):
    rows = [staged_review(n, n, 0) for n in range(4_000)]
    write_rows(tmp_path / "inbox/0.parquet", STAGED_REVIEWS, rows[2_000:] * 2)
    existing_reviews_df = create_df(spark, REVIEWS, [row[3:] for row in rows[:3_000]])
    products_df = create_df(spark, PRODUCTS, [("A", 1, None, None, "Book")])
    stream_df = read_table_stream(spark, tmp_path / "inbox", STAGED_REVIEWS)
    live_table = reviews.live_leaderboard(
        stream_df, existing_reviews_df, products_df, str(tmp_path / "live")
    )
    first_query, _ = live_table.catch_up()
    assert_same_rows(live_table.read().collect(), [("C", "Book", len(rows), 1)])
    assert (
        sum(
            operator.numRowsTotal
            for operator in first_query.lastProgress.stateOperators
        )
        == len(rows[2_000:]) + 1
    )
    partition_counts = (
        read_state_store(spark, live_table.relays[0])
        .groupBy("partition_id")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == 8
        and max(count for _, count in partition_counts) < 1.2 * len(rows[2_000:]) / 8
    )


def test_new_hot_key_gains_salt_buckets_and_late_listing_joins_all_buckets(
    spark, tmp_path
):
    def process_batch(review_numbers, listing_hour, rows_per_task):
        new_product_reviews = [
            (n, 1, NEW_YEAR + timedelta(hours=n % 100), *staged_review(n, n, 0)[3:])
            for n in review_numbers
        ]
        existing_product_reviews = [
            staged_review(-n - 1, n, 0, "OLD") for n in review_numbers
        ]
        listing = (
            listing_hour,
            1,
            NEW_YEAR + timedelta(hours=listing_hour),
            "A",
            None,
            None,
            None,
            None,
        )
        write_rows(
            tmp_path / f"{STAGED_REVIEWS.name}/{listing_hour}.parquet",
            STAGED_REVIEWS,
            new_product_reviews + existing_product_reviews,
        )
        write_rows(
            tmp_path / f"{STAGED_PRODUCTS.name}/{listing_hour}.parquet",
            STAGED_PRODUCTS,
            [listing],
        )
        session = spark.newSession()
        session.conf.set(ROWS_PER_TASK_SETTING, rows_per_task)
        stream_dfs = [
            read_table_stream(session, tmp_path / table.name, table)
            for table in (STAGED_PRODUCTS, STAGED_REVIEWS)
        ]
        products_df = create_df(session, PRODUCTS, [("OLD", 1, None, None, None)])
        live_table = products.live_listings(
            *stream_dfs, products_df, str(tmp_path / "live")
        )
        live_table.catch_up()
        join_state_df = read_state_store(
            session, live_table.relays[1], "symmetricHashJoin", joinSide="left"
        )
        return live_table.read().collect(), [
            count for _, count in join_state_df.groupBy("key").count().collect()
        ]

    rows, bucket_sizes = process_batch(range(1_000), listing_hour=50, rows_per_task=500)
    assert_same_rows(rows, [("A", NEW_YEAR + timedelta(hours=50), 500, 240, 5.0)])
    assert sum(bucket_sizes) == 1_000 and max(bucket_sizes) < 600
    # Redeliver the first reviews, with a rows-per-task setting different from the one used to bucket the state.
    rows, bucket_sizes = process_batch(
        range(10_000), listing_hour=10, rows_per_task=1_000_000
    )
    assert_same_rows(rows, [("A", NEW_YEAR + timedelta(hours=10), 1_000, 2_400, 5.0)])
    assert sum(bucket_sizes) == 10_000 and max(bucket_sizes) < 600


def test_redelivered_review_leaves_state_unchanged(spark, tmp_path):
    live_table = reviews.live_daily_ratings(
        open_inbox(spark, tmp_path / "inbox", STAGED_REVIEWS), str(tmp_path / "live")
    )
    for batch_index in range(2):
        write_rows(
            tmp_path / f"inbox/{batch_index}.parquet",
            STAGED_REVIEWS,
            [staged_review(1, 1, 0)],
        )
        live_table.catch_up()
    assert live_table.read().first().review_count == 1
    (state_row,) = read_state_store(spark, live_table.relays[0]).collect()
    assert (
        state_row.value
        == read_state_store(spark, live_table.relays[0], batchId=0).first().value
    )


def test_live_table_resumes_after_unused_folders_are_deleted(spark, tmp_path):
    stream_df = open_inbox(spark, tmp_path / "inbox", STAGED_REVIEWS)
    existing_reviews_df = create_df(spark, REVIEWS, [staged_review(0, 0, 0)[3:]])
    products_df = create_df(spark, PRODUCTS, [("A", 1, None, None, "Book")])
    live_table = reviews.live_leaderboard(
        stream_df, existing_reviews_df, products_df, str(tmp_path / "live")
    )
    for last_seq in (1, 2):
        write_rows(
            tmp_path / f"inbox/{last_seq}.parquet",
            STAGED_REVIEWS,
            [staged_review(n, n, 0) for n in (1, last_seq)],
        )
        for folder in live_table.unused_folders():
            shutil.rmtree(folder.removeprefix("file:"))
        assert not list((tmp_path / "live/steps").rglob("*.parquet"))
        assert_same_rows(live_table.read().collect(), [("C", "Book", last_seq + 1, 1)])


def test_invalid_rows_are_quarantined_once_and_old_files_are_processed(spark, tmp_path):
    live_table = reviews.live_reviews(
        open_inbox(spark, tmp_path / "inbox", STAGED_REVIEWS), str(tmp_path / "live")
    )
    write_rows(
        tmp_path / "inbox/new.parquet",
        STAGED_REVIEWS,
        [staged_review(1, 1, None), staged_review(2, 2, 0)],
    )
    live_table.catch_up()
    old_file = tmp_path / "inbox/old.parquet"
    write_rows(
        old_file,
        STAGED_REVIEWS,
        [staged_review(3, 3, 0, "x" * 11), staged_review(4, 4, 0)],
    )
    os.utime(old_file, (86_400, 86_400))
    live_table.catch_up()
    assert_same_rows(
        live_table.read_quarantine().select("seq", "reason").collect(),
        [(1, "null_value"), (3, "too_long")],
    )
    assert_same_rows(live_table.read().select("seq").collect(), [(2,), (4,)])


def test_late_dump_file_does_not_overwrite_newer_record(spark, tmp_path):
    dump_files = {
        "batch_no=10/a.txt": "Id:   1\nASIN: A\ntitle: newer\nsimilar: 2 B C\n",
        "batch_no=9/z.txt": "Id:   1\nASIN: A\ntitle: older\nId:   2\nASIN: B\nId:   x\nASIN: C\n",
    }
    for name, text in dump_files.items():
        write_text(tmp_path / "inbox" / name, text)
        main(
            ["watch", str(tmp_path / "inbox"), str(tmp_path / "live"), "--once"], spark
        )
    store = TableStore(spark, tmp_path / "live")
    crawled_df = store.read(products.CRAWLED_PRODUCTS).select(
        "asin", "product_id", "title", "record_count"
    )
    assert_same_rows(
        crawled_df.collect(),
        [("A", 1, "newer", 2), ("B", 2, None, 1), ("C", None, None, 0)],
    )
    rejected_row = (9, "batch_no=9/z.txt", 2, "faulty", 0, "Id:   x\nASIN: C")
    (parse_stage,) = products.live_dump_products(
        spark, str(tmp_path / "inbox"), str(tmp_path / "live")
    ).relays
    assert_same_rows(parse_stage.read(REJECTED_RECORDS).collect(), [rejected_row])
    assert [folder.split("/")[-2] for folder in parse_stage.passed_on()] == [
        products.CRAWLED_PRODUCTS.name
    ] * 2


def test_invalid_product_changes_are_quarantined_with_all_columns(spark, tmp_path):
    stream_df = open_inbox(spark, tmp_path / "inbox", STAGED_PRODUCTS)
    live_table = products.live_products(
        stream_df, create_df(spark, PRODUCTS, []), str(tmp_path / "live")
    )
    asin_title_pairs = [("A", "fits"), (None, "no code"), ("A", "t" * 501)]
    changes = [
        (seq, 1, NEW_YEAR, asin, 7, title, 1, "Book")
        for seq, (asin, title) in enumerate(asin_title_pairs)
    ]
    write_rows(tmp_path / "inbox/0.parquet", STAGED_PRODUCTS, changes)
    live_table.catch_up()
    assert_same_rows(
        live_table.read_quarantine().collect(),
        [(*changes[1], "null_value"), (*changes[2], "too_long")],
    )
    assert live_table.read().first().title == "fits"


def test_stage_crash_after_write_does_not_duplicate_output(spark, tmp_path):
    class CrashingStage(StreamStage):
        def take_batch(self, batch_df, batch_id):
            super().take_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

    live_table = reviews.live_daily_ratings(
        open_inbox(spark, tmp_path / "inbox", STAGED_REVIEWS), str(tmp_path / "live")
    )
    write_rows(
        tmp_path / "inbox/0.parquet",
        STAGED_REVIEWS,
        [staged_review(1, 1, 0), staged_review(2, 2, 0)],
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(
            live_table,
            relays=[CrashingStage(**vars(stage)) for stage in live_table.relays],
        ).catch_up()
    write_rows(
        tmp_path / "inbox/1.parquet",
        STAGED_REVIEWS,
        [staged_review(2, 2, 0), staged_review(3, 3, 0)],
    )
    live_table.catch_up()
    assert live_table.read().first().review_count == 3


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_rating",
        "stream_dump_ingest",
        "stream_listing_reviews",
        "stream_most_helpful_reviews",
        "stream_placeholders",
        "stream_top_reviewers",
    ],
)
def test_incremental_batch_does_not_rescan_history(spark, tmp_path, name):
    def build_rows_by_table(product_ids):
        asins = [f"P{product_id}" for product_id in product_ids]
        return {
            PRODUCTS: [(asin, None, None, None, "Book") for asin in asins[::2]],
            REVIEWS: [staged_review(0, 0, 0, asin)[3:] for asin in asins],
            STAGED_PRODUCTS: [
                (len(asins), 1, NEW_YEAR, asin, None, None, None, None)
                for asin in asins
            ],
            STAGED_SIMILAR: [("A", asin, 1, NEW_YEAR) for asin in asins],
            STAGED_REVIEWS: [
                staged_review(len(asins), len(asins), 0, asin) for asin in asins
            ],
        }

    def write_batch(product_ids):
        for table in stream_tables:
            write_rows(
                tmp_path / table.name / f"{len(product_ids)}.parquet",
                table,
                build_rows_by_table(product_ids)[table],
            )
        write_text(
            tmp_path / f"dump/{len(product_ids)}.txt",
            "".join(f"Id:   {n}\nASIN: P{n}\n" for n in product_ids),
        )

    historical_ids = range(5_000)
    build_from_dump = partial(products.live_dump_products, spark, f"{tmp_path}/dump")
    build_live_table, stream_tables, static_tables = LIVE_TABLES.get(
        name, (build_from_dump, [], [])
    )
    write_batch(historical_ids)
    stream_dfs = [
        read_table_stream(spark, tmp_path / table.name, table)
        for table in stream_tables
    ]
    for table in static_tables:
        write_rows(
            tmp_path / f"{table.name}.parquet",
            table,
            build_rows_by_table(historical_ids)[table],
        )
    live_table = build_live_table(
        *stream_dfs,
        *read_tables(spark, tmp_path, *static_tables),
        str(tmp_path / "live"),
    )
    assert count_input_rows(
        spark, [query.runId for query in live_table.catch_up()]
    ) >= len(historical_ids)
    write_batch(range(4))
    assert (
        0
        < count_input_rows(spark, [query.runId for query in live_table.catch_up()])
        < 100
    )


def test_late_duplicate_updates_its_hour_without_scanning_other_hours(spark, tmp_path):
    hourly_rows = [
        (seq, 1, NEW_YEAR + timedelta(hours=seq), *staged_review(seq, seq, 0)[3:])
        for seq in range(2_000)
    ]
    live_table = reviews.live_feed_health(
        open_inbox(spark, tmp_path / "inbox", STAGED_REVIEWS), str(tmp_path / "live")
    )
    write_rows(tmp_path / "inbox/0.parquet", STAGED_REVIEWS, hourly_rows)
    live_table.catch_up()
    write_rows(tmp_path / "inbox/1.parquet", STAGED_REVIEWS, hourly_rows[:1])
    assert (
        0
        < count_input_rows(spark, [query.runId for query in live_table.catch_up()])
        < 100
    )
    assert_same_rows(
        live_table.read().filter("copy_count > 0").collect(),
        [(NEW_YEAR, 2, 1, 0, 0, 0)],
    )


def test_backlog_can_be_processed_in_small_micro_batches(spark, tmp_path):
    for seq in range(3):
        write_rows(
            tmp_path / f"inbox/{seq}.parquet",
            STAGED_REVIEWS,
            [staged_review(seq, seq, 0)],
        )
    live_table = reviews.live_reviews(
        read_table_stream(spark, tmp_path / "inbox", STAGED_REVIEWS, 1),
        str(tmp_path / "live"),
    )
    assert [
        progress.numInputRows for progress in live_table.catch_up()[0].recentProgress
    ] == [1, 1, 1]


def test_leaderboard_counts_existing_reviews_once_without_loading_them_into_state(
    spark, tmp_path
):
    existing_reviews = [
        ("A", date(2024, 1, 1), f"C{n}'", 0, 5, 9, 0) for n in range(1_000)
    ]
    incoming_reviews = [
        existing_reviews[5],
        existing_reviews[7],
        ("A", date(2024, 1, 2), "C7'", 0, 5, 9, 0),
    ]
    write_rows(
        tmp_path / "inbox/0.parquet",
        STAGED_REVIEWS,
        [(n, 1, NEW_YEAR, *r) for n, r in enumerate(incoming_reviews)],
    )
    static_dfs = create_df(spark, REVIEWS, existing_reviews * 2), create_df(
        spark, PRODUCTS, [("A", 1, None, None, None)]
    )
    stream_df = read_table_stream(spark, tmp_path / "inbox", STAGED_REVIEWS)
    live_table = reviews.live_leaderboard(
        stream_df, *static_dfs, str(tmp_path / "live"), k=2
    )
    streaming_queries = live_table.catch_up()
    assert_same_rows(
        live_table.read().collect(), [("C7'", None, 2, 1), ("C0'", None, 1, 2)]
    )
    assert [
        operator.numRowsTotal
        for query in streaming_queries
        for operator in query.lastProgress.stateOperators
    ] == [4, 1]


def test_single_review_buckets_are_shuffled_once_per_partial_top_k_stage(
    spark, tmp_path
):
    rows = [staged_review(n, 0, 0, f"P{n}") for n in range(500)]
    write_rows(tmp_path / "inbox/0.parquet", STAGED_REVIEWS, rows)
    live_table = reviews.live_review_panels(
        read_table_stream(spark, tmp_path / "inbox", STAGED_REVIEWS),
        str(tmp_path / "live"),
    )
    *partial_top_k_queries, _ = live_table.catch_up()
    assert live_table.read().count() == 2 * len(rows)
    assert [
        count_shuffled_rows(spark, [query.runId]) for query in partial_top_k_queries
    ] == [len(rows)] * 2
