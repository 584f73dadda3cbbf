"""Tests that compare load results and committed tables with a row-by-row reference implementation."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from pathlib import Path

from shelfmark.ingest.records import REJECTED_RECORDS
from shelfmark.model import (
    CATALOG_TABLES,
    DUMP_LINES,
    PRODUCTS,
    REVIEWS,
    STAGED_PRODUCTS,
)
from shelfmark.operators.skew import ROWS_PER_TASK_SETTING
from shelfmark.plans.queries import dashboard, load_staged_batches, repair_catalog
from shelfmark.plans.validation import RECORD_VIOLATIONS, VIOLATIONS
from shelfmark.registry import query_sql
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    measure_shuffle,
    write_data_folder,
    read_committed_rows,
)


def expected_load(result):
    is_staged = result.name == "load_staged_batches"
    batches = (brute_force.staged_batches if is_staged else brute_force.dump_batches)(
        result.data_dir
    )
    is_prepopulated = is_staged or result.name == "load_dump_into_catalog"
    return brute_force.load(
        batches,
        brute_force.read_catalog_tables(result.data_dir) if is_prepopulated else None,
    )


@parametrize_queries("load_dump", "load_staged_batches")
def test_table_row_counts_after_each_batch(result):
    steps, _ = expected_load(result)
    expected = [
        (batch_no, table.name, accepted, len(rows))
        for batch_no, accepted, catalog in steps
        for table, rows in catalog.items()
    ]
    assert_same_rows(result.rows, expected)


@parametrize_queries(
    "load_dump", "load_dump_into_catalog", "load_dump_restart", "load_staged_batches"
)
def test_commits_catalog_and_rejection_reasons(result):
    steps, catalog = expected_load(result)
    for table in CATALOG_TABLES:
        assert_same_rows(
            read_committed_rows(f"{result.output_dir}/catalog", table), catalog[table]
        )
    violations_table = (
        VIOLATIONS if result.name == "load_staged_batches" else RECORD_VIOLATIONS
    )
    batches_with_violations = {
        row[0]
        for row in read_committed_rows(f"{result.output_dir}/catalog", violations_table)
    }
    assert batches_with_violations == {
        batch_no for batch_no, accepted, _ in steps if not accepted
    }


@parametrize_queries("load_violations", "load_dump_into_catalog", "load_dump_restart")
def test_reports_violations_for_every_invalid_record(result):
    steps, _ = expected_load(result)
    batches = brute_force.dump_batches(result.data_dir)
    expected = [
        (batch_no, *violation)
        for batch_no, accepted, catalog in steps
        if not accepted
        for violation in brute_force.record_violations(batches[batch_no], catalog)
    ]
    assert_same_rows(
        [
            row[:-2]
            for row in read_committed_rows(
                f"{result.output_dir}/catalog", RECORD_VIOLATIONS
            )
        ],
        expected,
    )
    if result.name == "load_violations":
        assert_same_rows(result.rows, expected)


@parametrize_queries("load_staged_batches", on=["awkward"])
def test_staged_load_reports_each_violation_type(result):
    actual = {
        violation[:2] + violation[3:5]
        for violation in read_committed_rows(f"{result.output_dir}/catalog", VIOLATIONS)
    }
    assert actual >= {
        (2, "products", "too_long", "x" * 11),
        (4, "similar_products", "repeated_key", "NEW0|NEW1"),
        (5, "reviews", "missing_parent", "ONLY4"),
        (6, "products", "repeated_key", "3"),
    }


@parametrize_queries("repair_catalog", on=["sample"])
def test_repair_loses_no_rows_and_is_idempotent(result, spark):
    catalog_dir = f"{result.output_dir}/catalog"
    assert {row.action for row in result.rows} == {"added", "set_aside"}
    for table, stored in brute_force.read_catalog_tables(result.data_dir).items():
        valid = read_committed_rows(catalog_dir, table)
        quarantined = [
            row[:-1] for row in read_committed_rows(catalog_dir, table.quarantine)
        ]
        added_count = sum(
            row.table_name == table.name and row.action == "added"
            for row in result.rows
        )
        assert (
            set(stored) <= {*valid, *quarantined}
            and len(valid) + len(quarantined) == len(stored) + added_count
        )
    assert repair_catalog(spark, catalog_dir).isEmpty()


@parametrize_queries("load_dump_into_catalog")
def test_reports_row_counts_per_product(result):
    _, catalog = expected_load(result)
    assert_same_rows(result.rows, brute_force.inventory(catalog))


@parametrize_queries("load_dump_restart")
def test_restart_processes_remaining_batches(result):
    batches = brute_force.dump_batches(result.data_dir)
    steps, _ = brute_force.load(batches)
    expected = [
        (
            batch_no,
            accepted,
            1 if index < 2 else 2,
            len(batches[batch_no].rows[PRODUCTS]),
        )
        + (len(catalog[PRODUCTS]), len(catalog[REVIEWS]))
        for index, (batch_no, accepted, catalog) in enumerate(steps)
    ]
    assert_same_rows(result.rows, expected)


def test_batches_are_rejected_until_stored_id_conflict_is_resolved(spark, tmp_path):
    duplicate_id_rows = [("A", 1, None, None, None), ("B", 1, None, None, None)]
    arrival_time = datetime(2024, 1, 1, tzinfo=UTC)
    staged = [
        (n, n, arrival_time, asin, 10 + n, None, None, None)
        for n, asin in enumerate("CBD", 1)
    ]
    ledger_df = load_staged_batches(
        spark,
        write_data_folder(
            tmp_path, {PRODUCTS: duplicate_id_rows, STAGED_PRODUCTS: staged}
        ),
    )
    counts_df = ledger_df.filter("table_name = 'products'").drop("table_name")
    assert_same_rows(counts_df.collect(), [(1, False, 2), (2, True, 2), (3, True, 3)])


@parametrize_queries("dump_to_dashboard")
def test_dashboard_on_loaded_dump_matches_sql(result, tmp_path):
    _, catalog = expected_load(result)
    assert_matches_sql(
        result.frame.columns,
        result.rows,
        query_sql(dashboard),
        write_data_folder(tmp_path, catalog),
    )
    assert len(list(Path(result.output_dir, "reports").iterdir())) == 8


@parametrize_queries("load_dump_with_quarantine")
def test_catalog_contains_exactly_the_non_quarantined_records(result, tmp_path):
    outcomes = {(row.file_name, row.record_no): row.outcome for row in result.rows}
    records = defaultdict(list)
    record_counts = Counter()
    for row in sorted(result.input(DUMP_LINES), key=lambda row: row.line_no):
        record_counts[row.file_name] += row.line.startswith("Id:   ")
        records[row.file_name, record_counts[row.file_name] - 1].append(row)

    # Replay only the loaded records as a single batch, in their original order.
    loaded = sorted(
        (records[key][0].batch_no, key)
        for key, outcome in outcomes.items()
        if outcome == "loaded"
    )
    loaded_lines = (row.line for _, key in loaded for row in records[key])
    dump_rows = [("all", line_no, 1, line) for line_no, line in enumerate(loaded_lines)]
    steps, catalog = brute_force.load(
        brute_force.dump_batches(write_data_folder(tmp_path, {DUMP_LINES: dump_rows}))
    )
    assert all(accepted for _, accepted, _ in steps)
    for table in CATALOG_TABLES:
        assert_same_rows(
            read_committed_rows(f"{result.output_dir}/catalog", table), catalog[table]
        )

    quarantined = defaultdict(list)
    for _, *key, outcome, _, text in sorted(
        read_committed_rows(f"{result.output_dir}/catalog", REJECTED_RECORDS)
    ):
        quarantined[*key, outcome] += text.split("\n")
    assert quarantined == {
        (*key, outcome): [row.line for row in records[key]]
        for key, outcome in outcomes.items()
        if outcome != "loaded"
    }


def test_repair_shuffles_reviews_once_despite_hot_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "1000")
    counts = {"HOT": 10_000, "COLD": 100, "GONE": 1}
    reviews = [
        (asin, date(2024, 1, 1), "C", n, 5, 0, 0)
        for asin, count in counts.items()
        for n in range(count)
    ]
    products = [(asin, None, None, None, None) for asin in ("HOT", "COLD")]
    data_dir = write_data_folder(tmp_path, {PRODUCTS: products, REVIEWS: reviews})
    shuffle = measure_shuffle(
        session, lambda: repair_catalog(session, data_dir).collect()
    )
    assert_same_rows(
        shuffle.result, [("reviews", "GONE|2024-01-01|C|0", "set_aside", 10_100)]
    )
    assert shuffle.rows < 1.1 * len(reviews)
