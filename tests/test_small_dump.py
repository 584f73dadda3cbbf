"""End-to-end tests from a text dump to the dashboard, checked against hand-computed results."""

import gzip
from datetime import date

import pytest

from shelfmark.cli import main
from shelfmark.ingest.inspection import file_summary
from shelfmark.ingest.records import nest_records, parse_records
from shelfmark.model import CATALOG_TABLES, CATEGORIES, PRODUCTS, REVIEWS
from shelfmark.operators.constraints import find_catalog_violations
from shelfmark.plans.dashboard import Limits, dashboard
from shelfmark.plans.drill import InterruptedStore, LoadInterrupted
from shelfmark.plans.ledger import get_processed_batch_versions
from shelfmark.plans.load import load_batch, load_dump
from shelfmark.sources.dump_files import list_dump_file_names, read_dump
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import read_catalog
from tests.small_dump import SMALL_DUMP, write_text
from tests.support import assert_same_rows, plain, read_committed_rows


@pytest.fixture(scope="module")
def catalog_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    assert (
        main(
            [
                "load",
                write_text(folder / "dump.txt", SMALL_DUMP),
                str(folder / "catalog"),
            ],
            spark,
        )
        == 0
    )
    return str(folder / "catalog")


def collect_records(spark, path):
    return (
        nest_records(parse_records(read_dump(spark, path))).drop("file_name").collect()
    )


def parse_dump_text(spark, path, text):
    return parse_records(read_dump(spark, write_text(path, text)))


def test_load_populates_catalog_tables(spark, catalog_dir):
    assert [
        len(read_committed_rows(catalog_dir, table)) for table in CATALOG_TABLES
    ] == [2, 7, 7, 10, 7, 4, 10]
    assert set(read_committed_rows(catalog_dir, PRODUCTS)) > {
        ("A0", 0, None, None, None),
        ("A2", 2, "Study group: a handbook", 20, "Book"),
        ("A4", 4, "Canções do Mar", 500, "Music"),
        ("X9", None, None, None, None),
    }
    edge_case_categories = {
        (12, "General"),
        (14, "General"),
        (20, None),
        (21, "Silva, Ana "),
    }
    assert set(read_committed_rows(catalog_dir, CATEGORIES)) > edge_case_categories
    assert set(read_committed_rows(catalog_dir, REVIEWS)) > {
        ("A1", date(2003, 2, 10), "C3", review_no, 4, 8, 7) for review_no in (2, 3)
    }
    assert find_catalog_violations(read_catalog(spark, catalog_dir)).isEmpty()


@pytest.mark.parametrize(
    ("report", "columns", "expected"),
    [
        ("product_lookup", ["*"], [("A1", 1, "River Atlas", 500, "Book")]),
        (
            "most_helpful_reviews",
            ["label", "review_no"],
            [
                *(("MAIOR", review_no) for review_no in (0, 1, 2, 3, 5)),
                *(("MENOR", review_no) for review_no in (1, 0, 2, 3, 4)),
            ],
        ),
        ("better_selling_similar", ["asin", "sales_rank"], [("A3", -1), ("A2", 20)]),
        ("daily_rating", ["avg_rating"], [(3.5,), (4.0,), (1.0,), (5.0,), (5.0,)]),
        (
            "top_sellers_by_group",
            ["asin", "group_rank"],
            [("A2", 1), ("A1", 2), ("A3", 3), ("A5", 4), ("A4", 1)],
        ),
        (
            "top_rated_products",
            ["asin", "avg_rating"],
            [("A4", 5.0), ("A1", 4.5), ("A2", 4.0)],
        ),
        (
            "top_rated_categories",
            ["*"],
            [
                ("Silva, Ana ", 5.0),
                (None, 5.0),
                ("Travel", 4.5),
                ("Books", 40 / 9),
                ("General", 4.4),
            ],
        ),
        (
            "top_reviewers_by_group",
            ["customer_id", "review_count"],
            [("C1", 3), ("C2", 2), ("C3", 2), ("C5", 1), ("D4", 1), ("C2", 1)],
        ),
    ],
)
def test_reports_return_expected_rows(spark, catalog_dir, report, columns, expected):
    report_df = dashboard(spark, catalog_dir, "A1")[report]
    report_df = (
        report_df.orderBy("group_name", "group_rank")
        if "group_rank" in report_df.columns
        else report_df
    )
    assert list(plain(report_df.select(*columns).collect())) == expected


def test_dashboard_treats_asin_as_literal_and_applies_limits(spark, catalog_dir):
    reports = dashboard(
        spark, catalog_dir, "A1' OR '1'='1 ${x} {y} \\", Limits(1, 1, 2, 3, 2)
    )
    assert [report_df.count() for report_df in reports.values()] == [
        0,
        0,
        0,
        0,
        2,
        2,
        3,
        3,
    ]


@pytest.mark.parametrize(
    "text",
    [
        SMALL_DUMP,
        SMALL_DUMP.replace("\n", "\r\n"),
        SMALL_DUMP.removesuffix("\n"),
        "\ufeff" + SMALL_DUMP[SMALL_DUMP.index("Id:") :],
    ],
    ids=["plain", "crlf", "no final line feed", "byte order mark and no banner"],
)
def test_parsing_is_independent_of_line_endings_and_split_size(spark, tmp_path, text):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "41")
    small_split_session.conf.set("spark.sql.files.maxPartitionNum", "8")
    expected = collect_records(spark, write_text(tmp_path / "plain.txt", SMALL_DUMP))
    assert len(expected) == 6
    assert_same_rows(
        collect_records(
            small_split_session, write_text(tmp_path / "variant.txt", text)
        ),
        expected,
    )


def test_file_summary_uses_relative_paths_and_includes_empty_files(spark, tmp_path):
    folder = tmp_path / "a dump+100%"
    write_text(folder / "batch_no=1/crawl.txt", SMALL_DUMP)
    write_text(
        folder / "batch_no=2/crawl.txt", SMALL_DUMP[: SMALL_DUMP.index("Id:   1")]
    )
    write_text(folder / "batch_no=2/zero bytes+%.txt", "")
    (folder / "packed.txt.gz").write_bytes(gzip.compress(SMALL_DUMP.encode()))
    summary_df = file_summary(
        read_dump(spark, folder), list_dump_file_names(spark, folder)
    )
    expected = [
        ("batch_no=1/crawl.txt", 6, 6, True, 17),
        ("batch_no=2/crawl.txt", 1, 6, False, 3),
        ("batch_no=2/zero bytes+%.txt", 0, None, None, 0),
        ("packed.txt.gz", 6, 6, True, 17),
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_invalid_utf8_only_affects_the_containing_field(spark, tmp_path):
    # Deliberately encoded as Latin-1 instead of UTF-8.
    (tmp_path / "dump.txt").write_bytes(
        "Id:   1\nASIN: A\n  title: Caf\xe9 noir\nId:   2\nASIN: B\n".encode("latin-1")
    )
    titles = {record.asin: record.title for record in collect_records(spark, tmp_path)}
    assert titles == {"A": "Caf\ufffd noir", "B": None}


def test_skipped_batch_files_are_not_opened(spark, tmp_path):
    # Deliberately not gzip data, so that opening it would fail.
    write_text(tmp_path / "batch_no=1/damaged.txt.gz", "plain text")
    write_text(tmp_path / "batch_no=2/crawl.txt", "Id:   1\n")
    assert [
        row.batch_no for row in read_dump(spark, tmp_path, skip_batches=[1]).collect()
    ] == [2]


def test_batch_number_ignores_folders_above_dump_root(spark, tmp_path):
    write_text(tmp_path / "batch_no=7/dump/crawl.txt", "Id:   1\n")
    assert [
        row.batch_no
        for row in read_dump(
            spark, tmp_path / "batch_no=7/dump", skip_batches=[7]
        ).collect()
    ] == [1]


def test_second_batch_fills_placeholders_upserts_products_and_keeps_category_names(
    spark, catalog_dir, tmp_path
):
    text = "Id:   9\nASIN: X9\ntitle: Found\ncategories: 2\n|Trips[11]|Old[30]\n|New[30]\nId:   3\nASIN: A3\n"
    merged_catalog, violations_df = load_batch(
        read_catalog(spark, catalog_dir),
        parse_dump_text(spark, tmp_path / "next.txt", text),
    )
    assert violations_df.isEmpty()
    products = set(plain(merged_catalog.products.collect()))
    assert len(products) == 7 and products > {
        ("X9", 9, "Found", None, None),
        ("A3", 3, None, None, None),
    }
    assert set(plain(merged_catalog.categories.collect())) > {
        (11, "Travel"),
        (30, "New"),
    }


def test_reloading_same_dump_reports_duplicate_keys(spark, catalog_dir, tmp_path):
    duplicate_records = parse_dump_text(spark, tmp_path / "again.txt", SMALL_DUMP)
    merged_catalog, violations_df = load_batch(
        read_catalog(spark, catalog_dir), duplicate_records
    )
    expected_counts = {
        "similar_products": 7,
        "reviews": 10,
        "category_paths": 4,
        "category_path_nodes": 10,
    }
    assert (
        dict(violations_df.groupBy("table_name").count().collect()) == expected_counts
    )
    assert_same_rows(
        find_catalog_violations(merged_catalog).collect(), violations_df.collect()
    )


def test_partially_written_batch_is_not_visible_to_readers(spark, tmp_path):
    dump_path = write_text(tmp_path / "dump.txt", SMALL_DUMP)
    folder = tmp_path / "catalog"
    with pytest.raises(LoadInterrupted):
        load_dump(dump_path, InterruptedStore(spark, folder, survived_batches=0))
    on_disk_dfs = [
        spark.read.parquet(f"{folder}/tables/{t.name}", recursiveFileLookup=True)
        for t in CATALOG_TABLES
    ]
    assert 0 < sum(not df.isEmpty() for df in on_disk_dfs) < len(CATALOG_TABLES)
    catalog = read_catalog(spark, folder)
    assert all(catalog[table].isEmpty() for table in CATALOG_TABLES)
    assert not get_processed_batch_versions(TableStore(spark, folder))


def test_cli_salvage_publish_unused_and_report_on_dump(spark, tmp_path, capsys):
    dump_path = write_text(tmp_path / "dump.txt", SMALL_DUMP + "Id:   x\n")
    catalog_path = str(tmp_path / "catalog")
    assert main(["salvage", dump_path, catalog_path], spark) == 0
    assert "faulty" in capsys.readouterr().out
    products = read_committed_rows(catalog_path, PRODUCTS)

    assert main(["publish", catalog_path, catalog_path], spark) == 0
    assert_same_rows(read_committed_rows(catalog_path, PRODUCTS), products)
    capsys.readouterr()
    assert main(["unused", catalog_path, "--keep", "1"], spark) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(CATALOG_TABLES)

    paths = [
        write_text(tmp_path / "clean.txt", SMALL_DUMP),
        str(tmp_path / "second"),
        str(tmp_path / "reports"),
    ]
    assert main(["report-on-dump", *paths, "--asin", "A4"], spark) == 0
    assert (
        spark.read.parquet(f"{paths[2]}/product_lookup").first().title
        == "Canções do Mar"
    )


def test_cli_dashboard_query_load_and_list(spark, catalog_dir, tmp_path, capsys):
    assert (
        main(["dashboard", catalog_dir, "--asin", "A1", "--top-categories", "1"], spark)
        == 0
    )
    output = capsys.readouterr().out
    assert "River Atlas" in output and "Silva, Ana" in output and "Travel" not in output

    assert (
        main(
            [
                "query",
                "product_lookup",
                catalog_dir,
                "--asin",
                "A2",
                "--result",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().product_id == 2
    with pytest.raises(SystemExit, match="takes no asin"):
        main(["query", "category_tree", catalog_dir, "--asin", "A2"], spark)
    with pytest.raises(SystemExit, match="needs --asin"):
        main(["query", "product_lookup", catalog_dir], spark)

    invalid_load_args = [
        "load",
        write_text(tmp_path / "bad.txt", "Id:   1\n"),
        str(tmp_path / "catalog"),
    ]
    assert [main(invalid_load_args, spark), main(invalid_load_args, spark)] == [1, 1]
    # Batch numbers are scoped per dump, so a new dump's first batch is not treated as already processed.
    assert (
        main(
            [
                "load",
                write_text(tmp_path / "good.txt", "Id:   1\nASIN: A\n"),
                invalid_load_args[2],
            ],
            spark,
        )
        == 0
    )
    assert read_committed_rows(invalid_load_args[2], PRODUCTS) == [
        ("A", 1, None, None, None)
    ]

    assert main(["list"]) == 0
    assert "top_sellers_by_group" in capsys.readouterr().out
