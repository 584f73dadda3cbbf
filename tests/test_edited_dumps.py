"""Incremental loads of edited dump files must match a full reload, at a cost proportional to the change."""

import gzip
import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from shelfmark.model import (
    CATALOG_TABLES,
    DUMP_LINES,
    PRODUCTS,
    REVIEWS,
    STAGED_PRODUCTS,
    STAGED_TABLES,
)
from shelfmark.plans import listings
from shelfmark.plans.changes import find_changed_products, find_affected_asins
from shelfmark.plans.load import load_dump, load_staged, read_rejection_reasons
from shelfmark.plans.validation import RECORD_VIOLATIONS
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import read_catalog_version, copy_tables
from tests import brute_force
from tests.awkward_data import START
from tests.small_dump import write_text
from tests.support import (
    assert_same_rows,
    measure_shuffle,
    write_data_folder,
    write_rows,
    read_committed_rows,
)


def format_record(product_id, asin, title="t", ratings=(), links=""):
    lines = [
        f"Id:   {product_id}",
        f"ASIN: {asin}",
        f"title: {title}",
        f"similar: 0 {links}",
        "categories: 1",
    ]
    lines += ["|Shop[1]|Shelf[2]", f"reviews: total: 9 downloaded: {len(ratings)}"]
    lines += [
        f"2020-1-1 customer: C rating: {rating} votes: 0 helpful: 0"
        for rating in ratings
    ]
    return "\n".join(lines) + "\n"


def format_relisting(product_id, asin, title="t"):
    return f"Id:   {product_id}\nASIN: {asin}\ntitle: {title}\n"


class DumpReloadHarness:
    """Load a dump folder into a catalog and compare each load with a brute-force full reload."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.store = TableStore(spark, folder / "catalog")
        self.texts = {}
        self.given = set()
        self.expected = {table: [] for table in CATALOG_TABLES}

    def deliver(self, **texts):
        """Write each dump file, or delete it if its text is None. Names are a letter plus the batch number."""
        for name, text in texts.items():
            path = self.folder / f"dump/batch_no={name[1:]}/{name}.txt"
            write_text(path, text) if text is not None else path.unlink()
            self.texts[name] = text or ""

    def load(self, **texts):
        """Load the file changes, verify the catalog and return ``(batch_no, accepted, record_count)`` per attempt."""
        self.deliver(**texts)
        self.report = load_dump(str(self.folder / "dump"), self.store)
        lines = [
            (n, i, int(n[1:]), line)
            for n, text in self.texts.items()
            for i, line in enumerate(text.split("\n"))
        ]
        batches = brute_force.dump_batches(
            write_data_folder(self.folder / "model", {DUMP_LINES: lines})
        )
        if self.report.tried:
            self.expected = brute_force.reload(batches, self.expected, self.given)
        for table in CATALOG_TABLES:
            assert_same_rows(
                read_committed_rows(self.store.folder, table), self.expected[table]
            )
        return [
            (v.note["batch_no"], v.note["accepted"], v.note["record_count"])
            for v in self.report.tried
        ]

    def title(self, asin):
        return {
            product[0]: product[2]
            for product in read_committed_rows(self.store.folder, PRODUCTS)
        }[asin]


def a_reverted_file_reverts_its_product(supplier):
    for title in ("X", "YY", "X"):
        assert supplier.load(
            a1=format_record(1, "A", title, [5], "B") + format_record(2, "B")
        )[0][1]
        assert supplier.title("A") == title
    assert supplier.report.tried[0].note["record_count"] == 1
    assert supplier.load() == []


def only_a_swap_of_one_product_s_records_changes_anything(supplier):
    old = format_record(1, "A", "Old", [5])
    new = format_relisting(1, "A", "New")
    other = format_record(2, "B")
    supplier.load(a1=old + new + other)
    assert supplier.load(a1=other + old + new) == []
    assert supplier.load(a1=other + new + old) == [(1, True, 2)]
    assert supplier.title("A") == "Old"


def a_record_may_gain_rows_but_an_edited_review_is_refused(supplier):
    supplier.load(a1=format_record(1, "A", ratings=[5]))
    assert supplier.load(a1=format_record(1, "A", ratings=[5, 4], links="Z")) == [
        (1, True, 1)
    ]
    assert supplier.load(a1=format_record(1, "A", ratings=[5, 3], links="Z")) == [
        (1, False, 1)
    ]
    reasons = read_rejection_reasons(
        supplier.report.refused, supplier.store, RECORD_VIOLATIONS
    ).collect()
    assert [row[3:] for row in reasons] == [("A", "repeated_key", REVIEWS.name, 1)]
    assert (supplier.load(), len(supplier.report.refused)) == ([], 1)


def rows_are_skipped_only_for_the_file_that_gave_them(supplier):
    supplier.load(a1=format_record(1, "A", ratings=[5]), b1=format_relisting(1, "A"))
    assert supplier.load(b1=format_record(1, "A", ratings=[5])) == [(1, False, 1)]


def a_later_batch_keeps_the_last_word_until_it_falls_out(supplier):
    supplier.load(
        a1=format_record(1, "A", "First"), a2=format_relisting(1, "A", "Second")
    )
    segments_before = supplier.store.current().segments[PRODUCTS.name]
    assert supplier.load(a1=format_record(1, "A", "Edited")) == [(1, True, 1)]
    assert supplier.store.current().segments[PRODUCTS.name] == segments_before
    # The appended record deliberately has no ASIN.
    assert supplier.load(a2=format_relisting(1, "A", "Second") + "Id:   7\n") == [
        (1, True, 0),
        (2, False, 1),
    ]
    assert supplier.title("A") == "Edited"
    assert supplier.load(a2=format_relisting(1, "A", "Second")) == [(2, True, 0)]
    assert supplier.title("A") == "Second"


def a_file_may_go_and_come_back(supplier):
    supplier.load(
        a1=format_relisting(1, "A", "First"), a2=format_record(1, "A", "Second", [5])
    )
    supplier.load(a2=None)
    assert supplier.title("A") == "First"
    assert supplier.load(
        a2=format_record(1, "A", "Second", [5]), a3=format_record(3, "C")
    ) == [(2, True, 1), (3, True, 1)]


def ids_that_changed_hands_are_judged_as_in_a_whole_load(supplier):
    id_changes = {
        "a2": format_relisting(9, "C") + format_relisting(1, "P", "Second"),
        "a3": format_relisting(10, "C") + format_relisting(9, "D"),
    }
    supplier.load(
        a1=format_record(1, "P", "First"), **id_changes, a4=format_record(4, "E")
    )
    assert supplier.load(a4=format_record(4, "E", "Edited")) == [
        (1, True, 0),
        (2, False, 0),
        (4, True, 1),
    ]
    assert supplier.title("P") == "First"


def a_replay_that_breaks_off_between_commits_is_finished(supplier):
    class FailingStore(TableStore):
        def publish(self, base, added, **note):
            if note["batch_no"] == 2:
                raise ConnectionError
            return super().publish(base, added, **note)

    supplier.load(
        a1=format_record(1, "A", "First"), a2=format_relisting(1, "A", "Second")
    )
    supplier.deliver(a1=format_record(5, "A", "Renumbered"))
    with pytest.raises(ConnectionError):
        load_dump(
            str(supplier.folder / "dump"),
            FailingStore(supplier.store.spark, supplier.store.folder),
        )
    assert supplier.title("A") == "Renumbered"
    assert supplier.load()[-1] == (2, True, 0)
    assert supplier.load() == []


def a_record_that_only_moved_is_reported_at_its_new_place(supplier):
    first = format_relisting(1, "A")
    second = format_relisting(2, "B")
    last = format_relisting(3, "C")
    supplier.load(a1=format_relisting(4, "D"), a2=first + second + last)
    assert supplier.load(a2=format_relisting(5, "E") + second + first + last) == [
        (2, True, 1)
    ]
    supplier.load(a1=format_relisting(1, "D") + format_relisting(6, "A"))
    reasons = read_rejection_reasons(
        supplier.report.refused, supplier.store, RECORD_VIOLATIONS
    ).collect()
    assert [row[2:5] for row in reasons] == [(2, "A", "repeated_id")]


EDIT_SCENARIOS = [
    a_record_that_only_moved_is_reported_at_its_new_place,
    a_later_batch_keeps_the_last_word_until_it_falls_out,
    a_reverted_file_reverts_its_product,
    only_a_swap_of_one_product_s_records_changes_anything,
    a_record_may_gain_rows_but_an_edited_review_is_refused,
    a_file_may_go_and_come_back,
    a_replay_that_breaks_off_between_commits_is_finished,
    rows_are_skipped_only_for_the_file_that_gave_them,
    ids_that_changed_hands_are_judged_as_in_a_whole_load,
]


@pytest.fixture(scope="module")
def told(spark, tmp_path_factory):
    """Run all scenarios concurrently, since small loads spend most of their time waiting."""
    with ThreadPoolExecutor(len(EDIT_SCENARIOS)) as pool:
        return {
            scenario: pool.submit(
                scenario, DumpReloadHarness(spark, tmp_path_factory.mktemp("story"))
            )
            for scenario in EDIT_SCENARIOS
        }


@pytest.mark.parametrize("story", EDIT_SCENARIOS)
def test_edit_scenario(told, story):
    told[story].result()


def test_parses_only_changed_records_and_compares_only_affected_products(
    spark, tmp_path, monkeypatch
):
    supplier = DumpReloadHarness(spark, tmp_path)
    parsed_asins = []
    original_differences = listings.differences
    records = [
        format_record(n, f"P{n}", ratings=[5]).replace("\n", "\r\n" if n % 2 else "\n")
        for n in range(30)
    ]
    supplier.load(a1="".join(records))
    store = supplier.store
    base_version = supplier.store.current()

    def spy_differences(parsed, *args):
        parsed_asins.extend(asin for (asin,) in parsed.select("asin").collect())
        return original_differences(parsed, *args)

    monkeypatch.setattr(listings, "differences", spy_differences)
    records[7] = format_record(7, "P7", ratings=[5, 4])
    records.insert(3, format_relisting(9, "P9", "Relisted"))
    assert supplier.load(a1="".join(reversed(records))) == [(1, True, 3)]
    # A file's last record is always parsed, as is the record that was last at the previous load.
    assert sorted(parsed_asins) == ["P0", "P29", "P7", "P9", "P9"]

    affected_asins = find_affected_asins(store, base_version, store.current())
    assert_same_rows(affected_asins.collect(), [("P7",), ("P9",)])
    catalogs = read_catalog_version(store, base_version), read_catalog_version(
        store, store.current()
    )
    assert_same_rows(
        find_changed_products(*catalogs, among=affected_asins).collect(),
        find_changed_products(*catalogs).collect(),
    )


def test_unchanged_files_are_not_opened(spark, tmp_path):
    store = TableStore(spark, tmp_path / "catalog")
    gzip_path = tmp_path / "dump/a.txt.gz"
    write_text(tmp_path / "dump/b.txt", format_record(2, "B"))
    gzip_path.write_bytes(gzip.compress(format_record(1, "A").encode()))
    load_dump(str(tmp_path / "dump"), store)
    # Corrupt the file while preserving its size and mtime, so that opening it would fail.
    original_stat = gzip_path.stat()
    gzip_path.write_bytes(b"x" * original_stat.st_size)
    os.utime(gzip_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_text(tmp_path / "dump/b.txt", format_record(2, "B", "Edited"))
    assert not load_dump(str(tmp_path / "dump"), store).refused


def test_existing_duplicate_id_rejects_only_batches_that_write_it(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", {PRODUCTS: [(asin, 1, None, None, None) for asin in "AB"]}
    )
    for batch_no, text in enumerate(
        [format_relisting(2, "C"), format_relisting(1, "A"), format_relisting(3, "A")]
    ):
        write_text(tmp_path / f"dump/batch_no={batch_no}/a.txt", text)
    report = load_dump(
        str(tmp_path / "dump"),
        copy_tables(spark, data_dir, str(tmp_path / "catalog"), *CATALOG_TABLES),
    )
    assert [version.note["accepted"] for version in report.tried] == [True, False, True]


def test_incremental_load_shuffle_is_independent_of_catalog_size(spark, tmp_path):
    session = spark.newSession()
    # Keep the broadcast threshold far below the stored table sizes, as it would be on a cluster.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")

    def count_shuffled_rows(size):
        supplier = DumpReloadHarness(session, tmp_path / str(size))
        load = partial(load_dump, str(supplier.folder / "dump"), supplier.store)
        initial_dump = "".join(
            format_record(n, f"P{n}", ratings=[5, 4], links=f"P{n // 2}")
            for n in range(10, size)
        )
        supplier.deliver(
            a1=initial_dump,
            a2="".join(format_relisting(n, f"P{n}", "Again") for n in range(10, size)),
        )
        load()
        runs = []
        for text in (
            format_record(1, "A", ratings=[5], links="P10"),
            format_record(1, "A", "Edited") + format_relisting(11, "P11"),
        ):
            supplier.deliver(b2=text)
            runs.append(measure_shuffle(session, load))
        for table in STAGED_TABLES:
            staged_rows = (
                [(1, 1, START, "P12", 12, "Staged", None, None)]
                if table == STAGED_PRODUCTS
                else []
            )
            write_rows(
                supplier.folder / f"staged/{table.name}.parquet", table, staged_rows
            )
        runs.append(
            measure_shuffle(
                session,
                partial(load_staged, str(supplier.folder / "staged"), supplier.store),
            )
        )
        assert all(run.result.tried and not run.result.refused for run in runs)
        return [run.rows for run in runs]

    with ThreadPoolExecutor() as pool:
        small_counts, large_counts = pool.map(count_shuffled_rows, [5_000, 50_000])
    # A key that appears in two input splits is shuffled twice, so the counts can differ slightly.
    assert (
        large_counts == pytest.approx(small_counts, abs=5) and max(large_counts) < 100
    )
