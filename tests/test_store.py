"""Tests for the versioned table store and materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfmark.model import CATALOG_TABLES, PRODUCTS, Table
from shelfmark.session import run_concurrently
from shelfmark.sources import store as store_module
from shelfmark.sources.scratch import materialize, save, create_scratch_folder, tidy
from shelfmark.sources.store import Changes, TableStore
from shelfmark.sources.tables import (
    create_catalog,
    empty_catalog,
    read_catalog,
    write_catalog,
)
from tests.support import (
    assert_same_rows,
    create_df,
    with_scratch_folder,
    write_data_folder,
    write_rows,
)

STOCK = Table("stock", "item string, amount int", key=("item",))
LOG = Table("log", "entry string")


@pytest.fixture
def store(spark, tmp_path):
    table_store = TableStore(spark, tmp_path / "store")
    table_store.create({STOCK: create_df(spark, STOCK, [("a", 1), (None, 2)])})
    return table_store


def test_old_versions_stay_readable(spark, store):
    first_version = store.current()
    second_version = store.commit(
        first_version,
        Changes(append={STOCK: create_df(spark, STOCK, [("b", 3)])}),
        why="delivery",
    )
    store.commit(
        second_version, Changes(replace={STOCK: store.read(STOCK).filter("amount > 2")})
    )
    assert [store.read(STOCK, version).count() for version in store.history()] == [
        2,
        3,
        1,
    ]
    assert store.history()[1].note == {"why": "delivery"}


def test_commit_is_atomic_when_one_table_write_fails(spark, store):
    base_version = store.current()
    failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS entry")
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            base_version,
            Changes(
                append={STOCK: create_df(spark, STOCK, [("b", 3)]), LOG: failing_df}
            ),
        )
    assert store.current() == base_version and store.read(STOCK).count() == 2


def test_commit_rejects_stale_base_version(spark, store):
    base_version = store.current()
    committed_version = store.commit(
        base_version, Changes(append={STOCK: create_df(spark, STOCK, [("b", 3)])})
    )
    with pytest.raises(FileExistsError):
        store.commit(
            base_version, Changes(append={STOCK: create_df(spark, STOCK, [("c", 4)])})
        )
    assert store.current() == committed_version


def test_commit_from_another_writer_is_visible(spark, store):
    other_store = TableStore(spark, store.folder)
    new_version = other_store.commit(
        store.current(), Changes(append={STOCK: create_df(spark, STOCK, [("b", 3)])})
    )
    assert store.current() == new_version


def test_replaced_and_uncommitted_segments_are_listed_as_unused(store):
    (replaced_segment,) = store.current().segments["stock"]
    uncommitted_segment = store.write_segments({STOCK: store.read(STOCK)})[STOCK]
    store.commit(store.current(), Changes(replace={STOCK: store.read(STOCK)}))
    assert store.unused_folders(kept_versions=2) == [store.path_of(uncommitted_segment)]
    assert set(store.unused_folders()) == {
        store.path_of(uncommitted_segment),
        store.path_of(replaced_segment),
    }


def test_upserts_write_only_changed_rows_until_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    expected = {"a": 1, None: 2}
    segment_row_counts = []
    for item, amount in [(None, 5), (None, None), ("b", 7), ("a", 8)]:
        version = store.commit(
            store.current(),
            Changes(upsert={STOCK: create_df(spark, STOCK, [(item, amount)])}),
        )
        expected[item] = amount
        segment_row_counts.append(
            [segment.row_count for segment in version.segments["stock"]]
        )
        assert_same_rows(store.read(STOCK).collect(), expected.items())
    assert segment_row_counts == [[2, 1], [2, 1, 1], [2, 1], [2, 1, 1]]


def test_small_upserts_do_not_rewrite_large_base_segment(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 4)
    stock = {str(i): 0 for i in range(100)}
    base_version = store.commit(
        store.current(),
        Changes(replace={STOCK: create_df(spark, STOCK, stock.items())}),
    )
    for amount, item in enumerate("1213141516"):
        version = store.commit(
            store.current(),
            Changes(upsert={STOCK: create_df(spark, STOCK, [(item, amount)])}),
        )
        stock[item] = amount
        assert (
            version.segments["stock"][0] == base_version.segments["stock"][0]
            and len(version.segments["stock"]) <= 5
        )
    assert_same_rows(store.read(STOCK).collect(), stock.items())


def test_commit_rejects_column_type_mismatch(spark, store):
    with pytest.raises(ValueError, match="amount should be int but is bigint"):
        store.commit(
            store.current(),
            Changes(append={STOCK: spark.sql("SELECT 'b' AS item, 1L AS amount")}),
        )


def test_empty_catalog_preserves_schemas_and_creation_is_idempotent(spark, tmp_path):
    version = write_catalog(empty_catalog(spark), tmp_path)
    assert create_catalog(TableStore(spark, tmp_path)) == version
    for table in CATALOG_TABLES:
        (segment,) = version.segments[table.name]
        assert (
            dict(spark.read.parquet(f"{tmp_path}/{segment.path}").dtypes) == table.types
        )


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        (
            PRODUCTS.schema.replace("asin string", "asin bigint"),
            "asin should be string but is bigint",
        ),
        (
            PRODUCTS.schema.replace("title string, ", ""),
            "title should be string but is missing",
        ),
    ],
)
def test_read_catalog_rejects_schema_mismatch(spark, tmp_path, schema, complaint):
    write_data_folder(tmp_path, {})
    write_rows(tmp_path / "products.parquet", Table("products", schema), [])
    with pytest.raises(ValueError, match=complaint):
        read_catalog(spark, tmp_path)


def test_intermediate_tables_are_written_to_checkpoint_folder(spark):
    saved = save(spark.range(5), total="sum(id)")
    assert saved.totals == {"total": 10}
    assert Path(saved.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    saved.discard()
    assert not Path(saved.path).exists()


def test_scratch_cleanup_keeps_only_tables_referenced_by_result(spark, tmp_path):
    session = with_scratch_folder(spark, tmp_path)

    @tidy
    def run_inner_job():
        return materialize(materialize(session.range(5)).filter("id > 2"))

    @tidy
    def run_outer_job(fail):
        referenced_df, _ = run_concurrently(
            session, lambda _: run_inner_job(), range(2)
        )
        if fail:
            raise RuntimeError("power cut")
        return session.range(1).select(referenced_df.selectExpr("sum(id)").scalar())

    with pytest.raises(RuntimeError):
        run_outer_job(fail=True)
    assert not list(tmp_path.iterdir())
    assert (
        run_outer_job(fail=False).first()[0] == 7 and len(list(tmp_path.iterdir())) == 1
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")
