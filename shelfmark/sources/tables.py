"""Read and write tables and whole catalogs, always with their declared schemas.

A *data folder* is either a versioned store (``shelfmark.sources.store``) or a plain folder with
one ``<table>.parquet`` file or folder per table. Every reader here accepts both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.model import CATALOG_TABLES, Catalog, Table
from shelfmark.session import run_concurrently
from shelfmark.sources.store import (
    Changes,
    TableStore,
    Version,
    empty_table,
    require_columns,
)

# By default a file stream ignores files that are a week older than the newest one it has seen.
ANY_FILE_AGE = "36500d"


def read_tables(
    spark: SparkSession, folder: str, *tables: Table, verify: bool = False
) -> list[DataFrame]:
    """Read the given tables from a single version of a data folder.

    Spark fills declared columns that are missing from the files with nulls. With ``verify``, the
    file schemas are validated first, and a missing or mistyped column raises ``ValueError``.
    """
    store = TableStore(spark, folder)
    version = store.current()

    def load_table(table: Table) -> DataFrame:
        if not version.number:
            path = f"{folder}/{table.name}.parquet"
            df = spark.read.schema(table.schema).parquet(path)
        elif table.name in version.segments:
            # The store validates each segment on write, so checking one is enough.
            path = store.path_of(version.segments[table.name][0])
            df = store.read(table, version)
        else:
            raise ValueError(f"{folder} has no table {table.name}")
        if verify:
            require_columns(spark.read.parquet(path), table)
        return df

    return (
        run_concurrently(spark, load_table, tables)
        if verify
        else [load_table(table) for table in tables]
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a single table from a data folder."""
    return read_tables(spark, folder, table)[0]


def file_stream_options(max_bytes: int | None) -> dict[str, str]:
    """Return file source options to recursively read files of any age, about ``max_bytes`` per trigger."""
    rate_limit = {} if max_bytes is None else {"maxBytesPerTrigger": str(max_bytes)}
    return {"recursiveFileLookup": "true", "maxFileAge": ANY_FILE_AGE, **rate_limit}


def read_table_stream(
    spark: SparkSession, input_dir: str, table: Table, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that are moved into ``input_dir`` or its subfolders.

    With ``max_bytes``, a backlog is processed in micro-batches of about that size instead of all at once.
    """
    return (
        spark.readStream.schema(table.schema)
        .options(**file_stream_options(max_bytes))
        .parquet(str(input_dir))
    )


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read the seven catalog tables from a data folder, raising on missing or mistyped columns."""
    return Catalog(*read_tables(spark, folder, *CATALOG_TABLES, verify=True))


def empty_catalog(spark: SparkSession) -> Catalog:
    """Return a catalog of seven empty tables with their declared schemas."""
    return Catalog(*(empty_table(spark, table) for table in CATALOG_TABLES))


def read_catalog_version(store: TableStore, version: Version) -> Catalog:
    """Read the catalog as of ``version``."""
    return Catalog(*(store.read(table, version) for table in CATALOG_TABLES))


def create_catalog(store: TableStore) -> Version:
    """Create an empty table for each catalog table missing from the store. Idempotent."""
    return store.create(
        {table: empty_table(store.spark, table) for table in CATALOG_TABLES}
    )


def write_catalog(catalog: Catalog, folder: str) -> Version:
    """Commit ``catalog`` as the folder's next version. Earlier versions stay readable."""
    store = TableStore(catalog.products.sparkSession, folder)
    return store.commit(
        store.current(),
        Changes(replace={table: catalog[table] for table in CATALOG_TABLES}),
    )


def copy_tables(
    spark: SparkSession, source_folder: str, target_folder: str, *tables: Table
) -> TableStore:
    """Copy the tables into the target store, skipping any that already exist, and return the store."""
    store = TableStore(spark, target_folder)
    store.create(dict(zip(tables, read_tables(spark, source_folder, *tables))))
    return store
