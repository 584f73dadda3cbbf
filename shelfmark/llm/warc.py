"""Read and write sorted, sharded WARC archives whose bytes depend only on the input rows.

Shards are URL ranges. Their boundaries come from a hash-based sample that is independent of Spark
partitioning, and every header is derived from the record. Each file is written under a temporary
name and then renamed, so retried or speculative tasks are idempotent. The manifest is written
last, and readers ignore any file it does not list.

Tasks access the folder through PyArrow, so it can be on a shared disk, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import named
from shelfmark.llm.tasks import CHUNK_BYTES, arrow_schema, text_bytes
from shelfmark.llm.warc_records import (
    build_warcinfo_record,
    members,
    build_page_record,
    parse_record,
)
from shelfmark.operators.skew import detect_hot_keys, salted_join
from shelfmark.sources.files import HadoopPath
from shelfmark.sources.scratch import SavedTable, materialize, save, tidy

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, sha256 string, first_url string, last_url string"
RECORD_SCHEMA = (
    "file string, offset long, page_id long, url string, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, payload binary"
)

# Approximate sample size per shard for choosing boundaries. Once MAX_SHARDS is reached, shards grow instead.
SAMPLED_KEYS_PER_SHARD = 32
MAX_SHARDS = 50_000
HEADER_BYTES = 500
READ_BYTES = 1 << 14


@dataclass(frozen=True)
class ArchiveLayout:
    """File and shard settings for an archive. Each task writes one shard of about ``shard_bytes`` uncompressed."""

    max_file_bytes: int = 1 << 28
    shard_bytes: int = 1 << 31
    min_shards: int = 32
    min_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


@tidy
def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``), sorted by URL and id, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id stores the
    payload and the others become revisit records. Only a single-page file can exceed ``max_file_bytes``.
    Raises ``FileExistsError`` if the folder already has a manifest. A failed write can safely be retried.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null id is
    omitted from the headers and sorts first. Duplicate rows each get a record, and pages tied for the
    largest id are all stored in full. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    archive_path = HadoopPath(spark, folder)
    if (archive_path / MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds an archive")
    archive_path.make_folder()

    payload = F.coalesce(text_bytes(pages.html), F.lit(b""))
    normalized = pages.select(
        F.coalesce(F.make_valid_utf8(pages.url), F.lit("")).alias("url"),
        pages.page_id.cast("bigint"),
        F.sha2(payload, 256).alias("content"),
        payload.alias("payload"),
    )
    page_sizes = normalized.selectExpr(
        "* EXCEPT (payload)", "bigint(length(payload)) AS size"
    )
    index = save(
        page_sizes, count="count(*)", bytes=f"coalesce(sum(size + {HEADER_BYTES}), 0)"
    )
    boundaries = _sample_shard_boundaries(index, layout)

    # Sort each revisit's metadata row next to its page, so payloads are shuffled only once.
    combined = normalized.unionByName(
        _find_revisits(index, layout), allowMissingColumns=True
    )
    sharded = combined.withColumn("shard", _assign_shard(boundaries)).repartitionById(
        len(boundaries) + 1, "shard"
    )
    original_expr = "max(original) OVER (PARTITION BY shard, url, page_id, content)"
    records = sharded.selectExpr(
        "* EXCEPT (original)", f"{original_expr} AS original"
    ).filter("payload IS NOT NULL")
    sorted_records = records.sortWithinPartitions(
        "shard", "url", "page_id", "content"
    ).drop("content")

    temp_manifest = archive_path / f"_{MANIFEST}-{uuid.uuid4().hex}"
    write_partition = partial(
        _write_shards, str(archive_path), layout, arrow_schema(MANIFEST_SCHEMA)
    )
    sorted_records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(
        str(temp_manifest)
    )
    temp_manifest.move_to(archive_path / MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed archive, with one row per file."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/{MANIFEST}", mode="FAILFAST"
    )


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read an archive as one row per page. ``payload`` is null for revisits or if ``with_payloads`` is false.

    The job fails if a file does not match its manifest checksum or a record does not match its digests.
    """
    read_partition = partial(
        _read_files,
        str(HadoopPath(spark, folder)),
        with_payloads,
        arrow_schema(RECORD_SCHEMA),
    )
    manifest = read_manifest(spark, folder)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _find_revisits(index: SavedTable, layout: ArchiveLayout) -> DataFrame:
    """Return the pages to write as revisits, each with the ``original`` page that stores its payload."""
    eligible = index.rows.filter(f"size >= {layout.min_revisit_bytes}").drop("size")
    payload_groups = eligible.groupBy("content").agg(
        *named(original="max(struct(page_id, url))", copies="count(*)")
    )
    originals = materialize(payload_groups.filter("copies > 1").drop("copies"))
    duplicates = salted_join(
        eligible,
        originals,
        "content",
        hot=detect_hot_keys(eligible, "content", at_most=index.totals["count"]),
    )
    return duplicates.filter("NOT (page_id <=> original.page_id)")


def _sort_key(url: str, page_id: int | None) -> tuple:
    return url, -math.inf if page_id is None else page_id


def _sample_shard_boundaries(index: SavedTable, layout: ArchiveLayout) -> list[tuple]:
    """Return the sort keys at which new shards begin. Pages are sampled with probability proportional to size."""
    total_bytes = index.totals["bytes"]
    num_shards = min(
        max(layout.min_shards, math.ceil(total_bytes / layout.shard_bytes)), MAX_SHARDS
    )
    bytes_per_key = max(1, total_bytes // (num_shards * SAMPLED_KEYS_PER_SHARD))
    sample = index.rows.filter(
        f"pmod(xxhash64(url, page_id), {bytes_per_key}L) < size + {HEADER_BYTES}"
    )
    keys = sorted(
        _sort_key(*row) for row in sample.select("url", "page_id").distinct().collect()
    )
    return [
        keys[i]
        for i in sorted(
            {len(keys) * shard // num_shards for shard in range(num_shards)} - {0}
        )
    ]


def _assign_shard(boundaries: list[tuple]) -> Column:
    def find_shard_ids(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        keys = map(_sort_key, urls.to_pylist(), page_ids.to_pylist())
        return pa.array([bisect_right(boundaries, key) for key in keys], pa.int32())

    return F.arrow_udf(find_shard_ids, "int")("url", "page_id")


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


class _ArchiveFileWriter:
    """Writes one archive file to a temporary path and renames it on commit."""

    def __init__(self, folder: str, shard: int, file_index: int, date: str) -> None:
        file_name = f"shard-{shard:05d}-{file_index:05d}.warc.gz"
        self._files, path = _resolve_file_system(folder)
        self._draft = f"{path}/_{file_name}.{uuid.uuid4().hex}"
        self._path = f"{path}/{file_name}"
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=CHUNK_BYTES
        )
        self._checksum = hashlib.sha256()
        self._entry = {"file": file_name, "shard": shard, "records": 0}
        self.size = 0
        self._write(build_warcinfo_record(file_name, date))

    def add(self, url: str, record: bytes) -> None:
        self._write(record)
        self._entry.setdefault("first_url", url)
        self._entry.update(last_url=url, records=self._entry["records"] + 1)

    def commit(self) -> dict:
        """Close the file, move it to its final path and return its manifest entry."""
        self._stream.close()
        self._files.move(self._draft, self._path)
        return {**self._entry, "bytes": self.size, "sha256": self._checksum.hexdigest()}

    def _write(self, record: bytes) -> None:
        self._stream.write(record)
        self._checksum.update(record)
        self.size += len(record)


def _write_shards(
    folder: str,
    layout: ArchiveLayout,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 100)
        for batch in batches
        for start in range(0, len(batch), 100)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    for shard, shard_pages in groupby(pages, key=lambda page: page["shard"]):
        entries, writer = [], None
        for page in shard_pages:
            original = page["original"] and (
                page["original"]["page_id"],
                page["original"]["url"],
            )
            record = build_page_record(
                page["page_id"], page["url"], page["payload"], layout.date, original
            )
            if writer and writer.size + len(record) > layout.max_file_bytes:
                entries = [*entries, writer.commit()]
                writer = None
            writer = writer or _ArchiveFileWriter(
                folder, shard, len(entries), layout.date
            )
            writer.add(page["url"], record)
        yield pa.RecordBatch.from_pylist([*entries, writer.commit()], schema)


def _read_verified_bytes(folder: str, entry: dict) -> Iterator[bytes]:
    file_system, path = _resolve_file_system(folder)
    checksum = hashlib.sha256()
    with file_system.open_input_stream(
        f"{path}/{entry['file']}", compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        while chunk := stream.read(READ_BYTES):
            checksum.update(chunk)
            yield chunk
    if checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} does not match the manifest")


def _read_files(
    folder: str,
    with_payloads: bool,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for offset, content in members(_read_verified_bytes(folder, entry)):
            if record := parse_record(content):
                rows.append(
                    (
                        entry["file"],
                        offset,
                        *(record if with_payloads else record._replace(payload=None)),
                    )
                )
                buffered_bytes += len(content)
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
