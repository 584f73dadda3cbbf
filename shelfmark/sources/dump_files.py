"""Read a product dump in parallel, preserving line order without a shuffle.

A dump is a UTF-8 text file or a folder of them. Files under a ``batch_no=<n>`` folder belong
to that batch, and all others default to batch 1. A file may also be stored as a folder of pieces,
which is how Spark writes one that is too large for a single task::

    dump/batch_no=1/crawl-a.txt
    dump/batch_no=2/file=crawl-b.txt.split/piece=0/part-0.txt
    dump/batch_no=2/file=crawl-b.txt.split/piece=1/part-1.txt

A plain file's name is its path relative to the dump root. A split file's name is parsed from its folder name.

The readers return fragments (see ``shelfmark.sources.fragments``) with ``file_name``, ``batch_no``
and ``block`` columns. Sorting a file's fragments by ``block`` and ``part_no`` restores their order.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import listed, create_literal_df, named
from shelfmark.operators.skew import rows_per_task
from shelfmark.session import with_default_settings
from shelfmark.sources.files import HadoopPath
from shelfmark.sources.fragments import split_into_fragments
from shelfmark.sources.tables import file_stream_options

SPLIT_SUFFIX = ".split"

# Split on line feeds only. By default, a lone carriage return inside a title would also end the line.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Files are selected by hash bucket, which bounds the filter size regardless of the number of files.
FILE_BUCKETS = 1 << 16

# Target number of input splits per core, subject to the split size limits.
SPLITS_PER_CORE = 4
MIN_SPLIT_BYTES = 4 << 20
MAX_SPLIT_BYTES = 128 << 20

_LINE_COLUMNS = (
    "_metadata.file_path AS url",
    "_metadata.file_block_start AS offset",
    "value AS line",
)
_PIECE_PATTERN = rf"r'file=([^/]*)\{SPLIT_SUFFIX}/piece=(-?[0-9]+)/'"


def read_dump(
    spark: SparkSession,
    path: str,
    skip_batches: Collection[int] = (),
    files: DataFrame | None = None,
) -> DataFrame:
    """Read the dump at ``path`` as fragments. Files in ``skip_batches`` are not opened.

    If ``files`` (rows from ``list_dump_files``) is given, read only those files and any that share their buckets.
    """
    lines = (
        spark.read.options(**TEXT_OPTIONS).text(str(path)).selectExpr(*_LINE_COLUMNS)
    )
    if skip_batches:
        lines = lines.filter(
            ~_extract_batch_no(_relative_url(spark, path)).isin(list(skip_batches))
        )
    if files is not None:
        buckets = [
            str(bucket)
            for (bucket,) in files.select("bucket").dropna().distinct().collect()
        ]
        bucketed_lines = lines.withColumn(
            "bucket", _file_bucket(_relative_url(spark, path))
        )
        lines = bucketed_lines.filter(f"bucket IN ({listed(['-1', *buckets])})").drop(
            "bucket"
        )
    return build_file_fragments(lines, path)


def read_dump_stream(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream lines from dump files moved into ``folder``, reading each file in a single micro-batch.

    Apply ``build_file_fragments`` to each micro-batch. ``max_bytes`` limits the micro-batch size, as in
    ``read_table_stream``. Use it only with plain files, as it can spread a split file across micro-batches.
    """
    reader = spark.readStream.options(**TEXT_OPTIONS | file_stream_options(max_bytes))
    return reader.text(str(folder)).selectExpr(*_LINE_COLUMNS)


def build_file_fragments(lines: DataFrame, dump_path: str) -> DataFrame:
    """Build fragments from ``lines``, which must come directly from a scan of the dump at ``dump_path``."""
    fragments = _with_file_metadata(
        split_into_fragments(lines, ["url", "offset"]), dump_path
    )
    return fragments.selectExpr(
        "* EXCEPT (url, piece, offset)", "struct(piece, offset) AS block"
    )


def list_dump_file_names(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` of every dump file, including empty files, which produce no lines."""
    input_files = spark.read.options(**TEXT_OPTIONS).text(str(path)).inputFiles()
    urls = create_literal_df(spark, [{"url": url} for url in input_files], "url string")
    return _with_file_metadata(urls, path).select("file_name")


def list_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``batch_no``, ``file_name``, ``bucket``, ``size`` and ``stamp`` of each file without opening it.

    ``stamp`` is a fingerprint of the file's URL, size and modification time.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(path))
    )
    pieces = listing.selectExpr(
        "_metadata.file_path AS url", "length", "modificationTime"
    )
    pieces = _with_file_metadata(
        pieces.withColumn("bucket", _file_bucket(_relative_url(spark, path))), path
    )
    agg_exprs = named(
        stamp="bit_xor(xxhash64(url, length, modificationTime))", bucket="min(bucket)"
    )
    return pieces.groupBy("batch_no", "file_name").agg(
        *agg_exprs, *named(size="sum(length)")
    )


def create_parsing_session(files: DataFrame) -> SparkSession:
    """Create a session that balances ``files`` (from ``list_dump_files``) and their derived tables across tasks.

    By default, Spark assumes a file open cost of 4 MB and creates one task per core. Parsing is far more
    expensive than reading, so the task with the largest files would become a straggler.
    """
    spark = files.sparkSession
    (total_bytes,) = files.selectExpr("coalesce(sum(size), 0)").first()
    target_split_bytes = total_bytes // (
        SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": min(
            max(target_split_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
        ),
        "spark.sql.files.openCostInBytes": "256k",
        # Concurrent writers let a task with files from several batches write its records without a sort.
        "spark.sql.maxConcurrentOutputFileWriters": 8,
    }
    return with_default_settings(spark, settings)


def partition_by_block(dump_lines: DataFrame) -> DataFrame:
    """Repartition archived dump lines by file and ``block``, a range of lines sized for one task."""
    block_expr = f"line_no DIV {rows_per_task(dump_lines.sparkSession)} AS block"
    return dump_lines.selectExpr("*", block_expr).repartition("file_name", "block")


def build_archived_fragments(dump_lines: DataFrame) -> DataFrame:
    """Build fragments from a dump archived as a table. Tables are unordered, so this requires a shuffle."""
    sorted_lines = partition_by_block(dump_lines).sortWithinPartitions(
        "block", "file_name", "line_no"
    )
    return split_into_fragments(sorted_lines.drop("line_no"), ["block", "file_name"])


def _relative_url(spark: SparkSession, dump_path: str) -> Column:
    """Return each row's ``url`` relative to the dump root, so parent folder names are ignored."""
    dump = HadoopPath(spark, dump_path)
    root = (dump.parent if dump.is_file() else dump).url_path.rstrip("/") + "/"
    return F.substr("url", F.instr("url", root) + F.length(F.lit(root)))


def _extract_batch_no(path: Column) -> Column:
    prefixed_path = F.concat(F.lit("/"), path)
    batch_no = F.substring_index(
        F.substring_index(prefixed_path, "/batch_no=", -1), "/", 1
    )
    return F.when(prefixed_path.contains("/batch_no="), batch_no.cast("int")).otherwise(
        1
    )


def _file_bucket(path: Column) -> Column:
    """Hash a file path to a bucket.

    All pieces of a split file share a bucket across batches, because record numbering spans them.
    """
    marker = f"{SPLIT_SUFFIX}/piece="
    name = F.when(
        path.contains(marker),
        F.substring_index(F.substring_index(path, marker, 1), "/", -1),
    ).otherwise(path)
    return F.pmod(F.xxhash64(name), F.lit(FILE_BUCKETS))


def _with_file_metadata(df: DataFrame, dump_path: str) -> DataFrame:
    """Add ``file_name``, ``batch_no`` and ``piece`` columns parsed from each row's ``url``."""
    relative_url = _relative_url(df.sparkSession, dump_path)
    # A split file's name is encoded twice: once to keep it ASCII, and again by Spark as a partition value.
    split_name = f"url_decode(url_decode(regexp_extract(path, {_PIECE_PATTERN}, 1)))"
    return (
        df.withColumns(
            {"within": relative_url, "batch_no": _extract_batch_no(relative_url)}
        )
        .selectExpr("*", "url_decode(replace(within, '+', '%2B')) AS path")
        .selectExpr(
            "*",
            f"bigint(nullif(regexp_extract(path, {_PIECE_PATTERN}, 2), '')) AS piece",
        )
        .selectExpr(
            *df.columns,
            "piece",
            f"if(piece IS NULL, path, {split_name}) AS file_name",
            "batch_no",
        )
    )
