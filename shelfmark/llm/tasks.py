"""Pass rows to Python workers in bounded chunks, regardless of partition size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from shelfmark.llm.arrays import is_run_start, run_bounds

# Small enough for the arrays built from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 20
OUTPUT_ROWS = 2_000

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# SQL expression that hashes the struct from ``with_row_struct``. The string cast supports any field type.
ROW_HASH = "xxhash64(string(row))"


class _PickleByValue:
    """Wrapper that serializes ``value`` with its class definitions. A plain broadcast pickles classes by reference."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or index with its class definitions. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the session already sets one.

    By default a batch uses up to 64 MiB of JVM off-heap memory, and the same again in the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory, so reused workers do not retain the peak allocation of earlier tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_bytes(text: Column) -> Column:
    return text.cast("string").cast("binary")


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield texts in order, in chunks that exceed ``chunk_bytes`` by at most one text. Nulls become empty bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    for start, end in pairwise(run_bounds((np.cumsum(sizes) - sizes) // chunk_bytes)):
        yield [text or b"" for text in texts[start:end].to_pylist()]


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` into one binary value, which shuffles much faster than one row per element."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_arrays(
    packed_runs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Decode the binary values produced by ``packed`` into one concatenated array."""
    return np.frombuffer(b"".join(packed_runs.to_pylist()), dtype)


def map_texts(
    func: Callable[[list[bytes]], Sequence],
    text: Column,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives chunks of complete UTF-8 texts and returns one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                pa.array(func(chunk), arrow_type)
                for chunk in chunk_texts(texts, chunk_bytes)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, spark_type)(text_bytes(text))


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split batches where the non-null numeric ``key`` columns change, yielding (key values, slice) pairs."""
    for batch in filter(len, batches):
        key_arrays = [batch[name].to_numpy() for name in key]
        starts = np.flatnonzero(
            np.any([is_run_start(values) for values in key_arrays], axis=0)
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield [values[start] for values in key_arrays], batch.slice(
                start, end - start
            )


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which returns rows matching ``schema``, to each group of rows.

    The ``key`` columns must be numeric and non-null, and the caller must bound the group size. Unlike
    ``applyInArrow``, this transfers many groups per batch, which matters when most have only two rows.
    """
    result_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            split_batches_by_key(batches, key), key=lambda keyed_slice: keyed_slice[0]
        )
        results = (
            row
            for _, group in groups
            for row in func(pa.concat_batches([batch for _, batch in group]))
        )
        for output_rows in batched(results, OUTPUT_ROWS):
            yield pa.record_batch(list(zip(*output_rows)), schema=result_schema)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return (
        df.repartition(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(process_batches, schema)
    )


def with_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` and nest all columns of ``df`` in a ``row`` struct to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )
