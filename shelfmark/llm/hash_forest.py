"""A persisted LSH forest index over any number of vectors (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a bit string, with one sign bit per random hyperplane. Prefixed with the
vector's dimension and the tree index, all hashes form one sorted array, in which a tree node is a run
of hashes with a common prefix. Spark sorts that array once and stores it in *ranges* of bounded size::

    entries/range_no=0/part-*.parquet
    ranges/part-*.parquet

``ranges`` has one row per range with its first and last hash, and is written last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import named
from shelfmark.llm.arrays import lengths_to_offsets
from shelfmark.llm.tasks import limit_arrow_batch_size, packed, unpack_arrays
from shelfmark.operators.skew import shuffle_partitions
from shelfmark.sources.scratch import save, tidy

HASH_BITS = 32
TREE_BITS = 8
# Every tree stores a copy of each vector. More trees let a search stop at longer prefixes.
TREES = 12
# A task searches one range at a time, in memory.
RANGE_BYTES = 32 << 20

_ENTRY_SCHEMA = "string bigint, row_no bigint, vec_id bigint, vector binary, norm double, range_no int"


@dataclass(frozen=True)
class ForestMetadata:
    """A forest's hash parameters, per-range hash bounds (``firsts``, ``lasts``), and minimum and maximum norms.

    The arrays have one entry per task that wrote the forest. No id has more than ``most_repeats`` rows.
    """

    trees: int
    seed: int
    range_numbers: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    shortest: float
    longest: float
    most_repeats: int

    def ranges_between(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first range overlapping each ``[low, high)``, and the number of such ranges."""
        first = np.searchsorted(self.lasts, lows)
        return first, np.searchsorted(self.firsts, highs) - first


@dataclass(frozen=True)
class HashForest:
    entries: DataFrame
    outline: ForestMetadata


@tidy
def build_forest(
    vectors: DataFrame,
    folder: str,
    trees: int = TREES,
    seed: int = 0,
    range_bytes: int = RANGE_BYTES,
) -> HashForest:
    """Index the rows kept by ``select_valid_vectors`` in a new ``folder``. Duplicates spread across ranges by id."""
    if not 0 < trees <= 1 << TREE_BITS:
        raise ValueError(f"a forest has from 1 to {1 << TREE_BITS} trees")
    spark = vectors.sparkSession
    valid_df = select_valid_vectors(vectors).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    hashed = save(
        valid_df.withColumn("strings", hash_strings(valid_df.vector, trees, seed)),
        size="sum(length(vector) + 32)",
    )
    num_ranges = max(
        math.ceil(trees * (hashed.totals["size"] or 0) / range_bytes),
        shuffle_partitions(spark),
    )
    (
        hashed.rows.selectExpr(
            "explode(strings) AS string", "row_no", "vec_id", "vector", "norm"
        )
        .repartitionByRange(num_ranges, "string", "vec_id", "row_no")
        .withColumn("range_no", F.spark_partition_id())
        .sortWithinPartitions("range_no", "string")
        .write.parquet(f"{folder}/entries", partitionBy="range_no")
    )

    (max_rows_per_id,) = (
        hashed.rows.groupBy("vec_id").count().agg(F.max("count")).first()
    )
    bounds = named(
        first="min(string)",
        last="max(string)",
        shortest="min(norm)",
        longest="max(norm)",
    )
    settings = named(
        trees=str(trees), seed=str(seed), most_repeats=str(max_rows_per_id or 0)
    )
    _entries(spark, folder).groupBy("range_no").agg(*bounds, *settings).write.parquet(
        f"{folder}/ranges"
    )
    return load_forest(spark, folder)


def load_forest(spark: SparkSession, folder: str) -> HashForest:
    """Load the forest that ``build_forest`` wrote to ``folder``."""
    ranges = spark.read.parquet(f"{folder}/ranges").toArrow().sort_by("range_no")
    trees, seed, max_norm, max_rows_per_id = (
        pc.max(ranges[name]).as_py() or 0
        for name in ("trees", "seed", "longest", "most_repeats")
    )
    range_arrays = (ranges[name].to_numpy() for name in ("range_no", "first", "last"))
    metadata = ForestMetadata(
        trees,
        seed,
        *range_arrays,
        pc.min(ranges["shortest"]).as_py() or 0,
        max_norm,
        max_rows_per_id,
    )
    return HashForest(_entries(spark, folder), metadata)


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, packed ``vector`` and ``norm`` for rows with an id and a finite, non-zero ``embedding``."""

    def pack(embeddings: pa.Array) -> pa.Array:
        return packed(
            embeddings.flatten().to_numpy(),
            lengths_to_offsets(embeddings.value_lengths().to_numpy()),
        )

    limit_arrow_batch_size(df.sparkSession)
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    # NaN sorts above infinity.
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    has_no_nulls = "NOT exists(embedding, value -> value IS NULL)"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {has_no_nulls} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    )
    norm = named(norm="aggregate(embedding, 0D, (total, value) -> hypot(total, value))")
    return valid_df.select(
        "vec_id", F.arrow_udf(pack, "binary")("embedding").alias("vector"), *norm
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Unpack vectors of the same dimension into a matrix with one row per vector."""
    return unpack_arrays(vectors, np.float64).reshape(len(vectors), -1)


def hash_strings(vector: Column, trees: int, seed: int) -> Column:
    """Compute a packed vector's hash for each tree."""

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            dims = pc.binary_length(vectors).to_numpy() // 8
            hashes = np.empty((len(vectors), trees), np.int64)
            for dim in np.unique(dims).tolist():
                hyperplanes = np.random.default_rng(seed).standard_normal(
                    (dim, trees * HASH_BITS)
                )
                sign_bits = np.packbits(
                    as_matrix(vectors.filter(dims == dim)) @ hyperplanes > 0, axis=1
                )
                hashes[dims == dim] = (
                    dim << TREE_BITS | np.arange(trees)
                ) << HASH_BITS | sign_bits.view(">u4")
            yield pa.ListArray.from_arrays(
                trees * np.arange(len(vectors) + 1), hashes.ravel()
            )

    return F.arrow_udf(hash_batches, "array<bigint>")(vector)


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/entries")
