"""Test jump consistent hashing against the published algorithm, and check shard and slot invariants."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from shelfmark.llm import queries
from shelfmark.llm.sharding import assign_shards, jump_hash, find_shard_moves
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_data_dir


def reference_shard_for_key(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000, 2**31 - 1])
def test_jump_hash_matches_reference(shards):
    keys = np.append(
        np.random.default_rng(0).integers(0, 2**64, 500, np.uint64),
        np.array([0, 2**64 - 1], np.uint64),
    )
    assert jump_hash(keys, shards).tolist() == [
        reference_shard_for_key(int(key), shards) for key in keys
    ]


def test_resharding_moves_proportional_share_of_keys_to_new_shards(spark):
    moves = find_shard_moves(spark.range(40_000), 40, 50, key="id").collect()
    assert {row.new_shard for row in moves} == set(range(40, 50))
    assert len(moves) == pytest.approx(8000, rel=0.05)


def test_slots_do_not_depend_on_partitioning(spark, strained):
    single_partition_df, multi_partition_df = (
        assign_shards(s.range(0, 3000, 1, num_partitions), 3, key="id")
        for s, num_partitions in ((spark, 1), (strained, 5))
    )
    rows = sorted(single_partition_df.collect())
    assert rows == sorted(multi_partition_df.collect())
    assert_contiguous_slots(rows)


def test_shards_sample_documents(spark):
    sizes = {
        row["doc_id"]: len(row["text"].encode()) + 16
        for row in read_sample_rows("documents")
    }
    rows = queries.document_shards(spark, sample_data_dir("sf0.01")).collect()
    assert {row.doc_id: row["size"] for row in rows} == sizes
    checksums = {
        row["doc_id"]: zlib.crc32(row["text"].encode())
        for row in read_sample_rows("documents")
    }
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    assert {row.shard for row in rows} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    assert_contiguous_slots(rows)


def test_assign_shards_handles_edge_case_rows(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(
            spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
        )
    )
    sharded_df = assign_shards(documents_df, 40)
    assert sorted(sharded_df.columns) == sorted(documents_df.columns)
    rows = sharded_df.select("doc_id", "shard", "slot").collect()
    assert (
        len(rows) == 2 * len(EDGE_CASE_TEXTS)
        and len({(row.doc_id, row.shard) for row in rows}) == 2
    )
    assert_contiguous_slots(rows)
    assert assign_shards(documents_df.limit(0), 40).count() == 0


def test_find_shard_moves_handles_edge_case_rows(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [None] * 4, [None, None, 1, 1])
    )
    moves = find_shard_moves(documents_df, 1, 10**6).collect()
    assert [row.key for row in moves] == [None, None, 1, 1] and len(set(moves)) == 2
    assert find_shard_moves(documents_df.limit(0), 1, 2).count() == 0
