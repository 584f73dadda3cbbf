"""Check suffix and LCP arrays against a naive sort, with a memory budget far below what the text needs."""

import os
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.induced_sort import BYTES_PER_TUPLE, sort_suffixes
from shelfmark.llm.spill import SpillQueue
from tests.llm.support import generate_words


def induced_suffix_array(text, block_size):
    blocks = sort_suffixes(
        [np.frombuffer(text, np.uint8)], block_size * BYTES_PER_TUPLE
    )
    return [
        pair
        for positions, lcps in blocks
        for pair in zip(positions.tolist(), lcps.tolist())
    ]


def naive_suffix_array(text):
    order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    prefixes = (
        os.path.commonprefix([text[prev:], text[curr:]])
        for prev, curr in zip([len(text), *order], order)
    )
    return list(zip(order, map(len, prefixes)))


def fibonacci_word(min_length):
    prev, curr = b"a", b"ab"
    while len(curr) < min_length:
        prev, curr = curr, curr + prev
    return curr


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"c", b"abab", b"cccc", b"\0", b"\xff"]),
        max_size=40,
    ),
    st.integers(1, 40),
)
def test_matches_naive_sort_on_short_texts(chunks, block_size):
    assert induced_suffix_array(b"".join(chunks), block_size) == naive_suffix_array(
        b"".join(chunks)
    )


ADVERSARIAL_TEXTS = {
    "empty": b"",
    "one run": b"x" * 3000,
    "unequal runs": b"".join(
        b"ab" * 20 + b"m" * length + end
        for length in (300, 301, 40)
        for end in (b"a", b"z")
    ),
    "periodic": b"ab " * 900 + b"c" + b"ab " * 300,
    "deep recursion": fibonacci_word(2000),
    "counting": b" ".join(b"%d" % number for number in range(1000, 1400)) * 2,
    "slopes": (bytes(range(256)) + bytes(range(255, -1, -1))) * 3,
    "noise": Random(1).randbytes(1500) * 2,
}


@pytest.mark.parametrize("block", [50, 5000])
@pytest.mark.parametrize("name", ADVERSARIAL_TEXTS)
def test_matches_naive_sort_on_adversarial_texts(name, block):
    assert induced_suffix_array(ADVERSARIAL_TEXTS[name], block) == naive_suffix_array(
        ADVERSARIAL_TEXTS[name]
    )


def peak_while_sorting(text, memory_bytes):
    tracemalloc.start()
    blocks = sort_suffixes([np.frombuffer(text, np.uint8)], memory_bytes)
    assert sum(len(positions) for positions, _ in blocks) == len(text)
    return tracemalloc.get_traced_memory()[1]


def test_peak_memory_stays_within_budget():
    # The tuples alone take 12 bytes per byte of text, or 5 MB. A subprocess isolates the measurement from other tests.
    text = " ".join(generate_words(Random(2), 40_000, 3000) * 2).encode()
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(peak_while_sorting, text, 2 << 20).result() < 2.5 * (1 << 20)


def test_spill_queue_is_fifo_for_equal_keys():
    queue = SpillQueue(np.array([0, 1, 5]), np.int32, 2, capacity=7)
    keys = np.random.default_rng(3).integers(0, 5, 200)
    for seq, key in enumerate(keys):
        queue.push(np.array([[key, seq]], np.int32))
    assert (
        np.concatenate(list(queue.pop_blocks(0, 4)))[:, 1].tolist()
        == np.flatnonzero(keys == 0).tolist()
    )
    assert queue.pop(1)[:, 1].tolist() == np.flatnonzero(keys > 0).tolist()
    assert queue.size(0) == len(queue.pop(1)) == 0
