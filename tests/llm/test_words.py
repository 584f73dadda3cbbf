"""Test vectorised tokenization against reference regexes."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.tasks import chunk_texts
from shelfmark.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    encode_single_byte,
)

TEXTS = st.lists(st.text("aAb1 \t.\x00éÉ😀\xa0", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_token_counts_ids_and_hashes_match_regex_tokenization(texts):
    encoded = [text.encode() for text in texts]
    for translation, pattern in (
        (ALPHANUMERIC_TRANSLATION, rb"[a-z0-9\x80-\xff]+"),
        (WHITESPACE_TRANSLATION, rb"[^ \t-\r]+"),
    ):
        expected = [re.findall(pattern, text.lower()) for text in encoded]
        flat_tokens = sum(expected, [])
        tokenized = TokenizedTexts(encoded, translation)
        token_ids, vocabulary = tokenized.encoded()
        assert tokenized.counts().tolist() == list(map(len, expected))
        assert [vocabulary[token_id].as_py() for token_id in token_ids] == flat_tokens
        assert (
            len(set(zip(flat_tokens, tokenized.hashes())))
            == len(set(flat_tokens))
            == len(set(tokenized.hashes()))
        )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_single_byte_encoding_preserves_offsets(texts):
    assert list(map(len, encode_single_byte(texts))) == list(map(len, texts))


def test_chunks_are_bounded_and_preserve_all_texts():
    texts = [b"abc", None, b"defgh" * 9, b"", b"i", b"jk"]
    assert list(chunk_texts(pa.array(texts), 4)) == [
        [b"abc", b"", b"defgh" * 9],
        [b"", b"i", b"jk"],
    ]
