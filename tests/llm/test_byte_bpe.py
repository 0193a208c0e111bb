"""Byte-level encoding equals the tiktoken library; decoding gives back the bytes."""

import os
from functools import lru_cache

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.byte_bpe import (SPLIT_PATTERN, character_offsets, decode_ids, encode_texts, read_ranks,
                                     tokenizer_of_ranks)
from ledgerloom.llm.tokens import WordEncoder


@lru_cache
def _tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@lru_cache
def _definition():
    return tokenizer_of_ranks(_tokens())


@lru_cache
def _encoder():
    return WordEncoder(_definition(), keeps_spaces=True)


@lru_cache
def _library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={token: rank for rank, token in enumerate(_tokens())})


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=40), st.text(alphabet=" \n\ta's\u0085  é1.\x1c", max_size=25)))
def test_ids_equal_the_other_library(text):
    ids = np.frombuffer(_encoder().ids(text), np.uint32).tolist()
    assert ids == _library().encode_ordinary(text)
    assert b"".join(_tokens()[k] for k in ids) == text.encode()


def test_each_character_is_split_alike():
    characters = [chr(k) for k in range(0x30000) if not 0xD800 <= k < 0xE000]
    for begin in range(0, len(characters), 64):
        text = "".join(f"a{c}b 1{c} {c}{c}\n" for c in characters[begin:begin + 64])
        assert np.frombuffer(_encoder().ids(text), np.uint32).tolist() == _library().encode_ordinary(text), begin


def test_offsets_of_a_split_character_cover_it():
    text = "aé\U0001f600b"
    parts = [b"a", "é".encode()[:1], "é".encode()[1:], "\U0001f600".encode()[:3], "\U0001f600".encode()[3:] + b"b"]
    assert character_offsets(text, parts) == [(0, 1), (1, 2), (1, 2), (2, 3), (2, 4)]


def test_round_trip(spark):
    texts = ["plain words, twice", "plain words, twice", "", None, "ÄÖ \U0001f600\U0001f600 　", "<|endoftext|>", "long " * 30_000]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_texts(docs, _definition(), offsets=True)
    found = {row.doc_id: row for row in encoded.collect()}
    decoded = {row.doc_id: row for row in decode_ids(encoded, _definition()).collect()}
    for k, text, _ in rows:
        assert found[k].ids == _library().encode_ordinary(text or "")
        assert bytes(decoded[k].data).decode() == decoded[k].text == (text or "")
        assert not text or (found[k].starts[0], found[k].ends[-1]) == (0, len(text))
    assert encode_texts(docs.limit(0), _definition()).count() == 0
