"""Packing: every token lies in exactly one piece, and sequences have no gaps."""

import os
from array import array
from collections import defaultdict
from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.packing import Packer, pack_documents
from ledgerloom.llm.tokens import WordEncoder, read_tokenizer

END = 0


@lru_cache
def _encoder(name, keeps_spaces):
    return WordEncoder(read_tokenizer(name), keeps_spaces)


@lru_cache
def _library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


ODD_TEXTS = ["", " ", "  a", "a  b", "a \n b", "a\n  b\t c ", "x  y", "　 z", "it's  they'll", "\x1c a\x1f b",
             "<|endoftext|> <|startoftext|>", "é ́x", "\U0001f600 ÄÖ\r\n\r\n ß", "a" * 300, "ΑΣ Σ", "1 234 5", "end. End.*** it.'s Was.\nÄh, 'tis"]


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.sampled_from(ODD_TEXTS), st.text(alphabet=" \n\tab'sé1. \u0085 ", max_size=30), st.text(max_size=30)))
def test_ids_equal_the_librarys(text):
    for name, keeps in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        for _ in range(2):  # the second time from memory
            assert array("I", _encoder(name, keeps).ids(text)).tolist() == _library(name)(text)






def test_case_and_line_ends_make_no_new_words():
    encoder, encoded = WordEncoder(read_tokenizer("word_bpe_49k.json"), keeps_spaces=False), []
    encode = encoder._encode
    encoder._encode = lambda words: encoded.extend(words) or encode(words)
    assert array("I", encoder.ids("Tree tree\nTREE tree")).tolist() == _library("word_bpe_49k.json")("Tree tree\nTREE tree")
    assert encoded == ["tree"]


def test_packer_places_each_token_once_with_little_room_left():
    packer, lengths = Packer(100, 4, 5), [1, 99, 100, 101, 250, 30, 30, 30, 30, 60, 7, 7, 80, 95, 3] * 20
    sequences = [s for n, doc in zip(lengths, range(1000))
                 for s in packer.add(doc, array("I", range(n)).tobytes())] + [s for s in packer.finish()]
    seen = defaultdict(dict)
    for pieces in sequences:
        for doc, start, ids, total in pieces:
            for k, value in enumerate(array("I", ids)):
                assert value == start + k and start + k not in seen[doc]
                seen[doc][start + k] = value
            assert total == lengths[doc]
    assert [len(seen[doc]) for doc in range(len(lengths))] == lengths
    held = [sum(len(p[2]) // 4 for p in pieces) for pieces in sequences]
    assert max(held) <= 100 and all(h > 95 for h in held[:-1])


def test_packed_documents_give_back_their_ids(spark):
    texts = ODD_TEXTS + [None, "long words here " * 2000, "same", "same"]
    rows = [(k, text, 1) for k, text in enumerate(texts)] + [(None, "no id", 1), (3, "id again", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int").repartition(3)
    found = pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), END, sequence_length=64, open_sequences=3).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for row in found:
        assert row.length * 4 == len(row.ids)
        ids[row.doc_id].append((row.start, array("I", bytes(row.ids)).tolist()))
        places[row.sequence_id].append((row.offset, row.length))
    library = _library("byte_bpe_50k.json")
    for k, text in enumerate(texts):
        if k != 3:  # that id is given twice
            assert sum((part for _, part in sorted(ids[k])), []) == library(text or "") + [END]
    assert sum(len(part) for _, part in ids[None]) == len(library("no id")) + 1
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(docs.limit(0), read_tokenizer("byte_bpe_50k.json"), END).count() == 0
