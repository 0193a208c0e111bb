"""Byte-level byte-pair encoding and decoding of whole texts.

The vocabulary is a file of ranks: one base64 token and its rank per line.
The tokenizers library works on characters, so each of the 256 bytes stands
for a printable character there; decoding turns them back into bytes.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerloom.llm.batches import slices, text_column
from ledgerloom.llm.tokens import byte_characters, word_encoder

#: How texts are split into words before characters are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[rank] for rank in range(len(ranks))]


def _merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The last two parts of a token when pairs of lower rank merge first."""
    parts = [token[k:k + 1] for k in range(len(token))]
    while len(parts) > 2:
        rank, k = min((ranks.get(a + b, len(ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            return None
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def tokenizer_of_ranks(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> str:
    """Definition of the tokenizer that merges by these ranks."""
    characters, ranks = byte_characters(), {token: rank for rank, token in enumerate(tokens)}

    def shown(token: bytes) -> str:
        return "".join(characters[byte] for byte in token)

    merges = [pair for pair in (_merge_of(token, ranks) for token in tokens) if pair]
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Isolated", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]},
        "post_processor": None, "decoder": None,
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
                  "vocab": {shown(token): rank for rank, token in enumerate(tokens)},
                  "merges": [[shown(a), shown(b)] for a, b in merges]}})


@lru_cache(maxsize=2)
def _bytes_by_id(definition: str) -> list[bytes]:
    byte_of = {character: byte for byte, character in enumerate(byte_characters())}
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    return [bytes(byte_of[c] for c in token) for token in sorted(vocabulary, key=vocabulary.__getitem__)]


def character_offsets(text: str, tokens: list[bytes]) -> list[tuple[int, int]]:
    """Code points that each token covers; one that holds part of a character covers all of it."""
    data = np.frombuffer(text.encode(), np.uint8)
    begins = np.cumsum((data & 0xC0) != 0x80)  # characters begun up to each byte
    ends = np.cumsum([len(token) for token in tokens], dtype=np.int64)
    return [(int(begins[end - len(token)]) - 1, int(begins[end - 1])) for token, end in zip(tokens, ends.tolist())]


def encode_texts(docs: DataFrame, tokenizer: str, offsets: bool = False) -> DataFrame:
    """Token ids of every text: doc_id, ids; with ``offsets``, also starts and ends of tokens.

    ``tokenizer`` is the definition from :func:`tokenizer_of_ranks`.  Names of
    special tokens in a text are ordinary text.  A null or empty text has no
    ids.  Each row is encoded by itself, so null or repeated ids of documents
    change nothing; other columns are ignored.  Offsets count code points.
    """
    places = pa.list_(pa.int32())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, keeps_spaces=True)
        for batch in slices(batches):
            texts = text_column(batch).to_pylist()
            found = [encoder.ids(text) for text in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            columns = {"doc_id": batch.column("doc_id"), "ids": ids}
            if offsets:
                table = _bytes_by_id(tokenizer)
                spans = [character_offsets(text, [table[k] for k in np.frombuffer(one, np.uint32).tolist()])
                         for text, one in zip(texts, found)]
                columns |= {"starts": pa.array([[a for a, _ in one] for one in spans], places),
                            "ends": pa.array([[b for _, b in one] for one in spans], places)}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Bytes and text of every list of ids: doc_id, ids, data, text.

    The bytes are exact.  Where the ids begin or end within a character, the
    text has U+FFFD for it.  Null ids count as none.
    """
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(_bytes_by_id(tokenizer), pa.binary())
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                ids = part.column("ids")
                ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), table.take(ids.flatten()))
                data = pc.binary_join(tokens, b"")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "ids": ids, "data": data,
                    "text": pa.array([one.decode(errors="replace") for one in data.to_pylist()], pa.string())})

    return encoded.select(encoded["doc_id"].cast("long"), encoded["ids"].cast("array<int>")).mapInArrow(
        decode, "doc_id long, ids array<int>, data binary, text string")
