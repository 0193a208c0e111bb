"""Pack tokenized documents into training sequences of a fixed length.

Each partition of documents keeps a fixed number of open sequences.  A
document's tokens go where they leave the least room; when they fit
nowhere, the fullest sequence is topped up and written out.  At the end of
the partition, what the open sequences hold is merged, so that only the
last sequence of a partition is not full.  Memory is bounded by the open
sequences, nothing is shuffled, and a task that is run again gives the same
sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import slices, text_column
from ledgerloom.llm.tokens import word_encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("ids", pa.binary())])
_WIDTH = 4  # bytes of an id


class Packer:
    """Best-fit packing with a bounded number of open sequences.

    A piece is (doc_id, start, ids, doc_tokens).  ``add`` and ``finish``
    yield finished sequences, each a list of pieces.
    """

    def __init__(self, sequence_length: int, open_sequences: int, least_cut: int) -> None:
        self._length = sequence_length
        self._most_open = open_sequences
        self._least_cut = least_cut
        self._open: list[list] = []  # [free tokens, pieces]

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[tuple]]:
        total, start = len(ids) // _WIDTH, 0
        while start < total:
            rest = total - start
            if rest >= self._length:  # a full sequence of its own
                yield [self._piece(doc_id, ids, start, self._length, total)]
                start += self._length
                continue
            best = min((window for window in self._open if window[0] >= rest),
                       key=lambda window: window[0], default=None)
            if best is None and len(self._open) < self._most_open:
                self._open.append(best := [self._length, []])
            if best is None:
                fullest = min(self._open, key=lambda window: window[0])
                if fullest[0] >= self._least_cut:
                    fullest[1].append(self._piece(doc_id, ids, start, fullest[0], total))
                    start += fullest[0]
                self._open.remove(fullest)
                yield fullest[1]
                continue
            best[1].append(self._piece(doc_id, ids, start, rest, total))
            best[0] -= rest
            start = total
            if not best[0]:
                self._open.remove(best)
                yield best[1]

    def finish(self) -> Iterator[list[tuple]]:
        """Merge what the open sequences hold; only the last one may have room left."""
        pieces, free = [], self._length
        for _, held in sorted(self._open, key=lambda window: window[0]):
            for doc_id, start, ids, total in held:
                while ids:
                    part = ids[:free * _WIDTH]
                    pieces.append((doc_id, start, part, total))
                    start, ids, free = start + len(part) // _WIDTH, ids[len(part):], free - len(part) // _WIDTH
                    if not free:
                        yield pieces
                        pieces, free = [], self._length
        if pieces:
            yield pieces
        self._open = []

    @staticmethod
    def _piece(doc_id: int | None, ids: bytes, start: int, length: int, total: int) -> tuple:
        return doc_id, start, ids[start * _WIDTH:(start + length) * _WIDTH], total


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence_length: int = 1024,
                   open_sequences: int = 64, least_cut: int = 16) -> DataFrame:
    """Pieces of all documents and their places in sequences of ``sequence_length`` tokens.

    ``tokenizer`` is the definition of a byte-level tokenizer; ``end_id``
    follows each document.  One row per piece: its document, the tokens of
    the document before it (``start``), its ``length`` and ``ids`` (unsigned
    32-bit little-endian integers), the document's tokens, and its place:
    ``sequence_id`` and ``offset`` there.  Offsets of a sequence have no gaps.
    A sequence is left with at most ``least_cut`` - 1 free tokens, but for
    one per partition.

    A null or empty text gives one piece that holds the end id.  Rows with a
    null or repeated ``doc_id`` are packed like all others.  An empty table
    gives no rows.  Other columns are ignored.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, keeps_spaces=True)
        end = end_id.to_bytes(_WIDTH, "little")
        packer = Packer(sequence_length, open_sequences, least_cut)
        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def place(sequences: Iterable[list[tuple]]) -> None:
            nonlocal sequence_id
            for pieces in sequences:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    length = len(ids) // _WIDTH
                    rows.append((doc_id, start, length, total, sequence_id, offset, ids))
                    offset += length
                sequence_id += 1

        def written() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(column, kind.type) for column, kind in zip(zip(*rows), _ARROW)], schema=_ARROW)
            rows.clear()
            return batch

        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_column(batch).to_pylist()):
                place(packer.add(doc_id, encoder.ids(text) + end))
            if rows:
                yield written()
        place(packer.finish())
        if rows:
            yield written()

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(pack, PIECES)
