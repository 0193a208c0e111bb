"""Drop lines that many documents repeat, such as menus and legal notices.

Most lines are in one document only and needn't be compared with any other.
Two Bloom filters sort them out: one for hashes seen once, one for hashes seen
twice or more.  Only lines in the second one are counted exactly, with a
shuffle of their hashes; a hash that got there by mistake is counted once and
does no harm.  Filters have a fixed size: when very much data fills
them, more lines are counted, and the result stays the same.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import slices
from ledgerloom.session import cut_lineage

#: Bits of each filter (8 MB); a hash sets as many of them as it has probes.
FILTER_BITS, PROBES = 1 << 26, 3
_PIECE = 1 << 16  # bytes of a filter in a row
#: Pieces of one place are first added up in so many groups of tasks.
_GROUPS = 32
#: Repeated lines, the most frequent ones, that all workers hold (16 bytes each); others reach their documents with a join.
HELD_LINES = 1_000_000
#: Distinct lines that a worker counts before it hands the counts on.
COUNTED_LINES = 200_000
_WHITE = b" \t\n\x0b\x0c\r"


def line_digest(line: bytes) -> bytes | None:
    """16 bytes that stand for a line without white space around it and in lower case (A-Z only); None for a blank one."""
    key = line.strip(_WHITE).lower()
    return hashlib.blake2b(key, digest_size=16).digest() if key else None


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def _digests(text: str | None) -> set[bytes]:
    """Digests of the distinct lines of a text."""
    return {digest for digest in map(line_digest, set(_lines(text))) if digest}


class _Filters:
    """Hashes seen once, and hashes seen twice or more; neither forgets any."""

    def __init__(self) -> None:
        self.once = np.zeros(FILTER_BITS // 8, np.uint8)
        self.twice = np.zeros(FILTER_BITS // 8, np.uint8)

    def add(self, digests: list[bytes]) -> None:
        """Add the digests of some documents; one that several of them have is in the list as often."""
        places = bit_places(b"".join(digests))
        _, same, times = np.unique(np.frombuffer(b"".join(digests), "<u8")[::2], return_inverse=True, return_counts=True)
        again = holds(self.once, places) | (times[same] > 1)
        for bits, new in ((self.twice, places[again]), (self.once, places)):
            np.bitwise_or.at(bits, new.ravel() >> 3, np.left_shift(1, new.ravel() & 7).astype(np.uint8))


def bit_places(digests: bytes) -> np.ndarray:
    """The bits that each digest sets, a row for each."""
    halves = np.frombuffer(digests, "<u8").reshape(-1, 2)
    return np.stack([(halves[:, 0] + np.uint64(k) * (halves[:, 1] | np.uint64(1))) % np.uint64(FILTER_BITS)
                     for k in range(PROBES)], 1).astype(np.int64)


def holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether all bits of each row are set."""
    return ((bits[places >> 3] >> (places & 7)) & 1).all(1)


_PIECES = "piece int, part int, once binary, twice binary"


def _piece_rows(pieces: dict[tuple[int, int], list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "piece": pa.array([piece for piece, _ in pieces], pa.int32()), "part": pa.array([part for _, part in pieces], pa.int32()),
        "once": pa.array([zlib.compress(both[0], 1) for both in pieces.values()], pa.binary()),
        "twice": pa.array([zlib.compress(both[1], 1) for both in pieces.values()], pa.binary())})


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pieces of filters that have the same place and part; seen once here and there is seen twice."""
    pieces: dict[tuple[int, int], list[np.ndarray]] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            key = (batch["piece"][row].as_py(), batch["part"][row].as_py())
            once, twice = (np.frombuffer(zlib.decompress(batch[name][row].as_py()), np.uint8) for name in ("once", "twice"))
            if key in pieces:
                held = pieces[key]
                pieces[key] = [held[0] | once, held[1] | twice | (held[0] & once)]
            else:
                pieces[key] = [once, twice]
    yield _piece_rows(pieces)


def _seen_twice(texts: DataFrame) -> np.ndarray:
    """The filter of lines that two documents or more may have."""
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = _Filters()
        for batch in slices(batches):
            if digests := [digest for text in batch["text"].to_pylist() for digest in _digests(text)]:
                filters.add(digests)
        once, twice = filters.once.reshape(-1, _PIECE), filters.twice.reshape(-1, _PIECE)
        part = TaskContext.get().partitionId() % _GROUPS
        for piece in np.flatnonzero(once.any(1)).tolist():
            yield _piece_rows({(piece, part): [once[piece], twice[piece]]})

    parts = texts.mapInArrow(collect, _PIECES).repartition("piece", "part").mapInArrow(_merged, _PIECES)
    whole = parts.withColumn("part", F.lit(0)).repartition("piece").mapInArrow(_merged, _PIECES)
    bits = np.zeros((FILTER_BITS // 8 // _PIECE, _PIECE), np.uint8)
    for row in whole.select("piece", "twice").collect():
        bits[row.piece] = np.frombuffer(zlib.decompress(row.twice), np.uint8)
    return bits.ravel()


def _repeated_lines(texts: DataFrame, suspects: Broadcast, least: int) -> DataFrame:
    """Lines that at least ``least`` rows have: digest, documents (their number), first (the smallest doc_id)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, list] = {}

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "digest": pa.array(counts, pa.binary()), "documents": pa.array([held[0] for held in counts.values()], pa.int64()),
                "first": pa.array([held[1] for held in counts.values()], pa.int64())})

        for batch in slices(batches):
            found = [(digest, doc_id) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                     for digest in _digests(text)]
            if found:
                known = holds(suspects.value, bit_places(b"".join(digest for digest, _ in found)))
                found = [pair for pair, may_repeat in zip(found, known.tolist()) if may_repeat]
            for digest, doc_id in found:
                if (held := counts.get(digest)) is None:
                    counts[digest] = [1, doc_id]
                else:
                    held[0] += 1
                    if doc_id is not None and (held[1] is None or doc_id < held[1]):
                        held[1] = doc_id
            if len(counts) > COUNTED_LINES:
                yield counted()
                counts.clear()
        yield counted()

    return (texts.mapInArrow(count, "digest binary, documents long, first long").groupBy("digest")
            .agg(F.sum("documents").alias("documents"), F.min("first").alias("first")).where(F.col("documents") >= least))


def _listed(listed: np.ndarray, digests: list[bytes]) -> np.ndarray:
    """For each digest its place in a sorted list, or -1."""
    wanted = np.frombuffer(b"".join(digests), "S16")
    if not len(listed) or not len(wanted):
        return np.full(len(wanted), -1)
    near = np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)
    return np.where(listed[near] == wanted, near, -1)


def _with_rarer_lines(docs: DataFrame, rarer: DataFrame, suspects: Broadcast, held: Broadcast) -> DataFrame:
    """``docs`` with the column ``rarer``: those of their lines that are in ``rarer``, each with its first document."""
    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(row, digest) for row, text in enumerate(batch["text"].to_pylist()) for digest in _digests(text)]
            if found:
                digests = [digest for _, digest in found]
                wanted = holds(suspects.value, bit_places(b"".join(digests))) & (_listed(held.value[0], digests) < 0)
                found = [pair for pair, may_repeat in zip(found, wanted.tolist()) if may_repeat]
            of = batch["key"].take(pa.array([row for row, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([of, pa.array([digest for _, digest in found], pa.binary())], ["key", "digest"])

    found = (docs.select("text", F.xxhash64("text").alias("key")).mapInArrow(pairs, "key long, digest binary").distinct()
             .join(rarer, "digest").groupBy("key").agg(F.collect_list(F.struct("digest", "first")).alias("rarer")))
    return docs.join(found, F.xxhash64(docs["text"]) == found["key"], "left").drop("key")


def without_repeated_lines(docs: DataFrame, least: int = 10, keep_first: bool = False) -> DataFrame:
    """Drop all lines that at least ``least`` (2 or more) documents have: doc_id, text, n_lines, n_dropped.

    Lines end at ``\\n`` and are compared without white space around them and in lower
    case (A-Z only); blank ones always stay.  A line counts once per row of
    ``docs``, also where rows share a doc_id or have none.  With ``keep_first``,
    the document with the smallest doc_id keeps the first of each such line.
    A null or empty text is one empty line.  ``n_lines`` counts the lines
    before any is dropped.  Other columns are ignored.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    send = docs.sparkSession.sparkContext.broadcast
    suspects = send(_seen_twice(docs))
    repeated = cut_lineage(_repeated_lines(docs, suspects, least))
    frequent = repeated.orderBy(F.desc("documents"), "digest").limit(HELD_LINES).select("digest", "first").toArrow().sort_by("digest")
    held = send((np.frombuffer(b"".join(frequent["digest"].to_pylist()), "S16"), frequent["first"].to_pylist()))
    if frequent.num_rows < HELD_LINES:
        docs = docs.withColumn("rarer", F.lit(None).cast("array<struct<digest:binary,first:bigint>>"))
    else:
        sent = docs.sparkSession.createDataFrame(frequent.select(["digest"]))
        rarer = repeated.join(sent, "digest", "left_anti").select("digest", "first")
        docs = _with_rarer_lines(docs, rarer, suspects, held)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, first = held.value
        for batch in slices(batches):
            documents = [_lines(text) for text in batch["text"].to_pylist()]
            digests = [line_digest(line) or bytes(16) for lines in documents for line in lines]
            at = iter(zip(digests, _listed(listed, digests).tolist()))
            texts, dropped = [], []
            for doc_id, lines, rarer in zip(batch["doc_id"].to_pylist(), documents, batch["rarer"].to_pylist()):
                known = {one["digest"]: one["first"] for one in rarer or ()}
                kept, begun = [], set()
                for line, (digest, place) in zip(lines, at):
                    repeats = place >= 0 or digest in known
                    if repeats and keep_first and digest not in begun and doc_id == (first[place] if place >= 0 else known[digest]):
                        begun.add(digest)
                        repeats = False
                    if not repeats:
                        kept.append(line)
                texts.append(b"\n".join(kept).decode("utf-8", "surrogatepass"))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(map(len, documents), pa.int64()),
                                              pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    return docs.select("doc_id", "text", "rarer").mapInArrow(clean, "doc_id long, text string, n_lines long, n_dropped long")
