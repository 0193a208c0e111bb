"""Groups of documents whose sets of word n-grams overlap by a given share.

Two sets that overlap enough share one of the first n-grams of each, when
all sets are in the same order.  Putting the rarest n-grams first keeps
those lists of sharers short.  In every list, all sets are first compared
with the one that has the fewest rarer n-grams; that joins nearly all
copies of a text with few comparisons.  Then the remaining pairs, whose sets
aren't in one group yet, are compared, so that no link between groups is
missed.  Sizes, places in the order and the spread of hashes rule out most
pairs before their sets are fetched.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import ODD, mixed, slices, text_column, word_hashes
from ledgerloom.llm.components import connected_components
from ledgerloom.session import cut_lineage

#: Cells of the table that counts n-grams by hash.  Its size (4 bytes a cell) doesn't depend on the data.
COUNT_CELLS = 1 << 22
_BLOCK = 1 << 14  # cells in a row
#: Bytes of text hashed at once; a worker needs some thirty times as much memory for it.
_HASHED_BYTES = 1 << 19
_HALF = np.uint64(1 << 63)
#: Sets to compare whose ids (8 bytes each) are sent to all executors at most.
BROADCAST_IDS = 1_000_000
_WHITE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``words`` words.

    A text with fewer words has one run, of all its words; one without any has none.
    """
    word, bounds = word_hashes(texts, ~_WHITE)
    run = word[:max(0, len(word) - words + 1)].copy()
    for k in range(1, words):
        run = mixed(run * ODD[0] + word[k:k + len(run)])
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= words:
            sets.append(np.unique(run[begin:end - words + 1]))
        elif end > begin:
            whole = word[begin:begin + 1]
            for k in range(begin + 1, end):
                whole = mixed(whole * ODD[0] + word[k:k + 1])
            sets.append(mixed(whole + np.uint64(end - begin)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _digest(shingles: np.ndarray) -> int | None:
    """64 bits that stand for a set; None for an empty one."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """A row for each document, and per task rows with counts of hashes.

    ``key`` tells texts with the same doc_id apart.  Of a document's set: its size ``n``, its
    digest ``of``, and how many hashes are in the lower half (``low``).
    """
    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, np.uint32)
        for batch in slices(batches, most=_HASHED_BYTES):
            sets = shingle_sets(text_column(batch), words)
            np.add.at(counts, np.concatenate(sets) % np.uint64(COUNT_CELLS), 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "key": batch.column("key"), "n": pa.array(map(len, sets), pa.int64()),
                "of": pa.array(map(_digest, sets), pa.int64()),
                "low": pa.array([int(np.searchsorted(one, _HALF)) for one in sets], pa.int64()), "block": pa.nulls(len(sets), pa.int32()),
                "counts": pa.nulls(len(sets), pa.binary())})
        held = counts.reshape(-1, _BLOCK)
        blocks = np.flatnonzero(held.any(1))
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(len(blocks), pa.int64()), "key": pa.nulls(len(blocks), pa.int64()), "n": pa.nulls(len(blocks), pa.int64()),
            "of": pa.nulls(len(blocks), pa.int64()), "low": pa.nulls(len(blocks), pa.int64()), "block": pa.array(blocks, pa.int32()),
            "counts": pa.array([zlib.compress(held[k].tobytes(), 1) for k in blocks], pa.binary())})

    return docs.mapInArrow(summarise, "doc_id long, key long, n long, of long, low long, block int, counts binary")


def _count_table(summaries: DataFrame) -> np.ndarray:
    """The counts of all tasks added up; one row per block reaches the driver."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(zlib.decompress(counts), "<u4").astype(np.int64)
        yield pa.RecordBatch.from_pydict({"block": pa.array(total, pa.int32()),
                                          "counts": pa.array([one.tobytes() for one in total.values()], pa.binary())})

    table = np.zeros((COUNT_CELLS // _BLOCK, _BLOCK), np.uint32)
    rows = summaries.where("block is not null").select("block", "counts").repartition("block")
    for row in rows.mapInArrow(add, "block int, counts binary").collect():
        table[row.block] = np.minimum(np.frombuffer(row.counts, np.int64), 0xFFFFFFFF)
    return table.ravel()


def _first_shingles(docs: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """The rarest shingles of each set, as many as two sets that overlap enough must share one of."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in slices(batches, most=_HASHED_BYTES):
            found, of = [], []
            for one in shingle_sets(text_column(batch), words):
                if len(one):
                    order = np.lexsort((one, counts[one % np.uint64(COUNT_CELLS)]))
                    found.append(one[order[:len(one) - (percent * len(one) + 99) // 100 + 1]].view(np.int64))
                    of.append(_digest(one))
            sizes = np.array([len(one) for one in found], int)
            yield pa.RecordBatch.from_pydict({
                "shingle": pa.array(np.concatenate(found) if found else [], pa.int64()),
                "place": pa.array(np.concatenate([np.arange(n) for n in sizes]) if found else [], pa.int32()),
                "of": pa.array(np.repeat(np.array(of, np.int64), sizes))})

    return docs.mapInArrow(first, "shingle long, place int, of long")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length, positional and suffix filter for two sets that share a shingle.

    ``place`` counts the rarer shingles before it, ``low`` the hashes in the lower half.
    """
    def of(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    needed = F.lit(percent) * (of(a, "n") + of(b, "n"))  # over 100 + percent: shingles that must be shared
    over = 100 + percent
    return ((F.least(of(a, "n"), of(b, "n")) * over >= needed)
            & (F.least(of(a, "n") - of(a, "place"), of(b, "n") - of(b, "place")) * over >= needed)
            & ((F.least(of(a, "low"), of(b, "low"))
                + F.least(of(a, "n") - of(a, "low"), of(b, "n") - of(b, "low"))) * over >= needed))


def _verified(pairs: DataFrame, docs: DataFrame, roots: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs of sets (a, b) that overlap enough; each is compared once."""
    pairs = cut_lineage(pairs.distinct())
    ids = pairs.select(F.explode(F.array("a", "b")).alias("of")).distinct().join(roots, "of").select("of", F.col("root").alias("doc_id"))
    ids = cut_lineage(ids)
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=_HASHED_BYTES):
            found = shingle_sets(text_column(batch), words)
            same = pa.array([_digest(one) for one in found], pa.int64())  # other rows may have the same doc_id
            ends = np.cumsum([0, *map(len, found)])
            yield pa.RecordBatch.from_pydict({
                "of": batch.column("of"), "shingles": pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))}).filter(pc.equal(same, batch.column("of")))

    held = cut_lineage(docs.join(ids, "doc_id").select("of", "doc_id", "text")
                       .mapInArrow(sets, "of long, shingles array<long>"))
    one = held.select(F.col("of").alias("a"), F.col("shingles").alias("set_a"))
    other = held.select(F.col("of").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(one, "a").join(other, "b")
            .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared))
            .select("a", "b"))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A row per document: doc_id, key (a hash of its text), n, of, and ``component``, the smallest doc_id of its group.

    ``family`` is the same for all documents of a group, and null for those whose set links with no other set.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("key"))
    summaries = cut_lineage(_summaries(docs, words))
    documents = summaries.where("block is null").select("doc_id", "key", "n", "of", "low")
    roots = documents.where("of is not null and doc_id is not null").groupBy("of").agg(
        F.min("doc_id").alias("root"), F.first("n").alias("n"), F.first("low").alias("low"))
    # Most n-grams are in one text only; they go before anything else is added to the rest.
    first = _first_shingles(docs, words, percent, _count_table(summaries))
    repeated = first.groupBy("shingle").count().where("count > 1").select("shingle")
    lists = cut_lineage(first.join(repeated, "shingle").distinct().join(roots.select("of", "n", "low"), "of"))
    heads = (lists.groupBy("shingle").agg(F.min(F.struct("place", "of", "n", "low")).alias("head"),
                                          F.min("of").alias("one"), F.max("of").alias("other"))
             .where("one <> other").select("shingle", "head"))
    lists = lists.join(heads, "shingle")
    star = (lists.select(F.struct("of", "place", "n", "low").alias("x"), F.col("head").alias("y"))
            .where((F.col("x.of") != F.col("y.of")) & _may_link("x", "y", percent))
            .select(F.least("x.of", "y.of").alias("a"), F.greatest("x.of", "y.of").alias("b")))
    links = cut_lineage(_verified(star, docs, roots, words, percent))
    groups = connected_components(links)

    # Pairs in a list that aren't in one group yet, and weren't compared as a head and another.
    rest = (lists.where(F.col("of") != F.col("head.of")).join(groups, F.col("of") == F.col("id"), "left")
            .withColumn("component", F.coalesce("component", "of")).drop("head", "id"))
    several = rest.groupBy("shingle").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one <> other")
    rest = cut_lineage(rest.join(several.select("shingle"), "shingle"))
    apart = (rest.alias("x").join(rest.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.of") < F.col("y.of"))
                                  & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent))
             .select(F.col("x.of").alias("a"), F.col("y.of").alias("b")))
    more = cut_lineage(_verified(apart, docs, roots, words, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    linked = groups.select(F.col("id").alias("of"), F.col("component").alias("family")).join(roots.select("of", "root"), "of")
    least = linked.groupBy("family").agg(F.min("root").alias("least"))
    return (documents.join(roots.select("of", "root"), "of", "left")
            .join(linked.join(least, "family").select("of", "family", "least"), "of", "left")
            .select("doc_id", "key", "n", "of", "family", F.coalesce("least", "root", "doc_id").alias("component")))


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns a row per document: doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to, itself included).  ASCII letters
    count alike in either case.  A text with fewer words has one shingle of
    all its words; a null or wordless text has none and links with nothing.
    Rows without a doc_id get the component of their copies, or null, and link
    no others.  Rows that share a doc_id are judged each by its own text.
    Other columns are ignored.  Equal sets are compared once for all their
    documents, so a large group of copies costs no more than a single text.
    Sets are equal if 64-bit digests are: of a billion different texts, two
    are taken for copies with a chance of 3 %.
    """
    return _grouped(docs, words, percent).select("doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows, with all their columns, of one document of each group: the one with the smallest doc_id.

    Rows that share a doc_id are judged each by its own text.  Of rows with the
    same doc_id and text, one stays.  Rows without a doc_id all stay.
    """
    grouped = cut_lineage(_grouped(docs, words, percent).where("doc_id is not null")
                          .select("doc_id", "key", F.coalesce("family", "of").alias("family")))
    first = grouped.where("family is not null").groupBy("family").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    copies = (grouped.join(first, "family").where(F.struct("doc_id", "key") != F.col("first"))
              .select(F.col("doc_id").alias("copy_id"), F.col("key").alias("copy_key")).distinct())
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"),
                       docs["doc_id"].cast("long").alias("id"), F.xxhash64(docs["text"]).alias("key"))
    kept = rows.join(copies, (rows["id"] == copies["copy_id"]) & (rows["key"] == copies["copy_key"]), "left_anti")
    repeated = cut_lineage(grouped.groupBy(F.col("doc_id").alias("id"), "key").count().where("count > 1").select("id", "key"))
    if not repeated.isEmpty():
        kept = kept.join(repeated, ["id", "key"], "left_anti").select("row").unionByName(
            kept.join(repeated, ["id", "key"], "left_semi").dropDuplicates(["id", "key"]).select("row"))
    return kept.select("row.*")
