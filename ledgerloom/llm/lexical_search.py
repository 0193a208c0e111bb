"""Rank documents for given texts by the terms that they share.

The index holds, for blocks of documents, the postings of each term with what
the term adds to a document's score (its impact), the largest impact of each
term, and for pairs of the commonest terms the largest sum of both in one document.
A search goes through a query's terms from the largest impact down.  Once
all terms to come can't lift a new document among the best, only documents found
so far go on, and those that can't get there any more are dropped.  Two common
terms seldom have their largest impacts in the same document, so bounds of
pairs end this sooner than bounds of single terms.  Only documents that
can't be among the best are skipped; the ranking is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import slices, text_column, word_hashes
from ledgerloom.session import cut_lineage

#: Documents and postings of a block, about, at most.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 16_384, 2_000_000
#: Commonest terms whose pairs have bounds of their own.
PAIRED_TERMS = 48
#: Queries that are searched for in one pass over the documents.
QUERIES_AT_ONCE = 10_000
#: Groups of tasks whose best documents are merged first.
_GROUPS = 64
_TEXT_BYTES = 1 << 20
_IN_TERM = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_INDEX = ("doc_ids array<long>, terms array<int>, begins array<int>, places array<int>, impacts array<long>, "
          "most array<long>, paired array<int>, pair_most array<long>")


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of all terms in each text; and of those in ``terms`` (sorted hashes) the text, the term and how often it is there."""
    hashes, bounds = word_hashes(texts, _IN_TERM)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    near = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
    known = terms[near] == hashes if len(terms) else np.zeros(len(hashes), bool)
    pairs, times = np.unique(text[known] * max(1, len(terms)) + near[known], return_counts=True)
    return np.diff(bounds), pairs // max(1, len(terms)), pairs % max(1, len(terms)), times


class Collection:
    """Terms with their weights, and what the length of a document counts by."""

    def __init__(self, docs: DataFrame, terms: np.ndarray) -> None:
        """Count over all ``docs``: documents and terms (under -1 and -2), and documents with each of ``terms``."""
        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, documents, all_terms = np.zeros(len(terms), np.int64), 0, 0
            for batch in slices(batches, most=_TEXT_BYTES):
                lengths, _, term, _ = _postings(text_column(batch), terms)
                held += np.bincount(term, minlength=len(terms))
                documents, all_terms = documents + int((lengths > 0).sum()), all_terms + int(lengths.sum())
            yield pa.RecordBatch.from_pydict({"term": pa.array([-1, -2, *np.flatnonzero(held).tolist()], pa.int32()),
                                              "times": pa.array([documents, all_terms, *held[held > 0].tolist()], pa.int64())})

        counts = docs.select("text").mapInArrow(count, "term int, times long").groupBy("term").agg(F.sum("times").alias("times"))
        times = {row.term: row.times for row in counts.collect()}  # a row for each term of the queries
        self.terms, self.documents, self.all_terms = terms, times.get(-1, 0), times.get(-2, 0)
        held = [times.get(term, 0) for term in range(len(terms))]
        self.weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * one + 1))) for one in held], np.int64)
        self.common = np.argsort(-np.array(held, np.int64), kind="stable")[:PAIRED_TERMS]

    def impacts(self, lengths: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What terms that are in documents of these lengths so many times add to their scores."""
        long = 50 + 50 * lengths * self.documents // max(1, self.all_terms)
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * long))


def _block(collection: Collection, doc_ids: list[int | None], places: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> pa.RecordBatch:
    """A row of the index."""
    order = np.lexsort((places, terms))
    places, terms, impacts = places[order], terms[order], impacts[order]
    held, begins = np.unique(terms, return_index=True)
    most = np.maximum.reduceat(impacts, begins) if len(held) else impacts
    # Joint impacts of the commonest terms, from where both are in a document.
    common = np.intersect1d(collection.common, held)
    joint = np.zeros((len(common), len(common)), np.int64)
    table = np.zeros((len(doc_ids), len(common)), np.int64)
    paired = np.isin(terms, common)
    table[places[paired], np.searchsorted(common, terms[paired])] = impacts[paired]
    for one in range(len(common)):
        both = table[table[:, one] > 0]
        joint[one] = np.where(both > 0, both + both[:, one:one + 1], 0).max(0, initial=0)
    columns = [(doc_ids, pa.int64()), (held, pa.int32()), (np.append(begins, len(terms)), pa.int32()), (places, pa.int32()),
               (impacts, pa.int64()), (most, pa.int64()), (common, pa.int32()), (joint.ravel(), pa.int64())]
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind)) for values, kind in columns],
        [field.split()[0] for field in _INDEX.split(", ")])


def build_index(docs: DataFrame, collection: Collection) -> DataFrame:
    """Blocks of documents with the postings of the collection's terms; each task makes those of its own documents."""
    shared = docs.sparkSession.sparkContext.broadcast(collection)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collection = shared.value
        doc_ids, parts, held = [], [], 0
        for batch in slices(batches, most=_TEXT_BYTES):
            lengths, text, term, times = _postings(text_column(batch), collection.terms)
            parts.append((text + len(doc_ids), term, collection.impacts(lengths[text], term, times)))
            doc_ids.extend(batch["doc_id"].to_pylist())
            held += len(text)
            if len(doc_ids) >= BLOCK_DOCUMENTS or held >= BLOCK_POSTINGS:
                yield _block(collection, doc_ids, *map(np.concatenate, zip(*parts)))
                doc_ids, parts, held = [], [], 0
        if doc_ids:
            yield _block(collection, doc_ids, *map(np.concatenate, zip(*parts)))

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(index, _INDEX)


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, row: dict[str, np.ndarray]) -> None:
        self.doc_ids, self._begins, self._places, self._impacts, self._most = (
            row[name] for name in ("doc_ids", "begins", "places", "impacts", "most"))
        self._at = {term: at for at, term in enumerate(row["terms"].tolist())}
        self._paired = {term: at for at, term in enumerate(row["paired"].tolist())}
        self._pair_most = row["pair_most"].reshape(len(self._paired), len(self._paired))

    def _list(self, at: int) -> slice:
        return slice(self._begins[at], self._begins[at + 1])

    def bounds(self, terms: list[int]) -> list[int]:
        """Most that the terms from each place on can add to one document; neighbours count as a pair where that is less."""
        most = [int(self._most[self._at[term]]) for term in terms]
        bounds = [0] * (len(terms) + 1)
        for k in reversed(range(len(terms))):
            bounds[k] = most[k] + bounds[k + 1]
            if k + 1 < len(terms) and terms[k] in self._paired and terms[k + 1] in self._paired:
                joint = int(self._pair_most[self._paired[terms[k]], self._paired[terms[k + 1]]])
                bounds[k] = min(bounds[k], max(joint, most[k], most[k + 1]) + bounds[k + 2])
        return bounds

    def search(self, terms: Iterable[int], best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that may be among the ``best``, given that these score ``least`` or more elsewhere."""
        terms = sorted((term for term in terms if term in self._at), key=lambda term: (-self._most[self._at[term]], term))
        bounds = self.bounds(terms)
        scores = np.zeros(len(self.doc_ids), np.int64)
        done = 0
        while done < len(terms) and bounds[done] >= least:  # a document without any term so far may still get there
            postings = self._list(self._at[terms[done]])
            scores[self._places[postings]] += self._impacts[postings]
            done += 1
            if len(scores) > best:
                least = max(least, int(np.partition(scores, len(scores) - best)[len(scores) - best]))
        found = np.flatnonzero((scores > 0) & (scores + bounds[done] >= least))
        scores = scores[found]
        for k in range(done, len(terms)):
            postings = self._list(self._at[terms[k]])
            places = self._places[postings]
            near = np.minimum(np.searchsorted(places, found), len(places) - 1)
            scores = scores + np.where(places[near] == found, self._impacts[postings][near], 0)
            if len(scores) > best:
                least = max(least, int(np.partition(scores, len(scores) - best)[len(scores) - best]))
            may = scores + bounds[k + 1] >= least
            found, scores = found[may], scores[may]
        return found[scores > 0], scores[scores > 0]


def _best(doc_ids: np.ndarray, scores: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc_ids, -scores))[:best]
    return doc_ids[order], scores[order]


_NO_ID = np.iinfo(np.int64).max  # ranks behind equal scores


def search_index(index: DataFrame, queries: list[np.ndarray], best: int) -> DataFrame:
    """The best documents of each query (its terms' numbers): query (its number), rank, doc_id, score."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [query.tolist() for query in shared.value]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                columns = {name: batch[name][row].values for name in batch.schema.names}
                columns["doc_ids"] = columns["doc_ids"].fill_null(_NO_ID)
                block = Block({name: values.to_numpy() for name, values in columns.items()})
                for number, query in enumerate(queries):
                    doc_ids, scores = found[number]
                    places, new = block.search(query, best, int(scores[-1]) if len(scores) == best else 1)
                    if len(places):
                        found[number] = _best(np.append(doc_ids, block.doc_ids[places]), np.append(scores, new), best)
        if not found:
            return
        doc_ids = np.concatenate([ids for ids, _ in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found]), pa.int32()),
             pa.array(doc_ids, pa.int64(), mask=doc_ids == _NO_ID), pa.array(np.concatenate([scores for _, scores in found]), pa.int64())],
            ["query", "doc_id", "score"])

    found = index.mapInArrow(search, "query int, doc_id long, score long").withColumn("part", F.spark_partition_id() % _GROUPS)
    for keys in (["query", "part"], ["query"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return found.select("query", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` documents for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; ASCII letters
    count alike in either case.  Rare terms count more, repeated ones less and
    less, and long documents need more of them.  Equal scores rank by doc_id, those
    without one last.  Documents that share no term with an item aren't returned, so
    an item without terms has no row.  Rows of ``docs`` count as a document each, also
    where a doc_id repeats; texts with the same item_id are searched for
    together.  Other columns are ignored.  Terms are told apart by 64-bit hashes.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    schema = f"query int, item_id {kind.simpleString()}"
    texts = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")).toLocalIterator()
    result = None
    while (rows := list(islice(texts, QUERIES_AT_ONCE))) or result is None:
        hashes = [np.unique(word_hashes(pa.array([row.text], pa.large_string()), _IN_TERM)[0]) for row in rows]
        terms = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        index = cut_lineage(build_index(docs, Collection(docs, terms)))
        ranked = search_index(index, [np.searchsorted(terms, one) for one in hashes], best)
        names = spark.createDataFrame([Row(query=number, item_id=row.item_id) for number, row in enumerate(rows)], schema)
        found = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.unionByName(found)
    return result
