"""Manifest, ranked search and repeated lines: results equal those of plain Python."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import lexical_search, line_dedup, merkle
from ledgerloom.llm.lexical_search import rank_documents
from ledgerloom.llm.line_dedup import without_repeated_lines
from ledgerloom.llm.merkle import verify_documents, write_manifest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, place string, tree int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _up(nodes):
    """The root of some nodes, and what stands beside each one's way up."""
    level, members, ways = [(node, [k]) for k, node in enumerate(nodes)], range(len(nodes)), [[] for _ in nodes]
    while len(level) > 1:
        above = []
        for begin in range(0, len(level), 8):
            run = level[begin:begin + 8]
            for k, (_, below) in enumerate(run):
                for member in below:
                    ways[member].append(("".join(node for node, _ in run[:k]), "".join(node for node, _ in run[k + 1:])))
            above.append((_hash(*(node for node, _ in run)), [member for _, below in run for member in below]))
        level = above
    return level[0][0], ways


def _leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return _hash(*map(_field, (doc_id, source, lang, n_chars, text)))


@pytest.mark.parametrize("sizes", [{"de": 1}, {"en": 1100, "é": 9, None: 65, "z": 1, "": 8}])
def test_proofs_equal_those_of_plain_python(spark, scratch, sizes):
    ids = iter(random.Random(7).sample(range(10_000), sum(sizes.values())))
    rows = [(next(ids), random.choice(["Text", "text ß", None, ""]), lang, None, 4, "x", 1) for lang, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, DOCUMENT).repartition(5)
    manifest = write_manifest(docs, f"{scratch}/manifest")
    found = {row.doc_id: row for row in verify_documents(
        manifest, spark.createDataFrame([(row[0], (row[1] or "").lower() or row[1], *row[2:]) for row in rows if row[0] % 10], DOCUMENT)).collect()}
    trees = {lang: sorted(row for row in rows if row[2] == lang) for lang in sorted(sizes, key=lambda lang: (lang or "").encode() + b"1" * (lang is not None))}
    tops = {lang: _up([_leaf(row) for row in tree]) for lang, tree in trees.items()}
    root, beside = _up([top for top, _ in tops.values()])
    assert manifest.root == root and len(found) == len(rows)
    for (lang, tree), way_on in zip(trees.items(), beside):
        for row, way in zip(tree, tops[lang][1]):
            one = found[row[0]]
            assert (one.leaf, one.subroot, one.root) == (_leaf(row), tops[lang][0], root)
            assert one.proof == _hash(*(left + right for left, right in way + way_on))
            assert one.verified == (row[0] % 10 > 0 and row[1] != "Text") == (one.folded_root == root)


def test_manifest_of_repeated_rows_and_of_none(spark, scratch):
    rows = [(1, "a", "en", None, 1, "x", 1), (1, "a", "en", None, 1, "x", 1), (1, "b", "en", None, 1, "x", 1), (None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    assert [row.verified for row in verify_documents(write_manifest(docs, f"{scratch}/a"), docs).collect()] == [True] * 4
    empty = write_manifest(docs.limit(0), f"{scratch}/b")
    assert empty.root is None and verify_documents(empty, docs).count() == 0


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(docs, items, best):
    counts = {doc_id: Counter(_terms(text)) for doc_id, text, *_ in docs}
    n_docs, n_terms = sum(map(bool, counts.values())), sum(map(Counter.total, counts.values()))
    held = Counter(term for count in counts.values() for term in count)
    for item_id, text, *_ in items:
        scores = []
        for doc_id, count in counts.items():
            m = 50 + 50 * count.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                        * (1_000_000_000 * count[term] // (1000 * count[term] + 20 * m)) for term in set(_terms(text)) if term in count)
            scores.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1) if score < 0)


@pytest.mark.parametrize("at_once", [10_000, 3])
def test_ranking_equals_that_of_all_scores(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    draw = random.Random(8)
    words = ["".join(draw.choices("abcÄé9", k=3)) for _ in range(150)]
    text = lambda n: draw.choice([" ", ", ", "\n_"]).join(draw.choices(words, [1 / (k + 1) for k in range(150)], k=n))
    docs = [(k, text(draw.choice([1, 5, 30, 200])), "x") for k in range(900)] + [(k, "the same one", "x") for k in range(900, 980)]
    docs += [(-1, None, "x"), (-2, "", "x"), (-3, "!?", "x"), (-4, "Same " * 20_000, "x")]
    items = [(k, text(12), 1) for k in range(9)] + [(20, "SAME one", 1), (21, None, 1), (22, "unheard-of", 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3)
    found = rank_documents(table, spark.createDataFrame(items, "item_id int, text string, doc_id int"), 20)
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(docs, items, 20))
    assert rank_documents(table.limit(0), spark.createDataFrame(items, "item_id int, text string, doc_id int")).count() == 0
    assert rank_documents(table, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_pairs_of_terms_bound_what_both_add():
    import numpy as np

    # One document has the first term's largest impact, another one the second's.
    block = lexical_search.Block({name: np.array(values) for name, values in {
        "doc_ids": [5, 6], "terms": [1, 2], "begins": [0, 2, 4], "places": [0, 1, 0, 1], "impacts": [10, 1, 1, 9],
        "most": [10, 9], "paired": [1, 2], "pair_most": [20, 11, 11, 18]}.items()})
    assert block.bounds([1, 2]) == [11, 9, 0]
    places, scores = block.search([1, 2], 1, 1)
    assert (places[scores.argmax()], scores.max()) == (0, 11)


def _cleaned(docs, least, keep_first):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    held = {}
    for doc_id, text in docs:
        for one in {key(line) for line in (text or "").split("\n")} - {""}:
            held.setdefault(one, []).append(doc_id)
    for doc_id, text in docs:
        lines, kept, begun = (text or "").split("\n"), [], set()
        for line in lines:
            first = keep_first and key(line) not in begun and doc_id == min((i for i in held.get(key(line), ()) if i is not None), default=None)
            if len(held.get(key(line), ())) < least or first:
                kept.append(line)
            begun.add(key(line))
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("held_lines, keep_first", [(1_000_000, False), (3, False), (3, True)])
def test_repeated_lines_equal_those_of_plain_python(spark, monkeypatch, held_lines, keep_first):
    monkeypatch.setattr(line_dedup, "HELD_LINES", held_lines)
    draw = random.Random(9)
    lines = [f"{draw.choice(['Line', 'line', ' line'])} {draw.randrange(40)}{draw.choice(['', ' ', chr(9)])}" for _ in range(300)] + ["", " ", "É", "é"]
    docs = [(k, "\n".join(draw.choices(lines, k=draw.choice([1, 3, 12])))) for k in range(200)]
    docs += [(500, None), (501, ""), (502, "\n"), (503, "line 1\n" * 9), (7, "Line 2"), (504, "x" * 300_000 + "\nline 3")]
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, digest string").repartition(4)
    found = without_repeated_lines(table, 10, keep_first)
    assert sorted(map(tuple, found.collect())) == sorted(_cleaned(docs, 10, keep_first))
    assert without_repeated_lines(table.limit(0)).count() == 0
