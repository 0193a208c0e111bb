"""Near copies: groups equal those of comparing all pairs."""

import random
import re

import pyarrow as pa

from ledgerloom.llm.ngram_join import link_documents, shingle_sets, without_near_copies


def _set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1)))


def _groups(rows, words, percent):
    sets = [_set(text, words) for _, text in rows]
    root = list(range(len(rows)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[top(a)] = top(b)
    members = {}
    for k, (doc_id, _) in enumerate(rows):
        members.setdefault(top(k), []).append(doc_id)
    return {(doc_id, len(sets[k]), min(members[top(k)])) for k, (doc_id, _) in enumerate(rows)}


def _texts():
    """Made-up texts: chains and groups of near copies, a passage in many texts, odd rows."""
    random.seed(5)
    word = lambda: "".join(random.choices("abcdeÄé", k=4))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n\t", "one", "One", "two words", "two  WORDS", "ÄB c d e", "äb c d e", " x y"]
    for _ in range(12):
        base = [word() for _ in range(random.choice([30, 60, 120]))] + random.choice([[], passage])
        for _ in range(random.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(random.choice([0, 1, 1, 2, 4])):
                copy[random.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            if random.random() < 0.5:
                base = copy  # a chain: each like the one before
    return texts + [" ".join(passage)] * 5 + ["long text " * 5000]


def test_sets_tell_texts_apart_like_tuples_of_words():
    texts = _texts()
    for words in (1, 4, 5):
        sets = shingle_sets(pa.array([text or "" for text in texts], pa.large_string()), words)
        plain = [_set(text, words) for text in texts]
        assert [len(one) for one in sets] == [len(one) for one in plain]
        assert all((set(a.tolist()) == set(b.tolist())) == (c == d)
                   for a, c in zip(sets, plain) for b, d in zip(sets, plain))


def test_groups_equal_those_of_all_pairs(spark):
    rows = list(enumerate(_texts(), 100))
    random.shuffle(rows)
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, of string").repartition(4)
    for words, percent in ((4, 85), (2, 70)):
        found = link_documents(docs, words, percent).collect()
        assert len(found) == len(rows)
        assert {tuple(row) for row in found} == _groups(rows, words, percent)
    kept = without_near_copies(docs, 4, 85)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {component for _, _, component in _groups(rows, 4, 85)}


def test_rows_without_id_and_empty_table(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text), (None, "x")], "doc_id long, text string")
    found = sorted(map(tuple, link_documents(docs, 4, 85).collect()), key=str)
    assert found == [(7, 5, 7), (7, 5, 7), (9, 5, 7), (None, 1, None), (None, 5, 7)]
    assert link_documents(docs.limit(0), 4, 85).count() == 0


def test_rows_that_share_an_id_stay_or_go_by_their_own_text(spark):
    copied, other = "a b c d e f g h i j", "quite another text that nobody copied at all"
    rows = [(3, copied, 1), (5, copied, 2), (5, other, 3), (5, other, 3), (8, copied, 4), (None, copied, 5), (9, None, 6), (9, "", 7)]
    kept = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, key long"))
    assert kept.columns == ["doc_id", "text", "key"]
    assert sorted(row.key for row in kept.collect()) == [1, 3, 5, 6, 7]
