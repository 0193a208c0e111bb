"""Toxicity scores from a support vector machine with a subsequence kernel.

Two words are alike as far as they share letters in the same order, where
gaps count less the longer they are; so an insult with a letter put in or
left out still resembles the insult.  The machine sees a word through its
likeness to landmark words (the Nyström method).  A word spelt with spaces is
joined, and short windows of neighbouring words count as words where they
resemble phrases typical of toxic texts.  A sentence, and so a text, is as
toxic as its worst word or window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import slices, text_column
from ledgerloom.session import cut_lineage

#: Letters that a shared subsequence of three spans at most; what each letter of span counts.
SPAN, DECAY = 5, 0.8
#: Power of the likeness of words, so that slight ones add up to little.
POWER = 2
#: Landmarks typical of toxic documents, and of others.
TOXIC_LANDMARKS, OTHER_LANDMARKS = 192, 32
#: Likeness from which a word may stand for one of a phrase's, and from which one phrase stands for another.
NEAR, SAME = 0.3, 0.6
#: Common words that are known to be harmless, whatever they look like.
COMMON_WORDS = 20_000
#: Words that chance alone may make look typical of toxic documents.
CHANCE = 0.05
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3
#: Distinct words whose values or counts a worker remembers; at more, it starts afresh.
REMEMBERED_WORDS = 100_000
#: The same for words by their letters alone, whose values cost most.
REMEMBERED_LETTERS = 400_000
#: Pairs of a word and a landmark compared at once, and bytes of text read at once; both bound a worker's memory.
COMPARED_PAIRS, _TEXT_BYTES = 1 << 19, 1 << 20
#: Labels that are sent to all executors at most (some 20 bytes each); more are joined with a shuffle.
BROADCAST_LABELS = 1_000_000
_PLACES = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in (1, 2, 3)]


def plain(word: str) -> str:
    """Letters of a word in lower case; what is put between them doesn't count."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def spelt_out(tokens: list[str]) -> list[str]:
    """Words spelt with spaces: runs of three single letters or more, joined; signs between them don't count."""
    single = {token: letters for token in set(tokens) if len(token) < 4 and len(letters := plain(token)) < 2}
    found, run = [], ""
    if sum(map(single.__contains__, tokens)) < 3:
        return found
    for token in tokens:
        if token in single:
            run += single[token]
        elif run:
            if len(run) > 2:
                found.append(run)
            run = ""
    return [*found, run] if len(run) > 2 else found


def windows(tokens: list[str]) -> set[str]:
    """Two or three neighbouring words each, with spaces between them."""
    words = [word for word in map(plain, tokens) if word]
    return {*map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words: number of the word, hash of three letters in order, and weight by their span.

    Weights of a word have the length 1.  A mark before the first letter counts
    as a letter, since how a word begins tells more than how it goes on.
    """
    words = [f"^{word}" for word in words]
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64) + 1
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    owners, hashes, weights = [], [], []
    for second, third in combinations(range(1, SPAN), 2):
        n = len(codes) - third
        if n <= 0:
            continue
        whole = np.flatnonzero(word[:n] == word[third:])
        owners.append(word[whole])
        hashes.append(codes[whole] * _PLACES[0] + codes[whole + second] * _PLACES[1] + codes[whole + third] * _PLACES[2])
        weights.append(np.full(len(whole), DECAY ** (third - 2)))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0)
    owner, weight = np.concatenate(owners), np.concatenate(weights)
    length = np.sqrt(np.bincount(owner, weight ** 2, len(words)))
    return owner, np.concatenate(hashes), weight / length[owner]


class Landmarks:
    """Likeness of any word to a fixed list of words."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self._at_once = max(1, COMPARED_PAIRS // max(1, len(words)))
        owner, hashes, weight = _subsequences(words)
        order = np.argsort(hashes, kind="stable")
        self._owner, self._weight = owner[order], weight[order]
        self._hashes, self._begin = np.unique(hashes[order], return_index=True)
        self._end = np.append(self._begin[1:], len(order))

    def likeness(self, words: list[str]) -> np.ndarray:
        """From 0 to 1, a row for each word and a column for each landmark."""
        result = np.zeros((len(words), len(self.words)), np.float32)
        if not len(self._hashes):
            return result
        for begin in range(0, len(words), self._at_once):
            owner, hashes, weight = _subsequences(words[begin:begin + self._at_once])
            near = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
            known = self._hashes[near] == hashes
            owner, near, weight = owner[known], near[known], weight[known]
            times = self._end[near] - self._begin[near]
            shared = np.repeat(self._begin[near] - np.cumsum(times) + times, times) + np.arange(times.sum())
            cell = np.repeat(owner, times) * len(self.words) + self._owner[shared]
            part = result[begin:begin + self._at_once]
            part += np.bincount(cell, np.repeat(weight, times) * self._weight[shared], part.size).reshape(part.shape)
        np.minimum(result, 1, out=result)
        return np.power(result, POWER, out=result)

    def values(self, words: list[str], of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """``of`` the likeness of each word, without holding that of all words at once."""
        parts = [of(self.likeness(words[begin:begin + self._at_once])) for begin in range(0, len(words), self._at_once)]
        return np.concatenate(parts) if parts else np.zeros(0)


class Phrases:
    """Finds the windows of a text whose words all resemble words of given phrases."""

    def __init__(self, phrases: list[str]) -> None:
        self._words = {word for phrase in phrases for word in phrase.split()}
        self._landmarks = Landmarks(sorted(self._words))
        self._near: dict[str, bool] = {}

    def windows(self, tokens: list[str]) -> list[str]:
        if not self._words:
            return []
        if len(self._near) > REMEMBERED_WORDS:
            self._near = {}
        if new := [token for token in set(tokens) if token not in self._near]:
            words = list(map(plain, new))
            alike = self._landmarks.values(words, lambda likeness: likeness.max(1)) >= NEAR
            self._near.update((token, bool(near) or not word or word in self._words) for token, word, near in zip(new, words, alike))
        found, run = [], []
        for token in [*tokens, None]:
            if token is not None and self._near[token]:
                run.append(token)
            else:
                if len(run) > 1:
                    found.extend(windows(run))
                run = []
        return found


class ToxicityModel:
    """Learnt from whole texts and their labels (1: toxic).

    ``typical`` has the words typical of toxic texts, with the number of toxic
    texts that each is in, or 0 if it may be harmless.  ``common`` has the
    commonest words that are no more frequent in toxic texts than in others.
    ``phrases`` are windows of words typical of toxic texts, with the number of those.
    """

    def __init__(self, texts: list[str], toxic: list[int], typical: dict[str, int], common: list[str],
                 phrases: dict[str, int]) -> None:
        labels = np.array(toxic, int)
        self.prior = float(labels.mean()) if len(labels) else 0.0
        self.landmarks: Landmarks | None = None
        if not 0 < labels.sum() < len(labels) or not typical:
            return
        self._phrases = Phrases(list(phrases))
        typical = typical | {plain(phrase): times for phrase, times in phrases.items()}
        documents = [sorted(set(map(plain, self.parts(text))) or {""}) for text in texts]
        words = sorted({word for document in documents for word in document}.union(typical, common))
        number = {word: k for k, word in enumerate(words)}
        members = [np.fromiter(map(number.__getitem__, document), np.int64, len(document)) for document in documents]
        self.landmarks = Landmarks([*typical, *common[:OTHER_LANDMARKS]])
        insults = np.fromiter(map(number.__getitem__, typical), np.int64, len(typical))
        examples = np.fromiter(typical.values(), float, len(typical))
        likeness = self.landmarks.likeness(words)
        own = self.landmarks.likeness(self.landmarks.words).astype(float)
        values, vectors = np.linalg.eigh(own + 1e-3 * np.eye(len(own)))
        whitening = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        # Which word makes a text toxic isn't labelled: take the worst by the
        # machine so far, fit it again, and keep every word that ever was the
        # worst of a harmless text.  A text with several insults shows but one
        # of them, so the landmarks typical of toxic texts are examples too.
        value = likeness[:, :max(1, len(typical))].max(1)
        harmless: Counter[int] = Counter()
        for _ in range(8):
            worst = np.array([at[value[at].argmax()] for at in members])
            harmless.update(worst[labels == 0].tolist())
            bad = np.concatenate([worst[labels == 1], insults])
            used = np.concatenate([bad, np.fromiter(harmless, np.int64, len(harmless))])
            sign = np.where(np.arange(len(used)) < len(bad), 1.0, -1.0)
            times = np.concatenate([np.ones(labels.sum()), examples, np.fromiter(harmless.values(), float, len(harmless))])
            weights, self._offset = self._fit(likeness[used] @ whitening, sign, times)
            self._weights = (whitening @ weights).astype(np.float32)
            value = likeness @ self._weights
        # Common words that only look like insults are known to be none.
        ordinary = np.fromiter(map(number.__getitem__, common), np.int64, len(common))
        self._calm = float(np.median(value[ordinary])) if len(common) else 0.0
        self._ordinary = {words[k] for k in ordinary[value[ordinary] > self._calm]}
        value[ordinary] = np.minimum(value[ordinary], self._calm)
        self._slope, self._shift = self._calibrated(
            np.array([value[at].max() for at in members]) + self._offset, labels)

    @staticmethod
    def _fit(rows: np.ndarray, sign: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float]:
        """Linear machine with a squared hinge loss by Newton's method; both classes weigh the same."""
        rows = np.column_stack([rows, np.ones(len(rows))])
        weight = 0.5 * times / np.where(sign > 0, times[sign > 0].sum(), times[sign < 0].sum())
        ridge, found = 1e-3 * np.eye(rows.shape[1]), np.zeros(rows.shape[1])
        for _ in range(30):
            inside = sign * (rows @ found) < 1
            held = rows[inside] * weight[inside, None]
            new = np.linalg.solve(ridge + held.T @ rows[inside], held.T @ sign[inside])
            if np.allclose(new, found):
                break
            found = new
        return found[:-1], float(found[-1])

    @staticmethod
    def _calibrated(value: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
        """Slope and shift of the logistic curve from values to the share of toxic documents."""
        rows, found = np.column_stack([value, np.ones(len(value))]), np.zeros(2)
        for _ in range(50):
            share = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
            bend = rows.T @ (rows * (share * (1 - share))[:, None]) + 1e-2 * np.eye(2)
            found = found + np.linalg.solve(bend, rows.T @ (labels - share) - 1e-2 * found)
        return max(float(found[0]), 0.0), float(found[1])

    def parts(self, text: str) -> list[str]:
        """What is judged in a text: its words, those spelt with spaces, and windows that resemble phrases."""
        tokens = text.split()
        return [*tokens, *spelt_out(tokens), *self._phrases.windows(tokens)]

    def word_values(self, words: list[str]) -> np.ndarray:
        """How toxic the machine finds each word, given as its :func:`plain` letters."""
        # Not likeness @ weights: on so few columns, the threads of that product mostly wait for each other.
        value = self.landmarks.values(words, lambda likeness: np.einsum("ij,j->i", likeness, self._weights))
        value[[word in self._ordinary for word in words]] = self._calm
        return value

    def score(self, value: float) -> float:
        """Probability of the label 1, given the value of the worst word."""
        return float(1 / (1 + np.exp(-np.clip(self._slope * (value + self._offset) + self._shift, -30, 30))))


def _words(text: str) -> set[str]:
    tokens = text.split()
    return {*map(plain, set(tokens)), *spelt_out(tokens)}


def _windows_after(text: str) -> set[str]:
    """Windows of a text, each behind the word before it and a tab."""
    words = [word for word in map(plain, text.split()) if word]
    before = ["", *words]
    return {*(f"{a}\t{b} {c}" for a, b, c in zip(before, words, words[1:])),
            *(f"{a}\t{b} {c} {d}" for a, b, c, d in zip(before, words, words[1:], words[2:]))}


def _text_counts(texts: DataFrame, parts: Callable[[str, int], set[str]]) -> DataFrame:
    """In how many toxic and other texts each of their ``parts`` is: word, toxic, other."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            found = list(counts[0].keys() | counts[1].keys())
            return pa.RecordBatch.from_pydict({
                "word": pa.array(found, pa.string()), "toxic": pa.array([counts[1][word] for word in found], pa.int64()),
                "other": pa.array([counts[0][word] for word in found], pa.int64())})

        for batch in slices(batches, most=_TEXT_BYTES):
            for text, toxic in zip(text_column(batch).to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update(parts(text, toxic))
                if len(counts[0]) + len(counts[1]) > REMEMBERED_WORDS:
                    yield counted()
                    counts = Counter(), Counter()
        yield counted()

    return (texts.select("text", "toxic").mapInArrow(count, "word string, toxic long, other long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _evidence(texts: DataFrame, share: float) -> DataFrame:
    """Counts of words, and of the windows in toxic texts, from one pass: word, toxic, other, tests.

    After the same word, a window counts once, so that copies of a text are no
    further evidence.  Windows too rare to tell anything are summed up in the row
    without a word; ``tests`` is the number of words or windows in a row.
    """
    counts = _text_counts(texts, lambda text, toxic: _words(text) | _windows_after(text) if toxic else _words(text))
    window = F.contains("word", F.lit("\t"))
    counts = (counts.select(F.substring_index("word", "\t", -1).alias("word"), F.when(window, 1).otherwise(F.col("toxic")).alias("toxic"), "other")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    telling = ~F.contains("word", F.lit(" ")) | (F.col("toxic") >= _least_often(share, 1))
    return cut_lineage(counts.groupBy(F.when(telling, F.col("word")).alias("word"))
                       .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.count("*").alias("tests")))


def _least_often(share: float, tests: int) -> float:
    """Times that something must be in toxic texts, and never in others, to be there not by chance."""
    return float(np.log(max(1, tests) / CHANCE) / (np.log(1 / share) - 1 + share))


def _landmarks(counts: DataFrame, share: float) -> tuple[dict[str, int], list[str]]:
    """Words typical of toxic texts and common ones that aren't; see :class:`ToxicityModel`.

    Among many words, some are mostly in toxic texts by chance.  Chernoff's
    bound tells how likely that is; words that may well be such are no examples of insults.
    """
    counts = counts.where((F.length("word") > 1) & ~F.contains("word", F.lit(" ")))
    expected = (F.col("toxic") + F.col("other")) * share
    gain = F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected
    best = (counts.where(F.col("toxic") > expected).withColumn("gain", gain)
            .orderBy(F.desc("gain"), "word").limit(TOXIC_LANDMARKS).collect())
    chance = np.log(max(1, counts.count()) / CHANCE)
    typical = {row.word: row.toxic if row.gain > chance and not row.other else 0 for row in best}
    common = counts.where(F.col("toxic") <= expected).orderBy(F.desc("other"), "word").limit(COMMON_WORDS).collect()
    return typical, [row.word for row in common]


def _phrases(counts: DataFrame, texts: DataFrame, insults: set[str], share: float) -> dict[str, int]:
    """Windows of words, none of them an insult, that are in toxic texts more often than chance allows, and in no other.

    All that pass this test are covered: one is left out only if it resembles a more frequent one so much that the
    machine, which goes by likeness, takes it for that one.
    """
    windows_only = counts.where(F.col("word").isNull() | F.contains("word", F.lit(" ")))
    tests = windows_only.agg(F.sum("tests")).first()[0] or 0
    often = windows_only.where((F.col("toxic") >= _least_often(share, tests))
                               & ~F.arrays_overlap(F.split("word", " "), F.array(*map(F.lit, insults or {""}))))
    found = {row.word: row.toxic for row in often.where("word is not null").orderBy(F.desc("toxic"), "word").collect()}
    if not found:
        return {}
    harmless = _text_counts(texts.where("toxic = 0"), lambda text, _: windows(text.split()) & found.keys()).select("word").collect()
    for row in harmless:
        del found[row.word]
    names = list(found)
    chosen, covered = {}, np.zeros(len(names), bool)
    for k, phrase in enumerate(names):
        if not covered[k]:
            chosen[phrase] = found[phrase]
            covered |= Landmarks([plain(phrase)]).likeness(list(map(plain, names)))[:, 0] >= SAME
    return chosen


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, per_label: int = 1000) -> ToxicityModel:
    """Fit the machine on the rows of ``labels`` where ``learn_from`` (a condition on doc_id) is true.

    Which words are typical is counted over all of them.  The machine itself
    sees about ``per_label`` documents with each label ``toxic``, drawn by a hash
    of doc_id, or all if there are fewer, so that the memory of the driver
    stays bounded.  Null labels are left out; of rows with the same doc_id, the
    least text counts.
    """
    labelled = (labels.where(learn_from & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
                .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    held = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_label / held.get(1, 1)).otherwise(per_label / held.get(0, 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # some thousand rows at most
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toArrow().sort_by("doc_id").to_pydict())
    typical, common, phrases = {}, [], {}
    if len(held) == 2:
        few = F.broadcast(labelled) if sum(held.values()) <= BROADCAST_LABELS else labelled
        texts = docs.select("doc_id", "text").join(few, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        share = held[1] / (held[1] + held[0])
        counts = _evidence(texts, share)
        typical, common = _landmarks(counts, share)
        phrases = _phrases(counts, texts, {word for word, times in typical.items() if times}, share)
    return ToxicityModel([text or "" for text in rows["text"]], rows["toxic"], typical, common, phrases)


def _scores(model: ToxicityModel, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[float]]]:
    # Values by word as it is written, and by its letters, which many written forms share.
    known: dict[str, float] = {}
    by_letters: dict[str, float] = {}
    for batch in slices(batches, most=_TEXT_BYTES):
        texts = [model.parts(text) if model.landmarks else [] for text in text_column(batch).to_pylist()]
        if len(known) > REMEMBERED_WORDS:
            known = {}
        if len(by_letters) > REMEMBERED_LETTERS:
            by_letters = {}
        new = list(set().union(*texts).difference(known))
        if new:
            letters = list(map(plain, new))
            unseen = list(set(letters).difference(by_letters))
            by_letters.update(zip(unseen, model.word_values(unseen).tolist()))
            known.update(zip(new, map(by_letters.__getitem__, letters)))
        empty = 0.0 if model.landmarks else model.prior
        yield batch, [model.score(max(map(known.__getitem__, tokens))) if tokens else empty for tokens in texts]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score of every whole text from 0 to 1 (higher: likelier toxic): doc_id, score.

    A null text, or one without words, has the score 0.  If the model saw only
    one kind of label, every score is the share of toxic ones.  Null or
    repeated ids and further columns change nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scores(shared.value, batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, toxic_score: float = TOXIC_SCORE) -> DataFrame:
    """The rows, with all their columns, whose text scores under ``toxic_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scores(shared.value, batches):
            yield batch.filter(pa.array([score < toxic_score for score in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
