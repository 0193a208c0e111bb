"""Language identification with character models.

For every language, an interpolated Kneser-Ney model gives the probability
of each character of a word after the characters before it.  The models are
arrays of n-gram hashes in ascending order.  A text has the language whose
model needs the fewest bits per character.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import slices, text_column

#: Longest n-gram; discount of a count.
ORDER, DISCOUNT = 5, 0.75
#: Share of calibration texts of a language that its bits-per-character limit rejects.
REJECTED_SHARE = 0.001
#: Distinct words whose bits a worker remembers; at more, it starts afresh.
REMEMBERED_WORDS = 500_000
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in range(ORDER + 1)]
_SYMBOLS = 500  # characters that any model may expect


def letters(text: str) -> list[str]:
    """Lower-case words of letters."""
    return _NOT_LETTERS.sub(" ", text.lower()).split()


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each length that end at a character; the word of each; its place there.

    A space stands before and after each word.
    """
    codes = np.frombuffer(("".join(f" {word} " for word in words)).encode("utf-32-le"), "<u4").astype(np.uint64) + 1
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [np.zeros(len(codes), np.uint64)]
    for order in range(1, ORDER + 1):
        earlier = np.concatenate([np.zeros(order - 1, np.uint64), codes[:len(codes) - order + 1]])
        grams.append(grams[-1] + earlier * _FACTORS[order])
    return grams, word, place


class LanguageModels:
    """Kneser-Ney models of several languages, and how to judge their verdicts."""

    def __init__(self, texts: dict[str, list[str]]) -> None:
        """``texts``: for each language, the texts to learn from; every fifth calibrates."""
        self.languages = sorted(texts)
        if not texts:
            return
        learned = [self._model([t for k, t in enumerate(texts[x]) if k % 5 or len(texts[x]) < 5]) for x in self.languages]
        self._tables = [self._merged([model[order] for model in learned]) for order in range(ORDER)]
        held = [(k, self.bits(letters(t))) for k, x in enumerate(self.languages)
                for t in texts[x][::5] if letters(t)]
        own = np.array([k for k, _ in held], int)
        bits = np.array([b for _, b in held]).reshape(len(held), -1)
        self._sharpness = max((2.0 ** k for k in range(8)), key=lambda s: np.log2(
            self._shares(bits, s)[np.arange(len(held)), own] + 1e-9).sum()) if len(held) else 1.0
        self._limits = [float(np.quantile(bits[own == k, k], 1 - REJECTED_SHARE)) * 1.1 if (own == k).any() else np.inf
                        for k in range(len(self.languages))]

    @staticmethod
    def _model(texts: list[str]) -> list[tuple[np.ndarray, ...]]:
        """For each order: n-grams, their discounted shares, contexts, and the share each leaves to shorter ones."""
        counted = Counter(word for text in texts for word in letters(text))
        words, times = list(counted) or [""], np.array(list(counted.values()) or [1], float)
        grams, word, place = _grams(words)
        model, longer = [], None
        for order in range(ORDER, 0, -1):
            valid = place >= max(1, order - 1)  # the space before a word is given
            found, first, inverse = np.unique(grams[order][valid], return_index=True, return_inverse=True)
            where = np.flatnonzero(valid)[first]
            count = np.bincount(inverse, times[word[valid]], len(found))
            if longer is not None:  # in how many contexts, unless the word's start leaves no longer one
                seen = np.zeros(len(found))
                np.add.at(seen, np.searchsorted(found, grams[order][longer]), 1)
                count = np.where(place[where] >= order, np.maximum(seen, 1), count)
            context = grams[order - 1][where - 1] if order > 1 else np.zeros(len(found), np.uint64)
            contexts, of = np.unique(context, return_inverse=True)
            total, kinds = np.bincount(of, count), np.bincount(of)
            model.append((found, (count - DISCOUNT) / total[of], contexts, DISCOUNT * kinds / total))
            longer = where
        return model[::-1]

    @staticmethod
    def _merged(models: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        """One sorted array of hashes for all languages, with a column for each."""
        merged = []
        for keys, values, missing in ((0, 1, 0.0), (2, 3, 1.0)):
            every = np.unique(np.concatenate([model[keys] for model in models]))
            table = np.full((len(every), len(models)), missing, np.float32)
            for k, model in enumerate(models):
                table[np.searchsorted(every, model[keys]), k] = model[values]
            merged += [every, table]
        return tuple(merged)

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each model needs for each word, and in the last column its characters."""
        grams, word, place = _grams(words)
        share = np.full((len(word), len(self.languages)), 1 / _SYMBOLS)
        for order, (found, shares, contexts, left) in enumerate(self._tables, 1):
            at = np.flatnonzero(place >= max(1, order - 1))
            context = grams[order - 1][at - 1] if order > 1 else np.zeros(len(at), np.uint64)
            near = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = contexts[near] == context
            at, near = at[known], near[known]
            gram = grams[order][at]
            own = np.minimum(np.searchsorted(found, gram), len(found) - 1)
            share[at] = share[at] * left[near] + shares[own] * (found[own] == gram)[:, None]
        begins = np.flatnonzero(place == 0)
        bits = -np.log2(share) * (place > 0)[:, None]
        return np.column_stack([np.add.reduceat(bits, begins), np.diff(begins, append=len(place)) - 1])

    def bits(self, words: list[str]) -> np.ndarray:
        """Bits per character of these words, by language."""
        total = self.word_bits(words).sum(0)
        return total[:-1] / total[-1]

    @staticmethod
    def _shares(bits: np.ndarray, sharpness: float) -> np.ndarray:
        likely = 2.0 ** (sharpness * (bits.min(-1, keepdims=True) - bits))
        return likely / likely.sum(-1, keepdims=True)

    def verdict(self, bits: np.ndarray) -> tuple[str, float, bool]:
        """Language, its score from 0 to 1, and whether the text is like those of that language."""
        best = int(bits.argmin())
        return self.languages[best], float(self._shares(bits, self._sharpness)[best]), bool(bits[best] <= self._limits[best])


def learn_languages(docs: DataFrame, learn_from: Column, most_per_language: int = 1000) -> LanguageModels:
    """Fit models on at most ``most_per_language`` documents of each non-null ``lang``.

    They are chosen by a hash of doc_id among the rows where ``learn_from``
    is true, so that the sample, and with it the memory of the driver, stays
    bounded at every size of the corpus.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(learn_from & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
              .withColumn("drawn", F.row_number().over(drawn)).where(F.col("drawn") <= most_per_language).select("doc_id"))
    rows = (docs.join(F.broadcast(chosen), "doc_id", "left_semi").where(learn_from & F.col("lang").isNotNull())
            .select("doc_id", "lang", "text").toArrow().sort_by("doc_id").to_pylist())
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"] or "")
    return LanguageModels(texts)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score, typical.

    ``typical`` is false where even the best model needs more bits per
    character than nearly all texts of its language did.  A null text, or one
    without letters, has the language "und", score 0, and isn't typical.
    Without any model that holds for all texts.  Null or repeated ids and
    further columns change nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        known: dict[str, int] = {}
        table = np.zeros((0, len(models.languages) + 1), np.float32)
        for batch in slices(batches):
            texts = [letters(text) for text in text_column(batch).to_pylist()]
            if len(known) > REMEMBERED_WORDS:
                known, table = {}, table[:0]
            new = list({word for words in texts for word in words if word not in known}) if models.languages else []
            known.update(zip(new, range(len(known), len(known) + len(new))))
            parts = [models.word_bits(new[k:k + 20_000]).astype(np.float32) for k in range(0, len(new), 20_000)]
            table = np.concatenate([table, *parts])
            rows = []
            for words in texts:
                if not models.languages or not any(c.isalpha() for word in words for c in word):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                total = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.float64)
                rows.append(models.verdict(total[:-1] / total[-1]))
            pred, score, typical = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(pred, pa.string()), pa.array(score, pa.float64()), pa.array(typical, pa.bool_())],
                ["doc_id", "lang_pred", "score", "typical"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, typical boolean")
