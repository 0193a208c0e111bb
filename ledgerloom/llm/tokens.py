"""Token ids of whole texts with the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from string import punctuation

from tokenizers import Tokenizer

#: Distinct words whose ids a worker remembers; at more, it starts afresh.
REMEMBERED_WORDS = 400_000
#: Characters of the longest word that is remembered.
REMEMBERED_LENGTH = 80


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's definition on the driver, from ``folder`` or else ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary: itself, or one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


_SHOWN = dict(enumerate(byte_characters()))


class WordEncoder:
    """Ids of whole texts, asking the library once for each distinct word.

    A tokenizer splits a text into words before it merges characters, so
    the ids of a text are those of its words in a row.  Texts are cut at
    spaces.  Where spaces belong to the word that follows (``keeps_spaces``),
    a run of white space must stay whole; such texts are cut only where
    white space follows another character.  Elsewhere white space and case
    don't count, so line ends are spaces too.
    """

    #: Signs that are a word of their own after letters.  An apostrophe can belong to the letters after it.
    _SIGNS = punctuation.replace("'", "")
    _BEFORE_WHITE_SPACE = re.compile(r"(?<=\S)(?=\s)")

    def __init__(self, definition: str, keeps_spaces: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._model = self._tokenizer.model
        self._keeps_spaces = keeps_spaces
        self._after_space: dict[str, bytes | None] = {}
        self._whole: dict[str, bytes | None] = {}

    def ids(self, text: str) -> bytes:
        """All ids of the text, as unsigned 32-bit little-endian integers in a row."""
        if not self._keeps_spaces:
            plain = text.lower() if text.isascii() else text
            return self._joined(plain.replace("\n", " ").split(" "), "", self._after_space)
        first, *rest = text.split(" ")
        if not first[-1:].isspace():
            after = self._joined(rest, " ", self._after_space)
            if after is not None:
                return self._joined([first], "", self._whole) + after
        return self._joined(self._BEFORE_WHITE_SPACE.split(text), "", self._whole)

    def _joined(self, words: list[str], lead: str, known: dict[str, bytes | None]) -> bytes | None:
        """Ids of the words, each with ``lead`` before it; None if white space would be cut."""
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        except TypeError:
            return None
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list({*words}.difference(known))
        known.update(zip(new, self._encode([lead + word for word in new])))
        if lead:
            known.update((word, None) for word in new if not word or word[-1].isspace())
        try:
            return b"".join(map(known.__getitem__, words))
        except TypeError:
            return None
        finally:
            for word in new:
                if len(word) > REMEMBERED_LENGTH:
                    del known[word]

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word.  Latin letters, and signs after them, can't be split, so they go straight to the merges."""
        ids: list[bytes | None] = []
        others = []
        for word in words:
            bare = word.rstrip(self._SIGNS)
            letters = bare[1:] if bare[:1] == " " else bare
            if not self._keeps_spaces:
                letters = letters.lower()  # can part a letter from its accent, which isn't a letter
            if letters.isalpha() and (letters.isascii() or max(letters) < "\u0250"):
                shown = bare if self._keeps_spaces else letters
                shown = shown if shown.isascii() else shown.encode().decode("latin-1")
                tokens = self._model.tokenize(shown.translate(_SHOWN))
                if len(bare) < len(word):
                    tokens += self._model.tokenize(word[len(bare):])
                ids.append(array("I", [token.id for token in tokens]).tobytes())
            else:
                ids.append(None)
                others.append(word)
        found = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [array("I", next(found).ids).tobytes() if one is None else one for one in ids]


@lru_cache(maxsize=4)
def word_encoder(definition: str, keeps_spaces: bool) -> WordEncoder:
    """One encoder per worker process, so that its memory serves every task there."""
    return WordEncoder(definition, keeps_spaces)
