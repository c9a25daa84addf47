"""Fast exact tokenization inside Spark tasks.

The vocabulary's pre-tokenizer never joins characters across white space, so the ids of
a text are the ids of its white-space separated chunks, one after another. Words follow
a heavy-tailed distribution, so each Python process keeps the ids of the chunks it has met,
from one task to the next, and calls the tokenizer for new words only.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from string import punctuation

import numpy as np

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose ids one process keeps; the table starts anew beyond it, which bounds memory.
CACHED_WORDS = 400_000
#: The last letter before those whose lower case or composed form depends on more than the letter.
LAST_LATIN = "\u012f"
ID_TYPE = np.dtype("<u4")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for the vocabulary at ``path``.

    Tasks that follow each other in a process share it: every further one would cost time and memory that isn't given back.
    """
    return WordTokenizer(path)


class _WordIds(dict):
    """Ids by chunk; those of a new chunk are found when it is first looked up."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__({"": b""})
        self._find = find

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = self._find(chunk)
        return ids


class WordTokenizer:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._pieces = self._tokenizer.model.tokenize
        self._ids = _WordIds(self._find)
        self._spelling = self._byte_spelling()

    def _byte_spelling(self) -> dict[int, str]:
        """How the vocabulary spells each byte of a Latin letter, as its pre-tokenizer shows it."""
        spelling = {}
        for letter in filter(str.isalpha, map(chr, range(ord(LAST_LATIN) + 1))):
            shown = "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(letter))
            spelling.update(zip(letter.encode(), shown))
        return spelling

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """One byte string of ids per text, without special tokens; a null text has none."""
        if len(self._ids) > CACHED_WORDS:
            self._ids = _WordIds(self._find)
        lookup = self._ids.__getitem__
        return [b"".join(map(lookup, (text or "").replace("\n", " ").split(" "))) for text in texts]

    def _find(self, chunk: str) -> bytes:
        """Ids of a new chunk. One run of Latin letters, maybe with ASCII marks behind it,
        needs no normalizer or pre-tokenizer: its lower-case letters go straight to the
        merge table, and all spellings of a word share that result."""
        word = chunk.rstrip(punctuation)
        if not word.isalpha() or not (word.isascii() or max(word) <= LAST_LATIN):
            return np.array(self._tokenizer.encode(chunk, add_special_tokens=False).ids, ID_TYPE).tobytes()
        lower = word.lower()
        if lower != chunk:
            return self._ids[lower] + self._ids[chunk[len(word):]]
        spelt = word if word.isascii() else word.encode().decode("latin-1").translate(self._spelling)
        return array("I", [piece.id for piece in self._pieces(spelt)]).tobytes()
