"""Token ids of whole texts from a public tokenizer file, with each distinct word encoded once."""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer

#: Words whose ids a task remembers, about 200 MB; then it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Punctuation that often ends a word.
PUNCTUATION = b".,;:!?"

_CACHES: dict[str, WordTokenizer] = {}


def _packed(ids) -> bytes:
    return array("I", ids).tobytes()


class WordIds(dict):
    """The ids of each word, as unsigned 32-bit numbers, found when it is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.ends: dict[bytes, bytes] = {}
        # the byte-level alphabet: printable bytes stand for themselves, the others follow from code point 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.alphabet = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        letters = word.rstrip(PUNCTUATION)
        if len(letters) < len(word) and self._is_letters(letters):  # two parts with ids of their own
            end = word[len(letters) :]
            if end not in self.ends:
                self.ends[end] = self._encode(end)
            ids = self[letters] + self.ends[end]
        elif word.isalpha():  # A-Z and a-z only
            lower = word.lower()
            ids = self._merge(lower.decode()) if lower == word else self[lower]
        elif self._is_letters(word):
            lower = unicodedata.normalize("NFC", word.decode()).lower().encode()
            ids = self._merge(lower.decode("latin-1").translate(self.alphabet))
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    @staticmethod
    def _is_letters(word: bytes) -> bool:
        """Whether every rule before the merges leaves the word whole, and its lower case needs no other rule."""
        if word.isascii():
            return word.isalpha()
        text = word.decode()
        # two letters whose lower case depends on their neighbours or has a mark of its own
        return text.isalpha() and "Σ" not in text and "İ" not in text

    def _merge(self, letters: str) -> bytes:
        return _packed([token.id for token in self.model.tokenize(letters)])

    def _encode(self, word: bytes) -> bytes:
        return _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters across white space, so that words can be remembered.

    Its ids are those of `Tokenizer.encode(text, add_special_tokens=False)`.
    """

    def __init__(self, path: str):
        self.ids = WordIds(Tokenizer.from_file(path))

    def __enter__(self) -> WordTokenizer:
        return self

    def __exit__(self, *_) -> None:
        """Forget the words: a Python process outlives its task, and other work needs the memory."""
        self.ids.clear()

    @classmethod
    def of(cls, path: str) -> WordTokenizer:
        """One tokenizer for each file and Python process; a task that uses it in a `with` block leaves no words behind."""
        if path not in _CACHES:
            _CACHES[path] = cls(path)
        return _CACHES[path]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """For each text its ids as unsigned little-endian 32-bit numbers; none for NULL."""
        for text in texts.cast(pa.large_binary()):
            yield b"".join(map(self.ids.__getitem__, (text.as_py() or b"").split()))
