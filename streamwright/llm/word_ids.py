"""Token ids of whole texts by a word-level tokenizer file, common words tokenised once per worker."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import regex

#: Words whose ids a worker remembers. Common words come early; once this is full, new ones are forgotten.
CACHE_WORDS = 450_000

#: Where the tokenizer file splits normalised text before it merges bytes.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _byte_characters() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: 256 + i for i, b in enumerate(others)}


_MARK_AFTER_WORD = re.compile(r"(?<=[a-z])([.,])(?=[ \n]|\Z)")


class WordIds:
    """Encodes texts with a ``tokenizers`` file whose tokens never span white space.

    Lower-casing and the split at word ends commute with this tokenizer's own steps, so ids equal those of
    ``Tokenizer.encode`` on the whole text without special tokens.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._characters = _byte_characters()
        self._ids: dict[str, bytes] = {"": b""}

    def _merge(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(self._characters)
        return array("I", [t.id for t in self._model.tokenize(piece)]).tobytes()

    def _learn(self, words: set[str]) -> None:
        others = []
        for word in words:
            if word.isascii() and word.islower() or word == word.lower() and unicodedata.is_normalized("NFC", word):
                self._ids[word] = b"".join(map(self._merge, _SPLIT.findall(word)))
            else:
                others.append(word)
        if not others:
            return
        for word, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self._ids[word] = array("I", found.ids).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for null."""
        for text in texts:
            text = text or ""
            if "Σ" not in text and "İ" not in text:  # whose lower case depends on what stands around
                text = _MARK_AFTER_WORD.sub(r" \1", text.lower())
            words = text.replace("\n", " ").split(" ")
            if new := set(words).difference(self._ids):
                self._learn(new)
            yield b"".join(map(self._ids.__getitem__, words))
            if len(self._ids) > CACHE_WORDS:
                for word in new:
                    del self._ids[word]


@lru_cache(maxsize=1)
def shared_word_ids(path: str) -> WordIds:
    """One encoder per worker process, kept from task to task."""
    return WordIds(path)
