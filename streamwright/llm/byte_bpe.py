"""Byte-level BPE encoding and decoding of whole texts.

Each distinct word of a batch is encoded once, all of them together: a word starts as its bytes, and
the adjacent pair with the lowest rank is merged until no pair has a rank. Decoding puts the byte strings of
the ids one after the other.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How text is split before merging, for ``.tiktoken`` rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stretches whose ids a worker remembers. Common ones come early; once this is full, new ones are forgotten.
CACHE_WORDS = 450_000
#: Words of more bytes are merged one by one with a queue.
LONG_WORD = 64

_NO_RANK = np.int64(1) << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks (also their ids) from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Merges bytes by rank, for many words at a time."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = regex.compile(pattern)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:i]] << 32) + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self._pairs = pairs
        self._keys = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[k] for k in self._keys.tolist()], np.int64)
        self._known: dict[str, bytes] = {"": b""}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._merged[at], _NO_RANK)

    def _merge_all(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word: in every round each unfinished word has its lowest-ranked, leftmost pair merged."""
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        short = [i for i, w in enumerate(words) if 0 < len(w) <= LONG_WORD]
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                out[i] = self._merge_long(word)
        ids = self._bytes[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        word = np.repeat(np.array(short, np.int64), [len(words[i]) for i in short])
        rank = np.full(len(ids), _NO_RANK)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self._rank(ids[inside], ids[inside + 1])
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(first, append=len(ids))
            least = np.minimum.reduceat(rank, first)
            finished = least == _NO_RANK
            done = np.repeat(finished, sizes)
            for a, n in zip(first[finished].tolist(), sizes[finished].tolist(), strict=True):
                out[word[a]] = ids[a:a + n]
            candidate = np.flatnonzero((rank == np.repeat(least, sizes)) & ~done)
            left = candidate[np.diff(word[candidate], prepend=-1) != 0]
            ids[left] = rank[left]
            keep = ~done
            keep[left + 1] = False
            left = np.cumsum(keep)[left] - 1
            ids, word, rank = ids[keep], word[keep], rank[keep]
            for pair in (left, left[left > 0] - 1):  # the merged token has new neighbours
                same = pair + 1 < len(ids)
                same[same] = word[pair[same]] == word[pair[same] + 1]
                rank[pair[~same]] = _NO_RANK
                rank[pair[same]] = self._rank(ids[pair[same]], ids[pair[same] + 1])
        return out

    def _merge_long(self, word: bytes) -> np.ndarray:
        ids = self._bytes[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:], strict=False))
                 if (r := self._pairs.get((a << 32) + b)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (r := self._pairs.get((ids[x] << 32) + ids[y])) is not None:
                    heapq.heappush(queue, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0], np.int64)

    def _stretches(self, text: str) -> list[str]:
        """Cut a text before single spaces, where no match of the pattern reaches across."""
        words = text.replace("\n", " ").split(" ")
        if len(words) != len(text.split()):
            return self._split.findall(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else self._split.findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for null."""
        cut = [self._stretches(text or "") for text in texts]
        new = list(set().union(*cut).difference(self._known))
        words = [self._split.findall(s) for s in new]
        distinct = list({w for found in words for w in found})
        ids = dict(zip(distinct, (x.astype("<i4").tobytes() for x in self._merge_all([w.encode() for w in distinct])),
                       strict=True))
        for stretch, found in zip(new, words, strict=True):
            self._known[stretch] = b"".join(map(ids.__getitem__, found))
        out = [b"".join(map(self._known.__getitem__, stretches)) for stretches in cut]
        if len(self._known) > CACHE_WORDS:
            for stretch in new:
                del self._known[stretch]
        return out


@lru_cache(maxsize=1)
def shared_bpe(ranks_file: str, pattern: str) -> ByteBpe:
    """One encoder per worker process, kept from task to task."""
    return ByteBpe(read_ranks(ranks_file), pattern)


def encode_documents(docs: DataFrame, ranks_file: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole ``text``, without special tokens.

    Null and empty texts give an empty array; other columns are ignored. ``ranks_file`` is
    ``byte_bpe_multi_50k.tiktoken`` in ``$TOKENIZER_DIR`` unless given.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(ranks_file, pattern)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                ids = bpe.encode(rows.column("text").to_pylist())
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give null. Unknown ids fail."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_file)
        pieces = np.empty(max(ranks.values()) + 1, object)
        for token, rank in ranks.items():
            pieces[rank] = token
        for batch in batches:
            texts = [None if not ids.is_valid else b"".join(pieces[ids.values.to_numpy()].tolist())
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema), "decoded binary"])
    return encoded.mapInArrow(decode, schema)
