"""Hashes of every stretch of a byte string, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one numpy step works on (a longer text is a step of its own).
STEP_BYTES = 1 << 19


def text_steps(column: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, end row, bytes, offsets of rows in them).

    Null texts count as empty. Bounds the memory of vectorised work, whatever the batch size.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + step_bytes, "right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


class StretchHash:
    """64-bit polynomial hashes: after one pass over the bytes, any stretch hashes in constant time.

    Equal bytes give equal hashes in every text and every task.
    """

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        values = rng.integers(1, 1 << 63, 256, np.uint64)
        ratio = int(rng.integers(1 << 40, 1 << 62)) * 2 + 1
        power, self._inverse = self._tables(seed, ratio, len(data) + 1)
        self._sums = np.empty(len(data) + 1, np.uint64)
        self._sums[0] = 0
        np.cumsum(values[data] * power[:len(data)], out=self._sums[1:])

    @classmethod
    def _tables(cls, seed: int, ratio: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        have = cls._powers.get(seed)
        if have is None or len(have[0]) < n:
            n = max(n, STEP_BYTES + 1)
            both = []
            for base in (ratio, _inverse(ratio)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                both.append(np.cumprod(steps, dtype=np.uint64))
            have = cls._powers[seed] = (both[0], both[1])
        return have

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``starts`` to ``ends`` (exclusive)."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of the stretches of ``length`` bytes at every position."""
        out = self._sums[length:] - self._sums[:-length]
        out *= self._inverse[:len(out)]
        return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (in place where possible)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
