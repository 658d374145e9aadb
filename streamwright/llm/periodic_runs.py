"""Word sequences that repeat back to back: found as maximal periodic runs, and collapsed to one period.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are equal) that is at least
``min_exponent`` periods long and that no neighbouring word extends.

Every run holds a *Lyndon root*: a word sequence of length ``q`` that is less than all its own rests, in one of two orders
of the words. Suffixes are grouped as in the first phase of Baier's suffix sorter, which leaves each position in a group with
all others where the same longest Lyndon sequence starts. Copies of a root that follow one another are then in one group,
and comparing words beyond both ends gives the run.

Nearly all words of ordinary prose take no part in this. Inside a run each triple of words recurs, so words without
triples that are frequent enough cut a text into stretches, and only stretches that are still long enough are sorted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamwright.llm.byte_hash import StretchHash, mix, text_steps

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_TRIPLE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_groups(words: list[int]) -> tuple[list[int], list[int]]:
    """For each position, its group and the length of the longest Lyndon sequence that starts there.

    Positions share a group exactly if these sequences are equal. Groups start as equal first words and are handled from
    the greatest down. Each position of a group is an end that the nearest earlier position in a lesser group grows
    over; those that grow by more copies come to stand higher.
    """
    n = len(words)
    members: list[list[int]] = []
    length: list[int] = []
    rank = {word: k for k, word in enumerate(sorted(set(words)))}
    for _ in rank:
        members.append([])
        length.append(1)
    group = [rank[word] for word in words]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    settled, before = bytearray(n), [-1] * n
    g = len(members) - 1
    while g >= 0:
        here = sorted(i for i in members[g] if group[i] == g)
        members[g] = []
        grown: Counter[int] = Counter()
        for i in here:
            settled[i] = 1
            j = i - 1
            while j >= 0 and settled[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                grown[j] += 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, copies in grown.items():
            moves.setdefault((-copies, group[j]), []).append(j)
        for (copies, old), moved in sorted(moves.items()):
            new = len(members)
            members.append(moved)
            length.append(length[old] - copies * length[g])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for j in moved:
                group[j] = new
        g = below[g]
    return group, [length[g] for g in group]


def periodic_runs(words: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period), by start and then period."""
    ids = np.unique(words, return_inverse=True)[1]
    found = set()
    for order in (ids, -ids):
        group, length = (np.array(values, np.int64) for values in lyndon_groups(order.tolist()))
        at = np.arange(len(ids))
        follower = np.minimum(at + length, len(ids) - 1)
        repeats = (at + length < len(ids)) & (group[follower] == group)
        first = repeats & ~((at >= length) & (group[np.maximum(at - length, 0)] == group))
        for start in np.flatnonzero(first).tolist():
            period, end = int(length[start]), start
            while repeats[end]:
                end += period
            end += period
            if end - start < (min_exponent - 1) * period:  # a run cuts off less than one root at its start and end
                continue
            while end < len(ids) and ids[end] == ids[end - period]:
                end += 1
            while start and ids[start - 1] == ids[start - 1 + period]:
                start -= 1
            if end - start >= max(min_length, min_exponent * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(word: np.ndarray, first: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int]]:
    """Word ranges that may hold runs; ``first`` has each text's first word."""
    triples = len(word) - 2
    if triples < 1:
        return []
    key = mix(sum(word[k:k + triples] * _TRIPLE[k] for k in range(3)))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(owner[:triples] == owner[2:])
    part = owner[at]
    # The least number of times that a triple stands in a run, over all periods.
    often = min((max(min_length, min_exponent * q) - 2) // q for q in (1, 2, 3))
    while len(at):
        _, inverse, counts = np.unique(mix(key[at] + part.astype(np.uint64) * _TRIPLE[0]), return_inverse=True, return_counts=True)
        keep = counts[inverse] >= often
        if keep.all():
            break
        at, part = at[keep], part[keep]
        part = np.cumsum(np.diff(at, prepend=-2) != 1) + np.cumsum(np.diff(part, prepend=-1) != 0)
        _, inverse, counts = np.unique(part, return_inverse=True, return_counts=True)
        keep = counts[inverse] >= min_length - 2
        at, part = at[keep], part[keep]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    return list(zip(at[cuts].tolist(), (at[np.append(cuts[1:], len(at)) - 1] + 3).tolist(), strict=True)) if len(at) else []


def _collapse(min_length: int, min_exponent: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end_row, data, offsets in text_steps(batch.column("text")):
                inside = ~_SPACES[data]
                fresh = np.zeros(len(data) + 1, bool)
                fresh[offsets] = True
                starts = np.flatnonzero(inside & (fresh[:-1] | ~np.concatenate([[False], inside[:-1]])))
                ends = np.flatnonzero(inside & (fresh[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
                word = StretchHash(data, 5).of(starts, ends)
                first = np.searchsorted(starts, offsets)
                runs: list[list[dict]] = [[] for _ in range(end_row - row)]
                kept = np.ones(len(starts), bool)
                for a, b in _stretches(word, first, min_length, min_exponent):
                    text = int(np.searchsorted(first, a, "right")) - 1
                    for start, length, period in periodic_runs(word[a:b], min_length, min_exponent):
                        runs[text].append({"start": a + start - int(first[text]), "length": length, "period": period})
                        kept[a + start + period:a + start + length] = False
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end_row - row), pa.array(runs, pa.list_(_RUN)),
                     _joined(data, offsets, starts[kept], ends[kept])], ["doc_id", "runs", "collapsed"])
    return collapse


def _joined(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """For each text, its words from ``starts`` to ``ends`` with one space between them."""
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    shown = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    text = np.searchsorted(offsets, starts, "right")
    between = ends[:-1][text[1:] == text[:-1]]
    shown[between] = True
    out = data.copy()
    out[between] = 0x20
    sizes = np.concatenate([[0], np.cumsum(shown)])[offsets].astype(np.int64)
    joined = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes), pa.py_buffer(out[shown]))
    return joined.cast(pa.string())


def collapse_periodic_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Find stretches in which the same words come again and again, and keep one period of each.

    Reads ``doc_id`` and ``text``; words are cut at ASCII white space and compare exactly. Returns for every row ``doc_id``,
    ``runs`` (array of ``start``, ``length`` and ``period`` in words counted from 0, by start and period) and ``collapsed``: the words that
    no run has after its first period, joined by single spaces. A null or blank text has no runs and collapses to an
    empty text. Repeated rows are each answered, other columns are ignored, and an empty table gives an empty result.
    """
    if min_exponent < 3 or min_length < 6:
        raise ValueError("runs need at least three periods and six words")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _collapse(min_length, min_exponent),
        f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
