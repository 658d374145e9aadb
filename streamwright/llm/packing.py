"""Packing tokenised documents into training sequences by bin completion."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.llm.word_ids import shared_word_ids
from streamwright.session import run_folder

#: Pieces that are packed together. A group leaves less than one sequence unfilled, so larger groups
#: waste less and smaller ones spread better.
GROUP_PIECES = 8192
#: Fillings that the search tries in one group before it settles for the best packing so far.
SEARCH_STEPS = 5000
#: Choices that one enumeration of fillings makes, and documents it chooses before it goes on with the largest that fit.
CHOICES, CHOSEN = 200, 8


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Token counts of documents: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is the ids of its whole ``text`` (null: none) and ``end_id``. Only one longer than
    ``capacity`` is cut, into pieces of that length and a rest.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = shared_word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        step = 4 * capacity
        for batch in batches:
            row, piece, length, crc = [], [], [], []
            for i, ids in enumerate(words.encode(batch.column("text").to_pylist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), step)):
                    cut = ids[at:at + step]
                    row.append(i)
                    piece.append(k)
                    length.append(len(cut) // 4)
                    crc.append(zlib.crc32(cut))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(np.array(piece, np.int64) * capacity), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tokenize, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each length, largest first, into the fullest bin that still has room."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, (length, -1))
        if at == len(rooms):
            bins.append([])
            room, k = capacity, len(bins) - 1
        else:
            room, k = rooms.pop(at)
        bins[k].append(length)
        insort(rooms, (room - length, k))
    return bins


def _fillings(left: list[int], room: int) -> list[tuple[int, ...]]:
    """Ways to fill ``room`` from the ascending lengths ``left``, fullest first.

    A filling is left out if it is dominated: a longer document that is still there fits in place of one of its own.
    """
    found: dict[tuple[int, ...], int] = {}
    tries = CHOICES

    def extend(chosen: list[int], space: int, end: int) -> None:
        nonlocal tries
        end = bisect_right(left, space, 0, end)
        if len(chosen) >= CHOSEN:
            while end:
                chosen = [*chosen, left[end - 1]]
                space -= left[end - 1]
                end = bisect_right(left, space, 0, end - 1)
        if not end:
            if not any((at := bisect_right(left, x)) < len(left) and left[at] <= x + space and left[at] not in chosen for x in chosen):
                found[tuple(chosen)] = space
            return
        while end and tries:
            tries -= 1
            length = left[end - 1]
            extend([*chosen, length], space - length, end - 1)
            end = bisect_left(left, length)

    extend([], room, len(left))
    return sorted(found, key=lambda f: found[f]) or [()]


def bin_completion(lengths: list[int], capacity: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Pack ``lengths`` (each at most ``capacity``) into as few bins as the search finds.

    Branch and bound: a bin is completed around the largest length left, trying its undominated
    fillings, and a branch ends once its unused room rules out fewer bins than the best packing has.
    The best-fit packing is the first incumbent; if it meets the lower bound, it is the answer.
    """
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    fewest = -(-total // capacity)
    while steps > 0 and len(best) > fewest:
        slack = (len(best) - 1) * capacity - total  # room that a better packing may leave unused
        left, bins, wasted = sorted(lengths), [], 0
        trail: list[tuple[list[tuple[int, ...]], int]] = []  # untried fillings of each bin, waste before it
        largest = left.pop()
        options = _fillings(left, capacity - largest)
        while steps > 0:
            steps -= 1
            if options:
                filling = options.pop(0)
                waste = capacity - largest - sum(filling)
                if wasted + waste <= slack:
                    for length in filling:
                        del left[bisect_left(left, length)]
                    trail.append((options, wasted))
                    bins.append([largest, *filling])
                    wasted += waste
                    if not left:
                        best = bins
                        break
                    largest = left.pop()
                    options = _fillings(left, capacity - largest)
                    continue
                options = []  # the others waste more
            if not trail:
                return best  # no branch is left
            insort(left, largest)
            largest, *filling = bins.pop()
            for length in filling:
                insort(left, length)
            options, wasted = trail.pop()
    return best


def _pack_group(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
    bins = bin_completion(group["length"].tolist(), capacity)
    where = pd.DataFrame({"length": [x for b in bins for x in b], "bin": [i for i, b in enumerate(bins) for _ in b],
                          "offset": [o for b in bins for o in np.cumsum([0, *b[:-1]]).tolist()]})
    where = where.sort_values("length", kind="stable", ignore_index=True)
    group["sequence_id"] = group["group"] * (1 << 32) + where["bin"]
    group["offset"] = where["offset"]
    return group[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``. Returns the pieces of :func:`tokenize_pieces` with ``sequence_id`` and ``offset``
    (gapless from 0). Null and empty texts take one token; repeated rows are packed once each; an empty
    table gives an empty result. ``tokenizer_file`` is ``word_bpe_49k.json`` in ``$TOKENIZER_DIR`` unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = docs.sparkSession
    path = run_folder(spark, "packing")
    tokenize_pieces(docs, tokenizer_file, capacity, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(groups)))
            .groupBy("group").applyInPandas(
                lambda group: _pack_group(group, capacity),
                f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
