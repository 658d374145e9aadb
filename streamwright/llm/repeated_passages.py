"""Removing passages that repeat anywhere in a corpus, by a depth-limited radix sort of text positions.

A position is judged by the ``length`` bytes from it on, so positions are sorted only that deep. Digits are
compared from the most telling one down, and a position whose digit nobody shares drops out at once:

1. *Anchor*: the least-hashed stretch of ANCHOR bytes inside the window. Equal windows have equal
   anchors, and neighbouring windows share theirs, so one row stands for a run of positions.
2. *Context*: all bytes under the windows of such a run. Equal contexts settle the whole run.
3. *Window*: for runs that share their anchor but not their context, every single window.

Positions that stay together to the end are exactly the repeated ones.

Passages can be measured in words too: then every word is sorted as a code of CODE bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.llm.byte_hash import StretchHash, sliding_min, text_steps
from streamwright.session import run_folder

ANCHOR = 100
#: Contexts around one anchor that are compared inside a task; those of commoner anchors are shuffled by window.
LOCAL_CONTEXTS = 5000
#: Bytes that stand for a word.
CODE = 4
#: Longer words, such as encoded data, count as a word for every PIECE bytes.
LONG_WORD, PIECE = 64, 8

_PLACE_BITS = np.uint64(30)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word of some texts in UTF-8.

    White space parts words, and each kana or ideograph is a word, as those scripts have no spaces.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    sign = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    first = np.ones(len(data) + 3, bool)
    first[1:len(data)] = space[:-1]
    first[offsets] = first[sign] = first[sign + 3] = True
    first = first[:len(data)] & ~space
    breaks = np.append(np.flatnonzero(first | space), len(data))
    is_word = first[breaks[:-1]]
    start, end = breaks[:-1][is_word], breaks[1:][is_word]
    pieces = np.where(end - start > LONG_WORD, -(-(end - start) // PIECE), 1)
    if (pieces > 1).any():
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        long, start, end = np.repeat(pieces > 1, pieces), np.repeat(start, pieces) + PIECE * piece, np.repeat(end, pieces)
        end = np.where(long, np.minimum(start + PIECE, end), end)
    return start, end


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with a code of CODE bytes in place of every word."""
    for batch in batches:
        for first, stop, data, offsets in text_steps(batch.column("text")):
            start, end = word_bounds(data, offsets)
            codes = (StretchHash(data, 4).of(start, end) >> np.uint64(64 - 8 * CODE)).astype(np.uint32)
            ends = (np.searchsorted(start, offsets) * CODE).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").slice(first, stop - first),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), stop - first, [None, pa.py_buffer(ends), pa.py_buffer(codes)]).cast(pa.binary())],
                ["text_key", "text"])


def _to_bytes(data: bytes, start: list[int], end: list[int]) -> tuple[list[int], list[int]]:
    """Where stretches of word codes lie in the text itself, with the white space behind them."""
    first, _ = word_bounds(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    bounds = np.append(first, len(data))
    bounds[0] = 0
    return bounds[-(-np.array(start) // CODE)].tolist(), bounds[np.array(end) // CODE].tolist()


def _runs(length: int):
    """Runs of positions with the same anchor: hash of the anchor, hash of the context, first position, positions."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for first, _, data, offsets in text_steps(batch.column("text")):
                if len(data) < length:
                    continue
                hashes = StretchHash(data, 1)
                grams = hashes.of_length(ANCHOR)
                place = np.arange(len(grams), dtype=np.uint64)
                least = sliding_min((grams >> _PLACE_BITS << _PLACE_BITS) | place, length - ANCHOR + 1)
                anchor = (least & np.uint64((1 << 30) - 1)).astype(np.int64)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
                start = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
                end = np.minimum(np.append(start[1:], len(anchor)), offsets[row[start] + 1] - length + 1)
                start, end = start[end > start], end[end > start]
                row, anchor = row[start], anchor[start]
                context = StretchHash(data, 2).of(start, end - 1 + length) + (anchor - start).astype(np.uint64)
                yield pa.RecordBatch.from_pydict({
                    "text_key": keys[first + row], "anchor": grams[anchor].view(np.int64), "context": context.view(np.int64),
                    "start": (start - offsets[row]).astype(np.int32), "width": (end - start).astype(np.int32)})
    return runs


def _cut_contexts(length: int):
    """The bytes of the runs listed in ``runs`` for each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for key, text, runs in zip(*(batch.column(c) for c in ("text_key", "text", "runs")), strict=True):
                if key == last:
                    continue  # a copy of the text before it
                last, data = key, text.as_buffer()
                found = [r.as_py() for r in runs]
                yield pa.RecordBatch.from_pydict({
                    "anchor": [r["anchor"] for r in found], "context": [r["context"] for r in found],
                    "repeated": [r["repeated"] for r in found], "contexts": [r["contexts"] for r in found],
                    "bytes": [data[r["start"]:r["start"] + r["width"] - 1 + length].to_pybytes() for r in found]},
                    schema=_CONTEXT_FIELDS)
    return cut


_CONTEXT_SCHEMA = "anchor long, context long, repeated boolean, contexts long, bytes binary"
_CONTEXT_FIELDS = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("repeated", pa.bool_()),
                             ("contexts", pa.int64()), ("bytes", pa.binary())])


def _windows(contexts: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of some contexts: number of the context, place in it, hash."""
    sizes = contexts["bytes"].map(len).to_numpy()
    ends = np.cumsum(sizes)
    hashes = StretchHash(np.frombuffer(b"".join(contexts["bytes"]), np.uint8), 3).of_length(length)
    number = np.repeat(np.arange(len(sizes)), sizes - length + 1)
    place = np.arange(len(number)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
    return number, place, hashes[(ends - sizes)[number] + place]


def _compare_windows(length: int):
    """Repeated windows among contexts that arrive sorted by anchor."""
    def judge(contexts: pd.DataFrame) -> pd.DataFrame:
        contexts = contexts.drop_duplicates(["anchor", "context"])
        number, place, window = _windows(contexts, length)
        _, same, times = np.unique(window, return_inverse=True, return_counts=True)
        found = (times[same] > 1) & ~contexts["repeated"].to_numpy()[number]
        number, place = number[found], place[found]
        first = (np.diff(number, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1)
        last = np.append(first[1:], True)[:len(first)]
        at = number[first]
        return pd.DataFrame({"anchor": contexts["anchor"].to_numpy()[at], "context": contexts["context"].to_numpy()[at],
                             "skip": place[first], "positions": place[last] - place[first] + 1})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            open_end = (rows["anchor"] == rows["anchor"].iloc[-1]).to_numpy() if len(rows) else np.zeros(0, bool)
            waiting = rows[open_end]
            if not open_end.all():
                yield judge(rows[~open_end])
        if waiting is not None and len(waiting):
            yield judge(waiting)
    return compare


def _list_windows(length: int):
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000]
                number, place, window = _windows(part, length)
                yield pd.DataFrame({"window": window.view(np.int64), "anchor": part["anchor"].to_numpy()[number],
                                    "context": part["context"].to_numpy()[number], "skip": place,
                                    "repeated": part["repeated"].to_numpy()[number]})
    return listed


def find_repeats(texts: DataFrame, length: int = 400) -> DataFrame:
    """Stretches of ``texts`` (``text_key``, ``text``) covered by strings of ``length`` bytes that start elsewhere too.

    Equal texts must have equal keys. Returns ``text_key`` and ``spans``, a sorted array of ``start`` and ``end`` byte
    positions that may overlap; texts without repeats are left out.
    """
    spark = texts.sparkSession
    path = run_folder(spark, "repeated_passages")
    runs = texts.mapInArrow(_runs(length), "text_key long, anchor long, context long, start int, width int")
    anchors = (runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("lo"), F.max("context").alias("hi"))
               .where("n > 1").select("anchor", F.expr("lo = hi").alias("settled")))
    runs.join(anchors, "anchor").write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")

    (runs.where("not settled").groupBy("anchor", "context")
     .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "start", "width")).alias("at"))
     .write.parquet(f"{path}/contexts"))
    contexts = spark.read.parquet(f"{path}/contexts")
    per_anchor = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts"))
    wanted = contexts.join(per_anchor, "anchor").groupBy("at.text_key").agg(F.collect_list(F.struct(
        "anchor", "context", (F.col("n") > 1).alias("repeated"), "contexts", "at.start", "at.width")).alias("runs"))
    (texts.join(wanted, "text_key").select("text_key", F.col("text").cast("binary").alias("text"), "runs")
     .mapInArrow(_cut_contexts(length), _CONTEXT_SCHEMA).write.parquet(f"{path}/bytes"))
    held = spark.read.parquet(f"{path}/bytes")

    local = (held.where(F.col("contexts") <= LOCAL_CONTEXTS).repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_compare_windows(length), "anchor long, context long, skip int, positions int"))
    listed = (held.where(F.col("contexts") > LOCAL_CONTEXTS)
              .mapInPandas(_list_windows(length), "window long, anchor long, context long, skip int, repeated boolean"))
    shared = (listed.groupBy("window").agg(F.min("context").alias("lo"), F.max("context").alias("hi"))
              .where("lo <> hi").select("window"))
    common = (listed.where("not repeated").join(shared, "window")
              .select("anchor", "context", "skip", F.lit(1).alias("positions")))

    whole = runs.join(contexts.where("n > 1").select("anchor", "context", F.lit(True).alias("again")), ["anchor", "context"], "left")
    found = (whole.where("settled or again").select("text_key", "start", (F.col("start") + F.col("width")).alias("stop"))
             .union(local.union(common).join(contexts.where("n = 1"), ["anchor", "context"])
                    .select("at.text_key", F.col("at.start") + F.col("skip"), F.col("at.start") + F.col("skip") + F.col("positions"))))
    return (found.distinct().groupBy("text_key")
            .agg(F.sort_array(F.collect_list(F.struct("start", (F.col("stop") - 1 + length).alias("end")))).alias("spans")))


def remove_repeats(docs: DataFrame, length: int = 400, as_text: bool = False, words: int | None = None) -> DataFrame:
    """Cut repeated passages out of every ``text``.

    A byte goes if it lies in a string of ``length`` bytes that also starts at another place of the input, in the same
    text or in another. All columns of ``docs`` stay; added (or replaced) are ``kept`` (the bytes that are left; with
    ``as_text`` a string without the characters that were cut in part), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes). Null counts as empty; copies of
    a text of at least ``length`` bytes lose everything; an empty table gives an empty result.

    With ``words``, passages of so many words count instead of ``length`` bytes, whatever white space parts the words.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "_key", "_spans")
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.where("text is not null").select(key.alias("text_key"), "text")
    if words:
        path = run_folder(docs.sparkSession, "repeated_words")
        texts.mapInArrow(_word_codes, "text_key long, text binary").write.parquet(f"{path}/codes")
        texts, length = docs.sparkSession.read.parquet(f"{path}/codes"), words * CODE
    spans = find_repeats(texts, length).select(F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    joined = docs.withColumn("_key", key).join(spans, "_key", "left").drop("_key")
    names, kinds = docs.columns, [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed, count = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("_spans"), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                parts, at, n = [], 0, 0
                if spans.is_valid:
                    fields = spans.values
                    starts, ends = fields.field("start").to_pylist(), fields.field("end").to_pylist()
                    if words:
                        starts, ends = _to_bytes(data, starts, ends)
                    for start, end in zip(starts, ends, strict=True):
                        if start > at or not n:
                            parts.append(data[at:start])
                            n += 1
                        at = max(at, end)
                parts.append(data[at:])
                left = b"".join(parts)
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                total.append(len(data))
                removed.append(len(data) - len(left))
                count.append(n)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                [*names, "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(cut, ", ".join([*kinds, f"kept {'string' if as_text else 'binary'}", "n_bytes long", "n_removed long", "n_spans long"]))
