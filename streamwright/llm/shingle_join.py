"""Near-duplicate documents: a Jaccard join on word shingles.

Documents whose shingle sets could be similar meet in *tiles*. A tile holds the sets that agree in a few min-hashes
and have about the same size. Inside a tile, a bitmap of hashed shingles per set bounds the overlap from above, and
only pairs that pass are compared exactly, by intersecting their sorted shingles.

Links are only needed to tell groups apart. So a first round compares each set with the most central one of its tiles,
which settles most of a large family of near copies, and a second one compares the pairs of a tile that the first
has left in different groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamwright.llm.byte_hash import StretchHash, mix, text_steps
from streamwright.llm.components import connected_components
from streamwright.session import run_folder

#: Tiles per set and min-hashes that the sets of a tile share. Two sets of similarity 0.75 miss each other in every
#: tile with a chance of (1 - 0.75**4)**32, or 5 in a million; closer ones much more rarely.
TILES, MIN_HASHES = 32, 4
#: 64-bit words in a set's bitmap.
BITMAP_WORDS = 16

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct ``words``-word shingles of each text, as sorted 64-bit hashes.

    Only A-Z are lower-cased; words are split at ASCII white space. A text of fewer words is one shingle.
    """
    weights = np.random.default_rng(7).integers(1, 1 << 62, words, np.uint64) * np.uint64(2) + np.uint64(1)
    for _, _, data, offsets in text_steps(column):
        inside = ~_SPACES[data]
        fresh = np.zeros(len(data) + 1, bool)
        fresh[offsets] = True
        starts = np.flatnonzero(inside & (fresh[:-1] | ~np.concatenate([[False], inside[:-1]])))
        ends = np.flatnonzero(inside & (fresh[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
        word = StretchHash(_LOWER[data], 5).of(starts, ends)
        first = np.searchsorted(starts, offsets)
        rolled = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for k in range(words):
            rolled += word[k:k + len(rolled)] * weights[k]
        rolled = mix(rolled)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                yield mix((word[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)


def _describe(words: int):
    """For each text: size and digest of its set, its tiles and its bitmap."""
    rng = np.random.default_rng(11)
    masks = rng.integers(0, 1 << 63, TILES * MIN_HASHES, np.uint64)
    factors = rng.integers(1, 1 << 62, TILES * MIN_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                sets = list(shingle_sets(rows.column("text"), words))
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                tiles = np.zeros((len(sets), TILES), np.uint64)
                bitmaps = np.zeros((len(sets), BITMAP_WORDS * 64), bool)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    begin = np.cumsum(sizes[full]) - sizes[full]
                    for k, (mask, factor) in enumerate(zip(masks, factors, strict=True)):
                        least = np.minimum.reduceat((flat ^ mask) * factor, begin)
                        tiles[full, k // MIN_HASHES] += least * np.uint64(2 * (k % MIN_HASHES) + 1)
                    tiles = mix(tiles + np.arange(TILES, dtype=np.uint64))
                    bitmaps[np.repeat(full, sizes[full]), (flat % np.uint64(BITMAP_WORDS * 64)).astype(np.int64)] = True
                packed = np.packbits(bitmaps, axis=1).view(np.int64)
                digest = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "big", signed=True) if len(s) else None
                          for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array(sizes, pa.int64()), pa.array(digest, pa.int64()), pa.array(bitmaps.sum(1)),
                     _lists(tiles.view(np.int64)), _lists(packed)],
                    ["doc_id", "text_key", "n_shingles", "set_key", "n_bits", "tiles", "bitmap"])
    return describe


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _shingles(words: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("set_key"), pa.array([s.tobytes() for s in shingle_sets(rows.column("text"), words)], pa.binary())],
                    ["set_key", "shingles"])
    return shingles


def _similar(percent: int):
    """Pairs whose sorted shingles overlap enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    keep.append(i)
            rows = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("a").take(rows), batch.column("b").take(rows)], ["a", "b"])
    return similar


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether sizes and bitmaps leave room for enough overlap.

    A bit that only one set has stands for at least one shingle that the other lacks.
    """
    n, m = F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")
    common = reduce(lambda p, q: p + q, (
        F.bit_count(F.col(f"{one}.bitmap")[i].bitwiseAND(F.col(f"{other}.bitmap")[i])) for i in range(BITMAP_WORDS)))
    overlap = common + F.least(n - F.col(f"{one}.n_bits"), m - F.col(f"{other}.n_bits"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * overlap >= percent * (n + m))


def _meet_first(one: str, other: str) -> Column:
    """Whether the tile at hand is the first that both sets are in, so that a pair of sets is looked at once."""
    shared = F.zip_with(f"{one}.marks", f"{other}.marks", lambda x, y: F.when(x == y, x))
    return F.get(F.filter(shared, lambda mark: mark.isNotNull()), F.lit(0)) == _mark(F.col("tile"))


def _mark(tile: Column) -> Column:
    """The upper half of a tile's number, which tells a set's tiles apart well enough."""
    return F.shiftright(tile, 32).cast("int")


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links) and
    ``text_key`` (a hash of the text) for every row. Texts with equal sets are linked; texts without words, and null ones, link with nothing. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "shingle_join")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts.mapInArrow(_describe(words), f"doc_id {kind}, text_key long, n_shingles long, set_key long, n_bits long, "
                                       "tiles array<long>, bitmap array<long>").write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")

    placed = (sets.where("set_key is not null").groupBy("set_key")
              .agg(F.first("tiles").alias("tiles"), F.first("n_shingles").alias("n"))
              .select("set_key", F.explode("tiles").alias("tile"),
                      F.floor(F.log(F.col("n")) / F.log(F.lit(100 / percent))).cast("int").alias("size_band")))
    crowded = placed.groupBy("tile").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    placed.join(crowded, "tile").select("tile", "size_band", "set_key", "sets").write.parquet(f"{path}/tiles")
    tiles = spark.read.parquet(f"{path}/tiles")

    one_each = sets.join(tiles.select("set_key").distinct(), "set_key").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("doc"), F.first("n_shingles").alias("n_shingles"),
        F.first("n_bits").alias("n_bits"), F.first("bitmap").alias("bitmap"), F.first(F.transform("tiles", _mark)).alias("marks"))
    one_each.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    wanted = members.select("set_key", F.col("doc.doc_id").alias("_id"), F.col("doc.text_key").alias("text_key"))
    (texts.join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("_id"))).select("set_key", "text")
     .mapInArrow(_shingles(words), "set_key long, shingles binary").write.parquet(f"{path}/shingles"))
    shingles = spark.read.parquet(f"{path}/shingles")

    def verify(pairs: DataFrame, name: str) -> DataFrame:
        (pairs.join(shingles.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a")
         .join(shingles.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b")
         .select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long").write.parquet(f"{path}/{name}"))
        return spark.read.parquet(f"{path}/{name}")

    # The more sets a set meets, the fewer changes set it apart from its family.
    central = tiles.groupBy("set_key").agg(F.sum("sets").alias("met"))
    heads = (tiles.join(central, "set_key").groupBy("tile", "size_band")
             .agg(F.max(F.struct("met", F.col("set_key").alias("b"))).alias("head")))
    first = (tiles.join(heads, ["tile", "size_band"]).groupBy("set_key").agg(F.max("head").alias("head"))
             .select(F.col("set_key").alias("a"), F.col("head.b").alias("b")).where("a <> b")
             .join(members.alias("l"), F.col("a") == F.col("l.set_key")).join(members.alias("r"), F.col("b") == F.col("r.set_key"))
             .where(_may_link("l", "r", percent)).select("a", "b"))
    links = verify(first, "first_links")

    groups = connected_components(links)
    grouped = (members.join(groups, F.col("set_key") == F.col("node"), "left")
               .select("set_key", "n_shingles", "n_bits", "bitmap", "marks", F.coalesce("component", "set_key").alias("group")))
    labelled = tiles.select("tile", "size_band", "set_key").join(grouped, "set_key")
    labelled.write.parquet(f"{path}/labelled")
    labelled = spark.read.parquet(f"{path}/labelled")
    main = (labelled.groupBy("tile", "group").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("tile").agg(F.max(F.struct("n", "group")).alias("m"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
            .select("tile", F.col("m.group").alias("main")))
    outside = labelled.join(main, "tile").where(F.col("group") != F.col("main"))
    # Every pair of different groups has a side outside the tile's main group; if both are, the lesser one looks for the other.
    second = (outside.alias("o").join(labelled.alias("i"), "tile")
              .where((F.col("o.group") != F.col("i.group")) & ((F.col("i.group") == F.col("o.main")) | (F.col("o.set_key") < F.col("i.set_key")))
                     & (F.abs(F.col("o.size_band") - F.col("i.size_band")) <= 1)
                     & _may_link("o", "i", percent) & _meet_first("o", "i"))
              .select(F.greatest("o.set_key", "i.set_key").alias("a"), F.least("o.set_key", "i.set_key").alias("b")).distinct())
    groups = connected_components(links.union(verify(second, "second_links")))

    named = (sets.select("doc_id", "n_shingles", "set_key", "text_key").join(groups, F.col("set_key") == F.col("node"), "left")
             .withColumn("group", F.coalesce("component", "set_key")))
    smallest = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One document of each group of :func:`group_near_duplicates`, the one with the smallest ``doc_id``.

    Documents that link with nothing all stay. Rows that repeat both id and text are told apart by nothing and share
    one fate, so exact copies should be dropped first.
    """
    path = run_folder(docs.sparkSession, "near_duplicates")
    group_near_duplicates(docs, words, percent).write.parquet(path)
    groups = docs.sparkSession.read.parquet(path)  # read twice below
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.count(F.lit(1)).alias("n"))
    dropped = (groups.join(first.where("n > 1"), "component_id").where("n_shingles > 0")
               .where(~F.struct("doc_id", "text_key").eqNullSafe(F.col("first"))).select("doc_id", "text_key").distinct())
    return (docs.alias("d").join(dropped.alias("x"), F.col("d.doc_id").eqNullSafe(F.col("x.doc_id"))
                                 & (F.xxhash64("d.text") == F.col("x.text_key")), "left_anti"))
