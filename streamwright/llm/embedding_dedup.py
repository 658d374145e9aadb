"""Near-duplicate embeddings by sorted projection passes.

A pass gives each vector the signs of its projections on random directions, sorts the vectors of a
label by those bits, and compares neighbours. Near vectors share leading bits, so they come to stand close
together in some pass. The passes carry rounded vectors and unite whatever may be near. Inside each united
group every pair is then compared in full precision, which settles links, their number and components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwright.llm.components import connected_components
from streamwright.session import run_folder

#: Neighbours on each side that a vector is compared with in a pass.
WINDOW = 1024
#: Chance that the passes miss a single pair whose cosine is just the threshold.
MISS = 1e-3
#: Vectors of a group that one task compares with as many others.
BLOCK = 2048
#: Vectors of a label, pairs made from them, and passes by which crowding is measured.
SAMPLE, PROBES, TRIALS = 20_000, 400, 128


def passes_needed(vectors: int, threshold: float, window: int = WINDOW) -> int:
    """Passes after which a pair at the threshold has stood within a window, but for the chance MISS.

    Two vectors are neighbours if the bits that cut ``vectors`` into runs of ``window`` agree.
    """
    bits = max(1.0, math.log2(max(1, vectors) / max(1, window)))
    return math.ceil(math.log(MISS) / math.log(1 - (1 - math.acos(threshold) / math.pi) ** bits))


def passes_in_crowd(units: np.ndarray, vectors: int, threshold: float, window: int) -> int:
    """Passes that find pairs at the threshold, but for the chance MISS, among ``vectors`` spread like the sample ``units``.

    Vectors that resemble each other share many sign bits, so more than a window of them may stand between a near pair.
    Each probe is a sampled vector with a made partner at the threshold; trial passes count the unrelated
    vectors between the two. A sample too thin for the window is extrapolated by how the hits fall when the window halves.
    """
    rng = np.random.default_rng(len(units))
    dim = units.shape[1]
    one = units[rng.permutation(len(units))[:PROBES]]
    aside = rng.standard_normal(one.shape)
    aside -= (aside * one).sum(1, keepdims=True) * one
    other = threshold * one + math.sqrt(1 - threshold ** 2) * aside / np.maximum(np.sqrt((aside ** 2).sum(1, keepdims=True)), 1e-12)
    unrelated = one @ units.T < threshold
    room = window * len(units) / vectors
    least = max(room, 8.0)
    hits, wider = np.zeros(len(one)), 0
    for _ in range(TRIALS):
        directions, powers = rng.standard_normal((dim, 63)), 1 << np.arange(63, dtype=np.int64)[::-1]
        codes, a, b = ((x @ directions > 0) @ powers for x in (units, one, other))
        order = np.argsort(codes)
        low, high = np.searchsorted(codes[order], np.minimum(a, b), "right"), np.searchsorted(codes[order], np.maximum(a, b), "left")
        between = np.array([np.count_nonzero(u[order[i:j]]) for u, i, j in zip(unrelated, low, high, strict=True)])
        hits += between < least
        wider += np.count_nonzero(between < 2 * least)
    fall = min(1.0, hits.sum() / max(1, wider)) ** math.log2(least / room)
    missed = np.log1p(-np.minimum((hits + 0.5) / (TRIALS + 1) * fall, 1 - 1e-9))
    passes = 1
    while np.exp(passes * missed).mean() > MISS:
        passes += 1 + passes // 20
    return passes


def _unit_vectors(batch: pa.RecordBatch) -> list[np.ndarray | None]:
    """Vectors of length 1 in double precision; None for those that link with nothing."""
    out: list[np.ndarray | None] = []
    for label, value in zip(batch.column("label"), batch.column("embedding"), strict=True):
        vector = None
        if label.is_valid and value.is_valid and len(value) and not value.values.null_count:
            vector = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            peak = np.abs(vector).max()
            if not np.isfinite(peak) or peak == 0:
                vector = None
            else:
                vector = vector / peak
                vector /= math.sqrt(vector @ vector)
        out.append(vector)
    return out


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label and length of the vectors that can link."""
    for batch in batches:
        vectors = _unit_vectors(batch)
        rows = pa.array([i for i, v in enumerate(vectors) if v is not None], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").take(rows), pa.array([len(v) for v in vectors if v is not None], pa.int32())], ["label", "dim"])


def _measure(threshold: float, window: int):
    """Passes that a label needs, from a sample of its vectors."""
    def measure(sample: pa.Table) -> pa.Table:
        found = [v for batch in sample.to_batches() for v in _unit_vectors(batch)]
        dims = {len(v): 0 for v in found if v is not None}
        for dim in dims:
            units = np.array([v for v in found if v is not None and len(v) == dim])
            total = round(sample["total"][0].as_py() * len(units) / len(found))
            dims[dim] = passes_in_crowd(units, total, threshold, window) if total > window else 0
        return pa.table({"label": sample["label"][:1], "passes": pa.array([max(dims.values(), default=0)], pa.int32())})
    return measure


def _project(seed: int):
    """Each usable vector once for each of its label's ``passes``, with its sign bits and its components rounded to signed bytes."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unit_vectors(batch)
            for dim in sorted({len(v) for v in vectors if v is not None}):
                at = [i for i, v in enumerate(vectors) if v is not None and len(v) == dim]
                units, rows = np.array([vectors[i] for i in at]), pa.array(at, pa.int64())
                rounded = np.rint(units / np.abs(units).max(1, keepdims=True) * 127).astype(np.int8)
                columns = [batch.column("row").take(rows), batch.column("label").take(rows), pa.array([dim] * len(at), pa.int32()),
                           pa.array([r.tobytes() for r in rounded], pa.binary())]
                passes = batch.column("passes").take(rows).to_numpy()
                for k in range(passes.max()):
                    directions = np.random.default_rng((seed, k, dim)).standard_normal((dim, 63))
                    bits = (units @ directions > 0) @ (1 << np.arange(63, dtype=np.int64)[::-1])
                    turn = pa.RecordBatch.from_arrays([*columns, pa.array([k] * len(at), pa.int32()), pa.array(bits, pa.int64())],
                                                      ["row", "label", "dim", "rounded", "turn", "code"])
                    yield turn if passes.min() > k else turn.filter(pa.array(passes > k))
    return project


def _roots(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a matrix of links, the first row it is connected with (columns without any: the row count)."""
    none = len(near)
    left = np.arange(none)
    while True:
        right = np.where(near, left[:, None], none).min(0, initial=none)
        lower = np.minimum(left, np.where(near, right, none).min(1, initial=none))
        lower = lower[lower]
        if (lower == left).all():
            return left, right
        left = lower


def _forest(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the ids ``left`` and ``right`` as the matrix ``near`` does, at most one for each id."""
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    left, right = left[rows], right[columns]
    up, down = _roots(near[np.ix_(rows, columns)])
    a, b = np.concatenate([left, right]), np.concatenate([left[up], left[down]])
    return a[a != b], b[a != b]


def _may_link(threshold: float):
    """Unite neighbours whose rounded vectors leave it open, or sure, that they are near."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            tail = rows.tail(WINDOW)
            for (_, _, dim), part in rows.groupby(["turn", "label", "dim"], sort=False):
                ids = part["row"].to_numpy()
                vectors = np.frombuffer(b"".join(part["rounded"]), np.int8).reshape(-1, dim).astype(np.float64)
                length = np.sqrt((vectors ** 2).sum(1))
                vectors /= length[:, None]
                # Each component is off by half a step at most, which turns a vector by no more than this angle.
                turned = np.arcsin(np.minimum(1, math.sqrt(dim) / 2 / length))
                for at in range(0, len(part), WINDOW):
                    one, two = slice(at, at + WINDOW), slice(at, at + 2 * WINDOW)
                    angle = math.acos(threshold) + turned[one].max() + turned[two].max() + 1e-9
                    near = vectors[one] @ vectors[two].T >= math.cos(min(math.pi, angle))
                    np.fill_diagonal(near, False)
                    a, b = _forest(near, ids[one], ids[two])
                    yield pd.DataFrame({"a": a, "b": b})
    return link


def _compare(threshold: float):
    """Links between two blocks of a group: how many each vector has, and one that connects it."""
    def compare(batch: pa.Table) -> pa.Table:
        units = np.array(_unit_vectors(batch.combine_chunks().to_batches()[0]))
        ids, left = batch["row"].to_numpy(), batch["left"].to_numpy()
        same = left.all()
        one, two = (ids, ids) if same else (ids[left], ids[~left])
        near = (units @ units.T if same else units[left] @ units[~left].T) >= threshold
        if same:
            np.fill_diagonal(near, False)
        a, b = _forest(near, one, two)
        n = near.sum(1) if same else np.concatenate([near.sum(1), near.sum(0)])
        counted = one if same else np.concatenate([one, two])
        return pa.table({"a": pa.array(np.concatenate([counted, a]), pa.int64()), "b": pa.array(np.concatenate([counted, b]), pa.int64()),
                         "n": pa.array(np.concatenate([n, np.zeros(len(a), np.int64)]), pa.int64())})
    return compare


def link_near_vectors(vectors: DataFrame, threshold: float = 0.93, seed: int = 0) -> DataFrame:
    """Group near-duplicate ``embedding`` vectors that carry the same ``label``.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of at least ``threshold``), ``component_id`` (smallest
    ``vec_id`` reachable by links) and ``kept`` for every row. Vectors without a label, of other lengths, null, zero or
    with null or non-finite components link with nothing. Repeated rows are vectors of their own and link
    with each other; a null ``vec_id`` is smaller than none. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    path = run_folder(spark, "embedding_dedup")
    (vectors.select("vec_id", "label", "embedding", F.monotonically_increasing_id().alias("row"))
     .write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")
    label = rows.schema["label"].dataType.simpleString()

    counts = (rows.select("label", "embedding").mapInArrow(_usable, f"label {label}, dim int").groupBy("label", "dim").count()
              .agg(F.max("count"), F.sum("count")).first())
    largest, usable = counts[0] or 0, counts[1] or 0
    # A task's share of the sorted rows bounds the window too.
    window = min(WINDOW, usable // int(spark.conf.get("spark.sql.shuffle.partitions")))
    passes = F.lit(passes_needed(largest, threshold, window))
    turns = rows.select("row", "label", "embedding")
    if largest > window > 0:
        totals = rows.groupBy("label").agg(F.count(F.lit(1)).alias("total")).where(F.col("total") > window)
        crowds = (rows.select("label", "embedding").join(totals, "label").where(F.rand(seed) * F.col("total") < SAMPLE)
                  .groupBy("label").applyInArrow(_measure(threshold, window), f"label {label}, passes int"))
        crowds.write.parquet(f"{path}/crowds")
        turns = turns.join(spark.read.parquet(f"{path}/crowds"), "label", "left")
        passes = F.greatest(passes, "passes")
    sorted_by = ["turn", "label", "dim", "code", "row"]
    (turns.withColumn("passes", passes)
     .mapInArrow(_project(seed),
                 f"row long, label {label}, dim int, rounded binary, turn int, code long")
     .repartitionByRange(*sorted_by).sortWithinPartitions(*sorted_by)
     .mapInPandas(_may_link(threshold), "a long, b long").distinct().write.parquet(f"{path}/candidates"))
    groups = connected_components(spark.read.parquet(f"{path}/candidates")).withColumnRenamed("node", "row")

    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = (groups.join(sizes, "component").join(rows.select("row", "label", "embedding"), "row")
              .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")))
    tiles = placed.select("component", "row", "label", "embedding", "block",
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    (tiles.select("component", "row", "label", "embedding", F.least("block", "other").alias("i"),
                  F.greatest("block", "other").alias("j"), (F.col("block") <= F.col("other")).alias("left"))
     .groupBy("component", "i", "j").applyInArrow(_compare(threshold), "a long, b long, n long").write.parquet(f"{path}/links"))
    links = spark.read.parquet(f"{path}/links")
    counted = links.groupBy(F.col("a").alias("row")).agg(F.sum("n").alias("n_links"))
    linked = connected_components(links).withColumnRenamed("node", "row")
    smallest = (linked.join(rows.select("row", "vec_id"), "row").groupBy("component")
                .agg(F.min("vec_id").alias("component_id")))
    return (rows.select("row", "vec_id").join(counted, "row", "left")
            .join(linked.join(smallest, "component").select("row", "component_id"), "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
