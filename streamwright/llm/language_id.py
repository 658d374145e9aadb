"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: n-grams of one to three letters are hashed into this many buckets.
BUCKETS = 1 << 14
#: Characters that one numpy step works on.
STEP_CHARS = 1 << 17
UNKNOWN = "und"

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_steps(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed n-grams of texts: (first text, text of each n-gram counted from it, bucket of each).

    Texts are lower-cased, every run of other characters than letters acts as one word edge, and an
    n-gram ends in a letter. Works through the texts in steps of bounded size.
    """
    is_letter = _letters()
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end] or "") < STEP_CHARS):
            size += len(texts[end] or "") + 2
            end += 1
        lowered = [f"  {(t or '').lower()}" for t in texts[start:end]]
        chars = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
        owner = np.repeat(np.arange(end - start), [len(t) for t in lowered])
        letter = is_letter[chars]
        edge_run = ~letter
        edge_run[1:] &= ~letter[:-1]
        edge_run[0] = False
        kept = ~edge_run
        kept[np.flatnonzero(np.diff(owner, prepend=-1))] = True  # each text starts at an edge
        chars, owner, letter = np.where(letter, chars, 0)[kept], owner[kept], letter[kept]
        grams, owners = [], []
        rolled = np.zeros(len(chars), np.uint32)
        for n in range(3):
            shifted = np.zeros(len(chars), np.uint32)
            shifted[n:] = chars[:len(chars) - n]
            same = np.zeros(len(chars), bool)
            same[n:] = owner[n:] == owner[:len(owner) - n]
            rolled = (rolled ^ (shifted + np.uint32(n + 1))) * _MULTIPLIERS[n]
            use = letter & same
            grams.append((rolled[use] >> np.uint32(32 - 14)).astype(np.int64))
            owners.append(owner[use])
        yield start, np.concatenate(owners), np.concatenate(grams)
        start = end


@dataclass
class LanguageModel:
    """Languages and, per n-gram bucket, the log-probability in each of them."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language and its posterior probability for each text; ``und`` without letters."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        for start, owner, grams in ngram_steps(texts):
            if not len(grams):
                continue
            count = int(owner.max()) + 1
            total = np.stack([np.bincount(owner, column[grams], count) for column in self.log_likelihood.T], 1)
            found = np.flatnonzero(np.bincount(owner, minlength=count))
            total = total[found] + self.log_prior
            best = total.argmax(1)
            chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            for i, b, p in zip(found, best, chance, strict=True):
                names[start + i], scores[start + i] = self.languages[b], p
        return names, scores


def train_language_model(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count n-grams per language over every row of ``labelled`` (``text``, ``lang``) with a text and a language.

    Tasks add up their own counts first, so the driver receives one number per language and
    bucket, whatever the size of the table. Without labelled rows the model knows no language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            names, code = np.unique(np.array(langs, object).astype(str), return_inverse=True)
            for name, rows in zip(names, np.bincount(code), strict=True):
                counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))[BUCKETS] += rows
            for start, owner, grams in ngram_steps(texts):
                flat = np.bincount(code[start + owner] * BUCKETS + grams, minlength=len(names) * BUCKETS)
                for i, name in enumerate(names):
                    counts[name][:BUCKETS] += flat[i * BUCKETS:(i + 1) * BUCKETS]
        for name, row in counts.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bucket": used.astype(np.int32),
                                              "n": row[used]})

    rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[rows["bucket"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    seen = table[:BUCKETS] + smoothing
    return LanguageModel(languages, np.log(table[BUCKETS] / max(1.0, table[BUCKETS].sum())),
                         np.log(seen / seen.sum(0)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged from the whole ``text`` alone.

    Columns of ``docs`` with these names are replaced. Null texts and texts without a letter give
    ``und`` and 0; equal likelihoods give the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x BUCKETS numbers
    docs = docs.drop("lang_pred", "score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        "lang_pred string, score double"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)
