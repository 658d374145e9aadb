import random

import numpy as np
import pytest

from streamwright.llm.periodic_runs import collapse_periodic_runs, lyndon_groups, periodic_runs


def every_run(words, min_length=6, min_exponent=4):
    found = set()
    for q in range(1, len(words) // min_exponent + 1):
        for start in range(len(words) - q):
            if words[start] != words[start + q] or start and words[start - 1] == words[start + q - 1]:
                continue
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            shorter = any(all(words[k] == words[k + p] for k in range(start, end - p)) for p in range(1, q))
            if end - start >= max(min_length, min_exponent * q) and not shorter:
                found.add((start, end - start, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    letters = rng.randint(1, 4)
    block = [rng.randrange(letters) for _ in range(rng.randint(1, 6))]
    around = [[rng.randrange(letters) for _ in range(rng.randint(0, 6))] for _ in range(2)]
    return (around[0] + block * rng.randint(1, 7) + around[1]) * rng.choice([1, 1, 3, 5])


def test_lyndon_sequences_are_the_longest():
    rng = random.Random(1)
    for _ in range(300):
        words = made_up_words(rng)[:40]
        longest = [max(n for n in range(1, len(words) - i + 1) if all(words[i:i + n] < words[i + k:i + n] for k in range(1, n)))
                   for i in range(len(words))]
        assert lyndon_groups(words)[1] == longest


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(500):
        words = made_up_words(rng)
        assert periodic_runs(np.array(words, np.uint64), 6, 4) == every_run(words)


def test_texts_keep_one_period(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a\ta  a\na a ", "é ü é ü é ü é ü é", "no run in here at all", "b " * 50_000,
             *[" ".join(map(str, made_up_words(rng))) for _ in range(200)]]
    rows = [(i, text, "x", [1]) for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs array<int>")
    found = collapse_periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else every_run(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_periodic_runs(docs, min_exponent=2)
