"""All conversations in here are made up for the tests."""

import heapq
import random
from collections import defaultdict

import pytest

from streamwright.llm.conversation_repair import repair_conversations, summarise_repairs

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit), repaired turns: by trying repairs from the cheapest on."""
    turns = sorted(((t, r or "", x or "") for _, t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        rest = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("b" if not rest else "d" if (role, text) in seen else "" if rest[-1] in ".!?" else "t")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    counts = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, "bdt"),
              sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])))
    open_, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, said = heapq.heappop(open_)
        if i == len(turns) and state in (0, 3):
            return (*counts, cost, audit), list(said)
        if (i, state) in done:
            continue
        done.add((i, state))
        for s in NEXT[state].keys() & NAMES.keys():
            heapq.heappush(open_, (cost + 2, audit + "I", i, NEXT[state][s], (*said, (NAMES[s], ""))))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(open_, (cost + 3, audit + "D", i + 1, state, said))
            if faults[i] not in ("b", "d"):
                extra = faults[i] == "t"
                if role[:1] in NEXT[state]:
                    heapq.heappush(open_, (cost + extra, audit + "K", i + 1, NEXT[state][role[:1]], (*said, (role, text))))
                for s in NEXT[state].keys() & NAMES.keys():
                    heapq.heappush(open_, (cost + 2 + extra, audit + "R", i + 1, NEXT[state][s], (*said, (NAMES[s], text))))


def made_up_turns(seed):
    rng, rows = random.Random(seed), []
    for conv in range(60):
        roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "tool", None], ["tool"]])
        texts = rng.choice([["a.", "b!", "c", " ", "d? ", None], [f"{i}." for i in range(500)], ["same."]])
        rows += [(conv if conv else None, rng.choice([i, i, i, None, i // 3]), rng.choice(roles), rng.choice(texts)) for i in range(rng.choice([1, 5, 40]))]
    return rows


@pytest.mark.parametrize("piece_turns", [4096, 3])
def test_repairs_are_the_cheapest(spark, piece_turns):
    rows = made_up_turns(piece_turns)
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS + ", audit string, piece int")
    pieces = repair_conversations(turns, piece_turns).persist()
    said, wanted = defaultdict(list), defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda p: p.piece):
        said[piece.conv_id] += [tuple(t) for t in piece.repaired]
    for row in rows:
        wanted[row[0]].append(row)
    found = summarise_repairs(pieces).collect()
    pieces.unpersist()
    assert len(found) == len(wanted)
    for row in found:
        assert (tuple(row)[1:], said[row.conv_id]) == cheapest(wanted[row.conv_id])


def test_very_long_text_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a " * 1_000_000)], TURNS)
    assert [r.audit for r in repair_conversations(turns).collect()] == ["D"]
    assert summarise_repairs(repair_conversations(turns.limit(0))).count() == 0
