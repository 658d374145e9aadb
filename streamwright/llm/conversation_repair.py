"""Repair conversations so that they read: perhaps a system turn, then user and assistant in turns.

Turns that are blank or repeat an earlier one are deleted; others may be kept, given another role or deleted, and empty turns may
be inserted. Of all ways that lead to a well-formed conversation, the cheapest is taken, found by a Viterbi search from the
last turn back to the first.

A conversation may be very long, so it is searched in pieces, all at once. A piece doesn't know the costs behind it and
starts from a speculative cost vector. After a few turns the start hardly matters: vectors then differ by a constant,
which changes no decision. Where they differ by more, a further pass runs the piece again from the costs that the
next one has found. With all costs settled, the edits are traced from the first turn on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from streamwright.operators.sequences import rank_within_groups
from streamwright.session import run_folder

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: What a turn costs that stays although its text breaks off.
BREAK_OFF = 1

#: What has been said so far: nothing, a system turn, or last a user's or an assistant's turn. For each, who may speak next.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}
#: Who speaks next if we may choose; a system turn is never made up.
_SPEAKER = {_START: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
#: Initials of neighbours that may follow each other.
_LEGAL = {"su", "ua", "au"}
_NAMES = {"u": "user", "a": "assistant"}
#: Costs to end the conversation well from each state.
_END = (0, 2 * INSERT, INSERT, 0)

_WHITE = " \t\n\x0b\x0c\r"


def _moves(role: str, broken: bool, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn that may stay: (name, cost, next state), by name."""
    after = _NEXT[state].get(role)
    extra = BREAK_OFF if broken else 0
    kept = [] if after is None else [("K", KEEP + extra, after)]
    return [("D", DELETE, state), *kept, ("R", REROLE + extra, _NEXT[state][_SPEAKER[state]])]


@lru_cache(maxsize=100_000)
def _costs_before(role: str, broken: bool, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state before a turn, given those after it."""
    costs = [min(cost + after[then] for _, cost, then in _moves(role, broken, state)) for state in _NEXT]
    for _ in _NEXT:
        costs = [min(costs[state], INSERT + costs[_NEXT[state][_SPEAKER[state]]]) for state in _NEXT]
    return tuple(costs)


@lru_cache(maxsize=100_000)
def _step_back(role: str, broken: bool, after: tuple[int, ...]) -> tuple[int, ...]:
    """The same, less the least of them."""
    costs = _costs_before(role, broken, after)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=100_000)
def _choose(role: str, broken: bool, after: tuple[int, ...], state: int) -> tuple[str, str, int, int]:
    """The cheapest edits up to and with a turn, first by name among equals: (edits, speakers, next state, cost)."""
    costs, edits, speakers, spent = _costs_before(role, broken, after), "", "", 0
    while True:
        ways = [(edit, cost, then) for edit, cost, then in _moves(role, broken, state) if cost + after[then] == costs[state]]
        then = _NEXT[state][_SPEAKER[state]]
        if INSERT + costs[then] == costs[state]:
            ways.append(("I", INSERT, then))
        edit, cost, then = min(ways)
        edits, spent = edits + edit, spent + cost
        if edit != "D":
            speakers += role if edit == "K" else _SPEAKER[state]
        state = then
        if edit != "I":
            return edits, speakers, state, spent


def _stays(turn: dict) -> bool:
    return turn["fault"] in ("", "truncated")


def _search(turns: list[dict], after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs after each turn of a piece, and before its first one at the end."""
    found = [after]
    for turn in reversed(turns):
        found.append(_step_back(turn["role"][:1], turn["fault"] == "truncated", found[-1]) if _stays(turn) else found[-1])
    return [*found[-2::-1], found[-1]]


def _costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs before each piece, from those after it."""
    for batch in batches:
        before = [list(_search(turns, tuple(after))[-1]) for turns, after in
                  zip(batch.column("turns").to_pylist(), batch.column("after").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("piece"), batch.column("after"),
                                          pa.array(before, pa.list_(pa.int32()))], ["conv", "piece", "after", "before"])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state that each piece ends in, for each that it may start in."""
    for batch in batches:
        ends = []
        for turns, after in zip(batch.column("turns").to_pylist(), batch.column("after").to_pylist(), strict=True):
            costs, states = _search(turns, tuple(after)), list(_NEXT)
            for turn, behind in zip(turns, costs, strict=False):
                if _stays(turn):
                    states = [_choose(turn["role"][:1], turn["fault"] == "truncated", behind, state)[2] for state in states]
            ends.append(states)
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("piece"), batch.column("after"),
                                          pa.array(ends, pa.list_(pa.int32()))], ["conv", "piece", "after", "ends"])


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state that each piece starts in; pieces come in order."""
    conv, state = None, _START
    for batch in batches:
        starts = []
        for this, ends in zip(batch.column("conv").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if this != conv:
                conv, state = this, _START
            starts.append(state)
            state = ends[state]
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("piece"), batch.column("after"), pa.array(starts, pa.int32())],
                                         ["conv", "piece", "after", "state"])


def _repair_piece(turns: list[dict], after: tuple[int, ...], state: int, last: bool) -> dict:
    audit, repaired, cost, faults = [], [], 0, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for turn, behind in zip(turns, _search(turns, after), strict=False):
        more = turn["copies"] - 1
        if _stays(turn):
            edits, speakers, state, spent = _choose(turn["role"][:1], turn["fault"] == "truncated", behind, state)
            made_up = edits.count("I")
            repaired += [{"role": _NAMES[s], "text": ""} for s in speakers[:made_up]]
            if edits[-1] != "D":
                repaired.append({"role": turn["role"] if edits[-1] == "K" else _NAMES[speakers[-1]], "text": turn["text"]})
        else:
            edits, spent = "D", DELETE
        audit.append(edits + "D" * more)
        cost += spent + DELETE * more
        if turn["fault"]:
            faults[turn["fault"]] += 1
        faults["blank" if turn["fault"] == "blank" else "duplicate"] += more
    while last and _END[state]:
        repaired.append({"role": _NAMES[_SPEAKER[state]], "text": ""})
        audit.append("I")
        cost, state = cost + INSERT, _NEXT[state][_SPEAKER[state]]
    roles, numbers = [turn["role"][:1] for turn in turns], [turn["turn"] for turn in turns if turn["turn"] is not None]
    return {**faults, "illegal": sum(turn["copies"] - 1 for turn in turns) + sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": "".join(audit), "repaired": repaired, "opens": roles[0], "closes": roles[-1],
            "least": min(numbers, default=None), "most": max(numbers, default=None), "numbers": len(set(numbers))}


def _repair(schema: pa.Schema):
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [{"conv": r["conv"], "piece": r["piece"], **_repair_piece(r["turns"], tuple(r["after"]), r["state"], r["last"])} for r in rows], schema)
    return repair


def _elements(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies and their first fault."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.struct("conv_id").alias("conv"), F.struct("turn").alias("at"), role.alias("role"), text.alias("text"),
                        F.sha2(F.concat(F.char_length(role), F.lit(" "), role, text), 256).alias("said"))
    copies = rows.groupBy("conv", "said", "at").agg(F.first("role").alias("role"), F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    # One row for each thing said, joined to the one turn that said it first, so that no key is hot.
    first = rows.groupBy("conv", "said").agg(F.min("at").alias("at")).withColumn("is_first", F.lit(True))
    rest = F.rtrim("text", F.lit(_WHITE))
    fault = (F.when(rest == "", "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    return copies.join(first, ["conv", "said", "at"], "left").select("conv", "at.turn", "role", "text", "copies", fault.alias("fault"))


def _in_pieces(turns: DataFrame, most: int) -> tuple[DataFrame, bool]:
    """Each conversation as rows of at most ``most`` turns, and whether any has several."""
    elements = _elements(turns)
    long = (turns.groupBy(F.struct("conv_id").alias("conv")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)).select("conv")
    several = not long.isEmpty()
    if several:
        ranked = rank_within_groups(elements.join(long, "conv", "left_semi"), ["conv"], ["turn", "role", "text"])
        elements = (elements.join(long, "conv", "left_anti").withColumn("piece", F.lit(0).cast("long"))
                    .unionByName(ranked.withColumn("piece", F.floor((F.col("_pos") - 1) / most).cast("long")).drop("_pos")))
    else:
        elements = elements.withColumn("piece", F.lit(0).cast("long"))
    gathered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copies", "fault")))
    return elements.groupBy("conv", "piece").agg(gathered.alias("turns")), several


def _vector(costs: tuple[int, ...]) -> Column:
    return F.array(*map(F.lit, costs))


def _settle(pieces: DataFrame, path: str) -> DataFrame:
    """For pieces of long conversations: the costs after each and the state that it starts in."""
    spark = pieces.sparkSession
    conv = f"conv {pieces.schema['conv'].dataType.simpleString()}, piece long, after array<int>"
    parts = pieces.join(pieces.where("piece > 0").select("conv").distinct(), "conv", "left_semi")
    parts.write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    # Where every turn is deleted anyway, costs pass through unchanged.
    searched = parts.where(F.exists("turns", lambda t: t["fault"].isin("", "truncated")))
    stale, step = searched.withColumn("after", _vector(_END)), 0
    settled = None
    while True:
        fresh = stale.mapInArrow(_costs, f"{conv}, before array<int>")
        (fresh if settled is None else settled.unionByName(fresh)).write.parquet(f"{path}/costs/{step}")
        found = spark.read.parquet(f"{path}/costs/{step}")
        behind = F.lead("before").over(Window.partitionBy("conv").orderBy("piece"))
        found = found.withColumn("known", F.coalesce(behind, _vector(_END)))
        wrong = found.where("known <> after")
        if wrong.isEmpty():
            break
        settled = found.where("known = after").drop("known")
        stale, step = searched.join(wrong.select("conv", "piece", F.col("known").alias("after")), ["conv", "piece"]), step + 1
    traced = parts.join(found.select("conv", "piece", "after"), ["conv", "piece"], "left").withColumn("after", F.coalesce("after", _vector(_END)))
    return (traced.mapInArrow(_ends, f"{conv}, ends array<int>").repartition("conv").sortWithinPartitions("conv", "piece")
            .mapInArrow(_starts, f"{conv}, state int"))


def repair_conversations(turns: DataFrame, piece_turns: int = 4096) -> DataFrame:
    """Find the cheapest repair of every conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's turns are taken by ``turn`` (null first), then role and text; a null role or
    text counts as empty. Returns one row for each ``piece`` (from 0) of at most ``piece_turns`` different turns of a conversation:

    * ``audit``: the edits in order, ``K`` keep, ``R`` give another role, ``D`` delete, ``I`` insert; of equally cheap repairs the one whose audit comes first;
    * ``repaired``: the resulting turns (``role``, ``text``) and ``cost``;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault, and ``illegal``: neighbours that may not follow each other;
    * ``opens``, ``closes``, ``least``, ``most``, ``numbers``: first and last role's initial, and range and count of the turn numbers.

    Repeated rows are duplicates. Other columns are ignored. An empty table gives an empty result.
    """
    path = run_folder(turns.sparkSession, "conversation_repair")
    pieces, several = _in_pieces(turns, piece_turns)
    if several:
        pieces.write.parquet(f"{path}/pieces")
        pieces = turns.sparkSession.read.parquet(f"{path}/pieces")
        final = F.row_number().over(Window.partitionBy("conv").orderBy(F.desc("piece"))) == 1
        known = _settle(pieces, path).withColumn("last", final)
        pieces = (pieces.join(known, ["conv", "piece"], "left")
                  .select("conv", "piece", "turns", F.coalesce("after", _vector(_END)).alias("after"),
                          F.coalesce("state", F.lit(_START)).alias("state"), F.coalesce("last", F.lit(True)).alias("last")))
    else:
        pieces = pieces.select("*", _vector(_END).alias("after"), F.lit(_START).alias("state"), F.lit(True).alias("last"))
    number = turns.schema["turn"].dataType.simpleString()
    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = (f"conv struct<conv_id: {kind}>, piece long, audit string, repaired array<struct<role: string, text: string>>, cost long, "
               f"blank long, duplicate long, truncated long, illegal long, opens string, closes string, least {number}, most {number}, numbers long")
    schema = to_arrow_schema(turns.sparkSession.createDataFrame([], columns).schema)
    return pieces.mapInArrow(_repair(schema), columns).select("conv.conv_id", *schema.names[1:])


def summarise_repairs(pieces: DataFrame) -> DataFrame:
    """One row per conversation from the pieces of :func:`repair_conversations`.

    Returns ``conv_id``, ``gaps`` (turn numbers left out between the least and the greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost`` and the whole ``audit``.
    """
    part = F.struct("piece", "audit", "opens", "closes", "least", "most")
    found = pieces.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost", "numbers")],
        F.min("least").alias("least"), F.max("most").alias("most"), F.sort_array(F.collect_list(part)).alias("parts"))
    # Neighbours and turn numbers that two pieces share.
    pairs = F.expr("transform(slice(parts, 2, size(parts)), (p, i) -> struct(parts[i] AS one, p AS other))")
    illegal = F.size(F.filter("pairs", lambda p: ~F.concat(p["one"]["closes"], p["other"]["opens"]).isin(*_LEGAL)))
    shared = F.size(F.filter("pairs", lambda p: p["one"]["most"] == p["other"]["least"]))
    gaps = F.coalesce(F.col("most") - F.col("least") + 1 - F.col("numbers") + shared, F.lit(0)).cast("long")
    return found.withColumn("pairs", pairs).select(
        "conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", (F.col("illegal") + illegal).alias("illegal"), "cost",
        F.array_join("parts.audit", "").alias("audit"))
