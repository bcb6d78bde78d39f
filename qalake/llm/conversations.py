"""Repair of damaged conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn. ``plan_repairs`` finds the cheapest edits that make each conversation sound,
``repaired_turns`` carries them out, and ``repair_report`` lists faults, cost and edits.

The weight of a way to repair is one integer: its high digits hold the cost, its low digits
the letters of the edits, one fixed field for each turn with zeros at its end. The smallest
integer is thus the cheapest repair and, among equals, the one whose letters come first.

Of turns with the same number, those come first whose role, then text, is smaller. Turns
without a number come before all others. Null roles and texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.llm.batches import for_texts, map_rows
from qalake.session import RunFolder

WHITE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}

#: What has been said so far -> the role that may follow -> what has been said then.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
SOUND = (START, ASSISTANT)

#: Turns whose letters one integer holds; longer conversations are weighed in such parts.
PART = 64
FIELD = 24  # bits for the letters of a turn: two inserted turns and the turn's own edit
TOP = PART * FIELD + 8


@dataclass(frozen=True)
class Costs:
    """What each edit costs. ``truncated`` is added for truncated turns that stay."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _inserts(state: int) -> list[tuple[int, int]]:
    """States that inserted turns lead to, and how many turns that takes."""
    found = [(state, 0)]
    while True:
        after = next(iter({r: q for r, q in FOLLOWS[found[-1][0]].items() if r != "s"}.values()))
        if after in [q for q, _ in found]:
            return found
        found.append((after, len(found)))


@lru_cache(maxsize=None)
def _edges(initial: str, fault: str | None, place: int, costs: Costs) -> list[tuple[int, int, int]]:
    """Ways to deal with a turn: state before, state after, weight. ``place`` is the turn's
    place in its part. A turn ``end`` allows inserts only."""
    best: dict[tuple[int, int], tuple[int, bytes]] = {}
    for before in FOLLOWS:
        for state, n in _inserts(before):
            ways = [(state, costs.delete, b"D")]
            if fault == "end":
                ways = [(state, 0, b"")]
            elif fault not in ("blank", "duplicate"):
                extra = costs.truncated if fault == "truncated" else 0
                ways += [(q, extra, b"K") for r, q in FOLLOWS[state].items() if r == initial]
                ways += [(q, extra + costs.rerole, b"R") for r, q in FOLLOWS[state].items() if r != "s"]
            for after, cost, letter in ways:
                way = (cost + n * costs.insert, b"I" * n + letter)
                best[before, after] = min(best.get((before, after), way), way)
    shift = (PART - 1 - place) * FIELD
    return [(p, q, (cost << TOP) + (int.from_bytes(letters.ljust(FIELD // 8, b"\0")) << shift))
            for (p, q), (cost, letters) in best.items()]


def cheapest_edits(turns: Iterable[tuple[str, str | None]], costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of one conversation.

    ``turns`` has the initial of each turn's role and its fault (``blank``, ``duplicate``,
    ``truncated`` or None). Letters: Keep, Rerole, Delete, Insert."""
    weights, texts, place = {START: 0}, {START: None}, 0

    def close() -> None:
        """Begin a new part: the order of the letters so far becomes the leading digit."""
        nonlocal weights, texts
        low = (1 << TOP) - 1
        order = sorted(weights, key=lambda q: weights[q] & low)
        were = list(texts.values())
        texts = {q: (were[(weights[q] & low) >> (TOP - 8)], (weights[q] & ((1 << (TOP - 8)) - 1)).to_bytes(TOP // 8 - 1)) for q in order}
        weights = {q: ((weights[q] >> TOP) << TOP) + (i << (TOP - 8)) for i, q in enumerate(order)}

    def step(initial: str, fault: str | None) -> None:
        nonlocal weights, place
        if place == PART:
            close()
            place = 0
        after: dict[int, int] = {}
        for p, q, weight in _edges(initial, fault, place, costs):
            if p in weights and ((found := weights[p] + weight) < after.get(q, found + 1)):
                after[q] = found
        weights, place = after, place + 1

    for initial, fault in turns:
        step(initial if initial in ("s", "u", "a") else "", fault)
    step("", "end")
    close()
    best = min((q for q in SOUND if q in weights), key=weights.get)
    letters, node = [], texts[best]
    while node:
        node, part = node
        letters.append(part.replace(b"\0", b""))
    return weights[best] >> TOP, b"".join(reversed(letters)).decode()


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns without nulls but in their number, with what their order goes by."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.lit(True).alias("is_turn"), F.col("turn").cast("bigint").alias("turn"),
                        role.alias("role"), F.substring(text, 1, 32).alias("start"),
                        F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")).alias("key"), text.alias("text"))


def _in_order(rows: DataFrame, *last: str) -> DataFrame:
    """Deal rows by conversation: first what is no turn, then the turns in order."""
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_turn", F.col("turn").asc_nulls_first(), "role", "start", "key", *last))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None, costs: Costs = Costs()) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. ``conversations``
    may name further ``conv_id`` that have no turns left. Returns ``conv_id``; ``gaps``, the turn
    numbers missing between the first and the last; the number of ``blank``, ``duplicate`` and
    ``truncated`` turns, each counted by its first fault; ``illegal`` pairs of neighbours; and
    ``cost`` and ``audit`` of the repair.

    Texts stay where they are: only the role, flags, a digest and a few characters of each turn
    are shuffled. Earlier equal turns are looked up by conversation and digest, which deals a
    long conversation to many tasks. Its edits are chosen in one pass that holds a letter for
    each turn."""
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy(F.col("turn").asc_nulls_first())) > 1
    flags = (_keyed(turns).withColumn("last", last).drop("text").withColumn("again", again)
             .withColumn("fault", F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate")
                         .when(~F.col("last").isin(".", "!", "?"), "truncated")))
    if conversations is not None:
        named = conversations.select("conv_id", F.lit(False).alias("is_turn")).distinct()
        flags = flags.unionByName(named, allowMissingColumns=True)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, lambda row: row[0]):
            counts = dict.fromkeys(names, 0)

            def read(own=own, counts=counts):
                number = before = None
                for _, is_turn, turn, role, fault in own:
                    if is_turn:
                        if number is not None and turn != number:
                            counts["gaps"] += turn - number - 1
                        counts["illegal"] += before is not None and before + role[:1] not in LEGAL
                        counts[fault or "cost"] += 1
                        number, before = turn, role[:1]
                        yield before, fault

            counts["cost"], audit = cheapest_edits(read(), costs)
            yield conv_id, *counts.values(), audit

    ordered = _in_order(flags, "again").select("conv_id", "is_turn", "turn", "role", "fault")
    return map_rows(ordered, plan, [turns.schema["conv_id"], *[f"{n} bigint" for n in names], "audit string"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Carry out the edits of ``plan_repairs`` on the same turns.

    Returns ``conv_id``, ``place`` (from 1), ``edit`` (K, R or I), ``role`` and ``text`` of the
    turns that a repaired conversation has; those of a conversation follow each other in one
    partition. Turns stream through, so that a conversation may be of any length."""
    def edit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, lambda row: row[0]):
            audit = next(own)[4]
            state, place = START, 0
            for letter in audit:
                role, text = next(own)[2:4] if letter != "I" else ("", "")
                if letter == "D":
                    continue
                if letter != "K":
                    role = "assistant" if state == USER else "user"
                state, place = FOLLOWS[state][role[0]], place + 1
                yield conv_id, place, letter, role, text

    rows = _keyed(turns).unionByName(plans.select("conv_id", F.lit(False).alias("is_turn"), "audit"), allowMissingColumns=True)
    ordered = _in_order(for_texts(rows)).select("conv_id", "is_turn", "role", "text", "audit")
    return map_rows(ordered, edit, [turns.schema["conv_id"], "place int", "edit string", "role string", "text string"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What ``plan_repairs`` finds, with ``repaired_sha256``: the digest of each repaired
    conversation, written as ``role:text`` lines. A conversation without turns has no faults,
    no edits and the digest of an empty text."""
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, lambda row: row[0]):
            found = hashlib.sha256()
            for _, place, role, text in own:
                found.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield conv_id, found.hexdigest()

    plans = RunFolder(turns.sparkSession, "conversations").keep(plan_repairs(turns, conversations), "plans")
    repaired = repaired_turns(turns, plans).select("conv_id", "place", "role", "text")
    digests = map_rows(repaired, digest, [turns.schema["conv_id"], "sha256 string"]).withColumnRenamed("conv_id", "of")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        plans["*"], F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
