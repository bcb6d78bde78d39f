"""Conversation repair against all possible repairs. The turns are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from qalake.llm.conversations import Costs, cheapest_edits, plan_repairs, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"
FAULTS = (None, None, None, "truncated", "blank", "duplicate")


def roles_after(said, letter, initial):
    """The initials said after one edit, or None if that edit can't make them sound."""
    due = "a" if said[-1:] == "u" else "u"
    if letter in "IR":
        return said + due
    if letter == "D":
        return said
    return said + initial if initial == due or (initial == "s" and not said) else None


def all_repairs(turns, costs):
    """Cost and letters of every repair with at most two inserts in a row."""
    ways = [i + e for i in ("", "I", "II") for e in "KRD"]
    for edits in itertools.product(*[ways] * len(turns), ("", "I", "II")):
        said, cost = "", 0
        for field, (initial, fault) in zip(edits, [*turns, ("", None)], strict=True):
            for letter in field:
                if letter in "KR" and fault in ("blank", "duplicate"):
                    said = None
                said = said if said is None else roles_after(said, letter, initial)
                cost += {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}[letter]
                cost += costs.truncated if letter in "KR" and fault == "truncated" else 0
            if said is None:
                break
        if said is not None and said[-1:] in ("", "a"):
            yield cost, "".join(edits)


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=1, truncated=2), Costs(2, 2, 2, 2)])
def test_cheapest_edits_match_all_repairs(costs):
    rng = random.Random(3)
    for _ in range(25):
        turns = [(rng.choice("suax"), rng.choice(FAULTS)) for _ in range(rng.randint(0, 3))]
        assert cheapest_edits(turns, costs) == min(all_repairs(turns, costs)), turns


def test_long_conversations_are_weighed_in_parts():
    rng = random.Random(4)
    costs = Costs(rerole=2, delete=2, insert=1, truncated=1)
    turns = [(rng.choice("suua"), rng.choice(FAULTS)) for _ in range(500)]
    best = {"": (0, "")}  # by the last initial said, as tuples of cost and letters
    for initial, fault in turns:
        after = {}
        for said, (cost, letters) in best.items():
            for field in ("K", "R", "D", "IK", "IR", "ID", "IIK", "IIR", "IID"):
                now, price = said, cost
                for letter in field:
                    now = None if now is None or (letter in "KR" and fault in ("blank", "duplicate")) else roles_after(now, letter, initial)
                    price += {"K": 0, "R": 2, "D": 2, "I": 1}[letter] + (letter in "KR" and fault == "truncated")
                if now is not None:
                    after[now[-1:]] = min(after.get(now[-1:], (price, letters + field)), (price, letters + field))
        best = after
    ends = [best[q] for q in ("", "a") if q in best] + [(c + 1, x + "I") for q, (c, x) in best.items() if q in ("u",)]
    ends += [(c + 2, x + "II") for q, (c, x) in best.items() if q == "s"]
    assert cheapest_edits(turns, costs) == min(ends)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_of_odd_conversations(spark):
    rows = [(1, 1, "user", "Hi."), (1, 2, "assistant", "Yes"), (1, 5, "assistant", "Yes."), (1, None, "system", "Be kind."),
            (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 2, "user", " \t"), (2, 3, None, "Two!"),
            (3, None, None, None), (None, 1, "user", "A?"), (None, 2, "assistant", "B.\n")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS + ", audit string, cost int")  # clashing names
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert got == {
        1: (2, 0, 0, 1, 1, 2, "KKDK", sha("system:Be kind.\nuser:Hi.\nassistant:Yes.")),
        2: (0, 1, 1, 0, 3, 5, "KDDR", sha("user:One.\nassistant:Two!")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:A?\nassistant:B.\n")),
    }


def test_repaired_turns_are_sound(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 3), n, rng.choice(["user", "assistant", "system"]), rng.choice(["a.", "b.", "c", "", "d!", "e?"]) * rng.randint(1, 40))
            for n in range(700)]
    turns = spark.createDataFrame(rows, TURNS)
    said = {}
    for r in repaired_turns(turns, plan_repairs(turns, costs=Costs(3, 9, 1, 1))).orderBy("conv_id", "place").collect():
        said.setdefault(r.conv_id, []).append(r.role[0])
        assert r.place == len(said[r.conv_id])
    assert len(said) == 4
    for initials in said.values():
        pairs = "".join(initials).removeprefix("s")
        assert pairs == "ua" * (len(pairs) // 2)


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
