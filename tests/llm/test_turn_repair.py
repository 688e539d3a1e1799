"""Conversation repair against every possible sequence of edits."""

import itertools
import re

from payledger.llm import turn_repair

FORM = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Cost and edits of the best of all edit sequences with at most two insertions at each place."""
    best = []
    choices = []
    for turn in turns:
        extra = 5 * turn.isupper()
        edits = [("D", "", 2)]
        if turn != "-":
            edits += [("K", turn.lower(), extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        choices.append(edits)
    places = [[("I" * n, said, 5 * n) for n in range(3) for said in map("".join, itertools.product("ua", repeat=n))]]
    for steps in itertools.product(*itertools.chain(*((p, c) for p, c in zip(places * len(turns), choices))), places[0]):
        edits, said, cost = ("".join(s[0] for s in steps), "".join(s[1] for s in steps), sum(s[2] for s in steps))
        if FORM.fullmatch(said):
            best.append((cost, edits))
    return min(best)


def test_edits_are_the_lightest_and_first_in_order():
    for length in range(4):
        for turns in itertools.product("suaxUA-" if length < 3 else "suU-", repeat=length):
            assert turn_repair.lightest_edits("".join(turns)) == cheapest(turns), turns


def test_stretches_settle_to_the_same_edits(monkeypatch):
    mixed = "suauauUAAuua-xxuuAua-suUaauaUUs" * 5
    whole = turn_repair.lightest_edits.__wrapped__(mixed)
    monkeypatch.setattr(turn_repair, "STRETCH", 3)
    assert turn_repair.lightest_edits.__wrapped__(mixed) == whole
    assert len(whole[1].replace("I", "")) == len(mixed)


def test_faults_and_repaired_turns(spark):
    # The turns are made up for this test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "user", "Yes."),
        (2, None, None, None), (2, 7, "user", " \n"),
        (3, 1, "assistant", "Fine."), (3, 0, "user", "and then"),
        (None, 5, "Tool", "Done!"), (None, 6, "assistant", "Good."),
        (4, 0, "", "No role."), (4, 1, "assistant", "Right. "),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: r for r in turn_repair.repair(turns).collect()}
    assert [got[1][c] for c in turn_repair.REPORT] == [2, 0, 1, 0, 2, 3, "KKDR"]
    assert [tuple(t) for t in got[1].turns] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Yes.")]
    assert [got[2][c] for c in turn_repair.REPORT] == [0, 2, 0, 0, 1, 4, "DD"]
    assert got[2].turns == []
    assert (got[3].truncated, got[3].cost, got[3].audit) == (1, 4, "DD")
    assert (got[None].illegal, got[None].audit) == (1, "RK")
    assert (got[4].illegal, got[4].audit) == (1, "RK")
    assert turn_repair.repair(turns.limit(0)).count() == 0
