"""Repair of chat conversations: the cheapest edits that make the speakers alternate as they should.

A conversation is well formed when the initials of its roles read ``(s?(ua)+)?``: an optional system turn,
then user and assistant in pairs. Every way to edit the turns is a derivation: an item says how many turns
are done and who spoke last, and each edit deduces one item from another at a cost. Items leave the agenda
by (cost, edits so far). Adding an edit never makes that smaller, so an item's first exit is its lightest
derivation, and the search ends when a well-formed end leaves the agenda.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm import words

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: Who may speak after whom; the empty text stands for the start.
_AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
_COMPLETE = ("", "a")
SPACE = " \t\n\v\f\r"
#: Turns deduced together. Edits that all live items share are settled after each stretch, which keeps long
#: conversations linear in time and memory.
STRETCH = 256

REPORT = {
    "gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
    "cost": "bigint", "audit": "string",
}


def _deduce(turns: str, items: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """Lightest (cost, edits) per last speaker after ``turns``, or of the best complete end if ``last``.

    A turn is the initial of its role, in upper case if its text is truncated, or ``-`` if it has to go.
    """
    agenda = [(cost, edits, 0, speaker) for speaker, (cost, edits) in items.items()]
    heapq.heapify(agenda)
    final, ends = set(), {}
    while agenda:
        cost, edits, done, speaker = heapq.heappop(agenda)
        if (done, speaker) in final:
            continue
        final.add((done, speaker))
        if done == len(turns):
            ends[speaker] = cost, edits
            if last and speaker in _COMPLETE:
                return {speaker: ends[speaker]}
        allowed = _AFTER[speaker]
        for role in ROLES:
            if role in allowed:
                heapq.heappush(agenda, (cost + INSERT, edits + "I", done, role))
        if done == len(turns):
            continue
        heapq.heappush(agenda, (cost + DELETE, edits + "D", done + 1, speaker))
        turn = turns[done]
        if turn == "-":
            continue
        kept = cost + TRUNCATED * turn.isupper()
        for role in allowed:
            if role == turn.lower():
                heapq.heappush(agenda, (kept, edits + "K", done + 1, role))
            elif role in ROLES:
                heapq.heappush(agenda, (kept + REROLE, edits + "R", done + 1, role))
    return ends


@lru_cache(maxsize=100_000)
def lightest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits; of equal ones the first in ASCII order."""
    items, settled = {"": (0, "")}, []
    for at in range(0, max(len(turns), 1), STRETCH):
        items = _deduce(turns[at : at + STRETCH], items, at + STRETCH >= len(turns))
        shared = len(commonprefix([edits for _, edits in items.values()]))
        settled.append(next(iter(items.values()))[1][:shared])
        items = {speaker: (cost, edits[shared:]) for speaker, (cost, edits) in items.items()}
    ((cost, edits),) = items.values()
    return cost, "".join(settled) + edits


def _apply(edits: str, turns: list[dict]) -> list[dict]:
    rest, speaker, out = iter(turns), "", []
    for edit in edits:
        turn = {"role": None, "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "K":
            speaker, role = turn["role"][0], turn["role"]
        else:
            speaker = "a" if speaker == "u" else "u"
            role = ROLES[speaker]
        out.append({"role": role, "text": turn["text"]})
    return out


def _repair(turns: list[dict]) -> dict:
    seen, faults, symbols = set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), []
    for turn in turns:
        text = turn["text"].rstrip(SPACE)
        said = turn["role"], turn["text"]
        initial = turn["role"][:1]
        symbol = initial if initial in ("s", "u", "a") else "x"
        if not text:
            fault, symbol = "blank", "-"
        elif said in seen:
            fault, symbol = "duplicate", "-"
        elif text[-1] not in ".!?":
            fault, symbol = "truncated", symbol.upper()
        else:
            fault = None
        if fault:
            faults[fault] += 1
        seen.add(said)
        symbols.append(symbol)
    initials = [t["role"][:1] for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    cost, audit = lightest_edits("".join(symbols))
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "turns": _apply(audit, turns),
    }


def repair(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: what was wrong, the cheapest edits, and the repaired ``turns`` (role, text).

    Turns are taken by number, those without one first; turns with the same number by role and text. Blank
    turns and repeated ones (same role and text as an earlier turn) are deleted. A turn that doesn't end in
    ``.``, ``!`` or ``?`` is truncated: keeping it costs ``TRUNCATED``, so it stays only where its place
    would have to be filled. ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow
    each other. A null role or text counts as one space; rows without a conv_id form one conversation; other
    columns are left out. A repaired conversation is one value, so it has to fit a row.
    """
    words.send_code(conversations.sparkSession)
    turn = F.struct("turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = pa.schema([(c, pa.string() if t == "string" else pa.int64()) for c, t in REPORT.items()])
    schema = schema.append(pa.field("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                repaired = pa.RecordBatch.from_pylist([_repair(t) for t in part.column("turns").to_pylist()], schema)
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *repaired.columns], ["conv_id", *schema.names])

    types = {"conv_id": dict(conversations.dtypes)["conv_id"]} | REPORT | {"turns": "array<struct<role:string,text:string>>"}
    return whole.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in types.items()))
