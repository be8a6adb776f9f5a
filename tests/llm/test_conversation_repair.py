"""Repairs against a search over all edits of short, made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from possum.llm import conversation_repair

SOUND = re.compile(r"(s?(ua)+)?")
BLANK = " \t\n\v\f\r"


def plain(rows: list[tuple]) -> tuple:
    """The same result for one conversation by trying edits in order of their cost."""
    rows = sorted(((t is not None, t or 0, r or "", hashlib.sha256((x or "").encode()).digest(), x or "") for t, r, x in rows))
    turns = [t for known, t, *_ in rows if known]
    rows = [(r, x) for *_, r, _, x in rows]
    faults = []
    for i, (role, text) in enumerate(rows):
        said = text.rstrip(BLANK)
        faults.append("blank" if not said else "duplicate" if (role, text) in rows[:i] else "truncated" if said[-1] not in ".!?" else "")
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    # Search by cost, then edits; every state is an edit list with the rows that it has dealt with.
    heap, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, said = heapq.heappop(heap)
        initials = "".join(r[:1] for r, _ in said)
        if at == len(rows) and SOUND.fullmatch(initials):
            break
        state = (at, initials[-1:], len(initials) > 1)
        if state in seen or not any(SOUND.fullmatch(initials + more) for more in ("", "a", "ua")):
            continue
        seen.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, said + ((role, ""),)))
        if at < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, said))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                if rows[at][0][:1] in ("s", "u", "a"):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, said + (rows[at],)))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, said + ((role, rows[at][1]),)))
    text = "\n".join(f"{r}:{x}" for r, x in said)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("piece_rows", [2, 256])
def test_equals_a_search_over_all_edits(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(conversation_repair, "PIECE_ROWS", piece_rows)
    rng = random.Random(piece_rows)
    roles = ["user", "assistant"] * 4 + ["system", "tool", " ", "", None, "User"]
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            text = rng.choice(["Fine.", "What?", "cut off", "", " \n", None, "é!", f"Turn {turn}.", f"Turn {turn}. "])
            rows += [(conv, rng.choice([turn] * 9 + [None, turn + 3]), rng.choice(roles), text)] * rng.choice([1] * 6 + [2])
    rows += [(150, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(40) if turn % 11]
    want = [(conv, *plain([r[1:] for r in own])) for conv, own in groupby(rows, lambda r: r[0])]
    df = spark.createDataFrame([(*r, "clash", 0) for r in rows], "conv_id long, turn long, role string, text string, piece string, cost int")
    assert sorted(map(tuple, conversation_repair.repair_conversations(df.repartition(4)).collect())) == want


def test_conversations_without_rows(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hello."), (None, 0, "assistant", "Hello.")], "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(df, every).collect()}
    assert set(got) == {1, 2, None} and got[1].audit == "KI" and got[None].audit == "IK"
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert conversation_repair.repair_conversations(df.limit(0)).count() == 0
