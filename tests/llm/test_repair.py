"""Conversation repair against an exhaustive search.  All turns are made up for these tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from conftest import spark
from tidecast.llm import digests, repair


def every_repair(rows):
    """``(cost, letters, roles)`` of all ways to repair ``(role, must go, truncated)`` rows with few insertions."""
    gaps = [("", "I", "II")] * (len(rows) + 1)
    for edits in itertools.product("KRD", repeat=len(rows)):
        if any(e != "D" and r[1] for e, r in zip(edits, rows)):
            continue
        for added in itertools.product(*gaps):
            letters = added[0] + "".join(e + a for e, a in zip(edits, added[1:]))
            cost, roles, at = 0, "", 0
            for letter in letters:
                role, _, cut = rows[at] if letter != "I" else ("", False, False)
                at += letter != "I"
                if letter == "D":
                    cost += 4
                    continue
                cost += 3 * cut + 3 * (letter != "K")
                roles += (role[:1] or "?") if letter == "K" else "a" if roles.endswith("u") else "u"
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, letters, roles


def searched(rows):
    search = repair.ConversationRepair()
    found = [e for i, (role, gone, cut) in enumerate(rows) for e in search.add(i, role, gone, cut)]
    found += search.finish()
    return (sum(e[1] for e in found), "".join(e[0] for e in found), "".join(e[2][:1] for e in found if e[0] != "D"))


def test_repair_is_the_cheapest_and_first_of_all():
    draw = random.Random(1)
    for _ in range(250):
        rows = [(draw.choice(["system", "user", "user", "assistant", "tool", ""]), draw.random() < 0.15,
                 draw.random() < 0.2) for _ in range(draw.randint(0, 4))]
        assert searched(rows) == min(every_repair(rows)), rows


def test_open_edits_stay_few_in_a_long_conversation():
    draw, search, most = random.Random(2), repair.ConversationRepair(), 0
    for i in range(20_000):
        list(search.add(i, draw.choice(["user", "assistant", "system"]), False, False))
        most = max(most, len(search._open))
    assert most < 100


def plain_repair(rows):
    """Letters and repaired lines of one conversation's ``(turn, role, text)`` rows, from the search by itself."""
    seen, given = set(), []
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")):
        role, text = role or "", text or ""
        core = text.strip(" \t\n\r\v\f")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else \
            None if core[-1] in ".!?" else "truncated"
        seen.add((role, text))
        given.append((role, text, fault))
    _, letters, _ = searched([(r, f in ("blank", "duplicate"), f == "truncated") for r, _, f in given])
    lines, last, rest = [], "", iter(given)
    for letter in letters:
        role, text, _ = next(rest) if letter != "I" else ("", "", None)
        if letter != "D":
            last = role if letter == "K" else "assistant" if last[:1] == "u" else "user"
            lines.append(f"{last}:{text}")
    return letters, lines, [f for *_, f in given]


def test_edits_of_odd_tables(spark):
    draw = random.Random(3)
    rows = [(draw.choice([None, 1, 2, 3, 4, 5, 6]), draw.choice([None, 0, 1, 2, 3, 4]),
             draw.choice(["user", "assistant", "system", None, ""]),
             draw.choice([None, "", " \n", "Yes.", "No! ", "A long one\n", "é?", "B."]), "own") for _ in range(120)]
    rows += [(9, i, "user" if i % 2 else "assistant", f"Turn {i}.", "own") for i in range(5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    edits = repair.repair_conversations(turns)
    got = {}
    for e in sorted(edits.collect(), key=lambda e: (str(e["conv_id"]), e["edit_no"])):
        got.setdefault(e["conv_id"], []).append(e)
    assert set(got) == {r[0] for r in rows}
    for conv, found in got.items():
        letters, lines, faults = plain_repair([r[1:4] for r in rows if r[0] == conv])
        assert "".join(e["edit"] for e in found) == letters
        assert [f"{e['role']}:{e['text']}" for e in found if e["edit"] != "D"] == lines
        assert [e["fault"] for e in found if e["edit"] != "I"] == faults
    assert repair.repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("chunk", [digests.CHUNK_CHARS, 7])
def test_joined_digests_equal_plain_ones(spark, monkeypatch, chunk):
    import hashlib

    monkeypatch.setattr(digests, "CHUNK_CHARS", chunk)
    rows = [(k, i, f"é{i}" * (i % 3)) for k in (None, 1, 2) for i in range(30 * (k or 1))]
    df = spark.createDataFrame(rows, "k long, i long, v string").repartition(5)
    got = dict(digests.joined_digests(df, ["k"], "i", "v", ", ").collect())
    assert got == {k: hashlib.sha256(", ".join(r[2] for r in rows if r[0] == k).encode()).hexdigest()
                   for k in (None, 1, 2)}
    assert digests.joined_digests(df.limit(0), ["k"], "i", "v", ", ").count() == 0
