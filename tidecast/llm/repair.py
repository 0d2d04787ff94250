"""Cheapest repair of conversations whose turns don't alternate.

A sound conversation is empty or has an optional system turn and then pairs of
a user and an assistant turn.  Each given turn is kept, given the role that
fits, or deleted, and empty turns may be inserted, at the least total cost.

The search is a Viterbi pass over four states (what came last).  Each state's
best way so far, its survivor, is a leaf in a tree of edits; an edit no
survivor descends from is dropped.  Once all survivors share an edit, it is
final and leaves memory with its turn.  So memory holds only the turns whose
edits are still open, however long a conversation is.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT,
          (_ASSISTANT, "u"): _USER}
#: What a turn must be to continue from each state, and the state it leads to.
_FITTING = {_START: ("user", _USER), _SYSTEM: ("user", _USER), _USER: ("assistant", _ASSISTANT),
            _ASSISTANT: ("user", _USER)}
_LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
_ROWS_OUT = 2048

EDITS_SCHEMA = ("conv_id long, edit_no long, edit string, cost long, turn long, role string, text string, "
                "fault string, misplaced boolean")


class _Edit:
    """A node of the tree; ``children`` are the references that keep it alive."""

    __slots__ = ("parent", "letter", "depth", "children", "survives")

    def __init__(self, parent: _Edit | None, letter: str):
        self.parent, self.letter = parent, letter
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[_Edit] = []
        self.survives = False


def _comes_first(a: _Edit, b: _Edit) -> bool:
    """Whether the edits that lead to ``a`` are less than those to ``b`` as text, from where they part."""
    shorter = a.depth < b.depth
    while a.depth > b.depth:
        a = a.parent
    while b.depth > a.depth:
        b = b.parent
    if a is b:
        return shorter
    while a.parent is not b.parent:
        a, b = a.parent, b.parent
    return a.letter < b.letter


class ConversationRepair:
    """One conversation's search; ``add`` and ``finish`` yield ``(edit, cost, role, turn)`` as edits become final.

    ``turn`` is what was given to ``add``, or None for an inserted turn.
    """

    def __init__(self):
        self._root = _Edit(None, "")
        self._root.survives = True
        self._best = {_START: (0, self._root)}
        self._open: deque = deque()
        self._state = _START
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, parent: _Edit, letter: str) -> None:
        old = best.get(state)
        if old and cost > old[0]:
            return
        new = _Edit(parent, letter)
        if old:
            if cost == old[0] and not _comes_first(new, old[1]):
                return
            self._release(old[1])
        new.survives = True
        parent.children.append(new)
        best[state] = (cost, new)

    @staticmethod
    def _release(edit: _Edit) -> None:
        edit.survives = False
        while edit.parent and not edit.children and not edit.survives:
            edit.parent.children.remove(edit)
            edit = edit.parent

    def _insert(self) -> None:
        for _ in range(2):  # a third insertion in a row leads back to the state before the first
            for state in list(self._best):
                cost, edit = self._best[state]
                self._offer(self._best, _FITTING[state][1], cost + INSERT_COST, edit, INSERT)

    def add(self, turn, role: str, must_go: bool, truncated: bool) -> Iterator[tuple]:
        """Take the next turn; one that is blank or a repeat ``must_go``."""
        self._open.append((turn, role, truncated))
        before, self._best = self._best, {}
        flaw = TRUNCATED_COST if truncated else 0
        for state, (cost, edit) in before.items():
            self._offer(self._best, state, cost + DELETE_COST, edit, DELETE)
            if not must_go:
                self._offer(self._best, _FITTING[state][1], cost + REROLE_COST + flaw, edit, REROLE)
                if (state, role[:1]) in _AFTER:
                    self._offer(self._best, _AFTER[state, role[:1]], cost + flaw, edit, KEEP)
        for _, edit in before.values():
            self._release(edit)
        self._insert()
        self._prune()
        yield from self._final()

    def _prune(self) -> None:
        """Drop the states before the first user turn once another can do the same for less.

        What follows an assistant turn may also follow the start, but for a
        system turn, which then has to be deleted, and an empty end.
        """
        start, system, paired = (self._best.get(s, (float("inf"),))[0] for s in (_START, _SYSTEM, _ASSISTANT))
        for state, cost, enough in ((_START, start, min(paired + DELETE_COST, system + 2 * INSERT_COST)),
                                    (_SYSTEM, system, min(paired, start))):
            if enough < cost < float("inf"):
                self._release(self._best.pop(state)[1])

    def finish(self) -> Iterator[tuple]:
        """The remaining edits of the cheapest sound conversation."""
        ends = [self._best.pop(s) for s in (_START, _ASSISTANT) if s in self._best]
        best = ends[0]
        for end in ends[1:]:
            if end[0] < best[0] or end[0] == best[0] and _comes_first(end[1], best[1]):
                best = end
        for _, edit in [*self._best.values(), *ends]:
            if edit is not best[1]:
                self._release(edit)
        yield from self._final()

    def _final(self) -> Iterator[tuple]:
        while len(self._root.children) == 1 and not self._root.survives:
            self._root = self._root.children[0]
            self._root.parent = None
            letter = self._root.letter
            turn, role, truncated = (None, "", False) if letter == INSERT else self._open.popleft()
            if letter == DELETE:
                yield letter, DELETE_COST, role, turn
                continue
            cost = TRUNCATED_COST if truncated else 0
            if letter == KEEP:
                self._state = _AFTER[self._state, role[:1]]
            else:
                cost += INSERT_COST if letter == INSERT else REROLE_COST
                role, self._state = _FITTING[self._state]
            yield letter, cost, role, turn


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of ``EDITS_SCHEMA`` from ``(conv_id, turn, role, text, repeats)`` rows in order."""
    def out(found: Iterator[tuple]) -> Iterator[tuple]:
        nonlocal number
        for letter, cost, role, given in found:
            number += 1
            turn, text, fault, misplaced = given or (None, "", None, False)
            yield conv, number, letter, cost, turn, role, text, fault, misplaced

    conv, number, repair, last = None, 0, None, ""
    for key, turn, role, text, repeats in rows:
        if repair is None or key != conv:
            if repair:
                yield from out(repair.finish())
            conv, number, repair, last = key, 0, ConversationRepair(), None
        end = _LAST_CHARACTER.search(text)
        fault = "blank" if not end else "duplicate" if repeats else None if end[0] in ".!?" else "truncated"
        misplaced = last is not None and (last, role[:1]) not in (("s", "u"), ("u", "a"), ("a", "u"))
        last = role[:1]
        yield from out(repair.add((turn, text, fault, misplaced), role, fault in ("blank", "duplicate"),
                                  fault == "truncated"))
    if repair:
        yield from out(repair.finish())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation of ``turns`` (conv_id, turn, role, text) sound.

    Turns are read by ``turn``, nulls first, then by role and text.  Blank turns
    and repeats of an earlier role and text must go; a turn that ends without
    ``.``, ``!`` or ``?`` costs extra if it stays.  Of equally cheap repairs the
    one whose letters come first is taken.

    Returns one row per edit, numbered from 1 within the conversation:
    ``edit`` (K keep, R give another role, D delete, I insert), its ``cost``,
    the given ``turn``, the ``role`` and ``text`` after the edit, the given turn's ``fault``
    (blank, duplicate or truncated) and whether its role can't follow the one
    before it (``misplaced``).  Null roles and texts count as empty; turns without a ``conv_id``
    form one conversation.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = turns.withColumn("repeats", F.row_number().over(same) > 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in EDITS_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(),
                 pa.bool_()]
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        found: list[tuple] = []
        for edit in _edits(rows):
            found.append(edit)
            if len(found) == _ROWS_OUT:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names)

    return (marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeats")
            .mapInArrow(run, EDITS_SCHEMA))
