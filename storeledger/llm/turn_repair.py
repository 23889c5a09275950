"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  Four edits lead there: keep a turn (cost 0), give it the role user or
assistant (1), delete it (2), and insert an empty turn of either role anywhere (5).  Blank
turns and turns seen earlier in the conversation must go; a turn that is cut off costs 5 more
if it stays.  The cheapest edits are written as their initials, ``K``, ``R``, ``D`` and ``I``;
of several equally cheap ways the one least in ASCII order is taken.

Costs run backwards from the end, the choice runs forwards.  Keeping the costs of every turn
would take many times the memory of the edits themselves, so they are kept at checkpoints
only, as many as the square root of the number of turns, and each block between two is
computed again when the choice enters it.

Turns are ordered by number (nulls first), then role, then text.  A null role or text reads as
one space.  A null conversation key is a conversation of its own.  An empty table stays empty.
One conversation is one task's work, as its edits and its hash are single values computed in
order: a stream of rows, of which the task holds ten bytes a turn, but no texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Costs of giving a role, deleting, inserting, and keeping a turn that is cut off.
RECAST, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: States of a conversation: nothing yet, then after a turn of each role.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of role user or assistant, whichever may follow.
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: Pairs of initials of neighbouring roles that may stand in a conversation.
LEGAL = ("su", "ua", "au")
#: A turn's kind is the state its role leads to (0 for none), plus these.
_CUT, _BAD = 4, 8
_SPACES = " \t\n\x0b\x0c\r"
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
Costs = tuple[int, int, int, int]
#: Costs still to come after the last turn.
_END: Costs = (0, 2 * INSERT, INSERT, 0)


def _options(kind: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn of some kind: (initial, cost, state after it)."""
    found = [("D", DELETE, state)]
    if kind < _BAD:
        cut, role = (CUT_OFF if kind & _CUT else 0), kind & 3
        if role == FOLLOWING[state] or (role == SYSTEM and state == START):
            found.append(("K", cut, role))
        found.append(("R", RECAST + cut, FOLLOWING[state]))
    return found


def _before(after: Costs, kind: int) -> Costs:
    """Least costs from each state on, given those after one more turn."""
    costs = [min(cost + after[then] for _, cost, then in _options(kind, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class Repairs:
    """Cheapest edits of conversations; steps are remembered, as few different ones exist."""

    def __init__(self) -> None:
        self._steps: dict[tuple[Costs, int], tuple[Costs, int]] = {}
        self._choices: dict[tuple[Costs, int, int], tuple[str, int]] = {}

    def _back(self, after: Costs, kind: int) -> tuple[Costs, int]:
        """Costs before a turn, less their least, and that least."""
        if (after, kind) not in self._steps:
            costs = _before(after, kind)
            least = min(costs)
            self._steps[after, kind] = tuple(cost - least for cost in costs), least
        return self._steps[after, kind]

    def _choice(self, after: Costs, kind: int, state: int) -> tuple[str, int]:
        """The ASCII-least edits, up to and with that of a turn, that keep the cost least."""
        if (after, kind, state) not in self._choices:
            costs, edits, now = _before(after, kind), "", state
            while True:
                tight = {edit: then for edit, cost, then in _options(kind, now) if cost + after[then] == costs[now]}
                if "D" not in tight and INSERT + costs[FOLLOWING[now]] == costs[now]:
                    edits, now = edits + "I", FOLLOWING[now]
                    continue
                edit = min(tight)
                self._choices[after, kind, state] = edits + edit, tight[edit]
                break
        return self._choices[after, kind, state]

    def cheapest(self, kinds: bytes) -> tuple[int, str]:
        """(cost, edits) for the turns of one conversation."""
        size = isqrt(len(kinds)) + 1
        costs, total, checkpoints = _END, 0, {}
        for at in range(len(kinds) - 1, -1, -1):
            if (at + 1) % size == 0 or at + 1 == len(kinds):
                checkpoints[at // size] = costs
            costs, least = self._back(costs, kinds[at])
            total += least
        state, edits = START, []
        for block in range(len(checkpoints)):
            part = kinds[block * size : (block + 1) * size]
            after = [checkpoints[block]]
            for kind in part[:0:-1]:
                after.append(self._back(after[-1], kind)[0])
            for kind in part:
                edit, state = self._choice(after.pop(), kind, state)
                edits.append(edit)
        edits.append("I" * (_END[state] // INSERT))
        return total + costs[START], "".join(edits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], types: tuple[pa.DataType, ...], names: list[str]) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 1024):
        columns = [pa.array(column, kind) for column, kind in zip(zip(*some, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _ordered(turns: DataFrame, conversation: str, *first: str) -> DataFrame:
    """Each conversation's rows together and in order."""
    order = [F.asc_nulls_first(c) for c in (conversation, *first, "turn", "role", "mark")]
    return turns.repartition(conversation).sortWithinPartitions(*order)


def _plain(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    role_text = [F.coalesce(turns[c].cast("string"), F.lit(" ")) for c in (role, text)]
    return turns.select(
        turns[conversation],
        turns[turn].cast("long").alias("turn"),
        role_text[0].alias("role"),
        role_text[1].alias("text"),
        F.xxhash64(*role_text).alias("mark"),
    )


def turn_repairs(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Per conversation: its faults, the cost of repairing it and the edits, in order.

    ``gaps`` are turn numbers missing between the first and the last; ``blank``, ``duplicate``
    and ``truncated`` count turns by their first fault; ``illegal`` counts neighbours whose
    roles may not follow each other.
    """
    ending = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = F.when(ending == "", _BAD).when(ending.isin(".", "!", "?"), 0).otherwise(_CUT)
    rows = _plain(turns, conversation, turn, role, text)
    slim = rows.select(conversation, "turn", "role", "mark", fault.alias("fault"))

    added = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    kept, schema = _arrow_type(turns, conversation), _with(turns, conversation, added)
    types = (kept, *(pa.int64(),) * 6, pa.string())

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        repairs = Repairs()
        for key, group in groupby(_rows(batches), key=itemgetter(0)):
            marks, kinds = array("q"), bytearray()
            illegal, initial, first, last, numbers = 0, None, None, None, 0
            for _, number, name, mark, fault in group:
                marks.append(mark)
                kinds.append(_INITIALS.get(name[:1], 0) + fault)
                illegal += initial is not None and initial + name[:1] not in LEGAL
                initial = name[:1]
                if number is not None:
                    first = number if first is None else first
                    numbers += number != last
                    last = number
            kind = np.frombuffer(kinds, np.uint8).copy()
            again = np.ones(len(kind), bool)
            again[np.unique(np.frombuffer(marks, np.int64), return_index=True)[1]] = False
            blank = kind >= _BAD
            again &= ~blank
            kind[again] = _BAD
            cut = (kind & _CUT > 0) & ~blank
            cost, edits = repairs.cheapest(kind.tobytes())
            gaps = 0 if first is None else last - first + 1 - numbers
            yield key, gaps, int(blank.sum()), int(again.sum()), int(cut.sum()), illegal, cost, edits

    return _ordered(slim, conversation).mapInArrow(lambda batches: _batches(planned(batches), types, schema.names), schema)


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def _with(df: DataFrame, column: str, added: str) -> StructType:
    return StructType([df.schema[column], *StructType.fromDDL(added).fields])


def repaired_turns(
    turns: DataFrame,
    repairs: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The turns after their edits: conversation, ``place`` from 0, ``role``, ``text``, ``sha256``.

    ``sha256`` covers the conversation up to this turn, as lines of role, colon and text; the
    last turn's is that of the whole.  A conversation that lost all its turns has no rows.
    """
    rows = _plain(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = repairs.select(conversation, *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:-1]), "audit")
    schema = _with(turns, conversation, "place long, role string, text string, sha256 string")
    types = (_arrow_type(turns, conversation), pa.int64(), *(pa.string(),) * 3)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, group in groupby(_rows(batches), key=itemgetter(0)):
            *_, audit = next(group)  # the row with the edits comes first
            state, place, seen = START, 0, sha256()
            for initial in audit:
                name, words = ("", "") if initial == "I" else next(group)[2:4]
                if initial == "D":
                    continue
                if initial == "K":
                    state = _INITIALS[name[0]]
                else:
                    state = FOLLOWING[state]
                    name = "user" if state == USER else "assistant"
                line = f"{name}:{words}" if place == 0 else f"\n{name}:{words}"
                seen.update(line.encode())
                yield key, place, name, words, seen.hexdigest()
                place += 1

    both = rows.unionByName(plans).withColumn("_turn", F.col("audit").isNull())
    ordered = _ordered(both, conversation, "_turn").drop("_turn")
    return ordered.mapInArrow(lambda batches: _batches(edited(batches), types, schema.names), schema)
