"""Repair of conversations with lost, repeated, cut-off or mislabelled turns.

A sound conversation is an optional system turn, then user and assistant in turn, ending with the assistant. The cheapest edits
that give one are found by dynamic programming over the four places such a conversation can be at. Each place has one surviving
series of edits; all of them form a tree of back pointers. As soon as every survivor runs through the same edit, all edits up to it are
settled: they are written out and forgotten, so memory holds only what is still open, not the conversation. Equally cheap
series are told apart by their first different edit since then, however far back it lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
WHITE_SPACE = " \t\n\v\f\r"

# Places in a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_MOVES = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_SOUND_PAIRS = frozenset(("su", "ua", "au"))


class Edit:
    """A node of the tree: one edit, those that may follow it, and how many survivors end in it."""

    __slots__ = ("parent", "jump", "depth", "kind", "role", "text", "children", "ends")

    def __init__(self, parent: Edit | None, kind: str = "", role: str = "", text: str = "") -> None:
        self.parent, self.kind, self.role, self.text = parent, kind, role, text
        self.children: list[Edit] = []
        self.ends = 0
        if parent is None:
            self.depth, self.jump = 0, self
            return
        self.depth = parent.depth + 1
        # Jumps of doubling length lead back to any earlier edit in a logarithmic number of steps.
        far = parent.jump
        self.jump = far.jump if parent.depth - far.depth == far.depth - far.jump.depth else parent


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the edits up to `a`, as letters, sort before those up to `b`. Neither may be the beginning of the other."""
    while a.depth != b.depth:
        deep, level = (a, b.depth) if a.depth > b.depth else (b, a.depth)
        higher = deep.jump if deep.jump.depth >= level else deep.parent
        a, b = (higher, b) if deep is a else (a, higher)
    while a.parent is not b.parent:
        a, b = (a.jump, b.jump) if a.jump is not b.jump else (a.parent, b.parent)
    return a.kind < b.kind


class ConversationRepair:
    """Finds the cheapest edits of one conversation, turn by turn, and passes each to `settle` once it is certain."""

    def __init__(self, settle: Callable[[Edit], None]) -> None:
        self._settle = settle
        self._root = Edit(None)
        self._root.ends = 1
        self._best: dict[int, tuple[int, Edit]] = {}
        start = {_NOTHING: (0, self._root)}
        self._insert(start)
        self._survive(start)

    @staticmethod
    def _offer(best: dict[int, tuple[int, Edit]], place: int, cost: int, parent: Edit, kind: str, role: str = "", text: str = "") -> None:
        held = best.get(place)
        if held is None or cost <= held[0]:
            edit = Edit(parent, kind, role, text)
            if held is None or cost < held[0] or comes_first(edit, held[1]):
                best[place] = cost, edit

    def _insert(self, best: dict[int, tuple[int, Edit]]) -> None:
        for place in (_NOTHING, _SYSTEM, _ASSISTANT):
            if place in best:
                self._offer(best, _USER, best[place][0] + INSERT_COST, best[place][1], INSERT, "user")
        if _USER in best:
            self._offer(best, _ASSISTANT, best[_USER][0] + INSERT_COST, best[_USER][1], INSERT, "assistant")

    def _survive(self, best: dict[int, tuple[int, Edit]]) -> None:
        """Make these the survivors, drop edits that none of them uses, and settle those that all of them share."""
        if _ASSISTANT in best:
            # From after an assistant turn all goes on as from the start, but for a system turn, which can be deleted.
            bound = best[_ASSISTANT][0]
            if _NOTHING in best and best[_NOTHING][0] > bound + DELETE_COST:
                del best[_NOTHING]
            if _SYSTEM in best and best[_SYSTEM][0] > bound:
                del best[_SYSTEM]
        for _, edit in best.values():
            edit.ends += 1
            while edit.parent is not None and edit not in edit.parent.children:
                edit.parent.children.append(edit)
                edit = edit.parent
        before = [edit for _, edit in self._best.values()] or [self._root]
        self._best = best
        for edit in before:
            edit.ends -= 1
            while edit is not self._root and not edit.ends and not edit.children:
                edit.parent.children.remove(edit)
                edit = edit.parent
        while not self._root.ends and len(self._root.children) == 1:
            self._root = self._root.children[0]
            self._settle(self._root)
            self._root.parent, self._root.text = None, ""

    def add(self, role: str, text: str, fault: int) -> None:
        """The next turn; blank and duplicate ones have to go."""
        best: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for place, (cost, edit) in self._best.items():
            self._offer(best, place, cost + DELETE_COST, edit, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            kept = _MOVES.get((place, role[:1]))
            if kept is not None:
                self._offer(best, kept, cost + extra, edit, KEEP, role, text)
            other, wanted = (_ASSISTANT, "assistant") if place == _USER else (_USER, "user")
            self._offer(best, other, cost + extra + REROLE_COST, edit, REROLE, wanted, text)
        self._insert(best)
        self._survive(best)

    def finish(self) -> int:
        """Settle all that is open and return the total cost."""
        ends = [self._best[place] for place in (_NOTHING, _ASSISTANT) if place in self._best]
        cost, edit = ends[0]
        if len(ends) == 2 and (ends[1][0] < cost or (ends[1][0] == cost and comes_first(ends[1][1], edit))):
            cost, edit = ends[1]
        self._survive({_NOTHING: (cost, edit)})
        return cost


def _with_faults(turns: DataFrame) -> DataFrame:
    """Turns in order within their conversation, all of one conversation in one partition, each with its first fault."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Dealt by conversation once; both orders below are sorts inside the partitions.
    rows = rows.repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    words = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(words == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.right(words, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    ordered = rows.withColumn("copy", copy).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    return ordered.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Any, Iterator[tuple]]]:
    """Each conversation's id and its (turn, role, text, fault) one by one. Every conversation has to be read to its end."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    ahead = next(rows, None)

    def same(conversation: Any) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == conversation:
            yield ahead[1:]
            ahead = next(rows, None)

    while ahead is not None:
        yield ahead[0], same(ahead[0])


def _id_type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


OUTPUT_ROWS = 1000


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, edit, role, text) for every turn of every repaired conversation.

    turns has conv_id, turn, role and text; other columns are ignored. Turns are ordered by `turn`, nulls first, equal ones by role and text.
    A null role or text counts as one space, which is a blank text and no known role. `edit` is K for kept, R for a new role and
    I for an inserted turn without text. Blank and repeated turns are always deleted. A conversation of which nothing remains has no row.
    """
    schema = f"conv_id {_id_type(turns)}, position bigint, edit string, role string, text string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        done: list[tuple] = []

        def written() -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "position", "edit", "role", "text"])

        for conversation, rows in _conversations(chain([first], batches)):
            position = 0

            def settle(edit: Edit) -> None:
                nonlocal position
                if edit.kind != DELETE:
                    done.append((conversation, position, edit.kind, edit.role, edit.text))
                    position += 1

            repair = ConversationRepair(settle)
            for _, role, text, fault in rows:
                repair.add(role, text, fault)
                if len(done) >= OUTPUT_ROWS:
                    yield written()
            repair.finish()
            if len(done) >= OUTPUT_ROWS:
                yield written()
        if done:
            yield written()

    return _with_faults(turns).mapInArrow(repair, schema)


_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of the edits that repair it, and the SHA-256 of what they give.

    Takes turns as repaired_turns does. `gaps` counts turn numbers missing between the first and the last, `blank`, `duplicate` and
    `truncated` the turns with that fault (the first that applies), `illegal` the neighbours that may not follow each other.
    repaired_sha256 is over `role:text` of all repaired turns, joined by line feeds, taken as they are settled.
    """
    schema = f"conv_id {_id_type(turns)}, {', '.join(f'{name} bigint' for name in _REPORT)}, audit string, repaired_sha256 string"

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kind = first.schema.field("conv_id").type
        ids, done = [], []
        for conversation, rows in _conversations(chain([first], batches)):
            ids.append(conversation)
            done.append(_reported(rows))
            if len(done) >= OUTPUT_ROWS:
                yield _report_batch(ids, kind, done)
                ids, done = [], []
        if done:
            yield _report_batch(ids, kind, done)

    return _with_faults(turns).mapInArrow(report, schema)


def _report_batch(ids: list, kind: pa.DataType, rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(ids, kind), *(pa.array(column) for column in zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", *_REPORT, "audit", "repaired_sha256"])


def _reported(rows: Iterator[tuple]) -> tuple:
    audit: list[str] = []
    digest = hashlib.sha256()
    empty = True

    def settle(edit: Edit) -> None:
        nonlocal empty
        audit.append(edit.kind)
        if edit.kind != DELETE:
            digest.update(f"{'' if empty else chr(10)}{edit.role}:{edit.text}".encode())
            empty = False

    repair = ConversationRepair(settle)
    faults = [0, 0, 0, 0]
    first = last = before = None
    distinct = illegal = 0
    for turn, role, text, fault in rows:
        if turn is not None and turn != last:
            first = turn if first is None else first
            last = turn
            distinct += 1
        illegal += before is not None and before + role[:1] not in _SOUND_PAIRS
        before = role[:1]
        faults[fault] += 1
        repair.add(role, text, fault)
    cost = repair.finish()
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, *faults[1:], illegal, cost, "".join(audit), digest.hexdigest()
