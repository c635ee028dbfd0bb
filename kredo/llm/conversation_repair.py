"""Repair of conversations whose turns are missing, repeated, cut short or wrongly attributed.

A sound conversation may open with a system turn, and then user and assistant take turns, the
assistant last. Each conversation is brought to that form by the cheapest edits: turns are kept,
given to the other speaker or deleted, and empty turns are inserted. The search keeps one best
edit sequence per speaker who may have spoken last. The sequences share their beginnings as
linked edits, so each step adds one link. Between equally cheap sequences the one that is first
by its letters wins: hashes of the sequences, compared along links that reach back ever farther,
find where two of them part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

SPACES = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
KEPT_TRUNCATED = 5
HASH_BASE, HASH_PRIME = 1_000_003, 2**61 - 1


@dataclass(frozen=True, slots=True)
class Turn:
    """A turn as it arrived, with its first fault or None."""

    number: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """The last edit of a sequence, linked to the edit before it.

    ``jump`` leads to an edit farther back. How far depends on the length alone, and the jumps of
    jumps grow by powers of two, so any earlier edit is reached in logarithmically many steps.
    """

    __slots__ = ("before", "jump", "length", "code", "letter", "turn", "role")

    def __init__(self, before: Edit | None, letter: str = "", turn: Turn | None = None, role: str = ""):
        self.letter, self.turn, self.role = letter, turn, role
        if before is None:
            self.before = self.jump = self
            self.length = self.code = 0
            return
        self.before, self.length = before, before.length + 1
        self.code = (before.code * HASH_BASE + ord(letter)) % HASH_PRIME
        near, far = before.jump, before.jump.jump
        self.jump = far if before.length - near.length == near.length - far.length else before

    def cut_to(self, length: int) -> Edit:
        """The sequence's first ``length`` edits."""
        edit = self
        while edit.length > length:
            edit = edit.jump if edit.jump.length >= length else edit.before
        return edit

    def since(self, start: Edit) -> list[Edit]:
        """The edits after ``start``, in order."""
        found, edit = [], self
        while edit is not start:
            found.append(edit)
            edit = edit.before
        return found[::-1]


def parting(a: Edit, b: Edit) -> tuple[Edit, Edit] | None:
    """The first edits in which two sequences of equal length have different letters, if any."""
    found = None
    if a.code != b.code:
        while a.before.code != b.before.code:
            a, b = (a.jump, b.jump) if a.jump.code != b.jump.code else (a.before, b.before)
        found = a, b
        a, b = a.before, b.before
    while a is not b:  # equal hashes of different edits: make sure that the letters are equal too
        if a.letter != b.letter:
            found = a, b
        a, b = a.before, b.before
    return found


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of sequence ``a`` come before those of ``b``."""
    length = min(a.length, b.length)
    found = parting(a.cut_to(length), b.cut_to(length))
    return found[0].letter < found[1].letter if found else a.length < b.length


def last_shared(a: Edit, b: Edit) -> Edit:
    """The last edit that two sequences have in common."""
    length = min(a.length, b.length)
    a, b = a.cut_to(length), b.cut_to(length)
    while a is not b:
        a, b = (a.jump, b.jump) if a.jump is not b.jump else (a.before, b.before)
    return a


class Repair:
    """Cheapest edits of one conversation, fed turn by turn."""

    settle_after = 1024

    def __init__(self):
        self.start = Edit(None)
        self.best: dict[str, tuple[int, Edit]] = {"": (0, self.start)}
        self.settle_at = self.settle_after
        self._insert()

    def _offer(self, best: dict[str, tuple[int, Edit]], speaker: str, cost: int, before: Edit, letter: str,
               turn: Turn | None = None, role: str = "") -> None:
        known = best.get(speaker)
        if known is None or cost <= known[0]:
            edit = Edit(before, letter, turn, role)
            if known is None or cost < known[0] or comes_first(edit, known[1]):
                best[speaker] = cost, edit

    def _insert(self) -> None:
        for speaker in ("", "s", "a"):
            if speaker in self.best:
                cost, edit = self.best[speaker]
                self._offer(self.best, "u", cost + COST[INSERT], edit, INSERT, role="user")
        if "u" in self.best:
            cost, edit = self.best["u"]
            self._offer(self.best, "a", cost + COST[INSERT], edit, INSERT, role="assistant")

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn; gives the edits that are certain by now."""
        best: dict[str, tuple[int, Edit]] = {}
        unfinished = KEPT_TRUNCATED if turn.fault == "truncated" else 0
        for speaker, (cost, edit) in self.best.items():
            self._offer(best, speaker, cost + COST[DELETE], edit, DELETE, turn)
            if turn.fault in ("blank", "duplicate"):
                continue
            follows = "a" if speaker == "u" else "u"
            opens = speaker == "" and turn.role[:1] == "s"
            if opens or turn.role[:1] == follows:
                self._offer(best, "s" if opens else follows, cost + unfinished, edit, KEEP, turn, turn.role)
            self._offer(best, follows, cost + COST[REROLE] + unfinished, edit, REROLE, turn,
                        "assistant" if follows == "a" else "user")
        self.best = best
        self._insert()
        if "a" in best:  # what may follow an empty or just opened conversation costs at most this much more after an assistant
            for speaker, more in ("", COST[DELETE]), ("s", 0):
                if speaker in best and best[speaker][0] > best["a"][0] + more:
                    del best[speaker]
        if max(edit.length for _, edit in best.values()) >= self.settle_at:
            yield from self._settle()

    def _settle(self) -> Iterator[Edit]:
        """Give the edits on which all sequences agree, and forget them."""
        ends = [edit for _, edit in self.best.values()]
        shared = reduce(last_shared, ends)
        yield from shared.since(self.start)
        for end in ends:
            for edit in end.since(shared):
                if edit.jump.length < shared.length:
                    edit.jump = shared
        shared.before = shared.jump = self.start = shared
        shared.turn = None
        longest = max(edit.length for edit in ends)
        self.settle_at = longest + max(self.settle_after, longest - shared.length)

    def finish(self) -> Iterator[Edit]:
        """The remaining edits, once all turns have come."""
        (cost, edit), *others = [self.best[speaker] for speaker in ("", "a") if speaker in self.best]
        for other_cost, other in others:
            if other_cost < cost or other_cost == cost and comes_first(other, edit):
                cost, edit = other_cost, other
        yield from edit.since(self.start)


REPAIRED = "edit_no long, edit string, turn long, fault string, old_role string, role string, text string"


def _repair(schema: pa.Schema, rows_at_once: int = 4096):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, number, repair, found = None, 0, None, []

        def take(edits: Iterable[Edit]) -> None:
            nonlocal number
            for edit in edits:
                turn, number = edit.turn, number + 1
                found.append((key, number, edit.letter, turn and turn.number, turn and turn.fault, turn and turn.role,
                              None if edit.letter == DELETE else edit.role, turn.text if turn else ""))

        def ready() -> pa.RecordBatch:
            columns = zip(*found) if found else [[]] * len(schema)
            batch = pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)
            found.clear()
            return batch

        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "turn", "role", "text", "fault"))):
                if repair is None or conv_id != key:
                    if repair:
                        take(repair.finish())
                    key, number, repair = conv_id, 0, Repair()
                take(repair.add(Turn(turn, role, text, fault)))
                if len(found) >= rows_at_once:
                    yield ready()
        if repair:
            take(repair.finish())
        yield ready()

    return run


def _faults(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation whole in one partition."""
    known = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[
        F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    words = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(words == "", FAULTS[0]).when(F.col("copy") > 1, FAULTS[1])
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), FAULTS[2]))
    return known.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by their number, null first, then by role and text. A turn's fault is the first
    that holds: blank, duplicate (the conversation had the same role and text before) or truncated
    (it ends without ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted. The result has a
    row per edit, numbered from 1 in each conversation: ``edit`` is K for a kept turn, R for one
    given to another speaker, D for a deleted and I for an inserted one; ``role`` is null for
    deleted turns. Only the first letter of a role counts: s, u or a. Null roles and texts are
    empty, a null ``conv_id`` is a conversation of its own, and other columns are left out.

    Spark sorts each conversation, however long, and a task reads it turn by turn: it holds only
    the turns whose edits are not certain yet.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    ordered = _faults(turns).sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy")
    schema = f"conv_id {key}, {REPAIRED}"
    empty = turns.sparkSession.createDataFrame([], schema).toArrow().schema
    return ordered.mapInArrow(_repair(empty), schema)


AUDIT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "repaired_sha256 string")


class Digest:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self):
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.letters: list[str] = []
        self.text = hashlib.sha256()
        self.kept = False

    def add(self, letter: str, turn: int | None, fault: str | None, old_role: str | None, role: str | None, text: str):
        self.letters.append(letter)
        self.cost += COST[letter] + (KEPT_TRUNCATED if fault == "truncated" and letter != DELETE else 0)
        if letter != DELETE:
            self.text.update((("\n" if self.kept else "") + f"{role}:{text}").encode())
            self.kept = True
        if letter == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = old_role[:1]
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn

    def values(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.text.hexdigest()


def _digest(schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            found = []
            for conv_id, *edit in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "edit", "turn", "fault", "old_role", "role", "text"))):
                if digest is None or conv_id != key:
                    if digest:
                        found.append((key, *digest.values()))
                    key, digest = conv_id, Digest()
                digest.add(*edit)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*found), schema)], schema=schema)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((key, *digest.values()), schema)], schema=schema)

    return run


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: what was wrong, and what the repair did.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the turns by their first fault, ``illegal`` the neighbouring
    turns that do not follow each other in a sound conversation. ``audit`` holds the letters of
    all edits, ``cost`` their price, and ``repaired_sha256`` the hash of the repaired turns as
    ``role:text`` lines. The repaired turns are read in their order, where they were made.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, {AUDIT}"
    return repair_conversations(turns).mapInArrow(_digest(turns.sparkSession.createDataFrame([], schema).toArrow().schema), schema)
