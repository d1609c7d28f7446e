"""Repair of conversation structure: the cheapest edits that make roles alternate.

A conversation is in order when its roles read, by their first letters, ``s?(ua)+`` or nothing at all: an optional
system turn, then user and assistant in turns. Conversations are shuffled by key and sorted by turn; one task then
streams through its rows and carries the state of a dynamic program from one Arrow batch to the next. What it
remembers of a turn is two bytes; a conversation of any length is held in memory up to a fixed number of turns and
otherwise in a file that belongs to the task alone, as Spark does when it sorts.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn costs unless it is deleted.
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}

#: Characters that count as no text.
WHITE_SPACE = " \t\n\x0b\f\r"

#: Where a repaired conversation stands, and the turns that may come next: nothing yet, system, user, assistant.
FOLLOWERS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
#: A place this much dearer than the cheapest can't win: two inserted turns and one deleted make up for any difference.
OUT_OF_REACH = 2 * COSTS[INSERT] + COSTS[DELETE]

#: Turns and characters of one conversation held in memory, and rows of one result batch.
HELD_TURNS = 20_000
HELD_CHARACTERS = 8_000_000
BATCH_ROWS = 5_000

EDITED = "key string, turn string, edit string, role string, text string, fault string, was string"
REPORT = ("key string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class Places(NamedTuple):
    """The least cost of each place (None: out of the question), and the order of the edits that lead there."""

    costs: tuple[int | None, ...]
    order: tuple[int, ...]


class Step(NamedTuple):
    """What one turn does to the places: the cost added to all, and for each place where it came from and by which edits."""

    places: Places
    added: int
    came: tuple[tuple[int, str] | None, ...]


START = Places((0, None, None, None), (0, 0, 0, 0))


def _inserting(place: int) -> Iterator[tuple[int, str]]:
    """The places reached by inserting turns of a user or an assistant."""
    edits = ""
    yield place, edits
    for _ in range(2):
        place, edits = FOLLOWERS[place].get("u") or FOLLOWERS[place]["a"], edits + INSERT
        yield place, edits


@functools.cache
def _step(places: Places, initial: str, fault: str | None) -> Step:
    """Take in one turn. Equal costs go to the edits that come first in the alphabet.

    The edits of all places end with the same turn, so none is the beginning of another, and comparing them
    by the order of the places they came from and then by their last letters is enough.
    """
    found: dict[int, tuple] = {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for source, cost in enumerate(places.costs):
        if cost is None:
            continue
        for place, inserted in _inserting(source):
            paid = cost + COSTS[INSERT] * len(inserted)
            choices = [(place, DELETE, 0)]
            if fault in (None, "truncated"):
                choices += [(to, REROLE, extra) for letter, to in FOLLOWERS[place].items() if letter in ROLES]
                if initial in FOLLOWERS[place]:
                    choices.append((FOLLOWERS[place][initial], KEEP, extra))
            for to, edit, more in choices:
                way = (paid + COSTS[edit] + more, places.order[source], inserted + edit, source)
                found[to] = min(found.get(to, way), way)
    least = min(way[0] for way in found.values())
    found = {to: way for to, way in found.items() if way[0] - least <= OUT_OF_REACH}
    ranks = {way[1:3]: rank for rank, way in enumerate(sorted(found.values(), key=lambda way: way[1:3]))}
    every = range(len(FOLLOWERS))
    return Step(
        Places(tuple(found[to][0] - least if to in found else None for to in every),
               tuple(ranks[found[to][1:3]] if to in found else 0 for to in every)),
        least, tuple((found[to][3], found[to][2]) if to in found else None for to in every),
    )


def _ending(places: Places) -> tuple[int, str]:
    """The last place of the cheapest edits, and the turns to insert after it."""
    return min(
        (cost + COSTS[INSERT] * len(inserted), places.order[source], inserted, source)
        for source, cost in enumerate(places.costs) if cost is not None
        for place, inserted in _inserting(source) if place in ENDS
    )[:1:-1]


class Conversation:
    """The turns of one conversation taken in so far."""

    _numbers: dict[Step, int] = {}
    _steps: list[Step] = []

    def __init__(self):
        self.places = START
        self.turns: list[tuple] = []
        self.chosen = array("H")
        self.characters = 0
        self.file = None
        self.parts: list[tuple[int, int]] = []

    def add(self, turn: tuple) -> None:
        """Take in one turn: (number, role, text, fault)."""
        initial = turn[1][:1]
        step = _step(self.places, initial if initial in ("s", "u", "a") else "", turn[3])
        number = self._numbers.get(step)
        if number is None:
            number = self._numbers[step] = len(self._steps)
            self._steps.append(step)
        self.places = step.places
        self.turns.append(turn)
        self.chosen.append(number)
        self.characters += len(turn[2])
        if len(self.turns) >= HELD_TURNS or self.characters >= HELD_CHARACTERS:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        at = self.file.tell()
        pickle.dump(self.chosen, self.file)
        self.parts.append((at, self.file.tell()))
        pickle.dump(self.turns, self.file)
        self.turns, self.chosen, self.characters = [], array("H"), 0

    def _back(self, chosen: array, place: int) -> tuple[list[str], int]:
        """The edits of each turn of a part that ends at ``place``, and the place where the part begins."""
        edits = []
        for number in reversed(chosen):
            place, edit = self._steps[number].came[place]
            edits.append(edit)
        edits.reverse()
        return edits, place

    def edited(self) -> Iterator[tuple]:
        """All edits in order: (number, edit, role, text, fault, role before); inserted turns have no number."""
        place, last = _ending(self.places)
        ends = [place]
        rest, place = self._back(self.chosen, place)
        for at, _ in reversed(self.parts):
            ends.append(place)
            self.file.seek(at)
            place = self._back(pickle.load(self.file), place)[1]
        place = 0

        def turn(letter: str, *parts: str | None) -> tuple:
            nonlocal place
            place = FOLLOWERS[place][letter]
            return parts

        def next_letter() -> str:
            return "a" if "a" in FOLLOWERS[place] else "u"

        for part in range(len(self.parts) + 1):
            turns, edits = self.turns, rest
            if part < len(self.parts):
                self.file.seek(self.parts[part][0])
                chosen = pickle.load(self.file)
                turns, edits = pickle.load(self.file), self._back(chosen, ends[-1 - part])[0]
            for (number, role, text, fault), edit in zip(turns, edits):
                for _ in edit[:-1]:
                    letter = next_letter()
                    yield turn(letter, None, INSERT, ROLES[letter], "", None, None)
                if edit[-1] == DELETE:
                    yield number, DELETE, role, text, fault, role
                elif edit[-1] == KEEP:
                    yield turn(role[:1], number, KEEP, role, text, fault, role)
                else:
                    letter = next_letter()
                    yield turn(letter, number, REROLE, ROLES[letter], text, fault, role)
        for _ in last:
            letter = next_letter()
            yield turn(letter, None, INSERT, ROLES[letter], "", None, None)


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, Conversation]]:
    """The conversations of one task, whose rows come in order and may span several batches."""
    current, key = None, None
    for frame in frames:
        for own, *turn in zip(*(frame[name].tolist() for name in ("key", "turn", "role", "text", "fault"))):
            if current is None or own != key:
                if current is not None:
                    yield key, current
                current, key = Conversation(), own
            current.add(tuple(turn))
    if current is not None:
        yield key, current


def _edits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in EDITED.split(", ")]
    rows, characters = [], 0
    for key, conversation in _conversations(frames):
        for edited in conversation.edited():
            rows.append((key, *edited))
            characters += len(edited[3])
            if len(rows) >= BATCH_ROWS or characters >= HELD_CHARACTERS:
                yield pd.DataFrame(rows, columns=names, dtype=object)
                rows, characters = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=names, dtype=object)


def _report(edits: Iterator[tuple]) -> tuple:
    """One conversation's counts, cost, edit letters and the digest of its repaired turns."""
    audit, digest = bytearray(), hashlib.sha256()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    cost = illegal = distinct = 0
    first = last = before = None
    separator = ""
    for number, edit, role, text, fault, was in edits:
        audit += edit.encode()
        cost += COSTS[edit]
        if edit != DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
            cost += TRUNCATED_COST if fault == "truncated" else 0
        if edit == INSERT:
            continue
        if fault is not None:
            counts[fault] += 1
        if before is not None:
            illegal += before[:1] + was[:1] not in ("su", "ua", "au")
        before = was
        if number is not None and number != last:
            distinct += 1
            first, last = first or number, number
    gaps = int(last) - int(first) + 1 - distinct if last is not None else 0
    return gaps, *counts.values(), illegal, cost, audit.decode(), digest.hexdigest()


def _reports(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in REPORT.split(", ")]
    rows = []
    for key, conversation in _conversations(frames):
        rows.append((key, *_report(conversation.edited())))
        if len(rows) >= BATCH_ROWS:
            yield pd.DataFrame(rows, columns=names)
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=names)


def _in_order(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One conversation after the other, each in the order of its turns, with the first fault of every turn.

    A single shuffle deals out the conversations; both sorts and the search for repeated turns happen inside it and
    spill where they must.
    """
    rows = turns.select(
        F.col(key).cast("string").alias("key"), F.col(turn).cast("long").alias("number"),
        *[F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(alias) for name, alias in ((role, "role"), (text, "text"))],
    ).repartition("key")
    order = [F.asc_nulls_first("number"), "role", "text"]
    earlier = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("number"))) > 1
    final = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(final == "", "blank").when(earlier, "duplicate").when(~final.isin(".", "!", "?"), "truncated")
    return (
        rows.withColumn("fault", fault).sortWithinPartitions("key", *order)
        .select("key", F.col("number").cast("string").alias("turn"), "role", "text", "fault")
    )


def repaired_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Every edit of the cheapest repair, in order within each conversation.

    Returns ``key``, ``turn``, ``edit``, ``role``, ``text``, ``fault`` and ``was``, the role before. Edits are K (keep), R (take
    the role user or assistant), D (delete) and I (insert an empty turn, which has no number); leave out the rows with
    D to get the repaired conversation. Blank turns and those that repeat an earlier role and text must go. Turns
    come in order, nulls first, equal numbers by role and text. A null role or text counts as one space, null
    keys form one conversation, and an empty table has no edits. Other columns play no part.
    """
    types = dict(turns.dtypes)
    edits = _in_order(turns, key, turn, role, text).mapInPandas(_edits, EDITED)
    return edits.withColumns({"key": F.col("key").cast(types[key]), "turn": F.col("turn").cast("long")})


def conversation_reports(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, role changes out of order, cost and edits of its repair.

    ``audit`` holds the letters of ``repaired_turns`` and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    Odd rows are treated as there.
    """
    reports = _in_order(turns, key, turn, role, text).mapInPandas(_reports, REPORT)
    return reports.withColumn("key", F.col("key").cast(dict(turns.dtypes)[key]))
