"""Repair of conversations whose turns don't alternate, with the cheapest edits.

A sound conversation is empty, or has at most one system turn and then user and
assistant in turns, the assistant last.  Each row is kept, given another role or deleted,
and empty turns are put in where one is missing.

All choices are made by one integer minimum.  The weight of a sequence of edits has its
cost in the high digits.  The low digits are a field of two letters for each row, unused
places being zero, so among equally cheap edits the least number is the least text.  No
edit list is the beginning of another of equal cost: it would lack insertions only, and be
cheaper.  Minima over parts of a conversation can thus be joined.

Rows are taken in segments of ``SEGMENT_ROWS``.  Tasks find the best edits of a segment
from each state to each state, and a chain over these picks the ways that fit together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.places import with_places

SEGMENT_ROWS = 256
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Added when a truncated turn stays.
TRUNCATED_COST = 3
#: Bits of a letter; a row's field holds an insertion before the row and the row's own edit.
LETTER_BITS = 3
FIELD_BITS = 2 * LETTER_BITS
_CODES = {letter: code for code, letter in enumerate("DIKR", 1)}
_LETTERS = {code: letter for letter, code in _CODES.items()}

#: What a conversation can go on with after: nothing yet, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The role that a state lacks; insertions and new roles give this one.
LACKS = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
LEGAL = ("su", "ua", "au")
_SPACE = " \t\n\v\f\r"


def row_edits(state: int, initial: str, fault: str | None) -> Iterator[tuple[int, int, int]]:
    """Edits of one row in a state, as (cost, field, next state)."""
    inserted = NEXT[state][LACKS[state][0]]
    for before, at in (("", state), (INSERT, inserted)):
        ways = [(DELETE, at)]
        if fault not in ("blank", "duplicate"):
            ways.append((REROLE, NEXT[at][LACKS[at][0]]))
            if initial in NEXT[at]:
                ways.append((KEEP, NEXT[at][initial]))
        for letter, after in ways:
            cost = COSTS[letter] + (COSTS[INSERT] if before else 0)
            if fault == "truncated" and letter != DELETE:
                cost += TRUNCATED_COST
            yield cost, field(before + letter), after


def field(letters: str) -> int:
    """Up to two letters as a number of ``FIELD_BITS``, with zero for an unused place at the end."""
    first, second = (*(_CODES[x] for x in letters), 0, 0)[:2]
    return first << LETTER_BITS | second


def letters_of(digits: int, fields: int) -> str:
    """The letters of so many fields."""
    size = fields * FIELD_BITS // LETTER_BITS
    codes = (digits >> LETTER_BITS * (size - 1 - i) & (1 << LETTER_BITS) - 1 for i in range(size))
    return "".join(_LETTERS[c] for c in codes if c)


def best_ways(state: int, rows: list[tuple[str, str | None]], known: dict) -> list[int | None]:
    """Least weight of edits to rows (initial, fault) that lead from ``state`` to each state."""
    total = FIELD_BITS * len(rows)
    best: list[int | None] = [None] * len(NEXT)
    best[state] = 0
    for i, row in enumerate(rows, 1):
        reached: list[int | None] = [None] * len(NEXT)
        for at, weight in enumerate(best):
            if weight is None:
                continue
            if (at, row) not in known:
                known[at, row] = list(row_edits(at, *row))
            for cost, letters, after in known[at, row]:
                new = weight + (cost << total) + (letters << total - FIELD_BITS * i)
                if reached[after] is None or new < reached[after]:
                    reached[after] = new
        best = reached
    return best


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _packed(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows as batches of ``size``."""
    rows = iter(rows)
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in held], schema)


_FAULTS = [(fault, pa.int64()) for fault in ("blank", "duplicate", "truncated")]
_SEGMENT = [("talk", pa.string()), ("segment", pa.int64())]
_WAYS = pa.schema([*_SEGMENT, *_FAULTS, ("n_rows", pa.int64()), ("ways", pa.list_(pa.binary()))])
_EDITS = pa.schema([*_SEGMENT, *_FAULTS, ("cost", pa.int64()), ("edits", pa.string())])
_REPAIRED = pa.schema(
    [("talk", pa.string()), ("gaps", pa.int64()), *_FAULTS, ("illegal", pa.int64()), ("cost", pa.int64())]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _find_ways(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Best edits of each segment from every state to every state; columns talk, segment, initial, fault."""
    known: dict = {}

    def segments() -> Iterator[tuple]:
        for (talk, segment), rows in groupby(_rows(batches), itemgetter(0, 1)):
            turns = [row[2:] for row in rows]
            starts = NEXT if segment else (NOTHING,)
            weights = [w for start in starts for w in best_ways(start, turns, known)]
            faults = Counter(fault for _, fault in turns)
            ways = [None if w is None else w.to_bytes((w.bit_length() + 7) // 8, "big") for w in weights]
            yield talk, segment, *(faults[f] for f, _ in _FAULTS), len(turns), ways

    yield from _packed(segments(), _WAYS)


def chain(segments: list[tuple[int, list[int | None]]]) -> tuple[int, list[str]]:
    """Join segments (rows, weights by first and last state) at least weight: the cost, and each segment's letters.

    An insertion after the last row belongs to the last segment.
    """
    left = digits = sum(rows for rows, _ in segments) * FIELD_BITS + FIELD_BITS
    best: list[int | None] = [0, None, None, None]
    for rows, weights in segments:
        size = rows * FIELD_BITS
        left -= size
        reached: list[int | None] = [None] * len(NEXT)
        for i, way in enumerate(weights):
            start, end = divmod(i, len(NEXT))
            if best[start] is None or way is None:
                continue
            new = best[start] + (way >> size << digits) + ((way & (1 << size) - 1) << left)
            if reached[end] is None or new < reached[end]:
                reached[end] = new
        best = reached
    last_insertion = (COSTS[INSERT] << digits) + field(INSERT)
    ends = [best[NOTHING], best[ASSISTANT], None if best[USER] is None else best[USER] + last_insertion]
    least = min(w for w in ends if w is not None)
    edits, left = [], digits
    for n, (rows, _) in enumerate(segments, 1):
        fields = rows + (n == len(segments))
        left -= fields * FIELD_BITS
        edits.append(letters_of(least >> left & (1 << fields * FIELD_BITS) - 1, fields))
    return least >> digits, edits


def _choose_ways(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation, segment by segment; the first has the whole cost."""

    def chosen() -> Iterator[tuple]:
        for talk, rows in groupby(_rows(batches), itemgetter(0)):
            found = list(rows)
            segments = [(n, [None if w is None else int.from_bytes(w, "big") for w in ways]) for *_, n, ways in found]
            cost, edits = chain(segments)
            for i, (row, part) in enumerate(zip(found, edits, strict=True)):
                yield *row[:5], 0 if i else cost, part

    yield from _packed(chosen(), _EDITS)


class _Repair:
    """One conversation's figures and repaired text, built row by row."""

    def __init__(self) -> None:
        self.faults, self.cost, self.audit = [0] * len(_FAULTS), 0, []
        self.state, self.digest, self.mark = NOTHING, sha256(), ""
        self.edits: Iterator[str] | None = None
        self.illegal, self.initial = 0, None
        self.turns, self.lowest, self.highest = 0, 0, None

    def plan(self, faults: list[int], cost: int, edits: str) -> None:
        self.faults = [a + b for a, b in zip(self.faults, faults, strict=True)]
        self.cost += cost
        self.audit.append(edits)

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{self.mark}{role}:{text}".encode())
        self.state, self.mark = NEXT[self.state][role[0]], "\n"

    def read(self, turn: int | None, role: str, text: str) -> None:
        self.edits = self.edits or iter("".join(self.audit))
        if self.initial is not None and self.initial + role[:1] not in LEGAL:
            self.illegal += 1
        self.initial = role[:1]
        if turn is not None and turn != self.highest:
            self.lowest = turn if self.highest is None else self.lowest
            self.turns, self.highest = self.turns + 1, turn
        edit = next(self.edits)
        if edit == INSERT:
            self.write(LACKS[self.state], "")
            edit = next(self.edits)
        if edit != DELETE:
            self.write(LACKS[self.state] if edit == REROLE else role, text)

    def result(self) -> tuple:
        for _ in self.edits or ():
            self.write(LACKS[self.state], "")
        gaps = self.highest - self.lowest + 1 - self.turns if self.turns else 0
        return gaps, *self.faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _apply_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's edits through its rows, of which one is held at a time.

    Columns are those of ``_EDITS``, then turn, role and text; the rows with edits come first.
    """

    def repaired() -> Iterator[tuple]:
        for talk, rows in groupby(_rows(batches), itemgetter(0)):
            repair = _Repair()
            for _, segment, *faults, cost, edits, turn, role, text in rows:
                if segment is None:
                    repair.read(turn, role, text)
                else:
                    repair.plan(faults, cost, edits)
            yield talk, *repair.result()

    yield from _packed(repaired(), _REPAIRED)


def repair_conversations(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Find and mend faults in conversations (conv_id, turn, role, text).

    Rows stand in the order of turn, those without one first; rows of equal turn in the
    order of role.  A null role or text is a single space, and rows without a conv_id are one
    conversation.  A row's first fault counts: blank, duplicate (role and text stood
    earlier) or truncated (the last character that is not white space is none of ``.!?``).  Blank
    and duplicate rows are deleted.  ``expected`` may list conv_ids to report even when no
    row of them is left.  Columns with other names are ignored.

    Returns conv_id, gaps (turn numbers missing between the lowest and the highest), blank,
    duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost and
    audit (the edits' initials in order) and repaired_sha256 (digest of the repaired
    conversation, a line ``role:text`` for each turn).
    """
    space = F.lit(" ")
    # A mark before the id keeps rows without one apart from all others.
    talk = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("talk")
    role, text = F.coalesce("role", space), F.coalesce("text", space)
    same = F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)
    turns = conversations.select(talk, F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), same.alias("same"))

    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    own_fault = F.when(last == "", "blank").when(~last.isin(*".!?"), "truncated")
    placed = with_places(turns.select("talk", "turn", "role", "same", own_fault.alias("fault")), "talk", "turn", "role", "same")
    firsts = placed.groupBy("talk", "same").agg(F.min("place").alias("place")).select("talk", "place", F.lit(True).alias("first"))
    judged = placed.join(firsts, ["talk", "place"], "left").select(
        "talk",
        F.floor(F.col("place") / SEGMENT_ROWS).cast("long").alias("segment"),
        "place",
        F.left("role", F.lit(1)).alias("initial"),
        F.when(F.col("fault").eqNullSafe("blank") | F.col("first"), F.col("fault")).otherwise("duplicate").alias("fault"),
    )
    by_segment = judged.repartition("talk", "segment").sortWithinPartitions("talk", "segment", "place").drop("place")
    ways = by_segment.mapInArrow(_find_ways, _ddl(_WAYS)).repartition("talk").sortWithinPartitions("talk", "segment")
    edits = ways.mapInArrow(_choose_ways, _ddl(_EDITS))

    both = edits.unionByName(turns, allowMissingColumns=True).repartition("talk")
    both = both.sortWithinPartitions("talk", F.col("segment").asc_nulls_last(), "turn", "role", "same").drop("same")
    repaired = both.mapInArrow(_apply_edits, _ddl(_REPAIRED))
    ids = conversations if expected is None else expected
    ids = ids.select("conv_id", talk).distinct()
    columns = [F.coalesce(c, F.lit(0)).alias(c) for c in _REPAIRED.names[1:7]]
    columns += [F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")]
    return ids.join(repaired, "talk", "left").select("conv_id", *columns)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int64(): "long", pa.list_(pa.binary()): "array<binary>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)
