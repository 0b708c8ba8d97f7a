"""Repair of damaged conversations by the cheapest edits.

A repaired conversation may begin with a system turn; after that, user and assistant
take turns, and the assistant has the last word. Turns are read in order, and for
each way a conversation can stand at that point only the cheapest edits that lead
there survive. The survivors' edits form a tree with reference counts: what all
survivors have in common is settled and leaves at once, so a long conversation is
never held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5  # CUT_OFF: a kept turn whose text breaks off
ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\v\f\r"
#: Role initials that may follow each one; the empty one stands for the start.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_SQL = {pa.int64(): "long", pa.string(): "string"}
_EDITS = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("fault", pa.string()),
                    ("turn", pa.int64()), ("role_before", pa.string()), ("role", pa.string()), ("text", pa.string())])
_REPORT = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal",
                                                     "cost")]
                    + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {_SQL[field.type]}" for field in schema)


def text_fault(text: str, seen: bool) -> str | None:
    """The first of a turn's faults. ``seen``: an equal turn came before."""
    rest = text.rstrip(_SPACE)
    if not rest:
        return "blank"
    if seen:
        return "duplicate"
    return None if rest[-1] in ".!?" else "truncated"


class _Step:
    """An edit, the edit before it, and how many later edits or survivors build on it."""

    __slots__ = ("before", "edit", "users")

    def __init__(self, before: _Step | None, edit: tuple | None):
        self.before, self.edit, self.users = before, edit, 0


class Repair:
    """The cheapest edits of one conversation; of equally cheap ones, those whose initials sort first.

    A survivor is ``(cost, rank, tail, step)``. ``rank`` orders the survivors by all
    their edits up to the last turn read, and ``tail`` holds the insertions after
    it, so ties are decided by complete sequences without reading them again.
    """

    def __init__(self) -> None:
        self.settled = _Step(None, None)
        self.survivors: dict[str, tuple] = {}
        self.waiting, self.patience = 0, 32
        self._replace({"": (0, 0, "", self.settled)})

    def _replace(self, found: dict[str, tuple]) -> None:
        """Make ``found`` the survivors, with insertions where they are the cheapest way."""
        for state, then in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
            if state in found:
                cost, rank, tail, step = found[state]
                way = (cost + INSERT, rank, tail + "I")
                if then not in found or way < found[then][:3]:
                    found[then] = (*way, _Step(step, ("I", INSERT, None, None, None, ROLES[then], "")))
        # Whatever follows the start can follow an assistant's turn at the price of deleting
        # a system turn; whatever follows a system turn can follow either for nothing.
        if found["a"][0] + DELETE < found.get("", found["a"])[0]:
            del found[""]
        if "s" in found and min(found["a"][0], found.get("", found["a"])[0]) < found["s"][0]:
            del found["s"]
        before, self.survivors = self.survivors, found
        for *_, step in found.values():
            step.users += 1
            while step.users == 1 and step.before:
                step = step.before
                step.users += 1
        for *_, step in before.values():
            step.users -= 1
            while not step.users and step.before:
                step = step.before
                step.users -= 1

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Take the next turn; yields the edits that are settled by now."""
        ways: dict[str, tuple] = {}

        def offer(state, cost, rank, tail, step, edit):
            if state not in ways or (cost, rank, tail) < ways[state][:3]:
                ways[state] = (cost, rank, tail, step, edit)

        for state, (cost, rank, tail, step) in self.survivors.items():
            offer(state, cost + DELETE, rank, tail + "D", step, ("D", DELETE, fault, turn, role, None, None))
            if fault in ("blank", "duplicate"):
                continue
            extra = CUT_OFF if fault else 0
            for then in _NEXT[state]:
                if role[:1] == then:
                    offer(then, cost + extra, rank, tail + "K", step, ("K", extra, fault, turn, role, role, text))
                elif then in ROLES:
                    offer(then, cost + extra + REROLE, rank, tail + "R", step,
                          ("R", extra + REROLE, fault, turn, role, ROLES[then], text))
        order = sorted(ways, key=lambda state: ways[state][1:3])
        self._replace({state: (ways[state][0], order.index(state), "", _Step(*ways[state][3:])) for state in order})
        self.waiting += 1
        if self.waiting >= self.patience:
            yield from self._settle(next(iter(self.survivors.values()))[3])

    def _settle(self, step: _Step) -> Iterator[tuple]:
        """The edits that every survivor shares; the next look waits until as many more are read as stay."""
        path = []
        while step is not self.settled:
            path.append(step)
            step = step.before
        while path and self.settled.users == 1:
            self.settled = path.pop()
            self.settled.before = None
            yield self.settled.edit
        self.waiting, self.patience = 0, max(32, len(path))

    def finish(self) -> Iterator[tuple]:
        """The edits still open, once the conversation is over."""
        *_, step = min((self.survivors[state] for state in ("", "a") if state in self.survivors),
                       key=lambda way: way[:3])
        path = []
        while step is not self.settled:
            path.append(step.edit)
            step = step.before
        yield from reversed(path)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair ``turns (conv_id, turn, role, text)``, conversation by conversation.

    Each turn is kept (``K``), given to the user or the assistant (``R``) or deleted
    (``D``), and empty turns are inserted (``I``) where one is missing. Blank turns and
    repeats of an earlier one are always deleted. ``role`` and ``text`` are those
    after the edit, null for deleted turns; ``fault`` names what was wrong with the
    text. A null role or text is an empty one; turns without a number come first, and turns with
    equal numbers are ordered by role and text. Turns without a ``conv_id`` form
    one conversation. Other columns are ignored. The rows of a conversation lie side by side, in order.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    alike = Window.partitionBy("conv_id").orderBy("role", "text", "turn")
    same = [F.lag(c).over(alike) == F.col(c) for c in ("role", "text")]
    rows = rows.select("*", F.coalesce(same[0] & same[1], F.lit(False)).alias("seen"))

    def repair(batches):
        current, work, out = None, None, []

        for rows in batches:
            for conv_id, turn, role, text, seen in zip(*(column.to_pylist() for column in rows.columns)):
                if work is None or conv_id != current:
                    if work:
                        out += [(current, *edit) for edit in work.finish()]
                    current, work = conv_id, Repair()
                out += [(conv_id, *edit) for edit in work.read(turn, role, text, text_fault(text, seen))]
                if len(out) >= 2000:
                    yield _batch(out, _EDITS)
                    out = []
        if work:
            out += [(current, *edit) for edit in work.finish()]
        if out:
            yield _batch(out, _EDITS)

    # The window has brought each conversation to one task; here it is only sorted again.
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text", "seen").mapInArrow(repair, _ddl(_EDITS))


class _Tally:
    """What the edits of one conversation say about it."""

    def __init__(self) -> None:
        self.least = self.turn = self.role = None
        self.numbers = self.illegal = self.cost = self.kept = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit: list[str] = []
        self.digest = hashlib.sha256()

    def add(self, edit, cost, fault, turn, before, role, text) -> None:
        self.cost += cost
        self.audit.append(edit)
        if edit != "I":
            if turn is not None and turn != self.turn:
                self.least = turn if self.least is None else self.least
                self.turn, self.numbers = turn, self.numbers + 1
            if fault:
                self.faults[fault] += 1
            if self.role is not None:
                self.illegal += self.role + before[:1] not in ("su", "ua", "au")
            self.role = before[:1]
        if edit != "D":
            self.digest.update(f"{chr(10) * (self.kept > 0)}{role}:{text}".encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = self.turn - self.least + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, which come straight from ``repair_conversations``.

    Counts what was wrong: missing turn numbers (``gaps``), each kind of fault, and
    neighbouring turns whose roles cannot follow each other (``illegal``). ``audit``
    holds the initials of the edits and ``repaired_sha256`` the digest of the repaired
    ``role:text`` lines.
    """
    def fold(batches):
        current, tally, out = None, None, []
        for rows in batches:
            for conv_id, *edit in zip(*(column.to_pylist() for column in rows.columns)):
                if tally is None or conv_id != current:
                    if tally:
                        out.append((current, *tally.row()))
                    current, tally = conv_id, _Tally()
                tally.add(*edit)
            if out:
                yield _batch(out, _REPORT)
                out = []
        if tally:
            yield _batch([(current, *tally.row())], _REPORT)

    return edits.mapInArrow(fold, _ddl(_REPORT))
