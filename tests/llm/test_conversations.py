"""Conversation repair against a search over all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from loom.llm.conversations import Repair, repair_conversations, repair_report, text_fault

NAMES = {"u": "user", "a": "assistant"}


def _plain_repair(turns):
    """Cost, edits and repaired lines of the cheapest repair, by trying all edits."""
    seen, best = set(), {("", False): (0, "", ())}  # (role initials so far, after an insertion): best way
    def insert(ways):
        for _ in range(2):
            for (roles, _), (cost, audit, lines) in list(ways.items()):
                for initial, name in NAMES.items():
                    key, way = (roles + initial, True), (cost + 5, audit + "I", lines + (f"{name}:",))
                    if way < ways.get(key, (1e9,)):
                        ways[key] = way
        return ways
    best = insert(best)
    for role, text in turns:
        fault = text_fault(text, (role, text) in seen)
        seen.add((role, text))
        ways = {}
        for (roles, _), (cost, audit, lines) in best.items():
            options = [(roles, 2, "D", ())]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                options.append((roles + role[:1], extra, "K", (f"{role}:{text}",)))
                options += [(roles + i, extra + 1, "R", (f"{name}:{text}",)) for i, name in NAMES.items()]
            for after, price, edit, line in options:
                if re.fullmatch("s?(ua)*u?", after):
                    # Two ways with equal roles may differ in length only by insertions, so all stay apart.
                    way = (cost + price, audit + edit, lines + line)
                    if way < ways.get((after, False), (1e9,)):
                        ways[after, False] = way
        best = {key: way for key, way in insert(ways).items() if re.fullmatch("s?(ua)*u?", key[0])}
    return min(way for (roles, _), way in best.items() if re.fullmatch("(s?(ua)+)?", roles))


def _random_turns(rng, n):
    roles, texts = ["user", "assistant", "system", "tool", " "], ["Yes.", "No!", "well", " ", "Why?", "So."]
    return [(rng.choice(roles[:rng.choice([2, 5])]), rng.choice(texts) + (str(i) + "." if rng.random() < .7 else ""))
            for i in range(n)]


def test_cheapest_edits():
    rng = random.Random(3)
    for _ in range(400):
        turns, work, seen, edits = _random_turns(rng, rng.randrange(0, 9)), Repair(), set(), []
        work.patience = 1
        for i, (role, text) in enumerate(turns):
            edits += work.read(i, role, text, text_fault(text, (role, text) in seen))
            seen.add((role, text))
        edits += work.finish()
        lines = tuple(f"{e[5]}:{e[6]}" for e in edits if e[0] != "D")
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits), lines) == _plain_repair(turns), turns


def test_long_conversation_is_not_held():
    work, edits, most = Repair(), 0, 0
    for i in range(20_000):
        edits += sum(1 for _ in work.read(i, "user" if i % 2 == 0 else "assistant", f"{i}.", None))
        most = max(most, i + 1 - edits)
    assert most < 100


def test_report(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello."),
            (1, 4, "assistant", "Hello."), (2, None, None, None), (2, 3, "user", "why"), (3, 0, "user", ""),
            (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "1 as cost", "'x' as seen")
    got = {r.conv_id: tuple(r)[1:-1] for r in repair_report(repair_conversations(turns)).collect()}
    assert got == {1: (2, 0, 1, 0, 1, 2, "KKKD"), 2: (0, 1, 0, 1, 1, 4, "DD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                   None: (0, 0, 0, 0, 0, 0, "KK")}
    digest = {r.conv_id: r.repaired_sha256 for r in repair_report(repair_conversations(turns)).collect()}
    assert digest[1] == hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:Hello.").hexdigest()
    assert digest[2] == hashlib.sha256(b"").hexdigest()
    assert repair_report(repair_conversations(turns.where("conv_id > 9"))).count() == 0
