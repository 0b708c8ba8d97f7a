"""Personal data in texts: fixed patterns, and boosted trees over wider candidates.

The patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers in their usual form. Generators with high recall
then propose further, overlapping spans, such as spelled-out addresses and
numbers without a prefix. Boosted trees score these by format and context, and a
threshold for each kind, set on held-out examples, selects what else to redact.
"""

from __future__ import annotations

import bisect
import collections
import functools
import itertools
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind:string,start:long,end:long,base:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: What proposes a span, by kind. All repeats are bounded or possessive, so long texts take linear time.
_CANDIDATES = (
    ("email", re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[(\[{] ?at ?[)\]}]| at ) ?"
                         r"[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[{] ?dot ?[)\]}]| dot ) ?[A-Za-z0-9-]{2,63}+){1,4}")),
    ("ip", re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){4,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")),
    ("card", re.compile(r"(?<![0-9A-Za-z.])[0-9](?:[ ./-]{0,2}[0-9]){12,18}(?![0-9A-Za-z])")),
    ("phone", re.compile(r"(?<![0-9A-Za-z.])[(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9A-Za-z])")),
)
#: Numbers in a row, and how many digits make a card or phone number and in how many groups.
_NUMBERS = re.compile(r"[0-9]{2,}+(?:[ ()./-]{1,3}[0-9]{2,}+)++")
_GROUPED = (("card", 13, 19, 5), ("phone", 9, 12, 4))
#: Words before a span that speak for its kind, and words that speak against any.
_CUES = {"email": re.compile(r"(?i)e-?mail|contact|write|reach|address"), "ip": re.compile(r"(?i)\bip\b|host|server|addr"),
         "card": re.compile(r"(?i)card|visa|payment|paid|credit"),
         "phone": re.compile(r"(?i)phone|call|\btel|mobile|fax|cell|whatsapp")}
_AGAINST = re.compile(r"(?i)order|isbn|version|invoice|page|serial|part|total|date|build|ratio|sku|hash")
_ENDINGS = re.compile(r"(?:\.|dot ?[)\]}]?) ?(?:com|org|net|edu|gov|io|info|de|fr|es|uk)$")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the ones before."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns: by kind, leftmost first, not overlapping within a kind."""
    found = []
    free, at = 0, text.find("@")
    while at >= 0:
        # The name is the run of its characters right before the sign.
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(("email", start, free))
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that might be personal data, overlapping ones included."""
    for kind, pattern in _CANDIDATES:
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()
    # Where numbers follow each other, any group of digits may begin one.
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() > 15:
            yield from _grouped_numbers(text, run.start(), run.end())


def _grouped_numbers(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Spans of whole digit groups between ``start`` and ``end`` that have the size of a card or phone number."""
    recent: collections.deque[tuple[int, int]] = collections.deque(maxlen=max(g[3] for g in _GROUPED))
    for group in _DIGITS.finditer(text, start, end):
        recent.append(group.span())
        digits = 0
        for groups, (first, last) in enumerate(reversed(recent), 1):
            digits += last - first
            for kind, least, most, limit in _GROUPED:
                if least <= digits <= most and 1 < groups <= limit:
                    yield kind, first - (kind == "phone" and text[first - 1:first] == "("), group.end()


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span, as numbers."""
    span, before = text[start:end], text[max(0, start - 28):start]
    digits = _NOT_DIGIT.sub("", span)
    groups = _DIGITS.findall(span)
    between = _NOT_DIGIT.findall(span.strip("()"))
    return [*(float(kind == k) for k in KINDS), len(span), len(digits), len(groups), max(map(len, groups), default=0),
            min(map(len, groups), default=0), len(set(between)), float(len(digits) > 1 and luhn(digits)),
            float(span[0] == "("), float(span[0] in "0"), float(bool(_CUES[kind].search(before))),
            float(bool(_AGAINST.search(before))), float("@" in span), float(bool(re.search(r"[(\[{]", span))),
            float(bool(_ENDINGS.search(span))), float(span[:2] in ("19", "20")), float("/" in span),
            float(before.rstrip(" ()./-")[-1:].isdigit()), float(text[end:end + 4].lstrip(" ()./-")[:1].isdigit()),
            len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0, float("-" in span), float(" " in span)]


def training_examples(count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of ``count`` invented sentences around invented data.

    Numbers and addresses are random, so the label follows from the template.
    """
    rng = random.Random(seed)

    def number(*sizes, join=""):
        return join.join("".join(rng.choice("0123456789") for _ in range(n)) for n in sizes)

    def word():
        return "".join(rng.choice("abcdeghilmnoprstu") for _ in range(rng.randint(2, 9)))

    def card():
        digits = rng.choice("3456") + number(14)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        return rng.choice(["", ".", "/", "  "]).join(digits[i:i + 4] for i in range(0, 16, 4))

    def email():
        at, dot = rng.choice([(" (at) ", " (dot) "), (" [at] ", "."), (" at ", " dot "), ("@ ", "."), ("(at)", ".")])
        return word() + at + word() + dot + rng.choice(["com", "org", "net", "de", "fr", "io"])

    private = {
        "email": (email, ["email", "contact me:", "write to", "", word()]),
        "ip": (lambda: ":".join(f"{rng.randrange(1 << 16):x}" for _ in range(8)), ["ip", "host", "server", ""]),
        "card": (card, ["card", "visa", "paid with", "credit card no"]),
        "phone": (lambda: rng.choice([f"({number(3)}) {number(3, 4, join='-')}", "0" + number(3, 6, join=" "),
                                      number(3, 3, 4, join=rng.choice("-. "))]), ["phone", "call", "tel.", "mobile:", ""]),
    }
    other = [lambda: f"{word()} at {word()}. {word()}", lambda: f"{word()} at {word()} . {word()}",
             lambda: f"{word()} at {word()}. {word().title()}{rng.choice(['es', 'de', 'io'])}",
             lambda: f"order {number(rng.randint(8, 16))}", lambda: f"isbn {number(3, 1, 4, 4, 1, join='-')}",
             lambda: f"{rng.randint(1900, 2030)}-{number(2, 2, join='-')} {number(2)}",
             lambda: f"{word()} {number(rng.randint(7, 19))}", lambda: f"total {number(3, 3, 3, join=' ')}",
             lambda: f"{word()} {number(2, 2, 4, join='/')}", lambda: f"{word()} {number(4, 4, 4, 4, join=' ')}",
             lambda: f"serial {number(3, 3, 4, join='-')}", lambda: f"{number(2, 2, 2, 2, 2, 2, join=':')}",
             lambda: f"{word()} {number(3, 3, 4, join=' ')}",
             lambda: " ".join(map(str, range(rng.randint(0, 5), rng.randint(9, 25))))]
    rows, labels = [], []
    while len(rows) < count:
        kind, spans = None, set()
        if rng.random() < 0.5:
            kind = rng.choice(KINDS)
            make, cues = private[kind]
            text = f"{word()} {word()} {rng.choice(cues)} "
            for _ in range(rng.choice([1, 1, 2, 3])):
                item = make()
                spans.add((len(text), len(text) + len(item)))
                text += item + rng.choice([" ", " ", ", "])
        else:
            text = f"{word()} {word()} {rng.choice(other)()} "
        for found, start, end in candidates(text + word()):
            rows.append(features(text, found, start, end))
            labels.append(found == kind and (start, end) in spans)
    return np.array(rows[:count]), np.array(labels[:count], float)


@functools.lru_cache(maxsize=2)
def span_model(examples: int = 12000, precision: float = 0.98) -> tuple[BoostedTrees, dict[str, float]]:
    """Trees fitted on ``examples`` spans, and for each kind the least score at which
    ``precision`` of as many held-out spans are personal data (over 1 if none is)."""
    model = BoostedTrees().fit(*training_examples(examples, seed=1))
    x, y = training_examples(examples, seed=2)
    scores, limits = model.probability(x), {}
    for i, kind in enumerate(KINDS):
        mine = x[:, i] == 1
        order = np.argsort(-scores[mine], kind="stable")
        right = np.cumsum(y[mine][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        limits[kind] = float(max(scores[mine][order][good[-1]], 0.5)) if len(good) else 2.0
    return model, limits


def _disjoint(spans: list[tuple]) -> list[tuple[int, int]]:
    """The union of spans as ``(start, end)`` in order."""
    union: list[tuple[int, int]] = []
    for start, end in sorted(s[1:3] for s in spans):
        if union and start < union[-1][1]:
            union[-1] = (union[-1][0], max(end, union[-1][1]))
        else:
            union.append((start, end))
    return union


def find_spans(texts: list[str], model: BoostedTrees, limits: dict[str, float]) -> list[list[tuple]]:
    """``(kind, start, end, base)`` for each text, in order of kind and start."""
    spans = [[(*s, True) for s in base_spans(text)] for text in texts]
    found = ((i, *c) for i, text in enumerate(texts) for c in dict.fromkeys(candidates(text)))
    extra = []
    while some := list(itertools.islice(found, 4096)):
        scores = model.probability(np.array([features(texts[i], *c) for i, *c in some]))
        extra += [(-score, *c) for score, c in zip(scores.tolist(), some) if score >= limits[c[1]]]
    taken = {i: _disjoint(spans[i]) for i in {e[1] for e in extra}}
    # The best score wins; of equal ones the longer span.
    for _, i, kind, start, end in sorted(extra, key=lambda e: (e[0], e[1], e[3] - e[4], e[3])):
        place = bisect.bisect_left(taken[i], (end,))
        if not place or taken[i][place - 1][1] <= start:
            taken[i].insert(place, (start, end))
            spans[i].append((kind, start, end, False))
    return [sorted(s, key=lambda x: (KINDS.index(x[0]), x[1])) for s in spans]


def redact(text: str, spans: list[tuple]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_documents(docs: DataFrame, examples: int = 12000, precision: float = 0.98,
                     into: str = "private") -> DataFrame:
    """``docs`` with a struct column ``into``: ``text`` without personal data, and the ``spans`` found.

    Positions count the code points of the given text, the end is exclusive, and
    ``base`` marks the spans of the fixed patterns, which always stay. A null text
    stays null and has no spans. All rows and columns stay as they are, but for a
    column that is named ``into`` already, which is replaced. The model is fitted
    first, on ``examples`` invented spans.
    """
    model, limits = span_model(examples, precision)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("base", pa.bool_())]))

    def search(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        spans = find_spans([t or "" for t in texts], model, limits)
        clean = [redact(text, found) if found else text for text, found in zip(texts, spans)]
        rows = [[dict(zip(("kind", "start", "end", "base"), s)) for s in found] for found in spans]
        return pa.StructArray.from_arrays([pa.array(clean, pa.string()), pa.array(rows, kind)],
                                          names=["text", "spans"])

    return docs.withColumn(into, F.arrow_udf(search, f"text string, spans {SPANS_TYPE}")(docs["text"]))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
