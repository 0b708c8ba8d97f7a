"""Quality rules on whole texts, with repetition measured by a suffix array.

The suffix array of a text's words and its longest-common-prefix intervals give
every maximal repeated passage. The union of their spans says how much of a text
is repetition, and the longest of them whether one long passage recurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words",
            "longest_repeat"]


def repeat_lengths(codes: np.ndarray) -> np.ndarray:
    """For each place, how many items from there on occur again elsewhere in ``codes``.

    Suffixes are sorted by doubling. The orders of all rounds are kept, so that
    the common prefix of neighbours in the suffix array is found by halving, and
    a place's longest one is that of the deepest interval that holds it.
    """
    size = len(codes)
    ranks, step = [np.append(np.unique(codes, return_inverse=True)[1], -1)], 1
    while True:
        rank = ranks[-1]
        ahead = np.full(size, -1)
        ahead[:max(size - step, 0)] = rank[step:size]
        key = rank[:size] * (size + 1) + ahead + 1
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(size + 1, np.int64)
        rank[order], rank[size] = fresh, -1
        if fresh[-1] == size - 1:
            break
        ranks.append(rank)
        step *= 2
    first, second = order[:-1].copy(), order[1:].copy()
    common = np.zeros(size + 1, np.int64)
    for level in reversed(range(len(ranks))):
        # A rank covers 2 ** level items, or fewer at the end, where no two suffixes are equal.
        rank = ranks[level]
        same = (rank[first] == rank[second]) & (first < size) & (second < size)
        common[1:-1] += same * (1 << level)
        first = np.minimum(first + same * (1 << level), size)
        second = np.minimum(second + same * (1 << level), size)
    longest = np.empty(size, np.int64)
    longest[order] = np.maximum(common[:-1], common[1:])
    return longest


def covered(lengths: np.ndarray, least: int) -> int:
    """Places inside the union of the repeated passages of ``least`` items or more."""
    starts = np.flatnonzero(lengths >= least)
    change = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths[starts], -1)
    return int((np.cumsum(change[:-1]) > 0).sum())


def measure(text: str | None, passage_words: int) -> tuple[int, ...]:
    """The ``MEASURES`` of one text."""
    raw = (text or "").encode()
    words = raw.split()
    seen, repeated_lines = set(), 0
    for line in raw.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line and not line.isspace():
            seen.add(line)
    repeats = passages = longest = 0
    if len(words) > 5:
        codes: dict[bytes, int] = {}
        lengths = repeat_lengths(np.array([codes.setdefault(w, len(codes)) for w in words]))
        longest = int(lengths.max())
        if longest >= 5:
            repeats, passages = covered(lengths, 5), covered(lengths, passage_words)
    joined = b"".join(words)
    return (len(words), len(joined.decode()), len(raw) - len(raw.translate(None, SYMBOLS)), repeated_lines,
            repeats, passages, longest)


def judge(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, passage_words: int = 20,
          max_passage_percent: int = 15, max_longest_percent: int = 10, into: str = "quality") -> DataFrame:
    """``docs`` with the measures and the verdict on its ``text`` in a struct column ``into``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in five-word windows that the text holds
    twice. ``kept`` also needs at most ``max_passage_percent`` of the words in
    repeated passages of ``passage_words`` or more, and no repeated passage
    longer than ``max_longest_percent`` of the text (and than ``passage_words``).
    Words are cut at ASCII white space. Null texts have no words. All rows and
    columns stay as they are, but for a column that is named ``into`` already,
    which is replaced.
    """
    def score(texts: pa.Array) -> pa.Array:
        rows = [measure(text.as_py(), passage_words) for text in texts]
        columns = zip(*rows) if rows else [[]] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=MEASURES)

    measured = docs.withColumn(into, F.arrow_udf(score, ", ".join(f"{m} long" for m in MEASURES))(docs["text"]))
    value = {m: F.col(into)[m] for m in MEASURES}
    words = value["n_words"]
    failed = (words < min_words) | (100 * value["n_repeat_words"] > max_repeat_percent * words)
    repetitive = ((100 * value["n_passage_words"] > max_passage_percent * words)
                  | ((value["longest_repeat"] >= passage_words)
                     & (100 * value["longest_repeat"] > max_longest_percent * words)))
    return measured.withColumn(into, F.struct(
        *(c.alias(m) for m, c in value.items()), failed.alias("base_failed"), (~failed & ~repetitive).alias("kept")))
