"""Exact SentencePiece encoding by backtracking over merge-type vocabularies.

A sequence of pieces is what the merges produce exactly when every two adjacent
pieces stay apart if their joint text is merged anew. The encoder takes the
longest piece at each place, steps back to shorter ones where neighbours are not
compatible, and marks places from which no way leads to the end.
"""

from __future__ import annotations

import functools
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NEVER = float("-inf")
_LONG_WORD = 200  # longer words are not remembered
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class WordIds(dict):
    """Ids of words as bytes, for the words seen of late, ``limit`` of them at most."""

    def __init__(self, encode, limit: int):
        super().__init__()
        self.encode, self.half, self.older = encode, limit // 2, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) > _LONG_WORD:
            return ids
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class PieceEncoder:
    """Encodes like the sentencepiece library with the BPE model file at ``path``."""

    def __init__(self, path: str, cached_words: int = 1_200_000):
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        names = [model.id_to_piece(i) for i in range(count)]
        self.ids = {name: i for i, name in enumerate(names) if not any(test(i) for test in special)}
        self.score = {name: model.get_score(i) for name, i in self.ids.items()}
        self.bytes = {int(names[i][3:5], 16): i for i in range(count) if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces to fall back on")
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("pieces of this model run across words")
        self.joined = {name[i:i + 2] for name in self.ids for i in range(len(name) - 1)}
        self.matcher = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.matcher.add_word(name, i)
        self.matcher.make_automaton()
        self.names, self.size = names, [len(name) for name in names]
        self.reach = max(self.size)
        #: For each piece, the longest other one that it starts with, or -1.
        self.shorter = [next((self.ids[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.ids), -1)
                        for name in names]
        self.edges: dict[str, tuple[set[str], set[str]]] = {}
        self.whole: dict[int, bool] = {}
        self.apart: dict[int, bool] = {}
        self.letters = {name for name in self.ids if len(name) == 1 and name.isalpha()}
        self.parts = WordIds(self._part, cached_words // 4)
        self.words = WordIds(self._word, cached_words)

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging the best pair, leftmost first, until none is left."""
        parts, score = list(text), self.score.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != NEVER:
            at = scores.index(best)
            joined = parts[at] + parts[at + 1]
            parts[at:at + 2] = [joined]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + joined, NEVER)
            if at < len(scores):
                scores[at] = score(joined + parts[at + 1], NEVER)
        return parts

    def _edges(self, piece: str) -> tuple[set[str], set[str]]:
        """All first and all last parts that a piece has while it is being merged."""
        found = self.edges.get(piece)
        if found is None:
            parts, heads, tails = list(piece), {piece[0]}, {piece[-1]}
            while len(parts) > 1:
                scores = [self.score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                at = max(range(len(scores)), key=scores.__getitem__)
                if scores[at] == NEVER:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                heads.add(parts[0])
                tails.add(parts[-1])
            found = self.edges[piece] = (heads, tails)
        return found

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the texts of two adjacent pieces anew gives these two."""
        left, right = self.names[a], self.names[b]
        tails, heads, touching = self._edges(left)[1], self._edges(right)[0], False
        for tail in tails:
            for head in heads:
                if tail + head in self.score:
                    touching = True
        known = not touching or self.merge(left + right) == [left, right]
        if len(self.apart) > 1_000_000:
            self.apart.clear()
        self.apart[a << 32 | b] = known
        return known

    def _is_whole(self, piece: int) -> bool:
        """Whether merging the text of a piece gives that piece."""
        known = self.whole.get(piece)
        if known is None:
            known = self.whole[piece] = self.merge(self.names[piece]) == [self.names[piece]]
        return known

    def _longest(self, text: str) -> int:
        """The longest piece that ``text`` starts with."""
        end = self.matcher.longest_prefix(text)  # of a piece, perhaps not a whole one
        while (piece := self.ids.get(text[:end])) is None:
            end -= 1
        return piece

    def backtrack(self, text: str) -> list[int]:
        """Ids of the pieces of ``text``, whose characters are all in the vocabulary."""
        length, size, shorter, apart, reach = len(text), self.size, self.shorter, self.apart, self.reach
        pieces, at, failed = [], 0, bytearray((length >> 3) + 1)  # a bit for each place from which no way leads on
        piece = self._longest(text[:reach])
        while at < length:
            while piece >= 0:
                end = at + size[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    if pieces:
                        fits = apart.get(pieces[-1] << 32 | piece)
                        if fits is None:
                            fits = self.compatible(pieces[-1], piece)
                    else:
                        fits = self._is_whole(piece)
                    if fits:
                        break
                piece = shorter[piece]
            if piece >= 0:
                pieces.append(piece)
                at = end
                piece = self._longest(text[at:at + reach]) if at < length else -1
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                at -= size[piece]
                piece = shorter[piece]
        return pieces

    def _part(self, part: str) -> bytes:
        if len(part) == 1 and part not in self.ids:
            return array("i", [self.bytes[b] for b in part.encode()]).tobytes()
        return array("i", self.backtrack(part)).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        if word and self.letters.issuperset(word):
            return self._part(SPACE + word)
        return self._segment(SPACE + word)

    def _segment(self, text: str) -> bytes:
        """Ids of a stretch of text, cut first where no piece ever joins two characters."""
        joined, start, out = self.joined, 0, []
        for i in range(1, len(text) + 1):
            if text[i - 1:i + 1] not in joined:
                part = text[start:i]
                plain = part[0] == SPACE and self.letters.issuperset(part[1:]) and i > start + 1
                out.append(self.words[part[1:]] if plain else self.parts[part])
                start = i
        return b"".join(out)

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of ``text`` without a start or end id; none for a null or empty one."""
        normal = self.library.normalize(text) if text else ""
        if not normal:
            return np.empty(0, np.int32)
        if normal[0] == SPACE and SPACE * 2 not in normal and normal[-1] != SPACE:
            ids = map(self.words.__getitem__, normal[1:].split(SPACE))
        else:
            ids = map(self._segment, _SEGMENT.findall(normal))
        return np.frombuffer(b"".join(ids), np.int32)


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, so its caches serve all tasks there."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str, end_id: int | None = None) -> DataFrame:
    """``(doc_id, ids array<int>, decoded string)`` for every row of ``docs (doc_id, text)``.

    ``ids`` equal the library's, with ``end_id`` after them if given; ``decoded``
    is its text for these ids. Null texts are empty; null and repeated ids are
    kept; other columns are ignored.
    """
    def encode(batches):
        encoder = piece_encoder(model_path)
        tail = [] if end_id is None else [end_id]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.append(encoder.encode(text.as_py()), tail).astype(np.int32) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([encoder.library.decode(x.tolist()) for x in ids], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")
