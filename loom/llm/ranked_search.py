"""Ranked search: the best documents of a corpus for each of many items of text.

Documents are read in stretches, and each stretch is indexed for the items' terms. For
an item, the short posting lists are summed into accumulators first. These then act as
one more list with a bound of its own beside the long lists: documents are taken in
order from the lists that can still lift them among the best, and the other lists are
only looked up for those documents, as long as their bounds leave a chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NO_ID = np.iinfo(np.int64).max
_PIECE = 1 << 20
_STRETCH_DOCS, _STRETCH_WORDS = 8192, 1 << 21
_BLOCK_CHARS = 1 << 22
#: Bytes of terms as they are, A-Z lower-cased; all other bytes become spaces.
_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, in pieces of about a megabyte: digits, letters and all that is not ASCII."""
    data = (text or "").encode().translate(_TERMS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _stretches(batches, vocabulary: dict[bytes, int]):
    """``(document ids, terms in each, keys, how often each key occurs)``, stretch by stretch.

    A key is ``term * documents + document``; keys ascend, so each term's documents lie together.
    """
    ids, lengths, found, docs, held = [], [], [], [], 0

    def close():
        count = len(ids)
        keys = np.concatenate(found).astype(np.int64) * count + np.repeat(np.arange(count), docs)
        return np.array(ids, np.int64), np.array(lengths, np.int64), *np.unique(keys, return_counts=True)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).fill_null(_NO_ID).to_pylist(), batch.column(1)):
            mine = [np.empty(0, np.int32)]
            length = 0
            for words in terms(text.as_py()):
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                mine.append(known[known >= 0])
                length += len(words)
            ids.append(doc_id)
            lengths.append(length)
            found += mine
            docs.append(sum(map(len, mine)))
            held += docs[-1]
            if len(ids) >= _STRETCH_DOCS or held >= _STRETCH_WORDS:
                yield close()
                ids, lengths, found, docs, held = [], [], [], [], 0
    if ids:
        yield close()


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list from several: ascending documents, and the sum of their scores."""
    if len(lists) == 1:
        return lists[0]
    docs, scores = (np.concatenate(column) for column in zip(*lists))
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    return docs[first], np.add.reduceat(scores[order], first)


def best_in_stretch(lists: list[tuple[np.ndarray, np.ndarray]], short: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents whose summed scores are at least ``least`` (above 0), and these scores.

    ``lists`` hold ascending documents and their scores for one term each; those of at
    most ``short`` documents are summed into accumulators.
    """
    brief = [entry for entry in lists if len(entry[0]) <= short]
    lists = [entry for entry in lists if len(entry[0]) > short] + ([_summed(brief)] if brief else [])
    bounds = [int(scores.max()) for _, scores in lists]
    lists = [lists[i] for i in sorted(range(len(lists)), key=bounds.__getitem__, reverse=True)]
    # What the lists from each one on can add at most.
    rest = np.cumsum(sorted(bounds))[::-1].tolist() + [0]
    leading = next(i for i, bound in enumerate(rest) if bound < least)
    if not leading:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    docs, scores = _summed(lists[:leading])
    for (more, added), bound in zip(lists[leading:], rest[leading:]):
        likely = scores + bound >= least
        docs, scores = docs[likely], scores[likely]
        at = np.minimum(np.searchsorted(more, docs), len(more) - 1)
        scores = scores + np.where(more[at] == docs, added[at], 0)
    return docs[scores >= least], scores[scores >= least]


def _search_block(docs: DataFrame, block: list[tuple], k: int) -> DataFrame:
    """The ``k`` best documents for each ``(item_id, text)`` of a block: ``item, doc_id, score``."""
    items = [sorted({word for words in terms(text) for word in words}) for _, text in block]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*items)))}
    wanted = [[vocabulary[word] for word in words] for words in items]

    def count(batches):
        some = total = 0
        holding = np.zeros(len(vocabulary), np.int64)
        for ids, lengths, keys, _ in _stretches(batches, vocabulary):
            some += int((lengths > 0).sum())
            total += int(lengths.sum())
            holding += np.bincount(keys // len(ids), minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"term": np.arange(-2, len(vocabulary)), "n": [some, total, *holding]})

    # One row for each term of the block's items.
    counts = dict(docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    some, total = counts.get(-2, 0), counts.get(-1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * some + 2) / (2 * counts.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)

    def rank(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for ids, lengths, keys, times in _stretches(batches, vocabulary):
            word, doc = np.divmod(keys, len(ids))
            size = 50 + 50 * lengths * some // max(total, 1)
            scores = weights[word] * (1_000_000_000 * times // (1000 * times + 20 * size[doc]))
            cuts = np.searchsorted(word, np.arange(len(vocabulary) + 1)).tolist()
            for item, mine in enumerate(wanted):
                lists = [(doc[cuts[w]:cuts[w + 1]], scores[cuts[w]:cuts[w + 1]]) for w in mine if cuts[w] < cuts[w + 1]]
                held, held_scores = best[item]
                least = max(int(held_scores[-1]), 1) if len(held) == k else 1
                found, found_scores = best_in_stretch(lists, len(ids) // 16, least)
                if len(found):
                    held = np.concatenate([held, ids[found]])
                    held_scores = np.concatenate([held_scores, found_scores])
                    order = np.lexsort((held, -held_scores))[:k]
                    best[item] = held[order], held_scores[order]
        for item, (held, held_scores) in enumerate(best):
            if len(held):
                yield pa.RecordBatch.from_pydict({"item": np.full(len(held), item),
                                                  "doc_id": pa.array(held, mask=held == _NO_ID), "score": held_scores})

    return docs.mapInArrow(rank, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50, block_items: int = 1000) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs (doc_id, text)`` for each of ``items (item_id, text)``.

    A term weighs more the fewer documents hold it, and counts for more the more often it
    occurs in a document and the shorter that is. Documents that score 0 are left out; equal scores
    go by ascending ``doc_id``, missing ids last. Items are searched for in blocks of
    at most ``block_items``, each in two passes over the documents. A null text has no
    terms; rows that repeat an item wholly count once, and documents that share an id
    are ranked apart. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    results, block, size = [], [], 0

    def close():
        names = docs.sparkSession.createDataFrame([(i, row[0]) for i, row in enumerate(block)], "item long, item_id long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _search_block(docs, block, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))

    for row in items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        if len(block) == block_items or size > _BLOCK_CHARS:
            close()
            block, size = [], 0
        block.append(tuple(row))
        size += len(row.text or "")
    close()
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
