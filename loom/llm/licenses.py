"""License notices in texts, by phrases and by an exact set-similarity join with templates.

A block of text (a stretch without blank lines) matches a template if it holds at least
a given share of the template's distinct words. Words are ordered by how rare they are
in the whole corpus. To reach the share, a block must hold one of the rarest few words
of a template (its prefix), have enough words (length), and have enough words left on
both sides from the first common one on (position); only blocks that pass all three are
compared. Everything is built-in Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.sources.stages import save_stage

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices and opening terms of common licenses, and their labels.
TEMPLATES = {
    "Released under the MIT License.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction, including without limitation the rights to "
    "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "This is free and unencumbered software released into the public domain.": "unlicense",
}

#: Characters between words: all of ASCII but letters and digits.
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_GAP}]+"), "")


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def phrase_places(text: Column, phrases: Mapping[str, str]) -> Column:
    """``array<struct<start, label>>``: where each phrase's words stand, counted in words from 0."""
    split = {phrase: phrase.split() for phrase in phrases}
    longest = max(map(len, split.values()))
    anywhere = "|".join(f"[{_GAP}]+".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
                                          for word in words) for words in split.values())
    # Only A-Z are lower-cased. Each word is seen with those after it.
    words = _words(F.translate(text, _UPPER, _LOWER))
    ahead = F.arrays_zip(*(F.slice(words, i + 1, F.greatest(F.size(words), F.lit(1))).alias(f"w{i}")
                           for i in range(longest)))

    def label(here: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, parts in split.items():
            same = F.lit(True)
            for i, part in enumerate(parts):
                same = same & (here[f"w{i}"] == part)
            found = F.when(same, phrases[phrase]).otherwise(found)
        return found

    places = F.filter(F.transform(ahead, lambda here, i: F.struct(i.cast("long").alias("start"),
                                                                  label(here).alias("label"))),
                      lambda place: place["label"].isNotNull())
    return F.when(text.rlike(anywhere), places).otherwise(F.array().cast("array<struct<start:bigint,label:string>>"))


def template_matches(blocks: DataFrame, templates: Mapping[str, str], containment: float) -> DataFrame:
    """``row, block, label, containment`` for every block that holds enough of a template.

    ``blocks (row, block, words)`` has the distinct template words of each block.
    """
    split = [(label, set("".join(c if c.isalnum() else " " for c in text.lower()).split()))
             for text, label in templates.items()]
    known = set().union(*(words for _, words in split))
    counted = blocks.select(F.explode("words").alias("word")).groupBy("word").count()
    count = dict(counted.collect())  # at most one row for each template word
    ranked = sorted(known, key=lambda word: (count.get(word, 0), word))
    index, least = [], len(known)
    for label, words in split:
        words, need = sorted(words, key=ranked.index), math.ceil(containment * len(words) - 1e-9)
        least = min(least, need)
        index += [F.struct(F.lit(words[i]).alias("word"), F.lit(i).alias("at"), F.lit(label).alias("label"),
                           _texts(words).alias("template"), F.lit(need).alias("need"))
                  for i in range(len(words) - need + 1)]
    prefixes = blocks.sparkSession.range(1).select(F.inline(F.array(*index)))
    ordered = blocks.where(F.size("words") >= least).select(
        "row", "block", F.array_intersect(_texts(ranked), "words").alias("words"))
    common = F.array_intersect("template", "words")
    # The prefixes are as few as the templates' words.
    return (ordered.select("*", F.posexplode("words").alias("place", "word")).join(F.broadcast(prefixes), "word")
            .where(F.least(F.size("template") - F.col("at"), F.size("words") - F.col("place")) >= F.col("need"))
            .select("*", common.alias("common"))
            # A pair may share several prefix words; the first one stands for it.
            .where((F.get("common", F.lit(0)) == F.col("word")) & (F.size("common") >= F.col("need")))
            .select("row", "block", "label", (F.size("common") / F.size("template")).alias("containment")))


def scan_licenses(docs: DataFrame, work_dir: str, phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, str] = TEMPLATES, containment: float = 0.9) -> DataFrame:
    """``doc_id, n_words, places, notices`` for every row of ``docs (doc_id, text)``.

    ``places`` are those of the ``phrases``, by ascending start; ``notices``
    (``block, label, containment``) are the blocks that hold at least the share
    ``containment`` of a template's distinct words. A null text is empty; null and
    repeated ids stay rows of their own; other columns are ignored. The words of all
    texts that occur in templates are kept under ``work_dir``.
    """
    text = F.coalesce("text", F.lit(""))
    known = sorted(set("".join(c if c.isalnum() else " " for c in " ".join(templates).lower()).split()))
    blocks = F.transform(F.transform(F.split(text, r"\n[ \t\r]*\n"), lambda block: _words(F.lower(block))),
                         lambda words: F.struct(F.size(words).alias("n"),
                                                F.array_intersect(_texts(known), words).alias("words")))
    scanned = save_stage(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                    phrase_places(text, phrases).alias("places"), blocks.alias("blocks")),
        f"{work_dir}/scanned")
    words = scanned.select("row", F.posexplode("blocks.words").alias("block", "words"))
    notices = template_matches(words, templates, containment).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("block", "label", "containment"))).alias("notices"))
    total = F.aggregate("blocks.n", F.lit(0).cast("long"), lambda a, n: a + n)
    return scanned.join(notices, "row", "left").select("doc_id", total.alias("n_words"), "places", "notices")
