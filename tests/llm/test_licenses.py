"""License notices against a plain scan. The texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from loom.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from loom.session import fresh_dir


def _words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _plain_scan(text, containment):
    words = _words(text)
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    notices = []
    for number, block in enumerate(re.split(r"\n[ \t\r]*\n", text or "")):
        for template, label in TEMPLATES.items():
            wanted = set(_words(template))
            share = len(wanted & set(_words(block))) / len(wanted)
            if share >= containment:
                notices.append((number, label, share))
    return len(words), places, sorted(notices)


def _texts():
    rng = random.Random(11)
    parts = [w for t in TEMPLATES for w in t.split()] + ["naïve", "CC", "by", "MIT", "License", "漢字", "x_1", "İ"]
    texts = [None, "", " \n\n ", "MIT  License, Apache\nLICENSE; cc-by cc by mit license", "mit\n\nlicense", "cc"]
    for _ in range(150):
        words = []
        for template in rng.sample(list(TEMPLATES), rng.randrange(1, 3)):
            words += [w for w in template.split() if rng.random() < rng.choice([.9, .97, 1])]
            words += rng.choices(parts, k=rng.randrange(0, 12))
            words[-1:] = [words[-1], rng.choice(["\n", "\n \n", ""])] if words else []
        texts.append(rng.choice([str, str.upper])(" ".join(words)))
    return texts + ["word " * 50_000 + "Released under the MIT License."]


def test_notices(spark):
    rows = list(enumerate(_texts())) + [(None, "Apache License"), (7, "cc by")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit(1).alias("row"), F.lit(2).alias("words"))
    for containment in (0.9, 0.6):
        got = scan_licenses(docs, fresh_dir(spark, "t"), containment=containment).collect()
        found = sorted((str(r.doc_id), r.n_words, sorted(map(tuple, r.places)), sorted(map(tuple, r.notices or [])))
                       for r in got)
        assert found == sorted((str(i), *_plain_scan(text, containment)) for i, text in rows)
    assert scan_licenses(docs.where("false"), fresh_dir(spark, "t")).count() == 0
