"""Licence scans against a search for every phrase at every word."""

from __future__ import annotations

import re
from collections import Counter

from tickerlake.llm import licences


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text):
    w, places, base, labels = words(text), [], set(), set()
    for phrase, label in licences.PHRASES:
        p = phrase.split()
        at = [i for i in range(len(w)) if w[i : i + len(p)] == p]
        places += at
        base |= {label} if at else set()
    for notice, label in licences.NOTICES:
        must = words(re.search(r"\[(.*)\]", notice)[1])
        if any(w[i : i + len(must)] == must for i in range(len(w))):
            labels.add(label)
    join = lambda found: ",".join(sorted(found))
    return (len(w), len(places), min(places, default=None), max(places, default=None), join(base), join(base | labels))


#: Invented texts around licence lines, whole, cut short and out of order.
TEXTS = [
    "Licensed under CC BY-NC 4.0.\nText by all rights", "CC-BY cc by Cc; bY", "by cc", "license public general General Public License, version 3. general public",
    "x all all rights reserved. All\x00rights--reserved", "ALL RIGHTS RESERVE", "Released under the MIT License.", "MIT License", "mit the license",
    "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.1", "überKall rights reserved", "version 2 0 apache license", "\U0001f600cc by",
    "Permission is hereby granted, free of charge, to any person", "cc " * 50 + "by " * 50, "All rights reserved. " * 3000,
]


def test_scan(spark, documents, texts):
    given = [*texts, *TEXTS, *TEXTS[:2]]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(given)], "doc_id long, text string, words string").repartition(3)
    found = {r[0] or 0: r for r in licences.scan_licences(docs).collect()}
    assert len(found) == len(given)
    for i, text in enumerate(given):
        assert tuple(found[i])[1:7] == plain_scan(text), text
        assert 0 <= found[i]["score"] <= 1 and (found[i]["score"] > 0) == (found[i]["labels"] != "")
    at = len(texts) + TEXTS.index("Released under the MIT License.")
    assert found[at]["score"] > 0.999 > found[at + 1]["score"] > 0.2
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_notices_of_ones_own(spark):
    docs = spark.createDataFrame([(1, "free to use, but ask first"), (1, "free to use"), (2, "use to free")], "doc_id long, text string")
    found = licences.scan_licences(docs, phrases=[("free to use", "free")], notices=[("[free] to use but [ask]", "ask")])
    assert Counter((r["doc_id"], r["labels"]) for r in found.collect()) == {(1, "ask,free"): 1, (1, "free"): 1, (2, ""): 1}
