"""Licence notices in texts, found through the rarest words that they must contain.

Each notice is a template: its words, and the phrases among them that must stand in their
place.  Templates are indexed by the position of these words.  A text is asked for the two
of them that are rarest in the whole corpus; their positions in the text, less those in the
template, are the places where the template may start, and only places on which both words
agree are compared word by word.  All of it is done inside the rows, so a text never moves.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases of which every place counts, with their labels.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]

#: Opening words of common licence notices with their labels; the words in brackets must be there.
NOTICES = [
    ("Released under the [MIT License]", "mit"),
    ("[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Licensed under the [Apache License, Version 2.0]", "apache-2.0"),
    ("This work is licensed under the GNU [General Public License, version 2]", "gpl-2.0"),
    ("This work is licensed under the GNU [General Public License, version 3]", "gpl-3.0"),
    ("under the terms of the GNU [Lesser General Public License]", "lgpl"),
    ("under the terms of the GNU [Affero General Public License]", "agpl"),
    ("subject to the terms of the [Mozilla Public License], v. 2.0", "mpl"),
    ("[Redistribution and use in source and binary forms], with or without modification, are permitted", "bsd"),
    ("[Permission to use, copy, modify, and/or distribute this software] for any purpose", "isc"),
    ("This is free and unencumbered software [released into the public domain]", "public-domain"),
    ("Licensed under [CC BY-SA]", "cc-by-sa"),
    ("Licensed under [CC BY-ND]", "cc-by-nd"),
    ("Licensed under [CC BY-NC] 4.0", "cc-by-nc"),
]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_TEMPLATE = ("array<struct<label: string, counted: boolean, words: array<struct<word: string, at: int, weight: double>>, "
             "musts: array<struct<word: string, at: int>>, rare: array<struct<word: string, at: array<int>>>>>")


def text_words(text: Column) -> Column:
    """The runs of letters and digits of a text, ``A``-``Z`` in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _BETWEEN), "")


def _parse(notice: str) -> tuple[list[str], list[int]]:
    """The words of a template and the places of those that must be there."""
    words, musts = [], []
    for i, part in enumerate(re.split(r"[\[\]]", notice)):
        for word in re.findall(r"[0-9a-z]+", part.lower()):
            musts += [len(words)] * (i % 2)
            words.append(word)
    return words, musts


def _templates(phrases: list[tuple[str, str]], notices: list[tuple[str, str]], rarity: dict[str, float]) -> Column:
    """The index of all templates, given how rare each of their words is."""
    found = []
    for notice, label, counted in [(f"[{p}]", label, True) for p, label in phrases] + [(n, label, False) for n, label in notices]:
        words, musts = _parse(notice)
        whole = sum(rarity.get(w, 1.0) for w in words)
        rarest = sorted({words[i] for i in musts}, key=lambda w: (-rarity.get(w, 1.0), w))[:2]
        found.append({
            "label": label, "counted": counted, "musts": [{"word": words[i], "at": i} for i in musts],
            "words": [{"word": w, "at": i, "weight": rarity.get(w, 1.0) / whole} for i, w in enumerate(words)],
            "rare": [{"word": w, "at": [i for i in musts if words[i] == w]} for w in rarest],
        })
    return F.from_json(F.lit(json.dumps(found)), _TEMPLATE)


def word_rarity(docs: DataFrame, words: list[str]) -> dict[str, float]:
    """For each of a few words, the logarithm of the share of all texts to those that hold it, above 0."""
    held = F.explode(F.array_append(F.array_intersect(F.lit(words), text_words(F.col("text"))), ""))
    counts = dict(map(tuple, docs.select(held.alias("word")).groupBy("word").count().collect()))
    return {w: math.log((counts.get("", 0) + 2) / (counts.get(w, 0) + 1)) for w in words}


def scan_licences(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Where licence phrases and notices stand in every text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of ``phrases``),
    ``first_word`` and ``last_word`` (their smallest and largest start, null without any), and
    comma-joined, sorted labels: ``base_labels`` of the phrases, ``labels`` of phrases and notices.
    ``score`` is the largest share of a found template's words, weighted by rarity, that stand
    in their place; 0 without any.  Null texts are empty; repeated rows count each; other columns
    are ignored.  The only thing collected is one count for each word of the templates.
    """
    parsed = [_parse(f"[{p}]") for p, _ in phrases] + [_parse(n) for n, _ in notices]
    rarity = word_rarity(docs, sorted({words[i] for words, musts in parsed for i in musts}))
    templates = _templates(phrases, notices, rarity)
    asked = sorted({w for words, musts in parsed for w in sorted({words[i] for i in musts}, key=lambda w: (-rarity[w], w))[:2]})

    rows = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(asked), F.struct(w.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
    rows = rows.select("doc_id", "words", places.alias("hits"))

    def starts(rare: Column) -> Column:
        """Where a template would start for each place of one of its rare words."""
        mine = F.filter("hits", lambda h: h["word"] == rare["word"])
        return F.flatten(F.transform(mine, lambda h: F.transform(rare["at"], lambda at: h["at"] - at)))

    stands = lambda start: lambda part: F.coalesce(F.get("words", start + part["at"]) == part["word"], F.lit(False))
    share = lambda t, start: F.aggregate(F.filter(t["words"], stands(start)), F.lit(0.0), lambda total, part: total + part["weight"])

    def found(t: Column) -> Column:
        agreed = F.array_intersect(starts(F.get(t["rare"], F.lit(0))), starts(F.element_at(t["rare"], -1)))
        kept = F.filter(agreed, lambda start: F.forall(t["musts"], stands(start)))
        return F.struct(t["label"].alias("label"), t["counted"].alias("counted"), kept.alias("starts"),
                        F.array_max(F.transform(kept, lambda start: share(t, start))).alias("score"))

    some = F.when(F.size("hits") > 0, F.filter(F.transform(templates, found), lambda f: F.size(f["starts"]) > 0))
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), some.alias("found"))
    base = F.filter("found", lambda f: f["counted"])
    rows = rows.select("doc_id", "n_words", "found", base.alias("base"), F.flatten(F.transform(base, lambda f: f["starts"])).alias("starts"))
    labels = lambda column: F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda f: f["label"]))), ","), F.lit(""))
    return rows.select(
        "doc_id", "n_words", F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
        labels("base").alias("base_labels"), labels("found").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("found", lambda f: f["score"])), F.lit(0.0))).alias("score"),
    )
