"""Licence notices in texts, found by a trained classifier and confirmed by templates.

A notice is proposed where a text names a licence, holds the opening words of a licence text, or
speaks of a licence without a name that is known.  A sparse logistic regression over the one- and
two-word grams around the place then tells for each family, and for licences of no known family,
how likely that is its notice; ordinary uses of the same words ("a driving licence") are examples
against all of them.  Its probabilities are calibrated on examples kept out of the fit.

The family is reported only if its own name or text is there word for word.  Of two names that overlap
the longer one counts, so "CC BY-ND" is never taken for "CC BY".
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molarwatch.llm.common import hashed_sample, texts_of

# What each family is called in notices.
NAMES: dict[str, list[str]] = {
    "mit": ["MIT", "MIT License", "The MIT License", "MIT-style license", "Expat License"],
    "apache": ["Apache", "Apache License", "Apache 2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "ASL 2.0"],
    "gpl": ["GPL", "GPLv2", "GPLv3", "GPL 2.0", "GPL 3.0", "GNU GPL", "GNU General Public License", "General Public License"],
    "lgpl": ["LGPL", "LGPLv2", "LGPLv3", "LGPL 2.1", "LGPL 3.0", "GNU LGPL", "GNU Lesser General Public License",
             "GNU Library General Public License"],
    "agpl": ["AGPL", "AGPLv3", "AGPL 3.0", "GNU AGPL", "GNU Affero General Public License", "Affero General Public License"],
    "bsd": ["BSD", "BSD License", "BSD-style license", "BSD 2-Clause", "BSD 3-Clause", "BSD 2-Clause License", "BSD 3-Clause License",
            "Simplified BSD License", "New BSD License"],
    "isc": ["ISC", "ISC License"],
    "mpl": ["MPL", "MPL 2.0", "Mozilla Public License"],
    "epl": ["EPL", "EPL 1.0", "EPL 2.0", "Eclipse Public License"],
    "boost": ["BSL 1.0", "Boost Software License"],
    "unlicense": ["Unlicense", "The Unlicense"],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivs"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-sa": ["CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"],
    "cc-by-nc-nd": ["CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives", "Creative Commons Attribution-NonCommercial-NoDerivs"],
    "public-domain": ["public domain", "CC0", "CC0 1.0"],
    "reserved": ["All rights reserved"],
}
# Words by which a family's licence text, or a notice without a name, is known.
TEXTS: dict[str, list[str]] = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "reserved": ["No part of this publication may be reproduced without permission"],
}
# How notices bring in a name.
FRAMES = """
Licensed under the {}. | Licensed under {}. | Licensed under {} 4.0. | Released under the {}. | Released under {}. | Distributed under the {}.
This project is {} licensed. | This work is licensed under a {} 4.0 International License. | This software is available under the {} license.
SPDX-License-Identifier: {} | License: {} | subject to the terms of the {}, v. 2.0. | dual-licensed under {} at your option
redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation | made available under {} terms
This work is dedicated to the {}. | Released into the {}. | Published under {}. | covered by the {} | This file is part of a {} licensed library
""".replace("\n", " | ").split(" | ")
FRAMES = [f.strip() for f in FRAMES if f.strip()]
# Uses of the same words that give no licence for a text.
ORDINARY = """
He has a licence to drive a car | her driving licence was renewed | the license plate of the truck | a licensed therapist helped | poetic licence
the television licence fee rose | lost his medical license | apply for a fishing license at the office | the pub is licensed to sell beer
license agreements were discussed by lawyers | they studied at | a talk by the people of | the council granted a licence for the event
""".replace("\n", " | ").split(" | ")
UNKNOWN = "unknown"
WORDS = re.compile(r"[^\W_]+")
PARAGRAPH = re.compile(r"\S[^\n]*(?:\n[^\S\n]*\S[^\n]*)*")  # lines up to a blank one; notices are often wrapped
SPEAKS = re.compile(r"licen[sc]|rights reserved|public domain|\bcc0\b|hereby granted|redistribution and use|without permission|terms", re.I)
LICENCE_WORDS = {"license", "licence", "licensed", "licenced"}
ENDS = re.compile(r"[.,!?;]\s")
STATING = LICENCE_WORDS | {"released", "distributed", "dedicated", "reserved", "permission", "redistribution"}
NAME = "@"  # stands for the name in its context
CONTEXT = 8  # words on either side that the classifier sees
# Words that lead up to a name and belong to its notice.
LEADING = set("licensed licenced released distributed published available made under into to the a an terms of and or subject dual dedicated "
              "this work is software project file spdx license licence identifier covered by".split())


def grams(words: list[str]) -> list[str]:
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def _marked(frame: str) -> list[str]:
    """The words of a frame with the mark in its gap."""
    before, gap, after = frame.partition("{}")
    return _words(before) + [NAME] * bool(gap) + _words(after)


@dataclass
class LicenceModel:
    vocabulary: dict[str, int]
    weights: np.ndarray  # grams and a constant by families, licences of no known family last
    families: list[str]
    temperature: float
    openings: dict[str, list[tuple[tuple[str, ...], str]]]  # first word -> whole name or text and its family, longest first

    def probabilities(self, words: list[str]) -> np.ndarray:
        """For each family, how likely the words are its notice."""
        seen = {k for g in grams(words) if (k := self.vocabulary.get(g)) is not None}
        return _sigmoid((self.weights[list(seen)].sum(axis=0) + self.weights[-1]) / self.temperature)


def _openings(names: dict[str, list[str]], texts: dict[str, list[str]]) -> dict[str, list[tuple[tuple[str, ...], str]]]:
    found: dict[str, list[tuple[tuple[str, ...], str]]] = {}
    for family, known in [*names.items(), *texts.items()]:
        for words in map(_words, known):
            found.setdefault(words[0], []).append((tuple(words), family))
    return {first: sorted(known, key=lambda k: -len(k[0])) for first, known in found.items()}


def named(words: list[str], openings: dict[str, list[tuple[tuple[str, ...], str]]]) -> list[tuple[int, int, str]]:
    """``first, end, family`` of every name and licence text in ``words``; the longest at each place."""
    found, at = [], 0
    while at < len(words):
        known = next((k for k in openings.get(words[at], ()) if tuple(words[at:at + len(k[0])]) == k[0]), None)
        if known:
            found.append((at, at + len(known[0]), known[1]))
            at += len(known[0])
        else:
            at += 1
    return found


def around(words: list[str], first: int, end: int, places: list[tuple[int, int, str]]) -> list[str]:
    """What the classifier sees of a place: its context without the names of other notices, with the
    place's own name, if it is one, put behind a mark."""
    other = {i for a, b, _ in places for i in range(a, b)}
    before = [words[i] for i in range(max(first - CONTEXT, 0), first) if i not in other]
    after = [words[i] for i in range(end, min(end + CONTEXT, len(words))) if i not in other]
    own = words[first:end]
    return [*before, NAME, *after, "", *own] if first in other else before + own + after


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 400, penalty: float = 1e-5) -> np.ndarray:
    """A logistic regression for each column of ``y``, by accelerated gradient descent."""
    w = before = np.zeros((x.shape[1], y.shape[1]), np.float32)
    step = np.float32(4 / np.square(np.linalg.norm(x, axis=1)).mean())
    for k in range(steps):
        ahead = w + np.float32(k / (k + 3)) * (w - before)
        before, w = w, ahead - step * (x.T @ (_sigmoid(x @ ahead) - y) / np.float32(len(x)) + np.float32(penalty) * ahead)
    return w


def train_licence_model(ordinary: list[str], names: dict[str, list[str]] | None = None, texts: dict[str, list[str]] | None = None,
                        seed: int = 0) -> LicenceModel:
    """Fit on notices made of ``names`` and frames, and against ``ordinary`` paragraphs.

    Notices stand between ordinary words, as in running text.  Licences of no known family get made-up
    names.  A name without any word of licensing is ordinary text, unless it says so itself.  A quarter
    of the examples sets the temperature that calibrates probabilities."""
    names, texts = (NAMES, TEXTS) if names is None else (names, texts or {})
    rng = np.random.default_rng(seed)
    families = [*dict.fromkeys([*names, *texts]), UNKNOWN]
    openings, every = _openings(names, texts), [name for known in names.values() for name in known]
    filler = [w for p in ordinary for w in _words(p)] or ["text"]
    some = lambda least, most: [filler[i] for i in rng.integers(0, len(filler), rng.integers(least, most + 1))]
    rows: list[tuple[str | None, list[str]]] = [(None, _words(p)[:2 * CONTEXT]) for p in ordinary]

    def add(family: str | None, words: list[str], seen: str | None = None) -> None:
        """An example, seen from the name of ``seen`` in it, or else from its licence word.  Some notices
        have another beside them."""
        before, after = some(0, CONTEXT), some(0, CONTEXT)
        if family in names and rng.random() < 0.5:
            other = _words(FRAMES[rng.integers(len(FRAMES))].format(every[rng.integers(len(every))]))
            before, after = (other, after) if rng.random() < 0.5 else (before, other)
        first, end = len(before), len(before) + len(words)
        words = before + words + after
        places = named(words, openings)
        own = [p[:2] for p in places if p[2] == seen and first <= p[0] < end]
        own += [(i, i + 1) for i in range(first, end) if words[i] in LICENCE_WORDS] + [(first, first + 1)]
        rows.append((family, around(words, *own[0], places)))

    for family, known in names.items():
        for name in known * -(-6 // len(known)):  # about equally many examples of each family
            own = family == "reserved" or bool(LICENCE_WORDS & set(_words(name)))
            for frame in FRAMES:
                add(family, _words(frame.format(name)), family)
            for _ in range(4):
                add(family if own else None, _words(name), family)
    for family, known in texts.items():
        for text in known * 8:
            add(family, _words(text), family)
    for frame in FRAMES * 12:
        made_up = [*some(1, 3), *(["license"], ["public", "license"], ["licence"], ["license", "2", "0"], [])[rng.integers(5)]]
        if LICENCE_WORDS & set(_words(frame)) | LICENCE_WORDS & set(made_up):
            add(UNKNOWN, _words(frame.format(" ".join(made_up))))
    for phrase in ORDINARY * 12:
        add(None, _words(phrase))

    # Words of ordinary text tell nothing by themselves.
    telling = {g for known in [*names.values(), *texts.values(), FRAMES, ORDINARY] for t in known for g in grams(_marked(t))}
    vocabulary = {g: k for k, g in enumerate(sorted(telling - set(filler)))}
    x = np.zeros((len(rows), len(vocabulary) + 1), np.float32)
    x[:, -1] = 1
    for i, (_, words) in enumerate(rows):
        x[i, [vocabulary[g] for g in grams(words) if g in vocabulary]] = 1
    y = np.array([[k == family for family in families] for k, _ in rows], np.float32)
    aside = rng.random(len(rows)) < 0.25
    weights = _fit(x[~aside], y[~aside])

    def surprise(t: float) -> float:
        z = x[aside] @ weights / t
        return float((np.logaddexp(0, z) - z * y[aside]).mean())

    return LicenceModel(vocabulary, weights, families, float(min(np.geomspace(0.25, 4, 33), key=surprise)), openings)


def licence_spans(text: str, model: LicenceModel, min_probability: float) -> list[dict]:
    """Notices of one text as ``family, start, end, probability``, in order.

    ``start`` and ``end`` are the code points of the words that make up the notice."""
    found: list[dict] = []
    for paragraph in PARAGRAPH.finditer(text):
        words = [w.lower() for w in WORDS.findall(text, *paragraph.span())]
        places, covered = named(words, model.openings), 0
        speaking = [i for i, w in enumerate(words) if w in LICENCE_WORDS]
        if not places and not speaking:
            continue
        at = [(m.start(), m.end()) for m in WORDS.finditer(text, *paragraph.span())]
        taken, already = set(), len(found)

        def same_sentence(i: int) -> bool:
            """Whether neither punctuation nor a new notice parts word ``i`` from the one before."""
            begins = words[i + 1:i + 2] in (["under"], ["into"]) and not ENDS.search(text, at[i][1], at[i + 1][0])
            return not begins and not ENDS.search(text, at[i - 1][1], at[i][0])

        def report(family: str, first: int, end: int, p: float) -> None:
            nonlocal covered
            while first > covered and words[first - 1] in LEADING and not ENDS.search(text, at[first - 1][1], at[first][0]):
                first -= 1
            while end < len(words) and words[end] in LICENCE_WORDS and same_sentence(end):
                end += 1
            taken.update(range(first, end))
            covered = end
            if family in {n["family"] for n in found[already:]} and not STATING & set(words[first:end]):
                return  # the notice's text mentions its licence again
            found.append({"family": family, "start": at[first][0], "end": at[end - 1][1], "probability": p})

        for first, end, family in places:
            p = float(model.probabilities(around(words, first, end, places))[model.families.index(family)])
            if p >= min_probability:
                report(family, first, end, p)
        covered, near = 0, {i for a, b, _ in places for i in range(a, b)}  # words that speak of a known licence
        for first, end, _ in places:
            while first > 0 and same_sentence(first):
                first -= 1
                near.add(first)
            while end < len(words) and same_sentence(end):
                near.add(end)
                end += 1
        for i in speaking:
            if i in taken or i in near or i < covered:
                continue
            p = float(model.probabilities(around(words, i, i + 1, places))[-1])
            if p >= min_probability:
                report(UNKNOWN, i, i + 1, p)
                covered = i + CONTEXT
    return sorted(found, key=lambda n: (n["start"], n["end"]))


NOTICE = "struct<family: string, start: long, end: long, probability: double>"
_ARROW = pa.list_(pa.struct([("family", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))


def scan_licences(docs: DataFrame, min_probability: float = 0.5, ordinary: int = 500) -> DataFrame:
    """``doc_id, notices`` for every document of ``docs`` (``doc_id``, ``text``).

    ``family`` is a key of ``NAMES``, or ``unknown`` for a licence of none of them.  The class of ordinary
    text is trained on the first lines, free of licence words, of about ``ordinary`` documents chosen by
    a hash of their id.  A null or empty text has no notices; repeated rows each get their row."""
    texts = texts_of(docs)
    lines = hashed_sample(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ordinary).select(
        F.substring(F.substring_index("text", "\n", 1), 1, 500).alias("line"))
    sample = [r.line for r in lines.filter("line is not null").collect() if not SPEAKS.search(r.line)]
    model = train_licence_model(sorted(sample))

    def scanned(batches):
        for batch in batches:
            rows = [licence_spans(t.as_py(), model, min_probability) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, _ARROW)], ["doc_id", "notices"])
    return texts.mapInArrow(scanned, f"doc_id long, notices array<{NOTICE}>")
