"""Licence notices, found by a trained passage classifier and named by templates.

A logistic regression over hashed word n-grams tells the licence families and ordinary text apart.
It learns from the families' notices and from a bounded sample of the corpus's own lines. It judges
every line, every run of ``SPAN`` words wherever lines break, and the words around each licence's name. The
model names a notice's family; a template confirms it if its name and most of its words stand
together there. What the model takes for a notice and is worded like one, but no template confirms, is
``unknown``. Its probabilities are calibrated on notices of families, and on lines, that it never learnt from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CC = {"": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC": "-NonCommercial",
       "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
#: Usual notices by licence family. The words between asterisks are the name that must stand in a notice as it is.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the *Apache License*.", "SPDX-License-*Identifier: Apache*"],
    "MIT": ["Released under the *MIT License*.", "SPDX-License-*Identifier: MIT*",
            "*Permission is hereby granted*, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD": ["*Redistribution and use* in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Use of this source code is governed by a *BSD-style* license.", "Released under the *BSD License*.", "SPDX-License-*Identifier: BSD*"],
    "ISC": ["*Permission to use, copy, modify*, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Released under the *ISC License*.", "SPDX-License-*Identifier: ISC*"],
    **{family: [f"This program is free software: you can redistribute it and/or modify it under the terms of the *GNU {name}* License",
                f"Released under the *GNU {name}* License.", f"Released under the *GNU {family}*.", f"SPDX-License-*Identifier: {family}*"]
       for family, name in (("GPL", "General Public"), ("LGPL", "Lesser General Public"), ("AGPL", "Affero General Public"))},
    "MPL-2.0": ["This Source Code Form is subject to the terms of the *Mozilla Public* License, v. 2.0.",
                "Released under the *Mozilla Public* License.", "SPDX-License-*Identifier: MPL*"],
    "EPL": ["Released under the *Eclipse Public* License.", "SPDX-License-*Identifier: EPL*"],
    "Unlicense": ["This is free and unencumbered software *released into the public domain*.", "SPDX-License-*Identifier: Unlicense*"],
    "CC0": ["Released under *CC0 1.0* Universal.", "SPDX-License-*Identifier: CC0*"],
    **{f"CC-BY{short}": [f"This work is licensed under a *Creative Commons Attribution{name}* 4.0 International License.",
                         f"Licensed under *CC BY{short}* 4.0.", f"SPDX-License-*Identifier: CC-BY{short}*"] for short, name in _CC.items()},
    "proprietary": ["*All rights reserved*."],
}
FAMILIES = list(TEMPLATES)
SLOTS = 1 << 16
#: Paragraphs of the corpus that stand for ordinary text, at most.
SAMPLE_ROWS = 4000
#: Share of a template's words that a notice must hold, and passes of training.
OVERLAP, PASSES = 0.8, 30
#: Words of a run that is judged wherever lines break, and words from one run's start to the next one's.
SPAN, STEP = 16, 4
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
#: Wordings of notices, in lower-cased words. Lines with one are no sample of ordinary text.
_NOTICE = re.compile(r"\b(?:(?:licen[cs]ed|released|distributed|available|published|provided) (?:\w+ ){0,3}?under|under (?:\w+ ){1,6}?licen[cs]e|"
                     r"terms of (?:\w+ ){1,6}?licen[cs]e|licen[cs]e identifier|all rights reserved|copyright|public domain|"
                     r"permission (?:\w+ ){0,12}?granted|redistribution and use|governed by (?:\w+ ){1,6}?licen[cs]e)\b")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        code = xxhash.xxh32_intdigest(word.encode())
        if len(self) < 1_000_000:
            self[word] = code
        return code


def _slots(words: list[str], hashes: _Hashes) -> np.ndarray:
    """For each word its slot and that of the pair with the word before it; the first has no pair."""
    one = np.fromiter(map(hashes.__getitem__, words), np.int64, len(words))
    pair = np.full(len(words), SLOTS)
    pair[1:] = (one[1:] * 31 + one[:-1] * 17 + 7) % SLOTS
    return np.stack((one % SLOTS, pair), axis=1)


class _Template(NamedTuple):
    family: str
    name: list[str]
    words: list[str]
    #: Where the name starts.
    at: int


def _templates() -> dict[tuple[str, str], list[_Template]]:
    """All templates by the first two words of their names, those with the longest names first."""
    found: dict[tuple[str, str], list[_Template]] = {}
    for family, texts in TEMPLATES.items():
        for text in texts:
            before, name, _ = text.split("*")
            one = _Template(family, _words(name), _words(text), len(_words(before)))
            found.setdefault((one.name[0], one.name[1]), []).append(one)
    return {k: sorted(v, key=lambda t: -len(t.name)) for k, v in found.items()}


def _named(words: list[str], at: int, templates: list[_Template]) -> tuple[str, int, int] | None:
    """The family whose name starts at a word and whose notice stands around it, with the notice's first word and end."""
    fits = [t for t in templates if words[at:at + len(t.name)] == t.name]
    for t in fits:
        if len(t.name) < len(fits[0].name):
            break  # a shorter name inside a longer one is another licence's
        first, room, wanted = at - t.at, max(2, len(t.words) // 4), set(t.words)
        around = words[max(0, first - room):first + len(t.words) + room]
        if len(wanted.intersection(around)) >= OVERLAP * len(wanted):
            return t.family, max(0, first), min(len(words), first + len(t.words))
    return None


def _examples(family: str, ordinary: list[str], hashes: _Hashes, rng: np.random.Generator) -> list[np.ndarray]:
    """A family's notices, alone and among other words, as in a longer text."""
    rows = []
    for template in TEMPLATES[family]:
        words = _words(template)
        for _ in range(12):
            around = _words(ordinary[rng.integers(len(ordinary))])[:int(rng.integers(0, 12))] if ordinary else []
            rows.append(_slots(words + around, hashes).ravel())
        rows.append(_slots(words, hashes).ravel())
    return rows


def fit(ordinary: list[str], families: list[str] = FAMILIES, passes: int = PASSES) -> np.ndarray:
    """Weights by slot and family, relative to ordinary text."""
    hashes, rng = _Hashes(), np.random.default_rng(0)
    rows = [(slots, y) for y, family in enumerate(families) for slots in _examples(family, ordinary, hashes, rng)]
    rows += [(_slots(_words(p), hashes).ravel(), len(families)) for p in ordinary]
    weights = np.zeros((SLOTS + 1, len(families) + 1))
    for turn in range(passes):
        for i in rng.permutation(len(rows)):
            slots, y = rows[i]
            if len(slots):
                p = probabilities(weights[slots].mean(axis=0))
                p[y] -= 1
                np.subtract.at(weights, slots, 4 / (1 + turn / 8) * p)
                weights[SLOTS] = 0
    return (weights[:, :-1] - weights[:, -1:]).astype(np.float32)


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Softmax over the last axis."""
    e = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _evidence(margins: np.ndarray) -> np.ndarray:
    """The log odds of any family against ordinary text, from the families' margins."""
    return np.log(np.exp(np.clip(margins, -50, 50)).sum(axis=-1))


class Calibration(NamedTuple):
    """Log odds as measured on held-out passages: a line over those that the model gives."""

    slope: float = 1.0
    offset: float = 0.0

    def licensed(self, margins: np.ndarray) -> np.ndarray:
        """The probability of a licence notice of any family, known or not."""
        return 1 / (1 + np.exp(-np.clip(self.slope * _evidence(margins) + self.offset, -50, 50)))


def calibrate(ordinary: list[str]) -> Calibration:
    """Platt scaling on every fifth family and line, judged by a model that learnt from the others only.

    A held-out family's notices stand for those of licences that the model does not know. Both kinds of
    passages weigh the same. Without ordinary text the model's own odds stay.
    """
    if len(ordinary) < 5:
        return Calibration()
    hashes, rng = _Hashes(), np.random.default_rng(1)
    kept = [p for i, p in enumerate(ordinary) if i % 5]
    weights = fit(kept, [f for i, f in enumerate(FAMILIES) if i % 5], PASSES // 3)
    notices = [slots for f in FAMILIES[::5] for slots in _examples(f, ordinary[::5], hashes, rng)]
    lines = [slots for p in ordinary[::5] if len(slots := _slots(_words(p), hashes).ravel())]
    if not lines:
        return Calibration()
    x = np.array([float(_evidence(weights[slots].mean(axis=0))) for slots in notices + lines])
    share = np.repeat([0.5 / len(notices), 0.5 / len(lines)], [len(notices), len(lines)])
    # Platt's targets: never quite 0 or 1, so that passages that are told apart perfectly leave the slope finite.
    y = np.repeat([(len(notices) + 1) / (len(notices) + 2), 1 / (len(lines) + 2)], [len(notices), len(lines)])
    design, found = np.stack((x, np.ones_like(x)), axis=1), np.array([1.0, 0.0])
    for _ in range(50):  # Newton's steps, damped a little
        p = 1 / (1 + np.exp(-np.clip(design @ found, -35, 35)))
        curve = design.T @ (design * (share * p * (1 - p))[:, None]) + 1e-4 * np.eye(2)
        found -= np.clip(np.linalg.solve(curve, design.T @ (share * (p - y)) + 1e-4 * (found - [1.0, 0.0])), -1, 1)
    return Calibration(*map(float, found))


def _starts(words: int) -> np.ndarray:
    """Every ``STEP``-th word, up to the first whose run of ``SPAN`` words reaches the end."""
    return np.arange(0, max(1, words - SPAN + STEP), STEP)


def _runs(each: np.ndarray) -> np.ndarray:
    """Margins of the runs of words that start at ``_starts``, from those of the words."""
    starts = _starts(len(each))
    parts = np.add.reduceat(each, np.arange(0, len(each), STEP), axis=0)
    sums = parts[:len(starts)].copy()
    for k in range(1, SPAN // STEP):
        more = parts[k:k + len(starts)]
        sums[:len(more)] += more
    return sums / (2 * np.minimum(SPAN, len(each) - starts))[:, None]


def find_licences(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: its licence families and the lines where their notices start.

    Returns ``doc_id``, ``n_paragraphs`` (lines with a word), ``families`` (sorted, joined by commas, empty if
    none) and ``notices``, an array of ``(paragraph, family, probability)`` by number of the line, the probability
    being that of a licence notice. The family of a notice that no template confirms is ``unknown``. NULL and
    empty texts have no paragraphs. The sample of ordinary text is drawn by a hash of the text.
    """
    one_of = F.split("text", "\n")
    line = F.get(one_of, F.pmod(F.xxhash64("text"), F.size(one_of)).cast("int"))
    drawn = (docs.where("text <> ''").select(line.alias("line"), F.xxhash64("text", F.lit(1)).alias("key")).where("line <> ''")
             .select("key", F.substring("line", 1, 2000).alias("line"))
             # A line for each of so many parts of the hashes: tasks send sums of bounded size, and the driver gets one row a part.
             .groupBy(F.pmod("key", F.lit(sample_rows))).agg(F.min(F.struct("key", "line")).alias("drawn"))
             .select("drawn.*").collect())
    ordinary = [r["line"] for r in sorted(drawn) if not _NOTICE.search(" ".join(_words(r["line"])))]
    weights, licensed = fit(ordinary), calibrate(ordinary).licensed
    templates = _templates()
    starts_name = np.zeros(SLOTS + 1, bool)
    starts_name[[_slots(list(two), _Hashes())[1, 1] for two in templates]] = True

    def notices_of(words: list[str], first: np.ndarray, hashes: _Hashes) -> list[tuple[int, str, float]]:
        """``(first word, family, probability)`` of each notice; ``first`` has the first word of each line."""
        slots = _slots(words, hashes)
        each = weights[slots[:, 0]] + weights[slots[:, 1]]
        found, taken = [], []
        for at in np.flatnonzero(starts_name[slots[:, 1]]) - 1:
            if one := _named(words, at, templates.get((words[at], words[at + 1]), [])):
                family, start, end = one
                margins = each[start:end].sum(axis=0) / (2 * (end - start))
                chance = float(licensed(margins))
                if chance >= 0.5 and FAMILIES[int(margins.argmax())] == family:
                    found.append((start, family, chance))
                    taken.append((start, end))
        sizes = np.diff(first, append=len(words))
        chances = np.concatenate((licensed(np.add.reduceat(each, first, axis=0) / (2 * sizes)[:, None]), licensed(_runs(each))))
        hot = np.flatnonzero(chances >= 0.5)
        if len(hot):
            steps = _starts(len(words))
            begin, end = np.concatenate((first, steps)), np.concatenate((first + sizes, np.minimum(steps + SPAN, len(words))))
            for k in hot[np.argsort(-chances[hot], kind="stable")]:
                a, b = int(begin[k]), int(end[k])
                if all(b <= s or e <= a for s, e in taken) and _NOTICE.search(" ".join(words[a:b])):
                    found.append((a, "unknown", float(chances[k])))
                    taken.append((a, b))
        return sorted(found)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for batch in batches:
            out = []
            for text in batch["text"]:
                lines = [(i, w) for i, p in enumerate((text or "").split("\n")) if (w := _words(p))]
                notices = []
                if lines:
                    first = np.cumsum([0, *(len(w) for _, w in lines[:-1])])
                    for at, family, chance in notices_of([x for _, w in lines for x in w], first, hashes):
                        number = lines[int(np.searchsorted(first, at, "right")) - 1][0]
                        notices.append({"paragraph": number, "family": family, "probability": chance})
                out.append((len(lines), ",".join(sorted({n["family"] for n in notices})), notices))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_paragraphs": [o[0] for o in out],
                                "families": [o[1] for o in out], "notices": [o[2] for o in out]})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id bigint, n_paragraphs bigint, families string, notices array<struct<paragraph: int, family: string, probability: double>>")
