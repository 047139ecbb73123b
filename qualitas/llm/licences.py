"""Licence notices in documents, found by a classifier trained here.

Each line of a text is judged, and so are adjacent lines together, as notices
are often wrapped; marks of comments at the start of a line are left out.  A sparse logistic regression over
its words and word pairs names the licence family or ``unknown``.  It is
trained on variations of the notices below, against decoys and a bounded
sample of the corpus' own lines, and the probability that a prediction needs
is calibrated on lines held out from training.  A prediction stands only if the
line or lines also hold most of one of the family's notices.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.llm.words import Block, blocks, combine, hash_spans

UNKNOWN = "unknown"
# Short notices as they stand in licensed works.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "creative_commons_noncommercial": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "creative_commons": (
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "all_rights_reserved": ("All rights reserved.", "Copyright 2020 Example Corporation. All rights reserved."),
}
# Ordinary sentences that use the words of notices.
DECOYS = (
    "He lost his driving license in version two of the story.", "The general public was free to use the library.",
    "This work is hard and the conditions are not met.", "Under the terms of the treaty the border was moved.",
    "The institute released a new version of the report.", "All seats are reserved for members of the public.",
    "You may copy the file to another computer.", "The software is free for students of the university.",
    "Permission to build the house was granted in spring.", "The license plate of the car was unreadable.",
    "A person may obtain a copy of the map at the office.", "The Apache people lived in the south west.",
)
SAMPLE_DOCUMENTS = 400
VARIATIONS = 60
FALSE_ALARMS = 0.001
AGREEMENT = 0.6
_MARKS = np.isin(np.arange(256), list(b"*/#;-%!<>|"))


@dataclass(frozen=True)
class Lines:
    """Row, number and first word of each line with words, and the hash of every word and of the pair it ends."""

    row: np.ndarray
    number: np.ndarray
    first: np.ndarray
    word: np.ndarray
    pair: np.ndarray

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Line index and hash of every word and of every word pair within a line."""
        line = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, len(self.word))))
        inner = np.ones(len(self.word), bool)
        inner[self.first] = False
        return np.concatenate([line, line[inner]]), np.concatenate([self.word, self.pair[inner]])

    def span_features(self, first: int, last: int) -> np.ndarray:
        """Hashes of the words and word pairs of adjacent lines, read as one."""
        begin = self.first[first]
        end = self.first[last + 1] if last + 1 < len(self.first) else len(self.word)
        return np.concatenate([self.word[begin:end], self.pair[begin + 1:end]])


def lines_of(block: Block) -> Lines:
    feeds = np.concatenate([[0], np.cumsum(block.data == 10)])
    number = feeds[block.start] - feeds[block.offsets[block.row]]

    def first_words(row: np.ndarray, number: np.ndarray) -> np.ndarray:
        new = np.ones(len(number), bool)
        new[1:] = (row[1:] != row[:-1]) | (number[1:] != number[:-1])
        return np.flatnonzero(new)

    start, first = block.start.copy(), first_words(block.row, number)
    for _ in range(4):
        start[first] += (start[first] < block.end[first]) & _MARKS[block.data[np.minimum(start[first], len(block.data) - 1)]]
    some = start < block.end
    start, end, row, number = start[some], block.end[some], block.row[some], number[some]
    # Marks at the end of a word are not part of it.
    end = end - np.isin(block.data[end - 1], list(b".,;:\"')")) * (end - start > 1)
    word = hash_spans(block.data, start, end)
    first = first_words(row, number)
    return Lines(row[first], number[first], first, word, np.concatenate([word[:1], combine(word[:-1], word[1:])]))


@dataclass(frozen=True)
class LicenceModel:
    """Known features (sorted hashes), their weights per family, and what a prediction needs."""

    families: tuple[str, ...]
    known: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    threshold: float
    notices: tuple[tuple[np.ndarray, ...], ...]

    def probabilities(self, line: np.ndarray, feature: np.ndarray, lines: int) -> np.ndarray:
        """Per line and family, the calibrated model's probability."""
        at, value, use = known_features(self.known, line, feature, lines)
        score = np.tile(self.bias, (lines, 1))
        np.add.at(score, line[use], self.weights[at] * value[:, None])
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def agreement(self, family: int, features: np.ndarray) -> float:
        """The largest part of one of the family's notices that a line holds."""
        return max((float(np.isin(n, features).mean()) for n in self.notices[family]), default=0.0)

    def wrapped(self, lines: Lines) -> list[tuple[int, int]]:
        """First and last index of adjacent lines that together hold most of a notice."""
        word, pair = (np.searchsorted(self.known, h) for h in (lines.word, lines.pair))
        end = np.append(lines.first[1:], len(lines.word))
        follows = np.append((lines.row[1:] == lines.row[:-1]) & (lines.number[1:] == lines.number[:-1] + 1), False)
        every = [n for family in self.notices for n in family]
        held = []
        for notice in every:
            has = np.append(np.isin(self.known, notice), False)
            hits = [has[np.minimum(at, len(self.known))] & (self.known[np.minimum(at, len(self.known) - 1)] == h)
                    for at, h in ((word, lines.word), (pair, lines.pair))]
            held.append([np.concatenate([[0], np.cumsum(h)]) for h in hits])
        longest = max(len(n) for n in every)
        found: set[tuple[int, int]] = set()
        first = last = np.arange(len(end))
        while len(first):
            going = follows[last]
            first, last = first[going], last[going] + 1
            # The lines between the first and the last hold words of the notice alone.
            going = lines.first[last] - end[first] <= longest
            first, last = first[going], last[going]
            for notice, (words, pairs) in zip(every, held):
                a, b = lines.first[first], end[last]
                least = AGREEMENT * len(notice)
                # Repeated words count twice here, so this only rules out.
                in_pairs = pairs[b] - pairs[a + 1]
                likely = (words[b] - words[a] + in_pairs >= least) & (in_pairs >= least - (len(notice) + 1) // 2)
                found.update((int(i), int(j)) for i, j in zip(first[likely], last[likely])
                             if np.isin(notice, lines.span_features(i, j)).mean() >= AGREEMENT)
        return sorted(found)


def known_features(known: np.ndarray, line: np.ndarray, feature: np.ndarray, lines: int) -> tuple[np.ndarray, ...]:
    """Index, weight and place of the features that the model knows; a line's weights would sum to 1 if it knew all."""
    at = np.minimum(np.searchsorted(known, feature), len(known) - 1)
    use = np.flatnonzero(known[at] == feature)
    return at[use], 1 / np.bincount(line, minlength=lines)[line[use]], use


def _features(texts: list[str]) -> list[np.ndarray]:
    out = []
    for text in texts:
        for block in blocks(pa.array([text.replace("\n", " ")])):
            out.append(lines_of(block).features()[1] if len(block.row) else np.zeros(0, np.uint64))
    return out


def _variations(notice: str, count: int, rng: random.Random) -> list[str]:
    """The notice as authors change it: a word left out, another year or version, words around it."""
    out = [notice]
    around = ["Copyright 2019 the authors.", "See the file for details.", "(c) 2021", "#", "//", "*", "Note:"]
    for _ in range(count - 1):
        words = notice.split()
        if len(words) > 5:
            del words[rng.randrange(len(words))]
        words = [w.replace("0", str(rng.randrange(10))) if rng.random() < 0.2 else w for w in words]
        if rng.random() < 0.4:
            words.insert(0, rng.choice(around))
        if rng.random() < 0.2:
            words.append(rng.choice(around))
        out.append(" ".join(words))
    return out


def train(spark: SparkSession, ordinary: list[str], seed: int = 7) -> LicenceModel:
    """Fit the classifier; ``ordinary`` are texts of the corpus, a few of which may hold notices themselves."""
    rng = random.Random(seed)
    families = (UNKNOWN, *NOTICES)
    notices = ((), *[tuple(np.unique(f) for f in _features(list(NOTICES[f]))) for f in families[1:]])
    known = np.unique(np.concatenate([*[f for n in notices for f in n], *_features(list(DECOYS))]))
    plain = LicenceModel(families, known, np.zeros((1, 1)), np.zeros(1), 0.0, notices)
    # The lines around a wrapped notice are mostly more of the licence, so they are no ordinary text.
    wrapped = {block.first + int(lines.row[i]) for block in blocks(pa.array(ordinary, pa.string())) if len(block.row)
               for lines in [lines_of(block)] for i, _ in plain.wrapped(lines)}
    single = [line for i, text in enumerate(ordinary) if i not in wrapped for line in text.split("\n") if line.strip()]
    background = [f for f in _features(single) if all(plain.agreement(k, f) < AGREEMENT for k in range(1, len(families)))]
    rng.shuffle(background)
    held_out, background = background[::2], background[1::2]
    labelled = [(0, f) for f in background + _features([v for d in DECOYS for v in _variations(d, VARIATIONS // 4, rng)])]
    for k, family in enumerate(families[1:], 1):
        labelled += [(k, f) for f in _features([v for n in NOTICES[family] for v in _variations(n, VARIATIONS, rng)])]

    def vector(features: np.ndarray):
        at, value, _ = known_features(known, np.zeros(len(features), int), features, 1)
        index, inverse = np.unique(at, return_inverse=True)
        return Vectors.sparse(len(known), index, np.bincount(inverse, value))

    rows = spark.createDataFrame([(float(k), vector(f)) for k, f in labelled], ["label", "features"]).coalesce(1)
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, standardization=False).fit(rows)
    model = LicenceModel(families, known, fitted.coefficientMatrix.toArray().T.copy(), fitted.interceptVector.toArray(), 0.0, notices)
    # A line too short to hold most of any notice is never confirmed, so it can't raise a false alarm.
    least = AGREEMENT * min(len(n) for family in notices for n in family)
    alarms = [1 - model.probabilities(np.zeros(len(f), int), f, 1)[0, 0] for f in held_out if len(np.unique(f)) >= least]
    threshold = max(0.5, float(np.quantile(alarms, 1 - FALSE_ALARMS))) if alarms else 0.5
    return LicenceModel(model.families, known, model.weights, model.bias, threshold, notices)


def _distinct_notices(model: LicenceModel, spans: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, str, float, float]]:
    """First line, family, probability and agreement of each notice; of overlapping finds of a family the shortest, then fullest, stays."""
    judged = []
    for first, last, features in spans:
        chance = model.probabilities(np.zeros(len(features), int), features, 1)[0]
        family = int(chance[1:].argmax()) + 1
        agreement = model.agreement(family, features)
        if 1 - chance[0] >= model.threshold and agreement >= AGREEMENT:
            judged.append((last - first, -agreement, first, family, float(chance[family])))
    taken: set[tuple[int, int]] = set()
    out = []
    for more, agreement, first, family, chance in sorted(judged):
        held = {(i, family) for i in range(first, first + more + 1)}
        if not held & taken:
            taken |= held
            out.append((first, model.families[family], chance, -agreement))
    return sorted(out)


def _find(model: LicenceModel) -> Callable:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                if not len(block.row):
                    continue
                lines = lines_of(block)
                line, feature = lines.features()
                chance = model.probabilities(line, feature, len(lines.row))
                notices = [(int(i), int(i), lines.span_features(i, i)) for i in np.flatnonzero(1 - chance[:, 0] >= model.threshold)]
                notices += [(i, j, lines.span_features(i, j)) for i, j in model.wrapped(lines)]
                rows = _distinct_notices(model, notices)
                first = np.array([r[0] for r in rows], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(block.first, block.rows).take(pa.array(lines.row[first])), pa.array(lines.number[first].astype(np.int32)),
                     *[pa.array([r[c] for r in rows], t) for c, t in ((1, pa.string()), (2, pa.float64()), (3, pa.float64()))]],
                    ["id", "line", "family", "probability", "agreement"])
    return found


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """A row for each licence notice, on one line or wrapped.

    Returns ``key``, ``line`` (its first, from 0), ``family``, ``probability`` and
    ``agreement`` (the part of a notice of the family that it holds).
    The classifier is fitted on the first lines
    of about ``sample_documents`` documents (twice as many at most), chosen by
    hash of ``key``; every line of every document is then judged.  Null and empty texts have no lines.
    """
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    share = min(1.0, sample_documents / max(1, named.count()))
    chosen = named.where("text is not null").where(F.xxhash64("id") <= F.lit(min(int(share * 2**64), 2**64 - 1) - 2**63)).limit(2 * sample_documents)
    ordinary = [r.start for r in chosen.select(F.substring_index("text", "\n", 50).alias("start")).collect()]
    hits = named.mapInArrow(_find(train(docs.sparkSession, ordinary)), "id long, line int, family string, probability double, agreement double")
    return hits.withColumnRenamed("id", key)


def licence_notices(spark, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
