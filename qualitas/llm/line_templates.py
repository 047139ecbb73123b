"""Removal of lines and passages that recur across documents, with their variable fields generalised.

Lines are placed in a tree of fixed depth, as log parsers do: by their number
of words, then by their leading words.  Words with a digit are variable
fields.  Below that, a template may leave one third of the line open, so lines
that differ only there (a name, a title, a date in words) share it.  Every
line names its own possible templates by hash, so no node of the tree is ever
gathered in one task; counting the documents of each template then tells which
ones recur.

A line of several sentences is also placed sentence by sentence, so a passage
is found inside longer lines too.  There it goes only if its sentences follow
each other and are long enough together not to be a common phrase.

Every line counts for one template only, the most common of its possible ones,
and the template's first line stays: the one in the document with the smallest
id.  So no recurring line disappears everywhere.  Short lines, such as brackets
and brief answers, are never dropped.  A document that is a near copy of the one
keeping its lines is left whole, for document-level deduplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualitas.llm.columns import unused_name
from qualitas.llm.words import Block, blocks, combine, mix, shingles
from qualitas.session import cut_lineage

LEADING = 2
OPEN_PARTS = 3
# Shorter lines would agree by chance once a third of them is left open.
GENERALISED_WORDS = 9
# Shorter sentences are taken together with the next one.
SENTENCE_WORDS = 6
# Longer sentences, such as text without punctuation, are also cut after about every sixteenth word, chosen by its hash.
LONG_SENTENCE = 60
PASSAGE_WORDS = 20
# A line below both is short. The bytes let lines in scripts without spaces count.
LINE_WORDS, LINE_BYTES = 4, 60
MIN_DOCUMENTS = 3
# A near copy has this share of its words in common with the document keeping them, and this similarity to it.
# The similarity is estimated, so it lies below the 0.8 from which documents count as near duplicates.
COPY_SHARE, COPY_SIMILARITY = 0.4, 0.7
SKETCH = 128
_NO_SHINGLE = 2**31 - 1
_LINES = "id long, copy long, total int, line int, whole boolean, start int, end int, words int, template long, sketch array<int>"


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])


def _sentence_groups(block: Block, line_start: np.ndarray) -> np.ndarray:
    """The first word of each group of sentences; a group ends with a long sentence or with its line."""
    line_end = np.append(line_start[1:], True)
    stop = line_end | np.isin(block.data[block.end - 1], list(b".!?"))
    sizes = np.diff(np.flatnonzero(stop), prepend=-1)
    ends = np.flatnonzero(stop | np.repeat(sizes > LONG_SENTENCE, sizes) & (block.hash % np.uint64(16) == 0))
    long = np.diff(ends, prepend=-1) >= SENTENCE_WORDS
    return np.append(0, ends[long | line_end[ends]][:-1] + 1)


def line_keys(block: Block) -> tuple[np.ndarray, ...]:
    """The templates that each line, and each group of sentences in a longer line, may belong to.

    Returns row, line number, whether it is the whole line, first and last
    byte in the text, words and template hash.
    """
    feeds = _sums((block.data == 10).astype(np.int64))
    line = feeds[block.start] - feeds[block.offsets[block.row]]
    new = np.ones(len(line), bool)
    new[1:] = (block.row[1:] != block.row[:-1]) | (line[1:] != line[:-1])
    digits = _sums(((block.data >= 48) & (block.data <= 57)).astype(np.int64))
    variable = digits[block.end] > digits[block.start]
    fixed = _sums((~variable).astype(np.int64))
    found = []

    def add(first: np.ndarray, count: np.ndarray, whole: bool, kind: int, value: np.ndarray) -> None:
        row, size = block.row[first], count.astype(np.uint64)
        found.append((row, line[first], np.full(len(first), whole), block.start[first] - block.offsets[row],
                      block.end[first + count - 1] - block.offsets[row], count, combine(size, np.full_like(size, kind), value)))

    def hashed(first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Words, constant words, running hash over all words and hash of each run of words."""
        count = np.diff(np.append(first, len(line)))
        constant = fixed[first + count] - fixed[first]
        # A run of mostly numbers has no template: its own words stand for it.
        masked = np.repeat(2 * constant >= count, count) & variable
        place = (np.arange(len(line)) - np.repeat(first, count)).astype(np.uint64)
        total = _sums(mix(np.where(masked, np.uint64(1), block.hash) + place * np.uint64(0x9E3779B97F4A7C15)))
        return count, constant, total, total[first + count] - total[first]

    first = np.flatnonzero(new)
    count, constant, total, value = hashed(first)
    size = block.end[first + count - 1] - block.start[first]
    some = np.flatnonzero((count >= LINE_WORDS) | (size >= LINE_BYTES))
    add(first[some], count[some], True, 0, value[some])
    long = np.flatnonzero((count >= GENERALISED_WORDS) & (3 * constant > 2 * count))
    for part in range(OPEN_PARTS):
        body = count[long] - LEADING
        start, end = (first[long] + LEADING + body * p // OPEN_PARTS for p in (part, part + 1))
        add(first[long], count[long], True, part + 1, value[long] - (total[end] - total[start]))
    inner = _sentence_groups(block, new)
    words, _, _, value = hashed(inner)
    some = np.flatnonzero((words >= SENTENCE_WORDS) & (words < count[np.searchsorted(first, inner, "right") - 1]))
    add(inner[some], words[some], False, 0, value[some])
    return tuple(np.concatenate(column) for column in zip(*found))


def _sketches(block: Block) -> np.ndarray:
    """Per row, the smallest hash of its five-word shingles in each of ``SKETCH`` classes."""
    row, value = shingles(block, 5)
    out = np.full(block.rows * SKETCH, _NO_SHINGLE, np.int32)
    np.minimum.at(out, row * SKETCH + (value % np.uint64(SKETCH)).astype(np.int64), (value >> np.uint64(33)).astype(np.int32))
    return out.reshape(-1, SKETCH)


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            if not len(block.row):
                continue
            row, line, whole, start, end, words, template = line_keys(block)
            # A document's first line carries its sketch.
            leads = np.zeros(len(row), bool)
            leads[np.unique(row, return_index=True)[1]] = True
            offsets = pa.array(np.append(0, np.cumsum(leads * SKETCH)).astype(np.int32))
            sketch = pa.ListArray.from_arrays(offsets, pa.array(_sketches(block)[row[leads]].ravel()), mask=pa.array(~leads))
            ends = _sums(combine(block.hash, np.arange(len(block.hash)) - np.searchsorted(block.row, block.row)))
            total = np.bincount(block.row, minlength=block.rows)
            last = np.cumsum(total)
            copy = ends[last] - ends[last - total]
            ids = batch["id"].slice(block.first, block.rows).take(pa.array(row))
            numbers = [pa.array(c.astype(np.int32)) for c in (total[row], line, start, end, words)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(copy[row].view(np.int64)), *numbers[:2], pa.array(whole), *numbers[2:], pa.array(template.view(np.int64)), sketch],
                ["id", "copy", "total", "line", "whole", "start", "end", "words", "template", "sketch"])


def _near_copies(found: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``id`` of each document that is a near copy of one that keeps lines of it."""
    sketches = lines.where(F.col("sketch").isNotNull())
    shared = (found.where("keeper != id").groupBy("id", "keeper").agg(F.sum("words").alias("words"), F.first("total").alias("total"))
              .where(F.col("words") >= COPY_SHARE * F.col("total")))
    # Stored, so that adaptive execution can divide the copies of one document.
    asked = cut_lineage(shared.join(sketches.select("id", F.col("sketch").alias("own")), "id").select("id", "keeper", "own"))
    pairs = F.arrays_zip("own", "sketch")
    same = F.size(F.filter(pairs, lambda p: (p["own"] == p["sketch"]) & (p["own"] != _NO_SHINGLE)))
    either = F.size(F.filter(pairs, lambda p: F.least(p["own"], p["sketch"]) != _NO_SHINGLE))
    return (asked.join(sketches.select(F.col("id").alias("keeper"), "sketch"), "keeper")
            .where(same >= COPY_SIMILARITY * either).select("id").distinct())


def recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The recurring lines and sentences of each document that has any: ``id`` and ``found``.

    ``found`` is an array of ``line`` (from 0), ``start`` and ``end`` (bytes
    of the text), ``whole`` (a line, not a part of one), ``words`` and
    ``keep`` (this is the one place that keeps it).  A template recurs when
    at least ``min_documents`` different texts have it (exact copies count
    once).  Near copies of a document that keeps their lines are left out.
    """
    named = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    lines = cut_lineage(named.mapInArrow(_line_batches, _LINES))
    # Stored, so that adaptive execution can divide a common template's rows in the joins.
    several = cut_lineage(lines.groupBy("template").agg(F.min("copy").alias("_a"), F.max("copy").alias("_b"))
                          .where("_a != _b").select("template"))
    shared = cut_lineage(lines.drop("sketch").join(several, "template"))
    counted = cut_lineage(shared.groupBy("template", "copy").agg(F.lit(1).alias("one"))
                          .groupBy("template").agg(F.count("one").alias("texts")).where(F.col("texts") >= min_documents))
    # Equal lines have the same possible templates, so they choose the same one.
    chosen = (shared.join(counted, "template").repartition("id", "line").groupBy("id", "line", "start", "whole")
              .agg(F.max(F.struct("texts", "template"))["template"].alias("template"),
                   *[F.first(c).alias(c) for c in ("end", "words", "total")]))
    # Parts of a recurring line go or stay with it, so they can't keep a passage for others.
    line = Window.partitionBy("id", "line")
    chosen = cut_lineage(chosen.withColumn("_whole", F.max("whole").over(line)).where("whole = _whole").drop("_whole"))
    keepers = cut_lineage(chosen.groupBy("template").agg(F.min(F.struct("id", "line", "start")).alias("first")))
    found = cut_lineage(chosen.join(keepers, "template").select(
        "id", "line", "start", "end", "whole", "words", "total", F.col("first.id").alias("keeper"),
        (F.col("first") == F.struct("id", "line", "start")).alias("keep")))
    return (found.join(_near_copies(found, lines), "id", "left_anti").groupBy("id")
            .agg(F.collect_list(F.struct("line", "start", "end", "whole", "words", "keep")).alias("found")))


def _passages(data: bytes, parts: list[dict]) -> list[dict]:
    """The parts of lines that belong to a long enough run of adjacent ones."""
    runs: list[list[dict]] = []
    for part in sorted(parts, key=lambda p: p["start"]):
        if runs and runs[-1][-1]["line"] == part["line"] and not data[runs[-1][-1]["end"]:part["start"]].strip():
            runs[-1].append(part)
        else:
            runs.append([part])
    return [p for run in runs if sum(p["words"] for p in run) >= PASSAGE_WORDS for p in run]


def without_found(text: str, found: list[dict]) -> str:
    """A text without its recurring lines and passages, but for those it keeps."""
    whole = {f["line"]: f for f in found if f["whole"]}
    data = text.encode()
    parts = _passages(data, [f for f in found if not f["whole"]])
    cuts: dict[int, list[dict]] = {}
    for part in parts:
        if not part["keep"]:
            cuts.setdefault(part["line"], []).append(part)
    kept, begin = [], 0
    for number, line in enumerate(data.split(b"\n")):
        end = begin + len(line)
        if number in cuts:
            edges = [begin, *[e for p in cuts[number] for e in (p["start"], p["end"])], end]
            line = b" ".join(filter(None, (data[a:b].strip() for a, b in zip(edges[::2], edges[1::2]))))
        if not (number in whole and not whole[number]["keep"] or number in cuts and not line):
            kept.append(line)
        begin = end + 1
    return b"\n".join(kept).decode()


def _removed(text: pa.Array, found: pa.Array) -> pa.Array:
    return pa.array([without_found(t.as_py(), f.as_py()) if t.is_valid else None for t, f in zip(text, found)], pa.string())


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with recurring lines and passages taken out of ``text``; every row and every other column stays.

    ``key`` is an integer, unique and never null.  A null or empty text has
    no lines and stays as it is; blank and short lines are never dropped.
    Each recurring line stays in one place, and near copies of the document
    that keeps their lines stay whole.
    """
    row, found = (unused_name(docs, stem) for stem in ("id", "found"))
    joined = docs.join(recurring_lines(docs, key, text, min_documents).toDF(row, found), F.col(f"`{key}`") == F.col(row), "left")
    # Only texts with something to remove are sent to Python.
    changed = F.arrow_udf(_removed, "string")(F.when(F.col(found).isNotNull(), F.col(f"`{text}`")), F.col(found))
    return joined.select(*[F.coalesce(changed, F.col(f"`{c}`")).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def documents_without_templates(spark, data_dir: str) -> DataFrame:
    """Every document with the lines that recur across documents removed."""
    return drop_recurring_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
