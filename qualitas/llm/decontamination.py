"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts are reduced to templates in lower case: words with a digit, capitalised
words and units after a number become typed placeholders.  Windows of template words are
hash-joined between documents and benchmark.  The values behind the
placeholders are then compared: a copy with new parameters replaces each value
of the question by the same new value everywhere, while a chance likeness
does not.  So a window counts if its values are the question's own, or if each
changed one is replaced alike throughout the copy.  Inserted and dropped words
move the rest of a copy, so windows count together while they have moved by at
most about half the question's length.

A bitmap of the benchmark's windows, of fixed size, lets the scan pass on only
windows that may match; the join decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.llm.words import Block, blocks, combine, hash_spans, text_bytes
from qualitas.session import cut_lineage

WINDOW = 8
# A question of fewer words would be found everywhere by chance.
MIN_WORDS = 5
MIN_SHARE = 0.3
BITMAP_BITS = 1 << 26
UNITS = (
    "mm cm m km inch inches ft feet foot yard yards mile miles mg g kg ounce ounces oz lb lbs pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons cup cups second seconds minute minutes hour hours day days week weeks "
    "month months year years percent dollar dollars euro euros cent cents degree degrees watt watts volt volts km/h mph"
).split()
_NUMBER, _UNIT, _NAME = (np.uint64(n) for n in (1, 2, 3))
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"'()*,-.:;?[]_`{}<>"))
_WINDOWS = "id long, at int, windows int, key long, slots array<long>"


def _unit_hashes() -> np.ndarray:
    at, data = text_bytes(pa.array(UNITS))
    return np.sort(hash_spans(data, at[:-1], at[1:]))


_UNIT_HASHES = _unit_hashes()


def _lower_case(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes with Latin, Greek and Cyrillic letters lower-cased, and where a capital begins."""
    capital = (data >= 65) & (data <= 90)
    lower = data + np.uint8(32) * capital
    lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xD0))
    code = (data[lead].astype(np.int32) & 31) << 6 | data[lead + 1] & 63
    up = ((code >= 0xC0) & (code <= 0xDE) & (code != 0xD7)) | ((code >= 0x391) & (code <= 0x3A9)) | ((code >= 0x410) & (code <= 0x42F))
    lead, code = lead[up], code[up] + 32
    lower[lead], lower[lead + 1], capital[lead] = 0xC0 | code >> 6, 0x80 | code & 63, True
    return lower, capital


def _split_ideographs(start: np.ndarray, end: np.ndarray, row: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Chinese and Japanese don't part words by spaces, so each of their characters becomes a word."""
    at = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    if not len(at) or not len(start):
        return start, end, row
    cut = np.unique(np.concatenate([start, at, at + 3]))
    word = np.searchsorted(start, cut, "right") - 1
    inside = (word >= 0) & (cut < end[word])
    cut, word = cut[inside], word[inside]
    return cut, np.minimum(end[word], np.append(cut[1:], len(data))), row[word]


def template_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash in lower case and kind (0, or that of its placeholder) of every word, punctuation at its ends removed."""
    data = block.data
    start, end, row = _split_ideographs(block.start, block.end, block.row, data)
    start, end = start.copy(), end.copy()
    for _ in range(3):
        start += _PUNCTUATION[data[np.minimum(start, len(data) - 1)]] & (start < end)
        end -= _PUNCTUATION[data[end - 1]] & (start < end)
    some = start < end
    start, end, row = start[some], end[some], row[some]
    lower, capital = _lower_case(data)
    own = hash_spans(lower, start, end)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    number = digits[end] > digits[start]
    unit = np.isin(own, _UNIT_HASHES)
    unit[1:] &= number[:-1] & (row[1:] == row[:-1])
    unit[:1] = False
    return row, own, np.select([number, unit, capital[start]], [_NUMBER, _UNIT, _NAME], np.uint64(0))


def windows(block: Block, lengths: tuple[int, ...] = (WINDOW,)) -> Iterator[tuple]:
    """All windows of each length: length, words of the text, row, place, key and slots (hashes of placeholders, else 0).

    Names are told by their capitals, which a copy in other case lacks.  So
    every window has a key in which names are plain words, and one with names
    has a second key in which they are placeholders.  A window that is mostly
    placeholders says little, so its key is that of its own words.
    """
    row, own, kind = template_words(block)
    words = np.bincount(row, minlength=block.rows)
    before = np.searchsorted(row, np.arange(block.rows))
    names = np.concatenate([[0], np.cumsum(kind == _NAME)])
    for size in lengths:
        n = max(0, len(row) - size + 1)
        every = np.flatnonzero(row[:n] == row[size - 1:size - 1 + n])
        for last in (_UNIT, _NAME):
            slot = (kind > 0) & (kind <= last)
            slots = np.concatenate([[0], np.cumsum(slot)])
            few = 2 * (slots[every + size] - slots[every]) <= size
            at = every if last == _UNIT else every[few & (names[every + size] > names[every])]
            few = few if last == _UNIT else np.ones(len(at), bool)
            template, length = np.where(slot, kind, own), np.full(len(at), size, np.uint64)
            key = combine(length, *[template[at + j] for j in range(size)])
            if not few.all():
                key = np.where(few, key, combine(length + np.uint64(100), *[own[at + j] for j in range(size)]))

            def slots_of(chosen: np.ndarray, at: np.ndarray = at, size: int = size, slot: np.ndarray = slot) -> np.ndarray:
                places = at[chosen][:, None] + np.arange(size)
                return np.where(slot[places], own[places], np.uint64(0))

            yield size, words[row[at]], row[at], at - before[row[at]], key, slots_of


def _window_batches(lengths: tuple[int, ...], bitmap: np.ndarray | None = None) -> Callable:
    """Windows of documents that the bitmap lets through; without one, those of questions, of one length each."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                for size, words, row, at, key, slots_of in windows(block, lengths):
                    if bitmap is None:
                        take = np.flatnonzero((words == size) | ((size == WINDOW) & (words > size)))
                    else:
                        bit = key % np.uint64(len(bitmap) * 64)
                        take = np.flatnonzero(bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1))
                    slots = pa.array(slots_of(take).view(np.int64).reshape(-1))
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].slice(block.first, block.rows).take(pa.array(row[take])), pa.array(at[take].astype(np.int32)),
                         pa.array((words[take] - size + 1).astype(np.int32)), pa.array(key[take].view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(take) + 1, dtype=np.int32) * size), slots)],
                        ["id", "at", "windows", "key", "slots"])
    return rows


def _bitmap(keys: DataFrame, bits: int) -> np.ndarray:
    """A bitmap with the bit of every key set; at most ``bits / 64`` numbers reach the driver."""
    bit = F.pmod(F.col("key"), F.lit(bits))
    out = np.zeros(bits // 64, np.uint64)
    for word, value in keys.groupBy(F.shiftright(bit, 6).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {bits}) & 63 as int))"))).toLocalIterator():
        out[word] = np.uint64(value & (2**64 - 1))
    return out


def _copied(item_at: np.ndarray, theirs: np.ndarray, ours: np.ndarray) -> tuple[int, bool]:
    """How many windows of a question a copy holds, and whether all its values are the question's own.

    Where a window of the question has several likenesses, the first one tells which values replace its own.
    """
    slot, same = theirs != 0, theirs == ours
    own = same.all(1)
    first = np.unique(item_at, return_index=True)[1]
    chosen = slot[first]
    value = np.unique(np.stack([theirs[first][chosen], ours[first][chosen]], 1), axis=0)[:, 0]
    unlike = value[1:][value[1:] == value[:-1]]
    alike = (same[first] | ~chosen | ~np.isin(theirs[first], unlike)).all(1)
    return len(np.union1d(item_at[own], item_at[first][alike])), bool(same[first].all())


def _best_copy(shift: np.ndarray, item_at: np.ndarray, theirs: np.ndarray, ours: np.ndarray, reach: int, least: float) -> tuple[int, bool]:
    """The fullest copy among windows moved by at most ``reach`` words against each other, and whether one is verbatim."""
    moved, place, count = np.unique(shift, return_inverse=True, return_counts=True)
    order = np.lexsort((shift, -count[place]))
    shift, item_at, theirs, ours = shift[order], item_at[order], theirs[order], ours[order]
    best, verbatim, last = 0, False, None
    for start in moved:
        until = np.searchsorted(moved, start + reach, "right")
        # A later start that reaches no further only leaves windows out.
        if until == last:
            continue
        last = until
        near = (shift >= start) & (shift <= start + reach)
        matched, own = _copied(item_at[near], theirs[near], ours[near])
        if matched >= least:
            best, verbatim = max(best, matched), verbatim or own
    return best, verbatim


def _evidence(found: pa.Array, reach: pa.Array, least: pa.Array) -> pa.Array:
    out = []
    for pairs, most, enough in zip(found, reach.to_pylist(), least.to_pylist()):
        pairs = pairs.values
        theirs, ours = (pairs.field(f).flatten().to_numpy().reshape(len(pairs), -1) for f in ("theirs", "ours"))
        copy = _best_copy(pairs.field("shift").to_numpy(), pairs.field("item_at").to_numpy(), theirs, ours, most, enough)
        out.append(dict(zip(("matched", "verbatim"), copy)))
    return pa.array(out, pa.struct([("matched", pa.int32()), ("verbatim", pa.bool_())]))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                    min_share: float = MIN_SHARE, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """Documents and the questions they contain: ``key``, ``item``, ``share`` and ``verbatim``.

    ``share`` is the part of the question's windows found close together, at
    least ``min_share``; ``verbatim`` tells whether all values are the question's
    own.  Equal questions count as the one with the smallest id.  Null texts,
    and questions of fewer than five words, match nothing; each Chinese or
    Japanese character counts as a word, and case makes no difference.  ``key`` and
    ``item`` are integers; ``bitmap_bits`` is a power of two.
    """
    questions = benchmark.groupBy(F.col(text).alias("text")).agg(F.min(item).cast("long").alias("id")).select("id", "text")
    lengths = tuple(range(MIN_WORDS, WINDOW + 1))
    asked = cut_lineage(questions.mapInArrow(_window_batches(lengths), _WINDOWS))
    used = tuple(sorted(r[0] for r in asked.select(F.size("slots")).distinct().collect())) or (WINDOW,)
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = named.mapInArrow(_window_batches(used, _bitmap(asked, bitmap_bits)), _WINDOWS).select("id", "at", "key", "slots")
    pairs = found.join(asked.toDF("item", "item_at", "windows", "key", "item_slots"), "key")
    shift, reach = F.col("at") - F.col("item_at"), F.expr(f"{WINDOW} + windows div 2").cast("int")
    # Stretches of twice the reach overlap by half, so one of them holds any copy whole, and none grows with the document.
    stretch = F.floor(shift / reach)
    near = pairs.withColumn("stretch", F.explode(F.array(stretch - 1, stretch))).groupBy("id", "item", "stretch").agg(
        F.first("windows").alias("windows"),
        F.collect_list(F.struct(shift.alias("shift"), "item_at", F.col("item_slots").alias("theirs"), F.col("slots").alias("ours"))).alias("found"))
    least = min_share * F.col("windows")
    # Only likely copies are sent to Python.
    likely = near.where(F.size(F.array_distinct("found.item_at")) >= least)
    evidence = F.arrow_udf(_evidence, "struct<matched int, verbatim boolean>")
    return (likely.select("id", "item", "windows", evidence("found", reach, least.cast("double")).alias("copy")).where("copy.matched > 0")
            .groupBy(F.col("id").alias(key), F.col("item").alias(item))
            .agg(F.max(F.col("copy.matched") / F.col("windows")).alias("share"), F.max("copy.verbatim").alias("verbatim")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that contain no benchmark question, whole."""
    leaks = benchmark_leaks(docs, benchmark, key, text).select(key).distinct()
    return docs.join(leaks, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def leaking_documents(spark, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark question, with the question."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
