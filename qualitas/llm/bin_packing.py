"""Documents packed into training sequences of several permitted lengths.

Best fit with variable capacity: documents are taken longest first and go to
the open sequence that they fill most closely.  If none has room, a new one is
opened at the length that costs least once its free room is credited at the
price of the cheapest length.  In the end each sequence shrinks to the
shortest permitted length that holds its contents.

Documents are dealt by hash into groups of a bounded number of tokens, which
are packed independently; only ids and lengths are moved.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.session import cut_lineage

GROUP_TOKENS = 4_000_000
_PACKED = "id long, piece int, tokens int, sequence_id long, position int, sequence_length int"


@dataclass(frozen=True)
class Lengths:
    """Permitted sequence lengths and what a sequence costs: its tokens, and its attention, quadratic in length."""

    permitted: tuple[int, ...] = (1024, 2048, 4096, 8192)
    attention: float = 1 / 65_536
    # Part of the free room of a new sequence that later documents are expected to fill.
    expected_fill: float = 0.98

    def cost(self, length: int) -> float:
        return length + self.attention * length * length


def pack(sizes: list[int], lengths: Lengths = Lengths()) -> tuple[list[int], list[int], list[int]]:
    """Sequence and position of each size, and the final length of each sequence; sizes are longest first."""
    permitted = sorted(lengths.permitted)
    price = lengths.expected_fill * min(lengths.cost(c) / c for c in permitted)
    room: list[tuple[int, int]] = []
    used: list[int] = []
    where, position = [], []
    for size in sizes:
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            free = min((c for c in permitted if c >= size), key=lambda c: lengths.cost(c) - price * (c - size))
            sequence = len(used)
            used.append(0)
        where.append(sequence)
        position.append(used[sequence])
        used[sequence] += size
        if free > size:
            insort(room, (free - size, sequence))
    return where, position, [permitted[bisect_left(permitted, n)] for n in used]


def _pack_group(lengths: Lengths) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["tokens", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        where, position, final = pack(group["tokens"].tolist(), lengths)
        first = int(group["group"].iloc[0]) << 32
        return group.assign(sequence_id=[first + w for w in where], position=position, sequence_length=[final[w] for w in where])[
            ["id", "piece", "tokens", "sequence_id", "position", "sequence_length"]]
    return packed


def word_tokens(text: Column) -> Column:
    """Words and punctuation marks in a text, plus one for the end of the document; 1 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]")), F.lit(0)) + 1


def pack_documents(docs: DataFrame, tokens: Column, lengths: Lengths = Lengths(), key: str = "doc_id",
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Where each document goes, a row per piece.

    ``tokens`` is the length of a document, at least 1.  One longer than the
    longest permitted length is cut into pieces of that length and a rest.
    Returns ``key``, ``piece`` (from 0), ``first_token`` (of the piece in its
    document), ``tokens``, ``sequence_id``, ``position`` (in the sequence) and
    ``sequence_length``.  Repeated rows are packed each; a null key is kept.
    """
    longest = max(lengths.permitted)
    sized = cut_lineage(docs.select(F.col(key).cast("long").alias("id"), tokens.cast("long").alias("total")))
    groups = max(1, math.ceil((sized.agg(F.sum("total")).first()[0] or 0) / group_tokens))
    pieces = sized.select("id", "total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / longest).cast("int"))).alias("piece"))
    rows = pieces.select(
        "id", "piece", F.least(F.lit(longest), F.col("total") - F.col("piece").cast("long") * longest).cast("int").alias("tokens"),
        F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).alias("group"))
    packed = rows.groupBy("group").applyInPandas(_pack_group(lengths), _PACKED)
    return packed.select(F.col("id").alias(key), "piece", (F.col("piece").cast("long") * longest).alias("first_token"),
                         "tokens", "sequence_id", "position", "sequence_length")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Every document's place in the packed training sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, word_tokens(F.col("text")))
