"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a 64-bit key.  Instead of sorting to find where the
shards begin, the exact bytes below a few candidate keys are counted over all
partitions at once, and the candidates are moved closer to each boundary until
every one is within tolerance.  Rows then move a single time, to their place.

The key starts with the hash of the text and ends with bits of the row's own
hash: equal texts lie side by side and mostly share a shard, yet a group that
outgrows one is still divided.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitas.llm.columns import unused_name
from qualitas.session import cut_lineage

PROBES = 31
_LOW, _HIGH = -(2**63), 2**63 - 1


def text_key(text: Column, row_id: Column, row_bits: int = 24) -> Column:
    """A sort key that keeps equal texts together and tells apart the rows of a large group."""
    low = (1 << row_bits) - 1
    return (F.xxhash64(text).bitwiseAND(F.lit(~low).cast("long"))
            .bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(low).cast("long"))))


def _place(key: str, boundaries: list[int]) -> Column:
    """How many of the sorted boundaries are at most the key, by binary search."""
    if not boundaries:
        return F.lit(0)
    # One text literal, which Spark turns into an array once, stays quick to plan with thousands of boundaries.
    sorted_ = F.split(F.lit(",".join(map(str, boundaries))), ",").cast("array<long>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(boundaries).bit_length()))])
    return F.reduce(steps, F.lit(0), lambda at, step: at + F.when(F.get(sorted_, at + step - 1) <= F.col(key), step).otherwise(0))


def _bytes_below(rows: DataFrame, key: str, size: str, probes: list[int]) -> list[tuple[int, int, int]]:
    """The (sorted) probes, each with the exact bytes and rows below it."""
    counted = {r[0]: (r[1], r[2]) for r in rows.groupBy(_place(key, probes).alias("place")).agg(F.sum(size), F.count(size)).collect()}
    out, total, count = [], 0, 0
    for i, probe in enumerate(probes):
        more = counted.get(i, (0, 0))
        total, count = total + more[0], count + more[1]
        out.append((probe, total, count))
    return out


def find_splitters(rows: DataFrame, shards: int, key: str = "key", size: str = "size",
                   tolerance: float = 0.001) -> list[int]:
    """The keys at which shards 1, 2, ... begin.

    Each boundary is within ``tolerance`` of a shard's fair bytes, or as near
    as whole rows allow.  One pass over ``rows`` (key and size only) serves
    all boundaries and narrows each interval by a factor of ``PROBES + 1``,
    so 13 passes are the most.  Sizes are never null.
    """
    total, count = rows.agg(F.coalesce(F.sum(size), F.lit(0)), F.count(size)).first()
    goals = [total * i / shards for i in range(1, shards)]
    ends = [((_LOW, 0, 0), (_HIGH, total, count)) for _ in goals]

    def settled(goal: float, low: tuple, high: tuple) -> bool:
        near = min(goal - low[1], high[1] - goal) <= tolerance * total / shards
        return near or high[2] - low[2] <= 1 or high[0] - low[0] <= 1

    while open_ := [i for i, (g, e) in enumerate(zip(goals, ends)) if not settled(g, *e)]:
        probes = sorted({low[0] + (high[0] - low[0]) * j // (PROBES + 1)
                         for low, high in {ends[i] for i in open_} for j in range(1, PROBES + 1)})
        below = _bytes_below(rows, key, size, probes)
        for i in open_:
            # Bytes below a probe rise with it, so the goal lies between two neighbours.
            after = bisect_right(below, goals[i], key=lambda b: b[1])
            low, high = ends[i]
            ends[i] = max([low, *below[max(after - 1, 0):after]]), min([high, *below[after:after + 1]])
    return sorted(low[0] if goal - low[1] <= high[1] - goal else high[0] for goal, (low, high) in zip(goals, ends))


def assign_shards(rows: DataFrame, shards: int, key: str = "key", size: str = "size",
                  tolerance: float = 0.001) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's gapless place in its shard in key order.

    ``rows`` is scanned several times, so pass a stored table or a narrow
    one.  An existing ``shard`` or ``slot`` column is replaced.  An empty
    table stays empty.
    """
    rows = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in {"shard", "slot"}])
    shard = _place(key, find_splitters(rows, shards, key, size, tolerance))
    place = unused_name(rows, "place")
    # Key order over all partitions; the id holds the partition in its upper bits and the position below them.
    moved = cut_lineage(rows.withColumn("shard", shard).repartitionByRange("shard", key)
                        .sortWithinPartitions("shard", key).withColumn(place, F.monotonically_increasing_id()))
    part = F.shiftright(place, 33)
    runs = moved.groupBy(F.col("shard").alias("_shard"), part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(place).alias("_first"))
    earlier = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return (moved.join(runs, (F.col("shard") == F.col("_shard")) & (part == F.col("_part")))
            .withColumn("slot", F.col("_before") + F.col(place) - F.col("_first"))
            .drop(place, "_shard", "_part", "_rows", "_first", "_before"))


def document_shards(spark, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's size, text checksum, shard and slot; shards are equal in bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        text_key(F.col("text"), F.col("doc_id")).alias("key"))
    placed = assign_shards(cut_lineage(sized), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
