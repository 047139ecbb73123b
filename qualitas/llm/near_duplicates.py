"""Near-duplicate documents by DartMinHash signatures.

A document is the weighted set of its five-word shingles, the weight being
the number of occurrences.  Hashed darts fall on the plane of weight and
rank: each unit of weight of each shingle receives a Poisson stream of darts,
the same in every document, and each dart belongs to one coordinate of the
signature.  A coordinate keeps its earliest dart.  Only darts of a rank that
the document can need are thrown, so most shingles cost a single hash.  Two
documents agree in a coordinate with a probability equal to their weighted
Jaccard similarity.

Exact copies are reduced to one representative first.  Signatures are joined
in bands.  Within a bucket every member is first compared with two leaders,
which joins most near copies to classes.  Members that share a bucket but no
class yet are then paired by their rarest shingles: two texts that are alike
enough have one of them in common, so no link is lost, while texts that merely
share common passages never meet.  Each proposed link is checked on all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.llm.words import Block, blocks, combine, mix, shingles
from qualitas.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair shares no band with a probability of 0.00003.
BANDS, ROWS = 20, 4
# Texts with a common rare shingle are paired in squares of about so many by so many.
CELL_TEXTS = 2000


def weighted_shingles(block: Block, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle occurrence; the n-th occurrence in a text differs from the others."""
    row, value = shingles(block, size)
    by_row = combine(value, row.astype(np.uint64))
    order = np.argsort(by_row, kind="stable")
    ordered = by_row[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    if new.all():
        return row, value
    at = np.arange(len(ordered))
    nth = np.empty(len(ordered), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return row, np.where(nth > 0, combine(value, nth), value)


def _uniform(x: np.ndarray) -> np.ndarray:
    """A number in (0, 1] from each hash."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(row: np.ndarray, units: np.ndarray, rows: int, size: int) -> np.ndarray:
    """The earliest dart of each coordinate for every row; infinite only for rows without shingles."""
    out = np.full((rows, size), np.inf)
    weight = np.bincount(row, minlength=rows).astype(float)
    reach = (np.log(size) + 2) * size / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        use = todo[row]
        where, stream = row[use], units[use]
        rank = np.zeros(len(where))
        while len(where):
            stream = mix(stream + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(_uniform(stream))
            near = rank <= reach[where]
            where, stream, rank = where[near], stream[near], rank[near]
            coordinate = (mix(stream ^ np.uint64(0xD1B54A32D192ED03)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out.reshape(-1), where * size + coordinate, rank)
        todo = todo & np.isinf(out).any(1)
        reach = np.where(todo, 2 * reach, reach)
    return out


def _bands(sketches: np.ndarray) -> np.ndarray:
    darts = sketches.view(np.uint64).reshape(len(sketches), BANDS, ROWS)
    return np.stack([combine(np.full(len(darts), b, np.uint64), *[darts[:, b, r] for r in range(ROWS)])
                     for b in range(BANDS)], 1)


def _lists(rows: np.ndarray, values: np.ndarray, n: int, kind) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            row, units = weighted_shingles(block)
            sketch = signatures(row, units, block.rows, BANDS * ROWS)
            some = np.flatnonzero(np.bincount(row, minlength=block.rows))
            ids = batch["id"].slice(block.first, block.rows).take(pa.array(some))
            band = _bands(sketch[some]).astype(np.int64)
            size = np.bincount(row, minlength=block.rows)[some].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(size), _lists(np.repeat(np.arange(len(some)), BANDS), band.reshape(-1), len(some), pa.int64())],
                ["id", "size", "bands"])


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            row, units = weighted_shingles(block)
            short = (units >> np.uint64(32)).astype(np.uint32)
            order = np.lexsort((short, row))
            ids = batch["id"].slice(block.first, block.rows)
            yield pa.RecordBatch.from_arrays([ids, _lists(row, short[order].view(np.int32), block.rows, pa.int32())], ["id", "units"])


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both / max(1, len(left) + len(right) - both)


def _similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([_jaccard(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(left, right)], pa.float64())


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``band``, ``id``, ``size`` (in shingles) and ``members`` of each distinct text (``id``, ``text``) in each bucket with others."""
    bands = texts.mapInArrow(_band_batches, "id long, size int, bands array<long>")
    members = cut_lineage(bands.select("id", "size", F.explode("bands").alias("band")))
    shared = members.groupBy("band").agg(F.count("id").alias("members")).where("members > 1")
    return cut_lineage(members.join(shared, "band"))


def proposed_links(buckets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each member of a bucket and the bucket's two leaders.

    One leader is the member that meets others in most buckets, which finds
    the original among copies that differ more from each other than from it;
    the other is the smallest id.
    """
    known = buckets.groupBy("id").agg(F.sum("members").alias("met"))
    leaders = buckets.join(known, "id").groupBy("band").agg(
        F.max_by("id", F.struct("met", -F.col("id"))).alias("known"), F.min("id").alias("first"))
    pairs = buckets.select("band", "id").join(leaders, "band").select("id", F.explode(F.array("known", "first")).alias("leader"))
    return (pairs.where("id != leader")
            .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())


def remaining_links(texts: DataFrame, buckets: DataFrame, classes: DataFrame, tried: DataFrame,
                    similarity: float = SIMILARITY) -> DataFrame:
    """The other pairs ``(a, b)`` that can be alike, of texts that share a bucket with another class.

    ``tried`` holds the pairs that have been compared before.  With all
    shingles in one order, the rarest first, two texts of the wanted
    similarity share one of the first ``n - similarity * n + 1`` of each, and
    from their first common one on both have as many left as they must share.
    """
    rooted = cut_lineage(buckets.join(classes, "id", "left").withColumn("root", F.coalesce("root", "id")))
    mixed = rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    unsettled = cut_lineage(rooted.join(mixed, "band").select("id", "size", "root").distinct())
    units = texts.join(unsettled, "id", "left_semi").mapInArrow(_shingle_batches, "id long, units array<int>")
    units = cut_lineage(units.select("id", F.explode("units").alias("unit")))
    known = units.groupBy("unit").agg(F.count("id").alias("texts"))
    ordered = units.join(known, "unit").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("texts", "unit"))).alias("units"))
    # A little more than needed, against rounding.
    first = F.floor((1 - similarity) * F.size("units") + 1.001).cast("int")
    rare = cut_lineage(ordered.select("id", F.posexplode(F.slice("units", F.lit(1), first)).alias("place", "u")).where("u.texts > 1")
                       .select("id", "place", "u.*").join(unsettled, "id"))
    # The texts of a shingle are dealt into parts, and every part meets every other.
    parts = F.ceil(F.col("texts") / CELL_TEXTS)
    own, others = F.pmod(F.xxhash64("id"), parts), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    left = rare.select("unit", own.alias("i"), others.alias("j"), F.col("id").alias("a"), F.col("root").alias("r"),
                       F.col("size").alias("m"), (F.col("size") - F.col("place")).alias("x"))
    right = rare.select("unit", others.alias("i"), own.alias("j"), F.col("id").alias("b"), F.col("root").alias("s"),
                        F.col("size").alias("n"), (F.col("size") - F.col("place")).alias("y"))
    common = (F.col("m") + F.col("n")) * (similarity / (1 + similarity)) - 0.001
    near = (F.col("a") < F.col("b")) & (F.col("r") != F.col("s")) & (F.least("x", "y") >= common)
    return left.join(right, ["unit", "i", "j"]).where(near).select("a", "b").distinct().join(tried, ["a", "b"], "left_anti")


def confirmed_links(texts: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose weighted Jaccard similarity is high enough, counted on all their shingles."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    units = cut_lineage(texts.join(wanted, "id", "left_semi").mapInArrow(_shingle_batches, "id long, units array<int>"))
    left, right = units.toDF("a", "left"), units.toDF("b", "right")
    alike = F.arrow_udf(_similarities, "double")
    return pairs.join(left, "a").join(right, "b").where(alike("left", "right") >= similarity).select("a", "b")


def link_classes(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id of its class) of every linked id.

    Alternately hangs each id's larger and smaller neighbours on its smallest
    one, which shortens chains exponentially.
    """
    edges, before = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()), None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("root"))).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.where("u != v").distinct())


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``class_id`` of every row; rows of a class are copies or linked by near copies.

    ``key`` is an integer, unique and never null, and ``class_id`` is the
    smallest one of the class.  Equal texts share a class, empty ones
    included.  A null text is a class of its own, as is a text without words.  Words are
    compared without regard to the case of ASCII letters; a text of fewer
    than five words is one shingle.
    """
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    copy = F.when(F.col("text").isNotNull(), F.md5("text")).otherwise(F.concat(F.lit("null "), F.col("id")))
    copies = cut_lineage(named.select("id", copy.alias("copy")))
    firsts = cut_lineage(copies.groupBy("copy").agg(F.min("id").alias("first")))
    texts = named.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    buckets = shared_buckets(texts)
    pairs = cut_lineage(proposed_links(buckets))
    links = cut_lineage(confirmed_links(texts, pairs, similarity))
    rest = cut_lineage(remaining_links(texts, buckets, cut_lineage(link_classes(links)), pairs, similarity))
    classes = link_classes(links.unionByName(confirmed_links(texts, rest, similarity)))
    rooted = firsts.join(classes, firsts["first"] == classes["id"], "left").select("copy", F.coalesce("root", "first").alias("class_id"))
    return copies.join(rooted, "copy").select(F.col("id").alias(key), "class_id")


def one_per_class(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that give their class its name, whole."""
    kept = near_duplicate_classes(docs, similarity, key, text).where(F.col(key) == F.col("class_id"))
    return docs.join(kept.select(key), key, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_classes(spark, data_dir: str) -> DataFrame:
    """Every document with the class of its copies and near copies."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
