"""Approximate search for the vectors with the largest inner product, by an adaptive scan over their dimensions.

Every distinct vector is lifted by one coordinate to a common length, so that
a larger inner product means a smaller distance, and rotated at random, so that
any few of its coordinates stand for all of them.  A k-means partition deals
the vectors into lists.  A query scans the lists nearest to it in blocks of
columns: after each block, a candidate whose partial distance already speaks
against it is abandoned by a hypothesis test.  What survives is scored with the
original vectors in double precision.

Only the partition is fitted on a bounded sample; it also tells how many lists
must be probed to find the wanted share of neighbours.  Neighbouring lists form
areas, which are divided with their queries into cells of bounded size, so no
dense region ends up in one task.  A cell passes on only the best rows of all
its lists for each query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitas.session import cut_lineage

SAMPLE_ROWS = 8192
MIN_LISTS, MAX_LISTS, LIST_ROWS = 64, 512, 50_000
# The share of neighbours that the probed lists are to hold.
FOUND_SHARE = 0.98
COLUMNS = 16
# So many times the wanted neighbours are measured in full to begin with.
PROMISING = 8
# How sure the test must be to abandon a candidate: the odds of a wrong loss fall with its square.
CAUTION = 2.1
# Rows in a cell if vectors have 64 numbers; longer vectors make smaller cells.
CELL_ROWS, CELL_QUERIES = 1 << 18, 4096
# The queries of a small table are still dealt into so many cells, unless these had fewer than so many queries.
FEW_CELLS, FEW_QUERIES = 8, 128
# Pairs held at once while a cell is scanned.
PAIRS = 1 << 18
# Single-precision distances of unit vectors are this exact.
_ROUNDING = 1e-5


@dataclass(frozen=True)
class Index:
    """A rotation, the longest vector's length, list centres, sampled vectors and the number of lists to probe."""

    rotation: np.ndarray
    longest: float
    centres: np.ndarray
    sample: np.ndarray
    probes: int

    @property
    def dims(self) -> int:
        return len(self.rotation) - 1

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        """Candidates as unit vectors."""
        short = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (short**2).sum(1)))
        return (np.column_stack([short, rest]) @ self.rotation).astype(np.float32)

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries as unit vectors; their length doesn't change the order of their neighbours."""
        largest = np.abs(vectors).max(1, keepdims=True)
        unit = vectors / largest
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        return (unit @ self.rotation[:-1]).astype(np.float32)


def matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """A column of number arrays as rows of ``dims`` doubles; shorter arrays end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    out = np.zeros((len(column), dims))
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two small matrices."""
    return (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * (left @ right.T)


def fit_index(vectors: np.ndarray, longest: float, lists: int, k: int, found_share: float = FOUND_SHARE) -> Index:
    """The index of a sample of different vectors, of which ``longest`` is the greatest length in the whole table."""
    rng = np.random.default_rng(7)
    rotation = np.linalg.qr(rng.normal(size=(vectors.shape[1] + 1,) * 2))[0]
    index = Index(rotation, longest, np.zeros((0, 0)), np.zeros((0, 0)), 0)
    sample = index.rows(vectors)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(10):
        near = distances(sample, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        count = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    near = distances(sample, centres).argmin(1)
    asked = rng.choice(len(sample), min(1024, len(sample)), replace=False)
    queries = index.queries(vectors[asked])
    apart = distances(queries, sample)
    apart[np.arange(len(asked)), asked] = np.inf
    best = near[np.argsort(apart, axis=1)[:, :k]]
    place = np.argsort(np.argsort(distances(queries, centres), axis=1), axis=1)
    needed = np.take_along_axis(place, best, axis=1)
    return Index(rotation, longest, centres, sample, int(np.quantile(needed, found_share, method="higher")) + 1)


def scan(queries: np.ndarray, rows: np.ndarray, reach: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (query, row) that no block of columns spoke against.

    ``reach`` is a squared distance within which each query is known to have
    twice ``k`` neighbours; it is narrowed in place.
    """
    dims = rows.shape[1]
    pairs, part = None, np.zeros((len(queries), len(rows)), np.float32)
    for start in range(0, dims, COLUMNS):
        seen = min(start + COLUMNS, dims)
        q, x = queries[:, start:seen], rows[:, start:seen]
        if pairs is None:
            part += distances(q, x)
            if start == 0 and len(rows) > PROMISING * k:
                # The full distances of the most promising rows narrow the reach.
                likely = np.argpartition(part, PROMISING * k, axis=1)[:, :PROMISING * k]
                full = ((queries[:, None] - rows[likely]) ** 2).sum(2)
                np.minimum(reach, np.partition(full, 2 * k - 1, axis=1)[:, 2 * k - 1], out=reach)
            if seen == dims and len(rows) > 2 * k:
                np.minimum(reach, np.partition(part, 2 * k - 1, axis=1)[:, 2 * k - 1], out=reach)
        else:
            part += ((q[pairs[0]] - x[pairs[1]]) ** 2).sum(1)
        doubt = (1 + CAUTION / np.sqrt(seen)) ** 2 if seen < dims else 1.0
        limit = (reach * doubt * seen / dims + _ROUNDING).astype(np.float32)
        if pairs is not None:
            alive = part <= limit[pairs[0]]
            pairs, part = (pairs[0][alive], pairs[1][alive]), part[alive]
        else:
            alive = part <= limit[:, None]
            # While most pairs are alive, whole blocks are faster than single pairs.
            if seen == dims or np.count_nonzero(alive) * 10 < alive.size:
                pairs = np.nonzero(alive)
                part = part[pairs]
    return pairs


def _placer(index: Index, k: int):
    def place(batches):
        for batch in batches:
            vectors = matrix(batch["vector"], index.dims)
            asked = np.flatnonzero(batch["asked"].to_numpy(zero_copy_only=False))
            lists = distances(index.rows(vectors), index.centres).argmin(1).astype(np.int32)
            probes, reach = [None] * len(vectors), np.full(len(vectors), np.inf)
            for some in np.split(asked, range(512, len(asked), 512)):
                queries = index.queries(vectors[some])
                order = np.argsort(distances(queries, index.centres), axis=1)[:, :index.probes]
                for row, chosen in zip(some, order.astype(np.int32)):
                    probes[row] = chosen
                # Four times as many as wanted, since some may lie in other lists or be abandoned.
                if len(index.sample) >= 4 * k and len(some):
                    reach[some] = np.partition(distances(queries, index.sample), 4 * k - 1, axis=1)[:, 4 * k - 1]
            columns = [*batch.columns, pa.array(lists), pa.array(probes, pa.list_(pa.int32())), pa.array(reach)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "list", "probes", "reach"])
    return place


_HITS = pa.schema([("query", pa.int64()), ("score", pa.float64()), ("ids", pa.list_(pa.int64())), ("own", pa.bool_())])


def _best(k: int, first: np.ndarray, q: np.ndarray, x: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``k`` best pairs of each query, ties to the smaller first id."""
    order = np.lexsort((first[x], -score, q))
    q, x, score = q[order], x[order], score[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], x[best], score[best]


def _searcher(index: Index, k: int):
    def search(asked: pa.Table, found: pa.Table) -> pa.Table:
        if not asked.num_rows or not found.num_rows:
            return _HITS.empty_table()
        wanted, found = matrix(asked["wanted"], index.dims), found.combine_chunks()
        queries, reach = index.queries(wanted), asked["reach"].to_numpy().copy()
        probes = asked["probes"].combine_chunks()
        prober, probed = np.repeat(np.arange(len(queries)), probes.value_lengths().to_numpy()), probes.flatten().to_numpy()
        ids = found["ids"].combine_chunks()
        first = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
        lists = found["list"].to_numpy()
        by_list = np.argsort(lists, kind="stable")
        chosen = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for members in np.split(by_list, np.flatnonzero(np.diff(lists[by_list])) + 1):
            vectors = matrix(found["vector"].take(pa.array(members)), index.dims)
            rows, askers = index.rows(vectors), prober[probed == lists[members[0]]]
            step = max(1, PAIRS // len(rows))
            for some in np.split(askers, range(step, len(askers), step)):
                near = reach[some]
                q, x = scan(queries[some], rows, near, k)
                reach[some] = near
                chosen.append(_best(k, first, some[q], members[x], (wanted[some[q]] * vectors[x]).sum(1)))
        q, x, score = _best(k, first, *map(np.concatenate, zip(*chosen)))
        query = asked["query"].to_numpy()[q]
        return pa.Table.from_arrays([pa.array(query), pa.array(score), ids.take(pa.array(x)),
                                     pa.array(found["key"].to_numpy()[x] == query)], schema=_HITS)
    return search


def _counts(rows: DataFrame, name: str) -> dict[int, int]:
    return {r[name]: r["count"] for r in rows.groupBy(name).count().collect()}


def _by_number(values: list[int], number: Column) -> Column:
    """The value at a number from 0."""
    return F.element_at(F.array(*map(F.lit, values)), number + 1)


def best_in_cells(placed: DataFrame, index: Index, k: int) -> DataFrame:
    """For each query the ``k`` best rows of every cell that holds lists it probes."""
    cell_rows = -(-CELL_ROWS * 64 // index.dims)
    sizes, areas, before = _counts(placed, "list"), [], 0
    for number in range(len(index.centres)):
        areas.append(before // cell_rows)
        before += sizes.get(number, 0)
    rows = placed.select("key", "vector", "ids", "list", _by_number(areas, F.col("list")).alias("area"))
    probed = F.array_distinct(F.transform("probes", lambda number: _by_number(areas, number)))
    queries = placed.where("asked").select(F.col("key").alias("query"), F.col("vector").alias("wanted"), "reach", "probes",
                                           F.explode(probed).alias("area"))
    asked, held = _counts(queries, "area"), [0] * (areas[-1] + 1)
    for number, area in enumerate(areas):
        held[area] += sizes.get(number, 0)
    parts = [max(1, -(-count // cell_rows)) for count in held]
    groups = [max(1, -(-asked.get(area, 0) // CELL_QUERIES), min(FEW_CELLS, asked.get(area, 0) // FEW_QUERIES)) for area in range(len(held))]

    def dealt(side: DataFrame, name: str, own: list[int], own_name: str, other: list[int], other_name: str) -> DataFrame:
        """Each row in one of its own side's cells, and there once for every cell of the other side."""
        return side.withColumn(own_name, F.pmod(F.xxhash64(name), _by_number(own, F.col("area"))).cast("int")).withColumn(
            other_name, F.explode(F.sequence(F.lit(0), _by_number(other, F.col("area")) - 1)))

    cell = ["area", "part", "group"]
    return (dealt(queries, "query", groups, "group", parts, "part").groupBy(*cell)
            .cogroup(dealt(rows, "key", parts, "part", groups, "group").groupBy(*cell))
            .applyInArrow(_searcher(index, k), "query long, score double, ids array<long>, own boolean"))


def _spread(vectors: DataFrame, k: int) -> DataFrame:
    """One row per different vector: a key, its ``k`` smallest ids, and whether any of its rows is a query."""
    copies = Window.partitionBy("vector", "asked").orderBy("id")
    few = vectors.withColumn("_place", F.row_number().over(copies)).where(F.col("_place") <= k)
    return cut_lineage(few.groupBy("vector").agg(F.slice(F.sort_array(F.collect_list("id")), 1, k).alias("ids"),
                                                 F.max("asked").alias("asked"))
                       .withColumn("key", F.monotonically_increasing_id()))


def nearest_vectors(table: DataFrame, asked: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                    found_share: float = FOUND_SHARE) -> DataFrame:
    """For each row where ``asked`` holds, the ``k`` other rows with the largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id.  With fewer than ``k`` other rows all are returned.
    Rows take no part if their integer ``key`` is null or their vector is null,
    empty, all zeros or holds a null, NaN or infinite component.  Shorter
    vectors count as filled up with zeros.  A repeated row is a row of its own:
    it is searched again and is a neighbour of its copy.  Other columns are ignored.
    """
    spark = table.sparkSession
    numbers = F.col(f"`{vector}`")
    if table.schema[vector].dataType.simpleString() != "array<float>":
        numbers = numbers.cast("array<double>")
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    vectors = table.select(F.col(f"`{key}`").cast("long").alias("id"), numbers.alias("vector"),
                           F.coalesce(asked, F.lit(False)).alias("asked")).where(F.col("id").isNotNull() & usable)
    # A query may find itself, so one more neighbour is looked for.
    wanted = k + 1
    different = _spread(vectors, wanted)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    size = different.agg(F.count("key").alias("rows"), F.max(F.size("vector")).alias("dims"), F.max(length).alias("longest")).first()
    if not size.rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = int(min(1.0, SAMPLE_ROWS / size.rows) * 2**30)
    sample = different.where(F.pmod(F.xxhash64("key"), F.lit(2**30)) < share).select("vector").toArrow()
    lists = min(MAX_LISTS, max(MIN_LISTS, size.rows // LIST_ROWS), -(-sample.num_rows // 32))
    index = fit_index(matrix(sample["vector"], size.dims), size.longest, lists, k, found_share)

    kind = different.schema["vector"].dataType.simpleString()
    placed = cut_lineage(different.select("key", "vector", "ids", "asked").mapInArrow(
        _placer(index, wanted), f"key long, vector {kind}, ids array<long>, asked boolean, list int, probes array<int>, reach double"))
    hits = best_in_cells(placed, index, wanted)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    near = (hits.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= wanted)
            .select("query", F.explode("ids").alias("id"), "score", "own").groupBy("query")
            .agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "id", "own"))), 1, wanted).alias("near")))
    answers = cut_lineage(near.join(placed.select(F.col("key").alias("query"), "vector"), "query").select("vector", "near"))
    itself = F.array_position(F.transform("near", lambda n: F.when(n["own"], n["id"])), F.col("id"))
    others = F.filter("near", lambda n, i: i + 1 != F.coalesce(itself, F.lit(0)))
    return (vectors.where("asked").join(answers, "vector")
            .select(F.col("id").alias("query_id"), F.posexplode(F.slice(others, 1, k)).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.less")).alias("score")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
