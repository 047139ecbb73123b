"""Exact k-nearest-neighbour imputation without an all-pairs join.

For a row ``r`` missing column ``c``, the donors are the rows that have
``c``.  The distance to a donor uses only the features both rows have:
``sqrt(m / p * sum of squared differences)`` over those ``p`` of the ``m``
features (unscaled); with ``p = 0`` it is undefined.  The fill is the plain
mean of ``c`` over the ``k`` nearest donors, ties going to the smaller
tie-break key and then the smaller value; fewer donors at a defined distance
means fewer in the mean, none means the mean of the whole column.  Fills use
original values only.

How it stays exact and scales:

* **Queries are distinct vectors.**  Receivers sharing the same other
  features get the same fill, so only distinct query vectors are searched
  and the fills are joined back (broadcast after a size check).
* **Search plans.**  A query with present features ``P`` meets donors whose
  shared features are ``C``, for every non-empty ``C`` in ``P``; each
  (target, ``P``, ``C``) is a plan with its own scale ``m / |C|``.  Only
  plans whose null patterns occur in the table are made, and all of them run
  together in the same jobs.
* **Rows are reduced first.**  Of rows equal in every feature only the first
  ``k`` are looked at.
* **Donors are reduced per vector.**  Donors of a plan with the same
  coordinates are equally far from any query, so only the first ``k`` of
  them by (tie-break key, value) can ever be chosen.  ``row_number() <= k``
  is planned with a partial top-k before the shuffle, so a vector held by a
  third of the table costs ``k`` rows per task.
* **Grid search with doubling.**  Coordinates are bucketed into cells of
  width ``w``; each query is equi-joined with the donors of its own and the
  neighbouring cells.  Every donor whose coordinates all differ by less
  than ``w`` is found, so any unseen donor is at squared distance
  ``>= w**2``.  A query whose k-th best squared distance is below ``w**2``
  is final; the others are searched again with a wider ``w``.  Once ``w``
  exceeds the span of the data every donor is in reach and the search ends.
  The first ``w`` follows from how dense the bulk of the donors lies, so a few
  far-off values don't widen it;
  when few queries are left (queries times donors under a fixed budget)
  that last round is taken at once.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitas.functions.expressions import nans_to_nulls
from qualitas.session import cut_lineage

# Width factor between search rounds.
GROWTH = 4.0
# Once pending queries times reduced donors is at most this, the next round
# reaches every donor at once (an exact search with a proven size bound).
FULL_SEARCH_PAIRS = 2_000_000


@dataclass(frozen=True)
class KnnResult:
    """The filled table and the fill of every searched query vector (``ti``, ``qvec``, ``fill``, ``donors``)."""

    filled: DataFrame
    fills: DataFrame


@dataclass(frozen=True)
class _Plan:
    pid: int
    ti: int
    others: tuple[str, ...]
    present: tuple[str, ...]
    shared: tuple[str, ...]


def _all_of(conds):
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _null_patterns(base: DataFrame, features: list[str]) -> set[frozenset[str]]:
    """The sets of features present together in some row: at most two to the number of features."""
    rows = base.select(*[F.col(f).isNotNull() for f in features]).distinct().collect()
    return {frozenset(f for f, there in zip(features, row) if there) for row in rows}


def _plans(features: list[str], targets: list[str], patterns: set[frozenset[str]]) -> list[_Plan]:
    plans = []
    for ti, t in enumerate(targets):
        others = tuple(f for f in features if f != t)
        asked = {tuple(f for f in others if f in p) for p in patterns if t not in p}
        for present in sorted(asked - {()}):
            shared = {tuple(f for f in present if f in p) for p in patterns if t in p}
            plans += [_Plan(len(plans) + i, ti, others, present, c) for i, c in enumerate(sorted(shared - {()}))]
    return plans


def _coordinate(feature: str, step: float | None) -> Column:
    """A feature as the search sees it: as it is, or rounded to a multiple of ``step``."""
    value = F.col(feature).cast("double")
    return F.rint(value / step) * step if step else value


def _first_width(donors: DataFrame, slots: int, k: int, span: float) -> float:
    """A cell width at which a cell within the bulk of the donors holds about ``k`` of them."""
    ends = donors.groupBy("pid").agg(F.count("pid").alias("n"), *[
        F.percentile_approx(f"x{j}", [0.05, 0.95], 1000).alias(f"e{j}") for j in range(slots)]).collect()
    widths = []
    for row in ends:
        spreads = [row[f"e{j}"][1] - row[f"e{j}"][0] for j in range(slots)]
        spreads = [x for x in spreads if x > 0]
        if spreads:
            widths.append(max(spreads) / max(1.0, row["n"] / k) ** (1 / len(spreads)))
    return min(widths) if widths else max(span, 1.0)


def _slots(m: int) -> int:
    return max(1, m - 1)


def _reduced_donors(base: DataFrame, plans: list[_Plan], targets: list[str], tiebreak: str, k: int,
                    slots: int, step: float | None) -> DataFrame:
    """Per plan and coordinate vector, the first ``k`` donors by (tie-break, value).

    Coordinates sit in fixed slots ``x0..``; unused slots hold 0 on both
    sides of the search, so they add nothing to cells or distances.
    """
    items = []
    for p in plans:
        t = targets[p.ti]
        not_shared = [f for f in p.present if f not in p.shared]
        cond = _all_of([F.col(t).isNotNull()] + [F.col(f).isNotNull() for f in p.shared]
                       + [F.col(f).isNull() for f in not_shared])
        coords = [_coordinate(f, step) for f in p.shared] + [F.lit(0.0)] * (slots - len(p.shared))
        items.append(F.when(cond, F.struct(
            F.lit(p.pid).alias("pid"), *[c.alias(f"x{j}") for j, c in enumerate(coords)],
            F.col(tiebreak).alias("tb"), F.col(t).cast("double").alias("val"))))
    donors = base.select(F.explode(F.array(*items)).alias("d")).where(F.col("d").isNotNull()).select("d.*")
    xs = [f"x{j}" for j in range(slots)]
    w = Window.partitionBy("pid", *xs).orderBy("tb", "val")
    return donors.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k).drop("_rk")


def _queries(base: DataFrame, features: list[str], targets: list[str], slots: int,
             step: float | None) -> DataFrame:
    """Distinct (target index, other features ``v0..``) of rows missing a target."""
    items = []
    for ti, t in enumerate(targets):
        others = [f for f in features if f != t]
        vals = [_coordinate(o, step) for o in others] + [F.lit(None).cast("double")] * (slots - len(others))
        items.append(F.when(F.col(t).isNull(), F.struct(
            F.lit(ti).alias("ti"), *[v.alias(f"v{j}") for j, v in enumerate(vals)])))
    return (base.select(F.explode(F.array(*items)).alias("q")).where(F.col("q").isNotNull())
            .select("q.*").distinct())


def _candidates(pending: DataFrame, donors: DataFrame, plans: list[_Plan], m: int, width: float,
                slots: int) -> DataFrame:
    """Every donor in the query's own or a neighbouring cell, with its squared distance."""
    vs = [f"v{j}" for j in range(slots)]
    items = []
    for p in plans:
        pos = {f: i for i, f in enumerate(p.others)}
        cond = _all_of([F.col("ti") == p.ti]
                       + [F.col(vs[pos[f]]).isNotNull() for f in p.present]
                       + [F.col(vs[pos[f]]).isNull() for f in p.others if f not in p.present])
        qc = [F.col(vs[pos[f]]) for f in p.shared] + [F.lit(0.0)] * (slots - len(p.shared))
        offsets = [list(off) + [0] * (slots - len(p.shared))
                   for off in itertools.product((-1, 0, 1), repeat=len(p.shared))]
        for off in offsets:
            items.append(F.when(cond, F.struct(
                F.lit(p.pid).alias("pid"), *[c.alias(f"q{j}") for j, c in enumerate(qc)],
                F.lit(float(m) / len(p.shared)).alias("scale"),
                *[F.lit(o).alias(f"o{j}") for j, o in enumerate(off)])))
    q = (pending.select("ti", *vs, F.explode(F.array(*items)).alias("p")).where(F.col("p").isNotNull())
         .select("ti", *vs, "p.*"))
    wl = F.lit(float(width))
    q = q.select("ti", *vs, "pid", "scale", *[f"q{j}" for j in range(slots)],
                 *[(F.floor(F.col(f"q{j}") / wl) + F.col(f"o{j}")).alias(f"c{j}") for j in range(slots)])
    d = donors.select("pid", "tb", "val", *[f"x{j}" for j in range(slots)],
                      *[F.floor(F.col(f"x{j}") / wl).alias(f"c{j}") for j in range(slots)])
    joined = q.join(d, ["pid", *[f"c{j}" for j in range(slots)]])
    sq = reduce(lambda a, b: a + b, [(F.col(f"q{j}") - F.col(f"x{j}")) * (F.col(f"q{j}") - F.col(f"x{j}"))
                                     for j in range(slots)])
    return joined.select("ti", *vs, (F.col("scale") * sq).alias("d2"), "tb", "val")


def knn_fills(df: DataFrame, features: list[str], targets: list[str] | None = None, k: int = 5,
              tiebreak: str | None = None, step: float | None = None) -> DataFrame:
    """The fill of every distinct query vector: ``ti``, ``qvec``, ``fill``, ``donors``.

    ``donors`` is the number of neighbours averaged (0 when the column mean
    was used).

    ``ti`` indexes ``targets``; ``qvec`` holds the other features in feature
    order.  With a ``step`` the search is approximate: it sees every feature
    rounded to a multiple of it, so each difference is off by ``step`` at
    most, while fills are means of true values.
    """
    targets = list(targets or features)
    tiebreak = tiebreak or features[0]
    m = len(features)
    base = nans_to_nulls(df, features)
    plans = _plans(features, targets, _null_patterns(base, features))
    stats = base.agg(*[(F.max(f) - F.min(f)).cast("double").alias(f"_span_{f}") for f in features],
                     *[F.avg(t).alias(f"_mean_{i}") for i, t in enumerate(targets)]).first()
    spans = [stats[f"_span_{f}"] for f in features if stats[f"_span_{f}"] is not None]
    span = max(spans) if spans else 0.0
    means = df.sparkSession.createDataFrame(
        [(i, stats[f"_mean_{i}"]) for i in range(len(targets))], "ti int, _mean double")

    slots = _slots(m)
    vs = [f"v{j}" for j in range(slots)]
    queries = cut_lineage(_queries(base, features, targets, slots, step))
    if not plans:
        return queries.join(F.broadcast(means), "ti").select(
            "ti", F.array(*vs).alias("qvec"), F.col("_mean").alias("fill"), F.lit(0).cast("long").alias("donors"))
    rows = base
    if set(targets) <= set(features):
        alike = Window.partitionBy(*features).orderBy(tiebreak)
        rows = base.select(*dict.fromkeys([*features, tiebreak])).withColumn("_rk", F.row_number().over(alike)).where(F.col("_rk") <= k)
    donors = cut_lineage(_reduced_donors(rows, plans, targets, tiebreak, k, slots, step))
    donor_count = donors.count()
    pending = queries.where(reduce(lambda a, b: a | b, [F.col(v).isNotNull() for v in vs]))
    pending_count = pending.count()
    resolved = []
    width = _first_width(donors, slots, k, span)
    while True:
        if pending_count * donor_count <= FULL_SEARCH_PAIRS and span > 0:
            width = max(width, span * 2)
        final = width > span
        cand = _candidates(pending, donors, plans, m, width, slots)
        w = Window.partitionBy("ti", *vs).orderBy("d2", "tb", "val")
        top = cand.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k)
        summary = top.groupBy(F.col("ti").alias("_ti"), *[F.col(v).alias(f"_{v}") for v in vs]).agg(
            F.count(F.lit(1)).alias("_cnt"), F.max("d2").alias("_kth"), F.avg("val").alias("_fill"))
        cond = (pending["ti"] == summary["_ti"]) & _all_of([pending[v].eqNullSafe(summary[f"_{v}"]) for v in vs])
        status = pending.join(summary, cond, "left").select("ti", *vs, "_cnt", "_kth", "_fill")
        done = F.lit(True) if final else (
            (F.coalesce(F.col("_cnt"), F.lit(0)) >= k) & (F.col("_kth") < F.lit(width * width)))
        status = cut_lineage(status.withColumn("_done", done))
        resolved.append(status.where("_done").select("ti", *vs, "_fill", F.coalesce("_cnt", F.lit(0)).alias("_cnt")))
        pending = status.where(~F.col("_done")).select("ti", *vs)
        pending_count = 0 if final else pending.count()
        if final or pending_count == 0:
            break
        width *= GROWTH

    found = reduce(lambda a, b: a.unionByName(b), resolved).select(
        F.col("ti").alias("_ti"), *[F.col(v).alias(f"_{v}") for v in vs], "_fill", "_cnt")
    cond = (queries["ti"] == found["_ti"]) & _all_of([queries[v].eqNullSafe(found[f"_{v}"]) for v in vs])
    return (queries.join(found, cond, "left").select("ti", *vs, "_fill", "_cnt").join(F.broadcast(means), "ti")
            .select("ti", F.array(*vs).alias("qvec"), F.coalesce(F.col("_fill"), F.col("_mean")).alias("fill"),
                    F.coalesce(F.col("_cnt"), F.lit(0)).cast("long").alias("donors")))


def knn_impute(df: DataFrame, features: list[str], targets: list[str] | None = None, k: int = 5,
               tiebreak: str | None = None, step: float | None = None) -> KnnResult:
    """Fill the gaps of ``targets`` (default: all ``features``) from the k nearest rows.

    ``tiebreak`` orders donors at equal distance (default: the first feature).
    """
    targets = list(targets or features)
    fills = cut_lineage(knn_fills(df, features, targets, k, tiebreak, step))
    base = nans_to_nulls(df, features)
    any_gap = reduce(lambda a, b: a | b, [F.col(t).isNull() for t in targets])
    complete = base.where(~any_gap)
    out = base.where(any_gap)
    for ti, t in enumerate(targets):
        others = [f for f in features if f != t]
        f = fills.where(F.col("ti") == ti).select(F.col("qvec").alias(f"_q{ti}"), F.col("fill").alias(f"_fill_{ti}"))
        pad = [F.lit(None).cast("double")] * (_slots(len(features)) - len(others))
        key = F.array(*[_coordinate(o, step) for o in others], *pad)
        out = out.join(f, (key == F.col(f"_q{ti}")) & F.col(t).isNull(), "left")
    filled = out.select(*[
        F.coalesce(F.col(c), F.col(f"_fill_{targets.index(c)}")).cast(df.schema[c].dataType).alias(c)
        if c in targets else F.col(c) for c in df.columns])
    return KnnResult(complete.unionByName(filled), fills)


def knn_fill_sources(df: DataFrame, features: list[str], targets: list[str] | None = None, k: int = 5,
                     tiebreak: str | None = None) -> DataFrame:
    """Per target column: gaps, and how many were filled from ``k`` donors, from fewer, or from the mean.

    Shows where neighbours are scarce, so a reader can judge how much a
    filled value rests on similar rows.
    """
    targets = list(targets or features)
    fills = cut_lineage(knn_fills(df, features, targets, k, tiebreak))
    base = nans_to_nulls(df, features)
    items = []
    for ti, t in enumerate(targets):
        others = [f for f in features if f != t]
        pad = [F.lit(None).cast("double")] * (_slots(len(features)) - len(others))
        key = F.array(*[F.col(o).cast("double") for o in others], *pad)
        items.append(F.when(F.col(t).isNull(), F.struct(F.lit(ti).alias("ti"), key.alias("qvec"))))
    gaps = base.select(F.explode(F.array(*items)).alias("g")).where(F.col("g").isNotNull()).select("g.*")
    counted = gaps.groupBy("ti", "qvec").agg(F.count(F.lit(1)).alias("_rows"))
    joined = counted.join(fills, ["ti", "qvec"], "left")
    per = joined.groupBy("ti").agg(
        F.sum("_rows").cast("long").alias("gaps"),
        F.sum(F.when(F.col("donors") >= k, F.col("_rows")).otherwise(0)).cast("long").alias("from_k_donors"),
        F.sum(F.when((F.col("donors") > 0) & (F.col("donors") < k), F.col("_rows")).otherwise(0)).cast("long")
        .alias("from_fewer_donors"),
        F.sum(F.when(F.col("donors") == 0, F.col("_rows")).otherwise(0)).cast("long").alias("from_column_mean"))
    names = df.sparkSession.createDataFrame([(i, t) for i, t in enumerate(targets)], "ti int, column string")
    return (F.broadcast(names).join(per, "ti", "left")
            .select("column", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ("gaps", "from_k_donors", "from_fewer_donors", "from_column_mean")]))
