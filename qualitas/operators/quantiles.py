"""Exact, linearly interpolated quantiles that scale past one task's memory.

``F.percentile`` keeps every distinct value of a column in a single task.
Here an approximate quantile first brackets each wanted rank, then only the
values inside the bracket are grouped and ranked exactly:

1. one scan computes ``n`` and, for each wanted probability ``p``, the
   approximate values at ``p - delta`` and ``p + delta`` (``delta`` is three
   times the sketch's rank error, so the exact ranks fall between them);
2. a second scan counts the values below the lower bracket value and groups
   the values inside the bracket with their counts;
3. a running count over those few grouped values finds the two order
   statistics around position ``p * (n - 1)`` and interpolates.

The bracket holds about ``6 / accuracy`` of the rows, so the ranked part
stays small at any table size.  NaN is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualitas.functions.expressions import nan_to_null
from qualitas.session import cut_lineage

DEFAULT_ACCURACY = 100_000


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per (column, probability): ``column``, ``p``, ``n``, ``q``.

    ``q`` is the value at position ``p * (n - 1)`` of the sorted non-missing
    values, interpolated linearly; NULL when the column has no values.
    """
    delta = 3.0 / accuracy
    vals = df.select(*[nan_to_null(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)])
    lo_p = [max(0.0, p - delta) for p in probs]
    hi_p = [min(1.0, p + delta) for p in probs]
    bounds_aggs = []
    for i in range(len(columns)):
        v = F.col(f"v{i}")
        bounds_aggs.append(F.count(v).alias(f"n{i}"))
        bounds_aggs.append(F.percentile_approx(v, lo_p + hi_p, accuracy).alias(f"ends{i}"))
        bounds_aggs.append(F.min(v).alias(f"mn{i}"))
        bounds_aggs.append(F.max(v).alias(f"mx{i}"))
    bounds = vals.agg(*bounds_aggs)
    # Bracket values as plain columns of the one-row table; the extremes are exact.
    cols = []
    pairs = []
    for i, c in enumerate(columns):
        for k, p in enumerate(probs):
            lo = F.col(f"mn{i}") if lo_p[k] == 0.0 else F.element_at(f"ends{i}", k + 1)
            hi = F.col(f"mx{i}") if hi_p[k] == 1.0 else F.element_at(f"ends{i}", len(probs) + k + 1)
            cols += [lo.alias(f"lo_{i}_{k}"), hi.alias(f"hi_{i}_{k}")]
            pairs.append((i, k))
    one_row = bounds.select(*[F.col(f"n{i}") for i in range(len(columns))], *cols)
    # A single row of numbers, which then stand in the plan as literals.
    one_row = df.sparkSession.createDataFrame([one_row.first()], one_row.schema)
    tagged = vals.crossJoin(F.broadcast(one_row))
    # One pass sorts every value into below / inside / above its bracket and
    # groups it: below and above collapse to one row per task, inside to
    # its few distinct values.
    items = []
    for i, k in pairs:
        v, lo, hi = F.col(f"v{i}"), F.col(f"lo_{i}_{k}"), F.col(f"hi_{i}_{k}")
        kind = F.when(v < lo, F.lit(0)).when(v > hi, F.lit(2)).otherwise(F.lit(1))
        items.append(F.struct(F.lit(i).alias("ci"), F.lit(k).alias("pk"), kind.alias("kind"), v.alias("v")))
    exploded = (tagged.select(F.explode(F.array(*items)).alias("e")).select("e.*")
                .where(F.col("v").isNotNull()))
    grouped = cut_lineage(exploded.groupBy("ci", "pk", "kind", F.when(F.col("kind") == 1, F.col("v")).alias("key")).agg(
        F.count(F.lit(1)).alias("cnt"), F.max("v").alias("vmax"), F.min("v").alias("vmin")))
    below = grouped.where(F.col("kind") == 0).select("ci", "pk", F.col("cnt").alias("below"),
                                                     F.col("vmax").alias("pred"))
    above = grouped.where(F.col("kind") == 2).select("ci", "pk", F.col("vmin").alias("succ"))
    inside = grouped.where(F.col("kind") == 1).select("ci", "pk", F.col("key").alias("v"), "cnt")
    meta_items = [F.struct(F.lit(i).alias("ci"), F.lit(k).alias("pk"), F.lit(columns[i]).alias("column"),
                           F.lit(float(probs[k])).alias("p"), F.col(f"n{i}").cast("long").alias("n"))
                  for i, k in pairs]
    meta = (one_row.select(F.inline(F.array(*meta_items)))
            .join(below, ["ci", "pk"], "left").join(above, ["ci", "pk"], "left")
            .withColumn("below", F.coalesce(F.col("below"), F.lit(0)).cast("long")))
    w = Window.partitionBy("ci", "pk").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (inside.join(F.broadcast(meta), ["ci", "pk"])
              .withColumn("upto", F.col("below") + F.sum("cnt").over(w))
              .withColumn("i0", F.floor(F.col("p") * (F.col("n") - 1)).cast("long"))
              .withColumn("i1", F.ceil(F.col("p") * (F.col("n") - 1)).cast("long")))
    picked = ranked.groupBy("ci", "pk").agg(
        F.min(F.when(F.col("upto") > F.col("i0"), F.col("v"))).alias("c0"),
        F.min(F.when(F.col("upto") > F.col("i1"), F.col("v"))).alias("c1"),
        F.sum("cnt").alias("total"))
    # For a small table the sketch is exact and a bracket end can sit one rank
    # inside the wanted one; the neighbours just outside the bracket cover it.
    full = meta.join(picked, ["ci", "pk"], "left")
    pos = F.col("p") * (F.col("n") - 1)
    i0, i1 = F.floor(pos).cast("long"), F.ceil(pos).cast("long")
    end = F.col("below") + F.col("total")

    def value_at(i, cand):
        return (F.when(i < F.col("below"), F.col("pred"))
                .when(i >= end, F.col("succ")).otherwise(cand))

    x0, x1 = value_at(i0, F.col("c0")), value_at(i1, F.col("c1"))
    q = x0 + (pos - i0) * (x1 - x0)
    return full.select("ci", "column", "p", "n", F.when(F.col("n") > 0, q).alias("q"))


def medians(df: DataFrame, columns: list[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: the exact median of each column, named after it."""
    q = exact_quantiles(df, columns, [0.5], accuracy)
    return q.agg(*[F.max(F.when(F.col("column") == c, F.col("q"))).cast("double").alias(c) for c in columns])
