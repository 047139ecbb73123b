"""Approximate profile figures with stated error bounds, for very large tables.

Each figure comes from a sketch merged across tasks (no shuffle of values):

* distinct counts use the DataSketches HyperLogLog sketch with
  ``2**14`` buckets (relative standard error about 0.8%, so a 5% bound
  holds at six standard errors); columns whose estimate is small are
  recounted exactly, which is cheap at that size;
* quartiles use the Greenwald-Khanna sketch of ``percentile_approx`` with a
  rank error of at most ``n / accuracy``;
* the distinct-row count for uniqueness feeds a 64-bit hash of each whole
  row (with a null flag per column, so ``(1, NULL)`` and ``(NULL, 1)``
  differ) into a sketch with ``2**18`` buckets (about 0.2% relative
  standard error, so 1% holds at five standard errors).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitas.functions.expressions import is_missing, nan_to_null, r1, type_name
from qualitas.operators.profiling import distinct_counts

COLUMN_LG_K = 14
ROW_LG_K = 18
EXACT_BELOW = 2_000


def _sketch_input(df: DataFrame, c: str) -> Column:
    """A value the sketch accepts (bigint or string) that is equal exactly when the values are."""
    dt = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("long")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        # -0.0 equals 0.0; NaN is missing and never reaches the sketch.
        return F.when(col == 0, F.lit(0.0)).otherwise(col).cast("string")
    return col.cast("string")


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of a whole row, with a null flag per column."""
    flags = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in df.columns])
    return F.xxhash64(*[F.col(c) for c in df.columns], flags)


def approx_profile(df: DataFrame, exact_below: int = EXACT_BELOW, lg_k: int = COLUMN_LG_K) -> DataFrame:
    """Per column: dtype, exact missing_count and missing_pct, approximate unique_values.

    A column whose estimate is under ``exact_below`` gets an exact count.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(is_missing(df, c)).alias(f"m{i}"))
        value = F.when(~is_missing(df, c), _sketch_input(df, c))
        aggs.append(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0)).alias(f"u{i}"))
    wide = df.agg(*aggs).first()
    small = [c for i, c in enumerate(cols) if wide[f"u{i}"] < exact_below]
    exact = {}
    if small:
        exact = {r["column"]: r["unique_values"] for r in distinct_counts(df, small).collect()}
    rows = wide["rows"]
    out = []
    for i, c in enumerate(cols):
        out.append((c, type_name(df.schema[c].dataType), int(wide[f"m{i}"]),
                    int(exact.get(c, wide[f"u{i}"]))))
    table = df.sparkSession.createDataFrame(out, "column string, dtype string, missing_count bigint, "
                                                 "unique_values bigint")
    return table.select("column", "dtype", "missing_count",
                        r1(F.try_divide(F.col("missing_count"), F.lit(rows)) * 100).cast("double")
                        .alias("missing_pct"), "unique_values")


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per column: exact count and sketch quartiles (values present in the column)."""
    vals = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = vals.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("long").alias("count"),
                      F.element_at(f"q{i}", 1).alias("q25"), F.element_at(f"q{i}", 2).alias("q50"),
                      F.element_at(f"q{i}", 3).alias("q75"))
             for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*items)))


def approx_uniqueness(df: DataFrame, lg_k: int = ROW_LG_K) -> DataFrame:
    """rows, an estimate of distinct full rows, and the uniqueness score from it."""
    est = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(row_hash(df), lg_k)), F.lit(0)).alias("est"))
    return est.select(
        F.col("rows").cast("long"),
        F.least(F.col("est"), F.col("rows")).cast("long").alias("distinct_rows"),
    ).select("rows", "distinct_rows",
             r1((1 - F.try_divide(F.col("rows") - F.col("distinct_rows"), F.col("rows"))) * 100).cast("double")
             .alias("uniqueness_pct"))
