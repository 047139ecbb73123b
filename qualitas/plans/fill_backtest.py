"""A comparison of ways to fill gaps: known values are hidden, filled and compared with the truth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.expressions import nans_to_nulls
from qualitas.operators.imputation import median_values
from qualitas.operators.knn import knn_impute
from qualitas.plans.students import RULES, students
from qualitas.session import cut_lineage


def _spread(value: Column) -> Column:
    """The population standard deviation, exactly 0 if all values are equal."""
    return F.when(F.min(value) == F.max(value), F.lit(0.0)).otherwise(F.stddev_pop(value))


def backtest_fills(df: DataFrame, target: str, features: list[str], hide: Column, k: int = 5,
                   tiebreak: str | None = None) -> DataFrame:
    """Per method (mean, median, knn): the hidden cells, the mean error of their fills and the spread of both.

    The values of ``target`` in rows that satisfy ``hide`` are hidden; all
    others are what the fills are made from.  ``features`` include ``target``.
    """
    known = df.where(F.col(target).isNotNull())
    hidden = F.coalesce(hide, F.lit(False))
    masked = cut_lineage(known.select(
        *{c: None for c in [*features, *([tiebreak] if tiebreak else [])] if c != target},
        F.when(hidden, F.col(target)).alias("_truth"), F.when(~hidden, F.col(target)).alias(target)))
    fills = masked.agg(F.avg(target).alias("_mean")).crossJoin(median_values(masked, [target]).withColumnRenamed(target, "_median"))
    filled = knn_impute(masked, features, [target], k, tiebreak).filled.where("_truth is not null").crossJoin(F.broadcast(fills))
    methods = {"mean": F.col("_mean"), "median": F.col("_median"), "knn": F.col(target)}
    measured = filled.agg(F.count("_truth").alias("cells"), _spread(F.col("_truth")).alias("true_std"), *[
        F.struct(F.avg(F.abs(fill - F.col("_truth"))).alias("error"), _spread(fill).alias("spread")).alias(name)
        for name, fill in methods.items()])
    return measured.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("method"), "cells", F.col(f"{name}.error").alias("mean_abs_error"),
        F.col(f"{name}.spread").alias("fill_std"), "true_std") for name in methods])))


def math_mark_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well mean, median and nearest neighbours restore the maths marks of every tenth pupil.

    Values outside their range are errors, so they count as missing.
    """
    records = nans_to_nulls(students(spark, data_dir)).withColumns(
        {r.column: F.when(F.col(r.column).between(r.lower, r.upper), F.col(r.column)) for r in RULES})
    return backtest_fills(records, "marks_math", [r.column for r in RULES], F.pmod("student_id", F.lit(10)) == 7, tiebreak="student_id")
