"""Simple gap filling: exact median, most frequent value, kurtosis-gated mean or median.

Fill values are one-row aggregates cross-joined (broadcast: one row) onto
the table and applied with ``coalesce``, so present values never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.functions.expressions import excess_kurtosis, is_missing, nan_to_null
from qualitas.operators.quantiles import DEFAULT_ACCURACY, medians


def median_values(df: DataFrame, columns: list[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row with the exact median of each column (NaN skipped)."""
    return medians(df, columns, accuracy)


def mode_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the most frequent non-null value of each column, ties to the smallest.

    Values are counted by a distributed group-by (pre-aggregated per task),
    then the winner is picked by a global ``min_by`` over the counts.
    """
    parts = []
    for c in columns:
        counts = df.where(~is_missing(df, c)).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.agg(F.min_by(F.col(c), F.struct(-F.col("_n"), F.col(c))).alias(c)))
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def fill_from(df: DataFrame, fills: DataFrame, columns: list[str]) -> DataFrame:
    """Fill missing values of ``columns`` from the one-row table ``fills``."""
    renamed = fills.select(*[F.col(c).alias(f"_fill_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(renamed))
    out = []
    for c in df.columns:
        if c in columns:
            out.append(F.when(is_missing(df, c), F.col(f"_fill_{c}").cast(df.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def impute_median(df: DataFrame, columns: list[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Fill missing values with the exact median of each column."""
    return fill_from(df, median_values(df, columns, accuracy), columns)


def impute_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill missing values with the most frequent value of each column."""
    return fill_from(df, mode_values(df, columns), columns)


def gated_fill_values(df: DataFrame, columns: list[str], threshold: float = 3.0,
                      accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: per column the median when |excess kurtosis| > threshold, else the mean."""
    vals = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    stats = vals.agg(*[excess_kurtosis(c).alias(f"k_{c}") for c in columns],
                     *[F.avg(c).alias(f"a_{c}") for c in columns])
    med = medians(vals, columns, accuracy).select(*[F.col(c).alias(f"m_{c}") for c in columns])
    both = stats.crossJoin(med)
    return both.select(*[
        F.when(F.coalesce(F.abs(F.col(f"k_{c}")) > threshold, F.lit(False)), F.col(f"m_{c}"))
        .otherwise(F.col(f"a_{c}")).alias(c) for c in columns])


def impute_mean_or_median(df: DataFrame, columns: list[str], threshold: float = 3.0,
                          accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Fill each column's gaps with its median if its tails are heavy, else its mean."""
    return fill_from(df, gated_fill_values(df, columns, threshold, accuracy), columns)
