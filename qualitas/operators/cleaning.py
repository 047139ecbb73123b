"""Repair operators: canonical labels, duplicate removal, capping, rounding.

Text normalisation is costly per row (a regex and a per-word title case), so
``canonicalize`` works out the canonical form once per distinct raw value and
joins that small mapping back to the rows, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.functions.expressions import (
    cap,
    lookup_form,
    nans_to_nulls,
    normalize_text,
    round_half_even_int,
    strip,
    title_case,
)
from qualitas.operators.rules import CapBound
from qualitas.session import cut_lineage


def spelling_map(df: DataFrame, column: str, vocabulary: DataFrame,
                 spelling_col: str = "spelling", canonical_col: str = "canonical_city") -> DataFrame:
    """Each distinct non-null raw value: ``raw``, ``canonical``, ``in_vocabulary``, ``lookup_form``.

    The lookup key is the value stripped of surrounding white space and
    lower-cased; a miss falls back to the stripped, title-cased value.
    """
    raw = df.where(F.col(column).isNotNull()).select(F.col(column).alias("raw")).distinct()
    vocab = vocabulary.select(F.col(spelling_col).alias("lookup_form"),
                              F.col(canonical_col).alias("vocab_canonical"))
    keyed = raw.withColumn("lookup_form", lookup_form("raw"))
    joined = keyed.join(vocab, "lookup_form", "left")
    return joined.select(
        "raw", "lookup_form",
        F.coalesce(F.col("vocab_canonical"), title_case(strip("raw"))).alias("canonical"),
        F.col("vocab_canonical").isNotNull().alias("in_vocabulary"))


def canonicalize(df: DataFrame, column: str, vocabulary: DataFrame,
                 spelling_col: str = "spelling", canonical_col: str = "canonical_city") -> DataFrame:
    """Replace ``column`` by its canonical label; NULL stays NULL, other columns unchanged."""
    mapping = spelling_map(df, column, vocabulary, spelling_col, canonical_col).select("raw", "canonical")
    mapping = cut_lineage(mapping)
    joined = df.join(mapping, df[column] == mapping["raw"], "left")
    return joined.select(*[(mapping["canonical"].alias(c) if c == column else df[c]) for c in df.columns])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct full row, nulls comparing equal; only rows that may have a copy are compared."""
    from qualitas.operators.quality import split_copies
    unique, others = split_copies(df)
    return unique.unionByName(others.dropDuplicates())


def cap_values(df: DataFrame, bounds: tuple[CapBound, ...] | list[CapBound]) -> DataFrame:
    """Clamp each bounded column; nulls stay, other columns unchanged."""
    return df.withColumns({b.column: cap(b.column, b.lower, b.upper) for b in bounds})


def round_to_int(df: DataFrame, columns: list[str]) -> DataFrame:
    """Round to whole numbers, halves to even, as BIGINT."""
    return df.withColumns({c: round_half_even_int(c) for c in columns})


def dedup_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """rows_before, rows_after, rows_dropped."""
    b = before.agg(F.count(F.lit(1)).cast("long").alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).cast("long").alias("rows_after"))
    return b.crossJoin(a).withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))


def cap_report(df: DataFrame, bounds: tuple[CapBound, ...] | list[CapBound]) -> DataFrame:
    """Per bounded column: lower, upper, cells capped and the range after capping."""
    df = nans_to_nulls(df, [b.column for b in bounds])
    aggs = []
    for i, b in enumerate(bounds):
        c = F.col(b.column)
        out = []
        if b.lower is not None:
            out.append(c < b.lower)
        if b.upper is not None:
            out.append(c > b.upper)
        hit = out[0] if len(out) == 1 else (out[0] | out[1]) if out else F.lit(False)
        capped = cap(b.column, b.lower, b.upper)
        aggs += [F.count_if(hit).alias(f"c{i}"), F.min(capped).alias(f"mn{i}"), F.max(capped).alias(f"mx{i}")]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(b.column).alias("column"),
                      F.lit(b.lower).cast("double").alias("lower"), F.lit(b.upper).cast("double").alias("upper"),
                      F.col(f"c{i}").cast("long").alias("capped"),
                      F.col(f"mn{i}").cast("double").alias("min_after"),
                      F.col(f"mx{i}").cast("double").alias("max_after"))
             for i, b in enumerate(bounds)]
    return wide.select(F.inline(F.array(*items)))
