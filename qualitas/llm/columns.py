"""Small helpers for Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitas.session import cut_lineage


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have (Spark ignores case in names)."""
    taken, name = {c.lower() for c in df.columns}, f"_{stem}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``df``, stored, with the row's gapless place in its group (from 0), however large the group.

    ``group`` must not hold nulls.  Rows are sorted over all partitions by
    group and order; each partition then needs only the row counts of the
    ones before it.
    """
    place = unused_name(df, "place")
    # The id holds the partition in its upper bits and the position below them.
    moved = cut_lineage(df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                        .withColumn(place, F.monotonically_increasing_id()))
    part = F.shiftright(place, 33)
    runs = moved.groupBy(*[F.col(g).alias(f"_group{i}") for i, g in enumerate(group)], part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(place).alias("_first"))
    earlier = Window.partitionBy(*[f"_group{i}" for i in range(len(group))]).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    same = [F.col(g) == F.col(f"_group{i}") for i, g in enumerate(group)]
    kept = [c for c in df.columns if c != name]
    return moved.join(runs, [*same, part == F.col("_part")]).select(
        *kept, (F.col("_before") + F.col(place) - F.col("_first")).alias(name))
