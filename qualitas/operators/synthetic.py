"""Repeatable test-data operators: draw labels and plant known defects.

Randomness comes from hashing ``(seed, tag, key)``, never from ``rand()``,
so the same seed gives the same rows whatever the partitioning or the order
in which rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from qualitas.functions.expressions import seeded_hash
from qualitas.session import cut_lineage

ROW_ID = "_row_id"


def with_row_identity(df: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Add a stable identity per physical row.

    For a file scan it is the file's whole path and the row's position in
    it, which don't depend on how the scan is split.  Other inputs get a generated id, materialised once so every later
    use sees the same values.
    """
    try:
        return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("f"),
                                            F.col("_metadata.row_index").alias("i")))
    except AnalysisException:
        return cut_lineage(df.withColumn(name, F.struct(F.lit("").alias("f"),
                                                        F.monotonically_increasing_id().alias("i"))))


def draw_category(df: DataFrame, key: list[str], column: str, pool: list[str], seed: int) -> DataFrame:
    """Add ``column``, drawn uniformly with replacement from ``pool`` per key."""
    arr = F.array(*[F.lit(p) for p in pool])
    idx = (F.pmod(seeded_hash(seed, column, *key), F.lit(len(pool))) + 1).cast("int")
    return df.withColumn(column, F.element_at(arr, idx))


def inject_nulls(df: DataFrame, counts: dict[str, int], seed: int, row_id: str | None = None) -> DataFrame:
    """Blank ``counts[c]`` cells of each column ``c`` on disjoint, randomly chosen rows.

    Rows are ranked by a seeded hash of their identity (so copies are
    separate rows); the first ``counts`` of the first column are blanked in
    it, the next ones in the second column, and so on.  Only ``sum(counts)``
    rows are chosen, by a bounded top-k, and they are joined back by identity.
    """
    total = sum(counts.values())
    ided = df if row_id else with_row_identity(df)
    rid = row_id or ROW_ID
    order = seeded_hash(seed, "inject_nulls", rid)
    chosen = (ided.select(F.col(rid).alias("_cid"), order.alias("_h"))
              .orderBy("_h", "_cid").limit(total))
    # The chosen rows are numbered 1..total in seeded order (at most ``total`` rows).
    numbered = chosen.select("_cid", F.row_number().over(Window.orderBy("_h", "_cid")).alias("_slot"))
    joined = ided.join(F.broadcast(numbered), ided[rid] == numbered["_cid"], "left")
    out = []
    start = 0
    blank = {}
    for c, n in counts.items():
        blank[c] = (F.col("_slot") > start) & (F.col("_slot") <= start + n)
        start += n
    for c in df.columns:
        if c in blank:
            out.append(F.when(F.coalesce(blank[c], F.lit(False)), F.lit(None).cast(df.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def inject_values(df: DataFrame, where: Column, column: str, value) -> DataFrame:
    """Overwrite ``column`` with ``value`` where ``where`` holds (nulls included)."""
    return df.withColumn(column, F.when(F.coalesce(where, F.lit(False)), F.lit(value).cast(df.schema[column].dataType))
                         .otherwise(F.col(column)))


def inject_duplicates(df: DataFrame, where: Column) -> DataFrame:
    """Append one exact copy of every row selected by ``where``."""
    return df.unionByName(df.where(where))
