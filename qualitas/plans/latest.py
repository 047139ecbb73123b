"""The latest row per key of a table that grows by deliveries.

Deliveries are appended as they come, each in a Parquet folder of its own, so
none is lost or rewritten when another arrives.  The current table is worked
out when it is read: the latest row of a key is the ``max`` of a struct of its
values, an aggregate that is combined before the shuffle, so that a key with
many rows is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitas.session import list_dir, path_exists


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order``, then by the remaining columns.

    The remaining columns only make the choice among otherwise tied rows
    repeatable.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    picked = df.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def save_delivery(rows: DataFrame, root: str, name: str) -> None:
    """Append a delivery; one that was saved before, under the same name, is left as it is."""
    path = f"{root}/delivery={name}"
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)


def read_latest(spark: SparkSession, root: str, schema: T.StructType, key: list[str], order: list[str]) -> DataFrame:
    """The latest row per key of all deliveries; empty before the first one."""
    if not any(name.startswith("delivery=") for name in list_dir(spark, root)):
        return spark.createDataFrame([], schema)
    return latest_per_key(spark.read.schema(schema).parquet(root).select(*schema.names), key, order)
