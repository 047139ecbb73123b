"""Reading and writing tables and bundles.

A *bundle* is a stage's output: several named tables written side by side
under one folder (``<path>/<name>``), committed by a ``_BUNDLE_DONE`` marker
written last.  A bundle is unfinished, and never read as a stage's input,
without the marker or while the marker says that it is being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitas.session import marker_size, write_marker

BUNDLE_MARKER = "_BUNDLE_DONE"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | str | None = None) -> DataFrame:
    """Load one table; CSV gets a header row, and a declared schema skips inference."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
        if schema is None:
            reader = reader.option("inferSchema", "true")
    return reader.load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite one table as a whole; CSV gets a header row."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def bundle_done(spark: SparkSession, path: str) -> bool:
    return marker_size(spark, f"{path}/{BUNDLE_MARKER}") == 0


def write_bundle(tables: dict[str, DataFrame], path: str) -> None:
    """Write every table under ``path/<name>``, then commit the bundle with its marker."""
    spark = next(iter(tables.values())).sparkSession
    write_marker(spark, f"{path}/{BUNDLE_MARKER}", "being written")
    for name, df in tables.items():
        write_table(df, f"{path}/{name}")
    write_marker(spark, f"{path}/{BUNDLE_MARKER}")


def read_bundle(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load one named table of a committed bundle."""
    if not bundle_done(spark, path):
        raise FileNotFoundError(f"bundle {path} is not complete")
    return spark.read.parquet(f"{path}/{name}")


def ingest(spark: SparkSession, source: str, schema: T.StructType, checks: dict[str, F.Column],
           output: str, quarantine: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read delivered files with a declared schema, split good rows from bad, overwrite both.

    ``checks`` maps a reason to a condition every good row satisfies.  A row
    failing any check goes to ``quarantine`` with the reasons it failed; NaN
    becomes NULL in floating-point columns; nothing else is changed.
    """
    from qualitas.functions.expressions import nans_to_nulls
    raw = nans_to_nulls(spark.read.format(fmt).schema(schema).load(source))
    reasons = F.array_compact(F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(reason))
                                        for reason, cond in checks.items()]))
    tagged = raw.withColumn("_reasons", reasons)
    good = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    bad = tagged.where(F.size("_reasons") > 0).withColumn("reason", F.array_join("_reasons", "; ")).drop("_reasons")
    write_table(good, output)
    write_table(bad, quarantine)
    return spark.read.parquet(output), spark.read.parquet(quarantine)
