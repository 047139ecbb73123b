"""Cleaning that logs every cell it changes, so that repairs can be audited and undone.

Each row carries its delivered values through the repair steps next to the
repaired ones.  The cleaned table and the log are then two views of the same
stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.functions.expressions import nans_to_nulls
from qualitas.operators.cleaning import canonicalize
from qualitas.operators.rules import CleaningConfig
from qualitas.plans.stages import repair
from qualitas.plans.students import CLEANING, students, vocabulary
from qualitas.session import cut_lineage, job_dir, scratch_tables
from qualitas.sources.tables import bundle_done, read_bundle, write_bundle

ROW = ["student_id", "term", "recorded_at", "received_at"]


def _raw(column: str) -> str:
    return f"_raw_{column}"


def _reason(column: str, config: CleaningConfig) -> Column:
    old, outside = F.col(_raw(column)), F.lit(False)
    for bound in config.caps:
        if bound.column == column:
            outside = ((old < bound.lower) if bound.lower is not None else F.lit(False)) | \
                      ((old > bound.upper) if bound.upper is not None else F.lit(False))
    return (F.when(old.isNull(), "filled").when(F.lit(column == config.canonical_column), "canonical")
            .when(outside, "capped").otherwise("rounded"))


def _cell(df: DataFrame, column: str, config: CleaningConfig) -> Column:
    """The log entry of one cell, null if cleaning left it as it was."""
    is_text = df.schema[_raw(column)].dataType.simpleString() == "string"
    old, new = F.col(_raw(column)), F.col(column)
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    return F.when(~old.eqNullSafe(new), F.struct(
        F.lit(column).alias("column"),
        (number if is_text else old.cast("double")).alias("old_number"), (number if is_text else new.cast("double")).alias("new_number"),
        (old if is_text else text).alias("old_text"), (new if is_text else text).alias("new_text"),
        _reason(column, config).alias("reason")))


def clean_with_log(df: DataFrame, vocab: DataFrame, config: CleaningConfig, row: list[str]) -> tuple[DataFrame, DataFrame]:
    """The cleaned table and its log: one entry per kept row and changed cell.

    ``row`` names the columns by which the log refers to a row.  Of rows that
    become equal once their labels are canonical, the one with the smallest
    delivered label is kept.  Dropped rows have no entries.
    """
    label = config.canonical_column
    changed = list(dict.fromkeys([label, *config.mode_columns, *config.median_columns, *[b.column for b in config.caps],
                                  *config.knn_columns, *config.round_columns]))
    delivered = nans_to_nulls(df).withColumn(_raw(label), F.col(label))
    kept = (canonicalize(delivered, label, vocab).groupBy(*df.columns).agg(F.min(_raw(label)).alias(_raw(label)))
            .withColumns({_raw(c): F.col(c) for c in changed if c != label}))
    repaired = repair(df, cut_lineage(kept), config).data
    entries = repaired.select(*row, F.explode(F.array_compact(F.array(*[_cell(repaired, c, config) for c in changed]))).alias("cell"))
    return repaired.select(*df.columns), entries.select(*row, "cell.*")


def student_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the student table and return the log; both are saved by the same run."""
    out = job_dir(spark, "clean_change_log", data_dir)
    if not bundle_done(spark, out):
        with scratch_tables():
            data, log = clean_with_log(students(spark, data_dir), vocabulary(spark, data_dir), CLEANING, ROW)
            write_bundle({"clean_data": data, "change_log": log}, out)
    return read_bundle(spark, out, "change_log")
