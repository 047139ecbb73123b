"""The quality pipeline as stages: profile, score, clean, rescore and compare.

Each stage reads either the raw input or its predecessor's committed bundle
and writes its own bundle to its own folder, never the one it reads.  A
stage whose bundle is already committed is skipped on a rerun, so a stopped
run resumes where it stopped and gives the same outputs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.functions.expressions import is_missing, nans_to_nulls, r1, signed_label
from qualitas.operators.cleaning import (
    canonicalize,
    cap_report,
    cap_values,
    dedup_report,
    drop_duplicate_rows,
    round_to_int,
)
from qualitas.operators.imputation import fill_from, median_values, mode_values
from qualitas.operators.knn import knn_impute
from qualitas.operators.profiling import kurtosis_gate, profile
from qualitas.operators.quality import (
    consistency_map,
    duplicate_rows,
    range_violations,
    scorecard,
    validity_detail,
)
from qualitas.operators.rules import CleaningConfig, QualityConfig
from qualitas.session import cut_lineage, scratch_tables
from qualitas.sources.tables import bundle_done, read_bundle, write_bundle, write_table

log = logging.getLogger(__name__)


def profile_stage(df: DataFrame, out_path: str, gate_column: str | None = None,
                  gate_threshold: float = 3.0) -> DataFrame:
    """Write ``raw_data`` (NaN as NULL) and ``profile_summary`` (plus the kurtosis gate); return the profile."""
    spark = df.sparkSession
    if not bundle_done(spark, out_path):
        raw = nans_to_nulls(df)
        tables = {"raw_data": raw, "profile_summary": profile(df)}
        if gate_column:
            tables["kurtosis_gate"] = kurtosis_gate(df, [gate_column], gate_threshold)
        write_bundle(tables, out_path)
    if gate_column:
        for row in read_bundle(spark, out_path, "kurtosis_gate").collect():
            log.info("kurtosis gate %s: kurtosis=%s triggered=%s strategy=%s",
                     row["column"], row["kurtosis"], row["triggered"], row["strategy"])
    return read_bundle(spark, out_path, "profile_summary")


def quality_stage(df: DataFrame, config: QualityConfig, key: list[str], out_path: str) -> DataFrame:
    """Write the scorecard, validity detail, spelling map and the flagged rows; return the scorecard."""
    spark = df.sparkSession
    if not bundle_done(spark, out_path):
        tables = {
            "raw_data": df,
            "scorecard": scorecard(df, config, with_description=True),
            "validity_detail": validity_detail(df, config.rules),
            "range_violations": range_violations(df, config.rules, key),
            "duplicate_rows": duplicate_rows(df),
        }
        if config.text_column:
            tables["consistency_map"] = consistency_map(df, config.text_column)
        write_bundle(tables, out_path)
    return read_bundle(spark, out_path, "scorecard")


@dataclass(frozen=True)
class CleanResult:
    data: DataFrame
    reports: dict[str, DataFrame]


def clean(df: DataFrame, vocabulary: DataFrame | None, config: CleaningConfig,
          store: Callable[[DataFrame], DataFrame] = cut_lineage) -> CleanResult:
    """Canonicalise, drop duplicates, cap, fill (median, mode, k-NN) and round, in that order.

    Canonicalising comes first because it can reveal duplicates.  The
    de-duplicated table is checkpointed because every later step reads it.
    """
    base = nans_to_nulls(df)
    if config.canonical_column and vocabulary is not None:
        base = canonicalize(base, config.canonical_column, vocabulary)
    return repair(df, cut_lineage(drop_duplicate_rows(base)), config, store)


def repair(df: DataFrame, deduped: DataFrame, config: CleaningConfig,
           store: Callable[[DataFrame], DataFrame] = cut_lineage) -> CleanResult:
    """Cap, fill and round ``deduped``, the canonical rows of ``df`` without duplicates.

    The fill values are taken from the capped table; k-NN uses the median-
    and mode-filled columns as features.  ``store`` saves the repaired table
    and reads it back.
    """
    capped = cap_values(deduped, config.caps)
    reports = {
        "dedup_report": dedup_report(df, deduped),
        "cap_report": cap_report(deduped, config.caps),
    }
    filled = capped
    median_row = mode_row = None
    if config.median_columns:
        median_row = cut_lineage(median_values(capped, list(config.median_columns)))
        filled = fill_from(filled, median_row, list(config.median_columns))
    if config.mode_columns:
        mode_row = cut_lineage(mode_values(capped, list(config.mode_columns)))
        filled = fill_from(filled, mode_row, list(config.mode_columns))
    if config.knn_columns:
        filled = knn_impute(filled, list(config.knn_columns), k=config.knn_k,
                            tiebreak=config.knn_tiebreak).filled
    out = store(round_to_int(filled, list(config.round_columns)))
    reports["imputation_report"] = imputation_report(capped, out, config, median_row, mode_row)
    return CleanResult(out, reports)


def imputation_report(before: DataFrame, after: DataFrame, config: CleaningConfig,
                      median_row: DataFrame | None, mode_row: DataFrame | None) -> DataFrame:
    """Per column: gaps before and after the fills, the method and the fill value used."""
    cols = before.columns
    b = before.agg(*[F.count_if(is_missing(before, c)).alias(f"b{i}") for i, c in enumerate(cols)])
    a = after.agg(*[F.count_if(is_missing(after, c)).alias(f"a{i}") for i, c in enumerate(cols)])
    wide = b.crossJoin(a)
    if median_row is not None:
        wide = wide.crossJoin(median_row.select(*[F.col(c).alias(f"med_{c}") for c in config.median_columns]))
    if mode_row is not None:
        wide = wide.crossJoin(mode_row.select(*[F.col(c).cast("string").alias(f"mode_{c}")
                                                for c in config.mode_columns]))
    items = []
    for i, c in enumerate(cols):
        if c in config.median_columns:
            method, num, text = F.lit("median"), F.col(f"med_{c}"), F.lit(None).cast("string")
        elif c in config.mode_columns:
            method, num, text = F.lit("mode"), F.lit(None).cast("double"), F.col(f"mode_{c}")
        elif c in config.knn_columns:
            method, num, text = F.lit("knn"), F.lit(None).cast("double"), F.lit(None).cast("string")
        else:
            method, num, text = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("string")
        items.append(F.struct(F.lit(c).alias("column"), F.col(f"b{i}").cast("long").alias("missing_before"),
                              F.col(f"a{i}").cast("long").alias("missing_after"), method.alias("method"),
                              num.cast("double").alias("fill_number"), text.alias("fill_text")))
    return (wide.select(F.inline(F.array(*items)))
            .withColumn("all_filled", F.col("missing_after") == 0))


def _mean_score(column: str) -> Column:
    """The rounded mean of one-decimal scores; null if any is missing."""
    tenths = F.sum(F.rint(F.col(column) * 10))
    return F.when(F.count(column) == F.count(F.lit(1)), F.rint(F.try_divide(tenths, F.count(column))) / 10)


def compare_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Before and after per dimension, plus OVERALL from the rounded means.

    ``change = r1(after - before)``; OVERALL's change is ``r1`` of the
    difference of the two rounded overall scores.  Only dimensions on both
    sides appear; the OVERALL row comes last.
    """
    order = F.create_map(*[x for i, d in enumerate(("Completeness", "Validity", "Uniqueness", "Consistency"))
                           for x in (F.lit(d), F.lit(i))])
    joined = (before.select("dimension", F.col("score_pct").alias("before_pct"))
              .join(after.select("dimension", F.col("score_pct").alias("after_pct")), "dimension", "inner"))
    per_dim = joined.select("dimension", "before_pct", "after_pct",
                            r1(F.col("after_pct") - F.col("before_pct")).alias("change"),
                            F.coalesce(F.try_element_at(order, F.col("dimension")), F.lit(99)).alias("_o"))
    overall = joined.agg(_mean_score("before_pct").alias("before_pct"),
                         _mean_score("after_pct").alias("after_pct")).select(
        F.lit("OVERALL").alias("dimension"), "before_pct", "after_pct",
        r1(F.col("after_pct") - F.col("before_pct")).alias("change"), F.lit(100).alias("_o"))
    both = per_dim.unionByName(overall)
    return (both.withColumn("change_str", signed_label("change"))
            .orderBy("_o").drop("_o")
            .select("dimension", F.col("before_pct").cast("double"), F.col("after_pct").cast("double"),
                    F.col("change").cast("double"), "change_str"))


def clean_stage(df: DataFrame, vocabulary: DataFrame | None, config: CleaningConfig, out_path: str) -> DataFrame:
    """Write ``clean_data`` and the dedup, cap and imputation reports; return the repaired table."""
    spark = df.sparkSession

    def store(data: DataFrame) -> DataFrame:
        write_table(data, f"{out_path}/clean_data")
        return spark.read.parquet(f"{out_path}/clean_data")

    if not bundle_done(spark, out_path):
        with scratch_tables():
            write_bundle(clean(df, vocabulary, config, store).reports, out_path)
    return read_bundle(spark, out_path, "clean_data")


def clean_and_compare(df: DataFrame, vocabulary: DataFrame | None, quality: QualityConfig,
                      cleaning: CleaningConfig, out_path: str) -> DataFrame:
    """Score the raw table, clean it, score it again; write the scores under ``scores``, return the comparison."""
    spark, scores = df.sparkSession, f"{out_path}/scores"
    data = clean_stage(df, vocabulary, cleaning, out_path)
    if not bundle_done(spark, scores):
        with scratch_tables():
            before, after = cut_lineage(scorecard(df, quality)), cut_lineage(scorecard(data, quality))
            write_bundle({"score_comparison": compare_scores(before, after), "scores_before": before,
                          "scores_after": after}, scores)
    return read_bundle(spark, scores, "score_comparison")


def end_to_end(df: DataFrame, vocabulary: DataFrame | None, quality: QualityConfig,
               cleaning: CleaningConfig, key: list[str], out_root: str,
               gate_column: str | None = None) -> DataFrame:
    """Profile, score, clean and compare, each stage in its own restartable bundle.

    The profile and quality stages read the raw input; the clean stage reads
    the quality stage's committed ``raw_data``.
    """
    spark = df.sparkSession
    profile_stage(df, f"{out_root}/profile", gate_column)
    quality_stage(df, quality, key, f"{out_root}/quality")
    raw = read_bundle(spark, f"{out_root}/quality", "raw_data")
    return clean_and_compare(raw, vocabulary, quality, cleaning, f"{out_root}/clean")
