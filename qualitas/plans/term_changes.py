"""What changes for pupils from one term to the next: jumping marks and missing records.

Terms are named like ``2024-T1`` and run T1, T2, T3, then T1 of the next year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitas.functions.expressions import nan_to_null, r1
from qualitas.plans.students import students

_NUMBER_SQL = "(CAST(substr(term, 1, 4) AS BIGINT) * 3 + CAST(substr(term, 7, 1) AS BIGINT))"

CROSS_TERM_MARK_JUMPS_SQL = f"""
WITH ranked AS (
    SELECT student_id, term, marks_math AS mark, {_NUMBER_SQL} AS n,
           row_number() OVER (PARTITION BY student_id, term ORDER BY recorded_at DESC, received_at DESC, marks_math DESC) AS place
    FROM student_records WHERE marks_math IS NOT NULL AND NOT isnan(marks_math)),
latest AS (SELECT * FROM ranked WHERE place = 1)
SELECT a.student_id, a.term AS from_term, b.term AS to_term, a.mark AS mark_before, b.mark AS mark_after, b.mark - a.mark AS change
FROM latest a JOIN latest b ON a.student_id = b.student_id AND b.n = a.n + 1 WHERE abs(b.mark - a.mark) > 30"""

MISSING_PUPILS_BY_SCHOOL_SQL = f"""
WITH seen AS (SELECT DISTINCT school_id, student_id, term, {_NUMBER_SQL} AS n FROM student_records),
fate AS (
    SELECT s.school_id, s.term, s.n, EXISTS (SELECT 1 FROM seen x WHERE x.student_id = s.student_id AND x.n = s.n + 1 AND x.school_id = s.school_id) AS here,
           EXISTS (SELECT 1 FROM seen x WHERE x.student_id = s.student_id AND x.n = s.n + 1) AS anywhere
    FROM seen s WHERE s.school_id IS NOT NULL AND s.n < (SELECT max(n) FROM seen))
SELECT school_id, term, CAST(n // 3 AS VARCHAR) || '-T' || CAST(n % 3 + 1 AS VARCHAR) AS next_term, count(*) AS pupils,
       count(*) FILTER (here) AS kept, count(*) FILTER (anywhere AND NOT here) AS elsewhere, count(*) FILTER (NOT anywhere) AS gone,
       round_even(count(*) FILTER (NOT anywhere) / count(*) * 100 * 10, 0) / 10 AS gone_pct
FROM fate GROUP BY school_id, term, n"""


def _number(term: Column) -> Column:
    """Consecutive numbers for consecutive terms."""
    return F.substring(term, 1, 4).cast("long") * 3 + F.substring(term, 7, 1).cast("long")


def mark_jumps(spark: SparkSession, data_dir: str, points: float = 30.0) -> DataFrame:
    """Pupils whose maths mark moves by more than ``points`` between consecutive terms, to find keying errors.

    A pupil's mark in a term is the one entered last.  Each pupil's terms are
    few, so they are compared within a window.
    """
    marks = students(spark, data_dir).select("student_id", "term", "recorded_at", "received_at", nan_to_null("marks_math").alias("mark"))
    latest = marks.where("mark is not null").groupBy("student_id", "term").agg(
        F.max(F.struct("recorded_at", "received_at", "mark"))["mark"].alias("mark_after"))
    ordered = Window.partitionBy("student_id").orderBy("n")
    pairs = latest.withColumn("n", _number(F.col("term"))).select(
        "student_id", F.lag("term").over(ordered).alias("from_term"), F.col("term").alias("to_term"),
        F.lag("mark_after").over(ordered).alias("mark_before"), "mark_after", (F.col("n") - F.lag("n").over(ordered)).alias("apart"))
    return (pairs.withColumn("change", F.col("mark_after") - F.col("mark_before"))
            .where((F.col("apart") == 1) & (F.abs("change") > points)).drop("apart"))


def missing_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and term, how many pupils have no record in the following term, to spot incomplete exports."""
    df = students(spark, data_dir).select("student_id", "school_id", "term")
    seen = df.groupBy("student_id", "term").agg(F.collect_set("school_id").alias("schools")).withColumn("n", _number(F.col("term")))
    ordered = Window.partitionBy("student_id").orderBy("n")
    after = F.when(F.lead("n").over(ordered) == F.col("n") + 1, F.lead("schools").over(ordered))
    last = df.agg(F.max(_number(F.col("term"))).alias("last"))
    fate = (seen.withColumn("after", after).crossJoin(F.broadcast(last)).where("n < last")
            .select(F.explode("schools").alias("school_id"), "term", "n", "after")
            .withColumn("here", F.coalesce(F.array_contains("after", F.col("school_id")), F.lit(False))))
    gone = F.count_if(F.col("after").isNull())
    return (fate.groupBy("school_id", "term", "n").agg(
        F.count("term").alias("pupils"), F.count_if("here").alias("kept"),
        F.count_if(F.col("after").isNotNull() & ~F.col("here")).alias("elsewhere"), gone.alias("gone"))
        .select("school_id", "term", F.format_string("%d-T%d", F.floor(F.col("n") / 3), F.col("n") % 3 + 1).alias("next_term"),
                "pupils", "kept", "elsewhere", "gone", r1(F.col("gone") / F.col("pupils") * 100).alias("gone_pct")))
