"""The history of each pupil's term record, so that a past report can be reproduced as the data stood on its date.

At any instant the current row of a pupil and term is, of the rows received by
then, the one recorded last; of these the one received last; of these the one
with the smallest values (nulls first).  A version lasts as long as the current
row's values stay the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitas.functions.expressions import nans_to_nulls
from qualitas.plans.students import KEY, students
from qualitas.session import job_dir
from qualitas.sources.tables import bundle_done, read_bundle, write_bundle

VALUES = ["school_id", "marks_math", "marks_science", "attendance_pct", "city", "teacher_notes"]
COLUMNS = ["student_id", "school_id", "term", *VALUES[1:], "valid_from", "valid_to"]

# Finds the current row anew for every instant at which a row arrived.
RECORD_HISTORY_SQL = """
WITH records AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isnan(marks_math) THEN NULL ELSE marks_math END AS marks_math,
                               CASE WHEN isnan(marks_science) THEN NULL ELSE marks_science END AS marks_science,
                               CASE WHEN isnan(attendance_pct) THEN NULL ELSE attendance_pct END AS attendance_pct)
    FROM student_records),
instants AS (SELECT DISTINCT student_id, term, received_at AS instant FROM records),
known AS (
    SELECT r.*, instant, row_number() OVER (
        PARTITION BY student_id, term, instant
        ORDER BY recorded_at DESC, received_at DESC, school_id NULLS FIRST, marks_math NULLS FIRST, marks_science NULLS FIRST,
                 attendance_pct NULLS FIRST, city NULLS FIRST, teacher_notes NULLS FIRST) AS place
    FROM records r JOIN instants USING (student_id, term) WHERE received_at <= instant),
states AS (
    SELECT *, row(school_id, marks_math, marks_science, attendance_pct, city, teacher_notes) AS state FROM known WHERE place = 1),
changes AS (
    SELECT *, lag(instant) OVER w IS NULL OR state IS DISTINCT FROM lag(state) OVER w AS changed
    FROM states WINDOW w AS (PARTITION BY student_id, term ORDER BY instant))
SELECT student_id, school_id, term, marks_math, marks_science, attendance_pct, city, teacher_notes, instant AS valid_from,
       lead(instant) OVER (PARTITION BY student_id, term ORDER BY instant) AS valid_to
FROM changes WHERE changed"""


def record_versions(records: DataFrame) -> DataFrame:
    """The versions of every pupil and term, each with the instants between which it was current.

    ``valid_to`` is null for the last one.  Repeated rows and the order of the
    rows make no difference; NaN counts as null.
    """
    arrival = Window.partitionBy(*KEY, "received_at").orderBy(F.desc("recorded_at"), *[F.asc_nulls_first(c) for c in VALUES])
    by_time = Window.partitionBy(*KEY).orderBy("received_at")
    best = nans_to_nulls(records).withColumn("_place", F.row_number().over(arrival)).where("_place = 1")
    # A row that arrives after a newer entry never becomes current.
    current = best.withColumn("_newest", F.max("recorded_at").over(by_time)).where("recorded_at = _newest")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(by_time)) for c in VALUES])
    versions = current.withColumn("_same", same & F.lag("received_at").over(by_time).isNotNull()).where("not _same")
    return (versions.withColumn("valid_from", F.col("received_at"))
            .withColumn("valid_to", F.lead("received_at").over(by_time)).select(*COLUMNS))


def extend_history(history: DataFrame, records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``history``, made from ``records``, with ``arrivals`` added.

    Only the pupils and terms that have arrivals are worked out again, from
    all their rows, so arrivals may come in any order and more than once.
    """
    touched = arrivals.select(*KEY).distinct()
    again = records.join(touched, KEY, "left_semi").unionByName(arrivals)
    return history.join(touched, KEY, "left_anti").select(*COLUMNS).unionByName(record_versions(again))


def pupil_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved history of all student records; it is written once for each state of the input."""
    out = job_dir(spark, "record_history", f"{data_dir}/student_records.parquet")
    if not bundle_done(spark, out):
        write_bundle({"history": record_versions(students(spark, data_dir))}, out)
    return read_bundle(spark, out, "history")
