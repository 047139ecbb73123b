"""What has to be corrected where the data comes from: pupil results at the schools, spellings in the vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitas.functions.expressions import lookup_form, nans_to_nulls
from qualitas.plans.student_sql import COLUMNS, DOUBLES, MEASURES, nan_null, strip
from qualitas.plans.students import KEY, schools, students, vocabulary
from qualitas.session import cut_lineage, job_dir, path_exists, scratch_tables

_ISSUE = "school_id long, school_name string, student_id long, term string, column string, issue string, number double, text string"
_DETAILS = [c for c in COLUMNS if c not in (*KEY, "recorded_at", "received_at")]

_VALUES_SQL = ", ".join(f"{nan_null(c)} AS {c}" if c in DOUBLES else c for c in COLUMNS)
_CHECKS_SQL = " UNION ALL ".join(
    [f"SELECT school_id, student_id, term, '{c}' AS \"column\", 'missing' AS issue, NULL::DOUBLE AS number, NULL AS text FROM latest WHERE {c} IS NULL"
     for c in COLUMNS]
    + [f"SELECT school_id, student_id, term, '{c}', 'out of range', {c}, NULL FROM latest WHERE {c} < 0 OR {c} > 100" for c in MEASURES]
    + [f"SELECT school_id, student_id, term, 'city', 'unknown city', NULL, city FROM latest WHERE lower({strip('city')}) NOT IN (SELECT spelling FROM city_vocabulary)"])
SCHOOL_CORRECTIONS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, term ORDER BY recorded_at DESC NULLS LAST, received_at DESC NULLS LAST,
                                 {', '.join(f'{c} NULLS FIRST' for c in _DETAILS)}) AS place
    FROM (SELECT {_VALUES_SQL} FROM student_records)),
latest AS (SELECT * FROM ranked WHERE place = 1),
issues AS ({_CHECKS_SQL})
SELECT i.school_id, s.school_name, i.student_id, i.term, i."column", i.issue, i.number, i.text
FROM issues i JOIN (SELECT school_id, min(school_name) AS school_name FROM schools GROUP BY school_id) s ON i.school_id = s.school_id"""


def current_records(df: DataFrame) -> DataFrame:
    """The row entered last for each student and term; ties go to the one that arrived last, then to the smallest values."""
    newest = [F.coalesce(-F.unix_micros(c), F.lit(2**63 - 1)).alias(f"_{c}") for c in ("recorded_at", "received_at")]
    row = F.min(F.struct(*newest, *_DETAILS, "recorded_at", "received_at")).alias("row")
    return nans_to_nulls(df).groupBy(*KEY).agg(row).select(*[c if c in KEY else f"row.{c}" for c in COLUMNS])


def find_issues(current: DataFrame, known_cities: DataFrame) -> DataFrame:
    """A row per fault of each row of ``current``: a missing value, one out of range, or an unknown city."""
    known = known_cities.select(F.col("spelling").alias("_form"), F.lit(True).alias("_known")).distinct()
    looked_up = current.withColumn("_form", lookup_form("city")).join(known, "_form", "left")

    def issue(when: Column, column: str, name: str, number: Column | None = None, text: Column | None = None) -> Column:
        return F.when(when, F.struct(F.lit(column).alias("column"), F.lit(name).alias("issue"), F.lit(number).cast("double").alias("number"),
                                     F.lit(text).cast("string").alias("text")))

    found = [issue(F.col(c).isNull(), c, "missing") for c in COLUMNS]
    found += [issue((F.col(c) < 0) | (F.col(c) > 100), c, "out of range", number=F.col(c)) for c in MEASURES]
    found.append(issue(F.col("city").isNotNull() & F.col("_known").isNull(), "city", "unknown city", text=F.col("city")))
    return looked_up.select("school_id", *KEY, F.inline(F.array_compact(F.array(*found))))


def school_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's list of current results to correct, written to a folder per school.

    Current rows without a known school go to a list of their own,
    ``without_school``.  The same input is listed only once.
    """
    out = job_dir(spark, "school_corrections", *[f"{data_dir}/{t}.parquet" for t in ("student_records", "schools", "city_vocabulary")])
    if not path_exists(spark, f"{out}/schools/_SUCCESS"):
        with scratch_tables():
            names = schools(spark, data_dir).groupBy("school_id").agg(F.min("school_name").alias("school_name"))
            current = cut_lineage(current_records(students(spark, data_dir)))
            current.join(names, "school_id", "left_anti").write.mode("overwrite").parquet(f"{out}/without_school")
            issues = find_issues(current, vocabulary(spark, data_dir)).join(names, "school_id")
            # Few files per school, while a school with very many pupils is still divided among tasks.
            issues.hint("rebalance", "school_id").write.partitionBy("school_id").mode("overwrite").parquet(f"{out}/schools")
    return spark.read.schema(_ISSUE).parquet(f"{out}/schools").select(*[c.split()[0] for c in _ISSUE.split(", ")])


def suggest_spellings(forms: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """For each unknown ``lookup_form``, the canonical cities of the nearest known spellings within ``edits`` changes.

    Only spellings of about the same length can be that near, so both sides
    are joined on length.
    """
    near = F.explode(F.sequence(F.length("lookup_form") - edits, F.length("lookup_form") + edits)).alias("_length")
    sized = known.select("spelling", "canonical_city", F.length("spelling").alias("_length"))
    pairs = (forms.select("*", near).join(sized, "_length")
             .withColumn("distance", F.levenshtein("lookup_form", "spelling")).where(F.col("distance") <= edits))
    cities = pairs.groupBy(*forms.columns, "canonical_city").agg(F.min("distance").alias("distance"))
    best = F.min("distance").over(Window.partitionBy("lookup_form"))
    return cities.withColumn("_best", best).where("distance = _best").drop("_best")


def city_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical cities for unknown spellings that nearly match a known one, to extend the vocabulary."""
    known = vocabulary(spark, data_dir)
    forms = (students(spark, data_dir).where("city is not null").groupBy("city").agg(F.count("city").alias("rows"))
             .groupBy(lookup_form("city").alias("lookup_form")).agg(F.sum("rows").alias("rows")))
    unknown = forms.join(known, F.col("lookup_form") == F.col("spelling"), "left_anti")
    return suggest_spellings(unknown, known).select("lookup_form", "canonical_city", "distance", "rows")
