"""Streaming jobs over delivered student record files.

The stream source is the ``student_records`` table: a folder of delivered
Parquet files, or a single file inside the data folder.  Each job processes
everything available, commits its progress and returns its result table;
run again, it picks up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualitas.plans.latest import read_latest
from qualitas.plans.students import KEY, LATEST_ORDER, QUALITY, ROW_REF, STUDENT_SCHEMA
from qualitas.session import is_directory, job_dir
from qualitas.streaming import jobs

VIOLATION_SCHEMA = ("student_id bigint, term string, recorded_at timestamp, column string, value double, "
                    "rule string")


def student_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    table = f"{data_dir}/student_records.parquet"
    if is_directory(spark, table):
        return jobs.file_stream(spark, table, STUDENT_SCHEMA, None, max_files_per_trigger)
    return jobs.file_stream(spark, data_dir, STUDENT_SCHEMA, "student_records.parquet", max_files_per_trigger)


def live_range_violations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append out-of-range values of arriving rows; returns every violation recorded so far."""
    root = root or job_dir(spark, "stream_range_violations", data_dir, track_changes=False)
    jobs.stream_range_violations(student_stream(spark, data_dir), QUALITY, ROW_REF, f"{root}/output",
                                 f"{root}/checkpoint")
    return spark.read.schema(VIOLATION_SCHEMA).parquet(f"{root}/output")


def live_distinct_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pass on the first arrival of each distinct row; returns every row passed on so far."""
    root = root or job_dir(spark, "stream_drop_duplicates", data_dir, track_changes=False)
    jobs.stream_drop_duplicates(student_stream(spark, data_dir), f"{root}/output", f"{root}/checkpoint")
    return spark.read.schema(STUDENT_SCHEMA).parquet(f"{root}/output")


def live_latest_per_key(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the current table of the latest row per student and term up to date."""
    root = root or job_dir(spark, "stream_latest_record_per_key", data_dir, track_changes=False)
    jobs.stream_deliveries(student_stream(spark, data_dir), f"{root}/deliveries", f"{root}/checkpoint")
    return read_latest(spark, f"{root}/deliveries", STUDENT_SCHEMA, KEY, LATEST_ORDER)


def live_scorecard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the four-dimension scorecard of every row read so far up to date."""
    root = root or job_dir(spark, "live_scorecard", data_dir, track_changes=False)
    jobs.stream_scorecard(student_stream(spark, data_dir), QUALITY, f"{root}/scorecard", f"{root}/checkpoint")
    return jobs.read_scorecard(spark, f"{root}/scorecard")
