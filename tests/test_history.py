"""Versions of the pupils' term records."""

import pytest
from pyspark.sql import functions as F

from qualitas.plans import history as H
from qualitas.plans.students import students
from tests.oracle import bag, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_sql(spark, data_root, folder):
    got = H.pupil_history(spark, f"{data_root}/{folder}")
    want = duck(f"{data_root}/{folder}", H.RECORD_HISTORY_SQL)
    assert got.columns == want[0]
    assert bag(spark_rows(got)) == bag(duck_rows(want))
    assert got.where("valid_to is not null").count() > 0


def test_batches_in_any_order_give_the_same_history(spark, odd_dir):
    records = students(spark, odd_dir)
    batch = F.pmod(F.xxhash64("student_id", "received_at", "marks_math"), F.lit(3))
    parts = [records.where(batch == i) for i in range(3)]
    seen, history = parts[2], H.record_versions(parts[2])
    for part in (parts[0], parts[1], parts[0]):
        history = H.extend_history(history, seen, part)
        seen = seen.unionByName(part)
    assert bag(spark_rows(history)) == bag(spark_rows(H.record_versions(records)))


def test_returning_values_and_late_rows(spark):
    # Made-up rows: a mark changes and returns; a row recorded earlier arrives last.
    rows = [(1, 50.0, 1, 1), (1, 60.0, 2, 2), (1, 50.0, 3, 3), (1, 50.0, 4, 5), (1, 70.0, 2, 6), (1, 50.0, 1, 1)]
    records = spark.createDataFrame(rows, "student_id long, marks_math double, a long, b long").select(
        "student_id", F.lit("2024-T1").alias("term"), F.lit(None).cast("long").alias("school_id"), "marks_math",
        F.lit(1.0).alias("marks_science"), F.lit(float("nan")).alias("attendance_pct"), F.lit("x").alias("city"),
        F.lit(None).cast("string").alias("teacher_notes"), F.timestamp_seconds("a").alias("recorded_at"), F.timestamp_seconds("b").alias("received_at"))
    got = H.record_versions(records).select("marks_math", F.unix_timestamp("valid_from"), F.unix_timestamp("valid_to")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [(50.0, 1, 2), (60.0, 2, 3), (50.0, 3, None)]
