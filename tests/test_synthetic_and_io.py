"""Defects are planted as asked, whatever the partitioning; bundles survive a round trip."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from qualitas.operators import quality, synthetic
from qualitas.session import cut_lineage, job_dir, scratch_tables
from qualitas.sources.tables import bundle_done, read_bundle, read_table, write_bundle, write_table
from tests.oracle import bag, spark_rows


def test_equal_file_names_in_two_folders(spark):
    root = tempfile.mkdtemp(prefix="twice-")
    for part in (1, 2):
        folder = f"{root}/p={part}"
        spark.range(20).selectExpr("id", "cast(id as double) as x", "cast(id as double) as y").coalesce(1).write.parquet(folder)
        os.rename(glob.glob(f"{folder}/part-*.parquet")[0], f"{folder}/data.parquet")
    df = spark.read.parquet(root)
    blanked = synthetic.inject_nulls(df, {"x": 3, "y": 3}, seed=1)
    assert blanked.where("x is null or y is null").count() == 6
    copies = spark.read.parquet(f"{root}/p=1/data.parquet", f"{root}/p=2/data.parquet")
    assert quality.flag_repeats(copies).where("is_repeat").count() == 20


def test_planted_values_and_copies_are_counted(spark):
    df = spark.range(1, 101).selectExpr("id", "cast(id % 7 as double) as mark")
    bad = synthetic.inject_values(df, F.col("id") % 40 == 6, "mark", -10.0)
    assert bad.where("mark = -10").count() == 3
    assert quality.duplicate_count(synthetic.inject_duplicates(bad, F.col("id") % 10 == 8)).first().duplicates == 10


def test_draw_category_is_uniform_and_repeatable(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    drawn = synthetic.draw_category(df, ["k"], "label", ["A", "B", "C", "D"], seed=3)
    shares = {r.label: r["count"] / 20000 for r in drawn.groupBy("label").count().collect()}
    assert set(shares) == {"A", "B", "C", "D"} and all(abs(s - 0.25) < 0.02 for s in shares.values())
    again = synthetic.draw_category(df.repartition(5), ["k"], "label", ["A", "B", "C", "D"], seed=3)
    assert bag(spark_rows(drawn)) == bag(spark_rows(again))


def test_inject_nulls_on_disjoint_rows(spark, sf001):
    df = spark.read.parquet(f"{sf001}/student_records.parquet")
    out = synthetic.inject_nulls(df, {"marks_math": 3, "attendance_pct": 3}, seed=42)
    assert out.count() == df.count()
    changed = out.exceptAll(df)
    assert changed.count() <= 6
    again = synthetic.inject_nulls(spark.read.parquet(f"{sf001}/student_records.parquet"),
                                   {"marks_math": 3, "attendance_pct": 3}, seed=42)
    assert bag(spark_rows(out)) == bag(spark_rows(again))


def test_bundle_round_trip(spark):
    root = tempfile.mkdtemp(prefix="bundle-")
    a = spark.createDataFrame([(1, "x", None), (2, None, 1.5)], "id int, s string, v double")
    b = spark.createDataFrame([("k", [1.0, 2.0])], "name string, vec array<float>")
    assert not bundle_done(spark, f"{root}/b")
    write_bundle({"a": a, "b": b}, f"{root}/b")
    assert bundle_done(spark, f"{root}/b")
    assert bag(spark_rows(read_bundle(spark, f"{root}/b", "a"))) == bag(spark_rows(a))
    assert read_bundle(spark, f"{root}/b", "b").first().vec == [1.0, 2.0]
    write_table(a.withColumn("v", F.col("v") * 2), f"{root}/t", "csv")
    back = read_table(spark, f"{root}/t", "csv", schema="id int, s string, v double")
    assert sorted(r.v for r in back.collect() if r.v is not None) == [3.0]


def test_a_bundle_being_rewritten_is_not_done(spark):
    path = tempfile.mkdtemp(prefix="bundle-")
    df = spark.range(3)
    write_bundle({"a": df}, path)
    with pytest.raises(Exception):
        write_bundle({"a": df, "b": df.selectExpr("raise_error('stopped')")}, path)
    assert not bundle_done(spark, path)
    write_bundle({"a": df}, path)
    assert bundle_done(spark, path)


def test_job_folder_follows_nested_files(spark):
    data = tempfile.mkdtemp(prefix="input-")
    os.makedirs(f"{data}/t/p=1")
    for content, at in (("aa", 1000), ("bb", 2000)):
        with open(f"{data}/t/p=1/x", "w") as out:
            out.write(content)
        os.utime(f"{data}/t/p=1/x", (at, at))
        os.utime(f"{data}/t", (1, 1))
        if content == "aa":
            first = job_dir(spark, "j", data)
            assert first == job_dir(spark, "j", data)
    assert job_dir(spark, "j", data) != first
    assert job_dir(spark, "j", data, track_changes=False) == job_dir(spark, "j", data, track_changes=False)


def test_scratch_tables_are_removed(spark):
    with scratch_tables():
        table = cut_lineage(spark.range(3))
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert os.path.exists(folder)
    assert not os.path.exists(folder)
