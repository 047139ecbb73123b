"""What keeps large tables cheap changes no result."""

from pyspark.sql import functions as F

from qualitas.operators import outliers, quality
from qualitas.operators.cleaning import drop_duplicate_rows
from tests.oracle import bag, spark_rows


def test_only_possible_copies_are_compared(spark, monkeypatch):
    nan = float("nan")
    rows = [(1, "a", 0.0), (1, "a", -0.0), (2, None, nan), (2, None, nan), (3, None, None), (4, "b", 1.0), (5, "b", 1.0), (None, None, None)]
    df = spark.createDataFrame(rows, "id long, name string, value double")
    for limit in (10, 0):
        monkeypatch.setattr(quality, "SHARED_HASHES", limit)
        unique, others = quality.split_copies(df)
        assert sorted(r.id or 0 for r in unique.collect()) == ([0, 3, 4, 5] if limit else [])
        assert unique.count() + others.count() == len(rows)
        assert unique.columns == others.columns == df.columns
        assert bag(spark_rows(drop_duplicate_rows(df))) == bag(spark_rows(df.dropDuplicates()))
        assert sorted(r.id for r in quality.duplicate_rows(df).collect()) == [1, 1, 2, 2]


def test_clusters_are_fitted_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(outliers, "PARTITION_ROWS", 50)
    near = spark.range(1000).select("id", (F.col("id") % 10).cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("y"))
    far = spark.createDataFrame([(-1, 9e5, 9e5), (-2, None, 1.0)], "id long, x double, y double")
    flags = {r.id: r.is_outlier for r in outliers.kmeans_outliers(near.unionByName(far), ["x", "y"], ["id"]).collect()}
    assert len(flags) == 1002 and flags[-1] is True and flags[-2] is None
