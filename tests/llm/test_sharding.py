from collections import defaultdict

from pyspark.sql import functions as F

from qualitas.llm import sharding as S


def balanced(spark, docs, shards):
    rows = docs.select("doc_id", "text", F.lit("old").alias("Shard"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       S.text_key(F.col("text"), F.col("doc_id")).alias("key"))
    got = S.assign_shards(rows, shards).collect()
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return got, size


def test_a_hot_text_is_divided_and_bytes_are_equal(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot " * 20)
                                    .otherwise(F.repeat(F.col("id").cast("string"), (F.col("id") % 40).cast("int"))).alias("text"))
    got, size = balanced(spark, docs, 8)
    assert len(got) == 6000 and set(size) == set(range(8))
    assert max(size.values()) - min(size.values()) < 400
    assert len({r.shard for r in got if r.doc_id % 3 == 0}) < 8


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "x" * 100_000), (None, "y")], "doc_id long, text string")
    got, _ = balanced(spark, docs, 4)
    assert sorted(r.size for r in got) == [1, 1, 1, 2, 100_001]
    assert balanced(spark, docs.limit(0), 4)[0] == []
    assert set(balanced(spark, docs, 1)[1]) == {0}


def test_a_thousand_shards(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), (F.col("id") % 7 + 1).alias("size"))
    splitters = S.find_splitters(rows, 1000, tolerance=0.02)
    assert splitters == sorted(splitters) and len(splitters) == 999
    size = [r[1] for r in rows.groupBy(S._place("key", splitters)).agg(F.sum("size")).collect()]
    assert len(size) == 1000 and max(abs(s / 1600 - 1) for s in size) < 0.05


def test_place_equals_counting(spark):
    keys = [-(2**63), -5, -1, 0, 3, 4, 2**63 - 1]
    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    for boundaries in ([], [0], [-5, 3], [-5, 3, 3], [-(2**63), -1, 0, 4, 2**63 - 1]):
        got = rows.select("key", S._place("key", boundaries)).collect()
        assert [r[1] for r in got] == [sum(b <= k for b in boundaries) for k in keys]
