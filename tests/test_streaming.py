"""Streaming jobs resume from their checkpoints and end equal to the batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from qualitas.plans import students as S
from qualitas.streaming import jobs
from qualitas.streaming import students as L
from tests.oracle import bag, spark_rows


def _deliver(spark, src_dir, dest_dir, part, total):
    """Write one slice of the odd table as a newly delivered file."""
    df = spark.read.parquet(f"{src_dir}/student_records.parquet")
    piece = df.where(F.pmod(F.xxhash64("student_id", "term"), F.lit(total)) == part)
    # Each delivery lands as its own file in the table folder.
    tmp = tempfile.mkdtemp(prefix="delivery-")
    piece.coalesce(1).write.mode("overwrite").parquet(tmp)
    table = f"{dest_dir}/student_records.parquet"
    os.makedirs(table, exist_ok=True)
    for name in os.listdir(tmp):
        if name.endswith(".parquet"):
            os.replace(os.path.join(tmp, name), os.path.join(table, f"part-{part}.parquet"))
    for name in ("schools.parquet", "city_vocabulary.parquet"):
        if not os.path.exists(f"{dest_dir}/{name}"):
            spark.read.parquet(f"{src_dir}/{name}").coalesce(1).write.parquet(f"{dest_dir}/{name}")


def test_streams_resume_and_match_batch(spark, odd_dir):
    data = tempfile.mkdtemp(prefix="stream-data-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    jobs = {
        "violations": (L.live_range_violations, lambda d: S.out_of_range_values(spark, d).drop("side")),
        "distinct": (L.live_distinct_rows, lambda d: S.distinct_student_rows(spark, d)),
        "scorecard": (L.live_scorecard, lambda d: S.scorecard_table(spark, d)),
    }
    _deliver(spark, odd_dir, data, 0, 3)
    _deliver(spark, odd_dir, data, 1, 3)
    for name, (live, _) in jobs.items():
        live(spark, data, f"{root}/{name}").count()
    # A later delivery after a restart: only the new file is read.
    _deliver(spark, odd_dir, data, 2, 3)
    for name, (live, batch) in jobs.items():
        got = live(spark, data, f"{root}/{name}")
        want = batch(data)
        if name == "distinct":
            # The stream keeps NaN as delivered; compare with NaN read as null on both sides.
            got = got.select([F.nanvl(c, F.lit(None)).alias(c) if t == "double" else F.col(c)
                              for c, t in got.dtypes])
        assert bag(spark_rows(got)) == bag(spark_rows(want)), name


def test_latest_per_key_stream_matches_batch_keys(spark, odd_dir):
    data = tempfile.mkdtemp(prefix="stream-data-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    for part in range(3):
        _deliver(spark, odd_dir, data, part, 3)
        got = L.live_latest_per_key(spark, data, root)
    want = S.latest_per_student_term(spark, data)
    cols = ["student_id", "term", "recorded_at", "received_at"]
    assert bag(spark_rows(got.select(cols))) == bag(spark_rows(want.select(cols)))
    assert got.count() == got.select("student_id", "term").distinct().count()


def test_running_scorecard_matches_batch_after_each_delivery(spark, odd_dir):
    data, root = tempfile.mkdtemp(prefix="stream-data-"), tempfile.mkdtemp(prefix="stream-out-")
    _deliver(spark, odd_dir, data, 0, 3)
    query = jobs.stream_scorecard(L.student_stream(spark, data), S.QUALITY, f"{root}/card", f"{root}/checkpoint",
                                  available_now=False)
    try:
        for part in range(3):
            if part:
                _deliver(spark, odd_dir, data, part, 3)
            query.processAllAvailable()
            assert bag(spark_rows(jobs.read_scorecard(spark, f"{root}/card"))) == bag(spark_rows(S.scorecard_table(spark, data)))
    finally:
        query.stop()
