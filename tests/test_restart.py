"""Stages, ingestion and the saved deliveries are safe to rerun."""

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from qualitas.functions.expressions import nans_to_nulls
from qualitas.plans import stages
from qualitas.plans import students as S
from qualitas.plans.latest import read_latest, save_delivery
from qualitas.sources.tables import bundle_done, ingest
from tests.oracle import bag, spark_rows


def test_end_to_end_skips_finished_stages(spark, sf001):
    root = tempfile.mkdtemp(prefix="e2e-")
    df = S.students(spark, sf001)
    vocab = S.vocabulary(spark, sf001)
    first = stages.end_to_end(df, vocab, S.QUALITY, S.CLEANING, S.ROW_REF, root, "attendance_pct").collect()
    assert all(bundle_done(spark, f"{root}/{s}") for s in ("profile", "quality", "clean"))
    assert [r.dimension for r in first] == ["Completeness", "Validity", "Uniqueness", "Consistency", "OVERALL"]
    # A rerun finds every bundle committed and recomputes nothing: an empty input gives the same answer.
    again = stages.end_to_end(df.limit(0), vocab, S.QUALITY, S.CLEANING, S.ROW_REF, root, "attendance_pct")
    assert bag(spark_rows(again)) == bag(spark_rows(spark.createDataFrame(first)))
    before = {r.dimension: r.before_pct for r in first}
    card = {r.dimension: r.score_pct for r in S.scorecard_table(spark, sf001).collect()}
    assert all(before[d] == card[d] for d in card)


def test_ingest_quarantines_bad_rows(spark):
    src = tempfile.mkdtemp(prefix="delivery-")
    # Made-up delivered rows: one good, two with a malformed term, one without a student id.
    rows = [(1, 10, "2024-T1", 50.0, float("nan"), 90.0, " Pune ", "ok", "2024-01-01 00:00:00", "2024-01-02 00:00:00"),
            (2, 10, "2024-1", 50.0, 60.0, 90.0, "x", None, "2024-01-01 00:00:00", "2024-01-02 00:00:00"),
            (3, 10, "2024-T1\n", 50.0, 60.0, 90.0, "x", None, "2024-01-01 00:00:00", "2024-01-02 00:00:00"),
            (None, 10, "2024-T2", 50.0, 60.0, 90.0, "x", None, "2024-01-01 00:00:00", "2024-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "student_id long, school_id long, term string, marks_math double, "
                                     "marks_science double, attendance_pct double, city string, teacher_notes string, "
                                     "recorded_at string, received_at string")
    df = df.withColumn("recorded_at", F.to_timestamp("recorded_at")).withColumn("received_at", F.to_timestamp("received_at"))
    df.write.mode("overwrite").parquet(f"{src}/part")
    out = tempfile.mkdtemp(prefix="ingest-")
    checks = {"student_id is null": F.col("student_id").isNotNull(),
              "term is null or malformed": F.col("term").rlike(S.TERM_PATTERN)}
    for _ in range(2):
        good, bad = ingest(spark, f"{src}/part", S.STUDENT_SCHEMA, checks, f"{out}/raw", f"{out}/quarantine")
        assert good.count() + bad.count() == 4
    g = good.collect()
    assert len(g) == 1 and g[0].marks_science is None and g[0].city == " Pune "
    assert sorted(r.reason for r in bad.collect()) == ["student_id is null"] + ["term is null or malformed"] * 2


def test_deliveries_in_any_order_equal_one(spark, odd_dir):
    df = nans_to_nulls(S.students(spark, odd_dir))
    whole, parts = tempfile.mkdtemp(prefix="latest-"), tempfile.mkdtemp(prefix="latest-")

    def current(root):
        return read_latest(spark, root, S.STUDENT_SCHEMA, S.KEY, S.LATEST_ORDER)

    assert current(whole).count() == 0
    save_delivery(df, whole, "all")
    for p in (2, 0, 1, 2):
        save_delivery(df.where(F.pmod(F.xxhash64("received_at"), F.lit(3)) == p), parts, str(p))
    assert spark.read.parquet(parts).count() == df.count()
    assert current(whole).columns == df.columns
    assert bag(spark_rows(current(whole))) == bag(spark_rows(current(parts)))
    newest = df.groupBy(*S.KEY).agg(F.max(F.struct(*S.LATEST_ORDER)).alias("at")).select(*S.KEY, "at.*")
    assert bag(spark_rows(current(whole).select(*newest.columns))) == bag(spark_rows(newest))


RUN = """
import os, sys
from pyspark.sql import SparkSession
from qualitas.plans import students as S
from qualitas.streaming import students as L
data, shared = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", shared).config("spark.sql.session.timeZone", "UTC").getOrCreate())
print("ROWS", S.profiling_stage(spark, data).count(), S.latest_per_student_term(spark, data).count(), L.live_range_violations(spark, data).count())
"""


def test_a_second_process_continues_the_first(spark, sf001):
    shared = tempfile.mkdtemp(prefix="shared-")
    said, folders = [], []
    for _ in range(2):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        run = subprocess.run([sys.executable, "-c", RUN, sf001, shared], capture_output=True, text=True, timeout=600,
                             cwd=root, env=os.environ | {"PYTHONPATH": root})
        said.append([x for x in run.stdout.splitlines() if x.startswith("ROWS")])
        jobs = f"{shared}/qualitas-jobs"
        folders.append({name: os.stat(f"{jobs}/{name}/profile_summary").st_mtime_ns if name.startswith("profile") else 0 for name in os.listdir(jobs)})
    assert said[0] and said[0] == said[1]
    assert folders[0] == folders[1] and len(folders[0]) == 3
    assert not [folder for folder, _, files in os.walk(shared) if "/tables/" in folder and files]


def test_overall_needs_every_score(spark):
    card = "dimension string, score_pct double"
    full = spark.createDataFrame([("Completeness", 90.0), ("Validity", 80.0)], card)
    gap = spark.createDataFrame([("Completeness", None), ("Validity", 100.0)], card)
    row = stages.compare_scores(full, gap).where("dimension = 'OVERALL'").first()
    assert (row.before_pct, row.after_pct, row.change) == (85.0, None, None)
