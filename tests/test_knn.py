
import numpy as np
import pandas as pd
import pytest

from qualitas.operators.knn import knn_impute
from tests.brute_force import knn_fill

FEATURES = ["marks_science", "attendance_pct", "marks_math"]
SCHEMA = "student_id long, marks_science double, attendance_pct double, marks_math double"


def _compare(spark, pdf):
    df = spark.createDataFrame(pdf, SCHEMA)
    got = knn_impute(df, FEATURES, k=5, tiebreak="student_id").filled.toPandas()
    want = knn_fill(pdf, FEATURES, "student_id")
    key = ["student_id", *FEATURES]
    # Compare as bags: sort both on every column of the result.
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want.sort_values(key, na_position="first").reset_index(drop=True)
    assert len(got) == len(want)
    for c in key:
        a, b = got[c].to_numpy(dtype=float), want[c].to_numpy(dtype=float)
        assert np.allclose(a, b, equal_nan=True), c


def test_hand_worked_rows(spark):
    # The ten-row example worked by hand: row 4's neighbours average 71.
    rows = [(1, 78.0, 90.0, 80.0), (2, 62.0, 70.0, 60.0), (3, 40.0, 100.0, 45.0), (4, 75.0, 88.0, None),
            (5, 92.0, 77.5, 90.0), (6, 0.0, 60.0, 35.0), (7, 68.0, 80.0, 70.0), (8, 58.0, 65.0, 55.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = knn_impute(df, FEATURES, k=5, tiebreak="student_id").filled
    assert out.where("student_id = 4").first()["marks_math"] == pytest.approx(71.0)


def test_matches_brute_force_on_random_patterns(spark):
    rng = np.random.default_rng(7)
    n = 300
    pdf = pd.DataFrame({
        "student_id": rng.integers(1, 120, n),
        "marks_science": rng.integers(0, 30, n).astype(float),
        "attendance_pct": rng.integers(50, 70, n).astype(float),
        "marks_math": rng.integers(20, 40, n).astype(float) + rng.choice([0.0, 0.5], n),
    })
    for c in FEATURES:
        pdf.loc[rng.random(n) < 0.2, c] = np.nan
    pdf.loc[5, FEATURES] = np.nan          # every feature missing: column mean
    pdf.loc[6, FEATURES] = [999.0, np.nan, np.nan]   # far outlier with one feature
    pdf = pd.concat([pdf, pdf.iloc[:10]], ignore_index=True)  # repeated rows
    _compare(spark, pdf)


def test_few_donors_and_no_donors(spark):
    pdf = pd.DataFrame({
        "student_id": [1, 2, 3, 4],
        "marks_science": [10.0, 20.0, np.nan, 40.0],
        "attendance_pct": [np.nan, np.nan, np.nan, np.nan],
        "marks_math": [1.0, np.nan, 3.0, np.nan],
    })
    _compare(spark, pdf)


def test_on_student_table(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/student_records.parquet").select("student_id", *FEATURES).toPandas()
    for c in FEATURES:
        pdf[c] = pdf[c].astype(float)
    _compare(spark, pdf)


def test_grid_rounds_match_brute_force(spark, monkeypatch):
    """Force many widening rounds (no shortcut to a full search) on random null patterns."""
    import qualitas.operators.knn as knn_module
    monkeypatch.setattr(knn_module, "FULL_SEARCH_PAIRS", 0)
    monkeypatch.setattr(knn_module, "_first_width", lambda *_: 0.02)
    rng = np.random.default_rng(11)
    n = 400
    pdf = pd.DataFrame({
        "student_id": rng.integers(1, 50, n),
        "marks_science": rng.normal(60, 15, n).round(1),
        "attendance_pct": rng.integers(40, 100, n).astype(float),
        "marks_math": rng.integers(0, 100, n).astype(float) + rng.choice([0.0, 0.5], n),
    })
    for c in FEATURES:
        pdf.loc[rng.random(n) < 0.25, c] = np.nan
    pdf.loc[7, FEATURES] = [-10.0, 141.0, np.nan]
    pdf.loc[8, FEATURES] = [np.nan, np.nan, 999.0]
    _compare(spark, pdf)


def test_fill_sources_count_every_gap(spark):
    from qualitas.operators.knn import knn_fill_sources
    pdf = pd.DataFrame({
        "student_id": [1, 2, 3, 4, 5, 6, 7, 8],
        "marks_science": [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, np.nan, np.nan],
        "attendance_pct": [50.0, 51.0, np.nan, 53.0, 54.0, 55.0, 56.0, np.nan],
        "marks_math": [1.0, 2.0, 3.0, np.nan, 5.0, 6.0, 7.0, np.nan],
    })
    df = spark.createDataFrame(pdf, SCHEMA)
    got = {r.column: r for r in knn_fill_sources(df, FEATURES, k=5, tiebreak="student_id").collect()}
    # Row 8 misses everything: its fills come from the column means.
    assert got["marks_science"].gaps == 2 and got["marks_science"].from_column_mean == 1
    assert got["marks_science"].from_k_donors == 1
    assert got["attendance_pct"].gaps == 2 and got["attendance_pct"].from_column_mean == 1
    assert got["marks_math"].gaps == 2 and got["marks_math"].from_k_donors == 1
    for r in got.values():
        assert r.gaps == r.from_k_donors + r.from_fewer_donors + r.from_column_mean


def test_one_feature_takes_the_column_mean(spark):
    df = spark.createDataFrame([(1, 10.0), (2, None), (3, 20.0)], "id long, x double")
    assert sorted(r.x for r in knn_impute(df, ["x"], tiebreak="id").filled.collect()) == [10.0, 15.0, 20.0]


def test_a_far_value_does_not_widen_the_cells(spark):
    import qualitas.operators.knn as knn_module
    rng = np.random.default_rng(5)
    points = [(0, float(a), float(b)) for a, b in rng.uniform(0, 100, (3000, 2))]
    near = spark.createDataFrame(points, "pid int, x0 double, x1 double")
    far = spark.createDataFrame([*points, (0, 1e9, 1e9)], "pid int, x0 double, x1 double")
    width = knn_module._first_width(near, 2, 5, 100.0)
    assert 1 < width < 10
    assert knn_module._first_width(far, 2, 5, 1e9) == pytest.approx(width, rel=0.05)


def test_rounded_search_stays_near_the_exact_fill(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/student_records.parquet").select("student_id", *FEATURES)
    exact, rounded = (knn_impute(df, FEATURES, tiebreak="student_id", step=step).fills.toPandas() for step in (None, 5.0))
    for ti, feature in enumerate(FEATURES):
        a, b = exact[exact.ti == ti].fill, rounded[rounded.ti == ti].fill
        assert abs(a.median() - b.median()) < 5, feature
    rows = df.withColumn("row", df["student_id"]).dropDuplicates(["student_id"])
    a, b = (knn_impute(rows, FEATURES, tiebreak="student_id", step=s).filled.toPandas().set_index("row")[FEATURES] for s in (None, 5.0))
    gaps = rows.toPandas().set_index("row")[FEATURES].isna()
    errors = (a - b).abs().where(gaps)
    assert gaps.to_numpy().sum() > 50 and errors.stack().median() < 10
