"""The repair pipeline equals a step-by-step pandas version of the same rules."""

import functools

import duckdb
import numpy as np
import pandas as pd
import pytest

from qualitas.plans import change_log, fill_backtest
from qualitas.plans import student_sql as Q
from qualitas.plans import students as S
from qualitas.session import job_dir
from tests.brute_force import knn_fill
from tests.oracle import bag


def _pandas_clean(students: pd.DataFrame, vocab: dict) -> tuple[pd.DataFrame, pd.DataFrame, dict]:
    """The cleaned rows, the delivered rows they come from, and the fill values."""
    # Of rows that become equal, the one with the smallest city comes first.
    students = students.sort_values("city", kind="stable").reset_index(drop=True)
    df = students.copy()
    for c in ("marks_math", "marks_science", "attendance_pct"):
        df[c] = df[c].astype(float)

    def canon(v):
        if v is None or (isinstance(v, float) and np.isnan(v)):
            return None
        return vocab.get(v.strip().lower(), v.strip().title())

    df["city"] = df["city"].map(canon).astype(object)
    df = df.drop_duplicates()
    students, df = students.loc[df.index].reset_index(drop=True), df.reset_index(drop=True)
    df["marks_science"] = np.where(df["marks_science"] < 0, 0.0, df["marks_science"])
    df["attendance_pct"] = np.where(df["attendance_pct"] > 100, 100.0, df["attendance_pct"])
    med = float(np.nanmedian(df["attendance_pct"].to_numpy(dtype=float)))
    df["attendance_pct"] = df["attendance_pct"].fillna(med)
    counts = df["city"].dropna().value_counts()
    mode = sorted(counts[counts == counts.max()].index)[0]
    df["city"] = df["city"].where(df["city"].notna(), mode)
    df = knn_fill(df, ["marks_science", "attendance_pct", "marks_math"], "student_id", k=5)
    df["marks_math"] = np.rint(df["marks_math"]).astype("int64")
    return df, students, {"attendance_pct": med, "city": mode}


def _plain(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else v


def _load(spark, data_dir):
    return S.students(spark, data_dir).toPandas(), {r.spelling: r.canonical_city for r in S.vocabulary(spark, data_dir).collect()}


@pytest.fixture(scope="module")
def pandas_clean(spark, data_root):
    """The pandas version of a folder's cleaning, worked out once."""
    return functools.cache(lambda folder: _pandas_clean(*_load(spark, f"{data_root}/{folder}")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_records_matches_pandas(spark, data_root, pandas_clean, folder):
    data_dir = f"{data_root}/{folder}"
    want = pandas_clean(folder)[0]
    got = S.cleaned_records(spark, data_dir).toPandas()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)

    def rows(pdf):
        return [tuple(_plain(v) for v in rec) for rec in pdf.itertuples(index=False)]

    assert bag(rows(got)) == bag(rows(want))


def test_after_scores_equal_sql_scorecard_of_clean_table(spark, sf001):
    comparison = {r.dimension: r for r in S.before_after_scores(spark, sf001).collect()}
    out = job_dir(spark, "clean_records", sf001)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW student_records AS SELECT * FROM read_parquet('{out}/clean_data/*.parquet')")
    after = dict(con.execute(Q.SCORECARD_SQL).fetchall())
    assert all(comparison[d].after_pct == after[d] for d in after)
    assert comparison["OVERALL"].change_str.startswith("+")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_log_matches_pandas(spark, data_root, pandas_clean, folder):
    clean, raw, _ = pandas_clean(folder)
    want = []
    for column, reason in {"city": "canonical", "marks_math": "rounded", "marks_science": "capped", "attendance_pct": "capped"}.items():
        for ref, old, new in zip(raw[change_log.ROW].itertuples(index=False), map(_plain, raw[column]), clean[column]):
            if old != new:
                cells = (None, None, old, new) if column == "city" else (old, float(new), None, None)
                want.append((*ref, column, *cells, "filled" if old is None else reason))
    got = change_log.student_change_log(spark, f"{data_root}/{folder}").toPandas()
    assert {w[-1] for w in want} == {"filled", "canonical", "rounded", "capped"}
    assert bag([tuple(_plain(v) for v in r) for r in got.itertuples(index=False)]) == bag(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fill_report_matches_pandas(spark, data_root, pandas_clean, folder):
    clean, raw, fills = pandas_clean(folder)
    methods = {"attendance_pct": "median", "city": "mode", "marks_math": "knn", "marks_science": "knn"}
    got = {r.column: r for r in S.fill_report(spark, f"{data_root}/{folder}").collect()}
    assert list(got) == list(clean.columns)
    for column, r in got.items():
        gaps = int(clean[column].isna().sum())
        assert (r.missing_before, r.missing_after, r.method, r.all_filled) == (int(raw[column].isna().sum()), gaps, methods.get(column), gaps == 0)
        assert (r.fill_number, r.fill_text) == (fills[column] if column == "attendance_pct" else None, fills[column] if column == "city" else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fill_backtest_matches_pandas(spark, data_root, folder):
    measures = ["marks_math", "marks_science", "attendance_pct"]
    df = _load(spark, f"{data_root}/{folder}")[0]
    df[measures] = df[measures].where((df[measures] >= 0) & (df[measures] <= 100))
    df = df[df["marks_math"].notna()].reset_index(drop=True)
    hidden = df["student_id"] % 10 == 7
    truth, donors = df["marks_math"][hidden], df["marks_math"][~hidden]
    near = knn_fill(df.assign(marks_math=df["marks_math"].mask(hidden)), measures, "student_id")["marks_math"][hidden]
    fills = {"mean": truth * 0 + donors.mean(), "median": truth * 0 + donors.median(), "knn": near}
    got = {r.method: r for r in fill_backtest.math_mark_backtest(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == set(fills) and got["mean"].fill_std == got["median"].fill_std == 0
    for method, fill in fills.items():
        r = got[method]
        assert r.cells == hidden.sum() > 0
        assert [r.mean_abs_error, r.fill_std, r.true_std] == pytest.approx([(fill - truth).abs().mean(), fill.std(ddof=0), truth.std(ddof=0)])
