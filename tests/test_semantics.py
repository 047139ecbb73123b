"""Edge cases of the rules the operators implement, on small rows built here."""


import pytest

from qualitas.functions.expressions import normalize_text, r1, round_half_even_int, signed_label
from qualitas.operators import cleaning, imputation, quality
from qualitas.operators.quantiles import exact_quantiles
from qualitas.operators.rules import CapBound, QualityConfig, RangeRule

NAN = float("nan")


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (0.25,), (0.35,), (None,)], "x double")
    out = df.select(round_half_even_int("x").alias("i"), r1("x").alias("r")).collect()
    assert [r.i for r in out] == [2, 4, -2, 0, 0, None]
    assert [r.r for r in out][:3] == [2.5, 3.5, -2.5]


def test_signed_label_never_negative_zero(spark):
    df = spark.createDataFrame([(2.4,), (0.0,), (-0.0,), (-1.5,)], "x double")
    assert [r[0] for r in df.select(signed_label("x")).collect()] == ["+2.4", "0.0", "0.0", "-1.5"]


def test_strip_and_title_follow_python(spark):
    values = ["o'neil", "navi-mumbai", "2nd st", "\tpune", "  x-ray ", "VĀRUNAGAR", "", " ab cd\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_text("v")).collect()]
    assert got == [v.strip().title() for v in values]


def test_nan_and_null_are_both_missing_and_break_no_rule(spark):
    df = spark.createDataFrame([(NAN,), (None,), (50.0,), (101.0,)], "x double")
    detail = quality.validity_detail(df, [RangeRule("x")]).first()
    assert (detail.checked, detail.invalid, detail.validity_pct) == (2, 1, 50.0)
    assert quality.completeness_by_column(df).first().completeness_pct == 50.0


def test_capping_keeps_nulls(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (0.0,), (100.0,), (101.0,)], "x double")
    capped = cleaning.cap_values(df, [CapBound("x", 0.0, 100.0)])
    assert [r.x for r in capped.collect()] == [None, 0.0, 0.0, 100.0, 100.0]
    detail = quality.validity_detail(df, [RangeRule("x")]).first()
    assert (detail.checked, detail.invalid) == (4, 2)


def test_exact_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (NAN,)], "x double")
    q = {r.p: r.q for r in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()}
    assert q == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


def test_quantiles_match_numpy_on_many_sizes(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, 5, 6, 7, 11, 40, 333]:
        vals = rng.integers(0, 20, n).astype(float)
        df = spark.createDataFrame([(float(v),) for v in vals], "x double")
        got = {r.p: r.q for r in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], accuracy=50).collect()}
        for p in (0.25, 0.5, 0.75):
            assert got[p] == pytest.approx(float(np.quantile(vals, p))), (n, p)


def test_empty_quantiles_are_null(spark):
    df = spark.createDataFrame([], "x double")
    assert exact_quantiles(df, ["x"], [0.5]).first().q is None


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    assert [r.c for r in imputation.impute_mode(df, ["c"]).collect()] == ["b", "a", "b", "a", "a"]


def test_duplicates_include_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    assert quality.duplicate_count(df).first().duplicates == 1
    assert quality.duplicate_rows(df).count() == 2
    flags = sorted(r.is_repeat for r in quality.flag_repeats(df).collect())
    assert flags == [False, True]


def test_empty_table_scores(spark):
    df = spark.createDataFrame([], "x double, city string")
    card = {r.dimension: r.score_pct for r in
            quality.scorecard(df, QualityConfig((RangeRule("x"),), "city")).collect()}
    assert card == {"Completeness": None, "Validity": 100.0, "Uniqueness": None, "Consistency": 100.0}


def test_scorecard_on_ten_hand_worked_rows(spark):
    rows = [(1, 80.0, 78.0, 90.0, "Delhi"), (2, 60.0, 62.0, 70.0, "delhi "), (3, 45.0, 40.0, 141.0, "Mumbai"),
            (4, None, 75.0, 88.0, "Bangalore"), (5, 90.0, 92.0, None, "Bengaluru"), (6, 35.0, -10.0, 60.0, "mumbai"),
            (7, 70.0, 68.0, 80.0, None), (8, 55.0, 58.0, 65.0, "pune"), (8, 55.0, 58.0, 65.0, "pune"),
            (2, 60.0, 62.0, 70.0, "Delhi")]
    df = spark.createDataFrame(rows, "id long, m double, s double, a double, city string")
    cfg = QualityConfig(tuple(RangeRule(c) for c in ("m", "s", "a")), "city")
    card = {r.dimension: r.score_pct for r in quality.scorecard(df, cfg).collect()}
    # Completeness over five columns: three gaps in fifty cells.
    assert card == {"Completeness": 94.0, "Validity": 93.0, "Uniqueness": 90.0, "Consistency": 71.4}
    assert quality.overall_score(quality.scorecard(df, cfg)).first().overall_pct == 87.1


def test_canonicalize_is_idempotent(spark):
    vocab = spark.createDataFrame([("delhi", "Delhi"), ("bangalore", "Bengaluru"), ("bengaluru", "Bengaluru")],
                                  "spelling string, canonical_city string")
    df = spark.createDataFrame([(" delhi",), ("BANGALORE\t",), ("pune",), (None,), ("",)], "city string")
    once = cleaning.canonicalize(df, "city", vocab)
    twice = cleaning.canonicalize(once, "city", vocab)
    assert [r.city for r in once.collect()] == ["Delhi", "Bengaluru", "Pune", None, ""]
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_hot_row_copied_a_third_of_the_table(spark):
    # One row repeated as a third of all rows, plus distinct rows and a NULL-bearing pair.
    hot = [(7, "x", 1.0)] * 300
    rest = [(i, "y", float(i)) for i in range(600)] + [(None, None, None), (None, None, None)]
    df = spark.createDataFrame(hot + rest, "a int, b string, c double").repartition(8)
    dup = quality.duplicate_count(df).first()
    assert (dup.rows, dup.distinct_rows, dup.duplicates) == (902, 602, 300)
    flags = quality.flag_repeats(df)
    assert flags.count() == 902
    assert flags.where("is_repeat").count() == 300
    assert quality.duplicate_rows(df).count() == 302
