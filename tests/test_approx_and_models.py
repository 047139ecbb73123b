"""Approximate figures stay inside their stated bounds; model flags are well formed."""

from qualitas.operators import approx, quality
from qualitas.plans import students as S


def test_approx_quartiles_rank_error(spark, sf001):
    df = S.students(spark, sf001)
    for r in approx.approx_quartiles(df, S.MEASURES).collect():
        vals = sorted(x[0] for x in df.select(r.column).dropna().collect() if x[0] == x[0])
        n = len(vals)
        assert r["count"] == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_approx_uniqueness_within_one_percent(spark, data_root):
    df = S.students(spark, f"{data_root}/sf0.01")
    got = approx.approx_uniqueness(df).first()
    exact = quality.duplicate_count(df).first()
    assert got.rows == exact.rows
    assert abs(got.distinct_rows - exact.distinct_rows) <= 0.01 * exact.distinct_rows
    assert got.uniqueness_pct <= 100.0


def test_kmeans_flags_every_row_once(spark, sf001):
    out = S.cluster_outliers(spark, sf001)
    total = S.students(spark, sf001).count()
    assert out.count() == total
    flagged = out.where("is_outlier").collect()
    # The planted sentinel marks (999) sit far from every centre.
    assert any(r.marks_math == 999.0 for r in flagged)


def test_grid_density_matches_brute_force(spark):
    import itertools
    import random

    from qualitas.operators.outliers import grid_density_outliers
    rnd = random.Random(5)
    rows = [(i, float(rnd.randint(40, 60)), float(rnd.randint(40, 60))) for i in range(300)]
    rows += [(1000, 5.0, 95.0), (1001, 6.0, 94.0), (1002, None, 50.0)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    out = {r.id: r for r in grid_density_outliers(df, ["x", "y"], ["id"], width=5.0, min_rows=5).collect()}
    assert len(out) == len(rows)
    cell = {}
    for i, x, y in rows:
        if x is not None and y is not None:
            cell.setdefault((int(x // 5), int(y // 5)), []).append(i)
    for i, x, y in rows:
        if x is None or y is None:
            assert out[i].neighbours is None
            continue
        cx, cy = int(x // 5), int(y // 5)
        n = sum(len(cell.get((cx + a, cy + b), [])) for a, b in itertools.product((-1, 0, 1), repeat=2))
        assert out[i].neighbours == n
        assert out[i].is_outlier == (n < 5)
    assert out[1000].is_outlier and out[1001].is_outlier and not out[0].is_outlier


def test_isolation_forest_finds_planted_outliers(spark):
    import random

    from qualitas.operators.outliers import isolation_forest_outliers
    rnd = random.Random(9)
    # Made-up measures: a tight cloud plus a few far-off rows held out as known outliers.
    rows = [(i, rnd.gauss(60, 5), rnd.gauss(70, 5), rnd.gauss(85, 3)) for i in range(3000)]
    planted = [(10000 + j, 60.0 + 60 * rnd.choice([-1, 1]), 70.0 + 60 * rnd.choice([-1, 1]), 85.0) for j in range(10)]
    df = spark.createDataFrame(rows + planted + [(20000, None, 1.0, 2.0)], "id long, a double, b double, c double")
    out = isolation_forest_outliers(df, ["a", "b", "c"], ["id"], trees=50, sample_size=128, seed=1)
    got = {r.id: r for r in out.collect()}
    assert len(got) == len(rows) + len(planted) + 1 and got[20000].score is None
    planted_scores = [got[10000 + j].score for j in range(10)]
    normal_scores = sorted(got[i].score for i in range(3000))
    assert min(planted_scores) > normal_scores[int(0.99 * len(normal_scores))]
    assert all(got[10000 + j].is_outlier for j in range(10))
    assert sum(got[i].is_outlier for i in range(3000)) < 60
    again = {r.id: r.score for r in isolation_forest_outliers(df.repartition(3), ["a", "b", "c"], ["id"],
                                                              trees=50, sample_size=128, seed=1).collect()}
    assert all(abs(again[k] - got[k].score) < 1e-12 for k in again if again[k] is not None)
