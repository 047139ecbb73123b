import numpy as np
from pyspark.sql import functions as F

from qualitas.llm import vector_search as V


def brute_force(rows, asked, k):
    """Every query row against every other row, with the stated ties."""
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    size = max((len(v) for _, v in good), default=0)
    good = [(i, np.pad(v, (0, size - len(v)))) for i, v in good]
    found = []
    for at, (i, v) in enumerate(good):
        if asked(i):
            near = sorted((-float(v @ w), j) for other, (j, w) in enumerate(good) if other != at)[:k]
            found += [(i, rank, j, round(-less, 6)) for rank, (less, j) in enumerate(near, 1)]
    return sorted(found)


def collected(df):
    return sorted((r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in df.collect())


def table(spark, rows, kind="double"):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], f"vec_id long, embedding array<{kind}>, key string, list int")


def test_odd_vectors(spark):
    # Small whole numbers, so that inner products are exact and tie.
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 5)]) for i in range(60)]
    rows += [(100 + i, [1.0, 2.0, 0.0, 1.0, 1.0]) for i in range(40)]
    rows += [rows[0], rows[5], (5, [2.0, 2.0, 2.0, 2.0, 2.0]), (200, None), (205, []), (210, [0.0] * 5), (215, [1.0, None, 1.0, 1.0, 1.0]),
             (220, [float("nan")] * 5), (225, [float("inf")] * 5), (None, [1.0] * 5), (230, [1.0, 1.0]), (235, [1e6] * 5)]
    got = collected(V.nearest_vectors(table(spark, rows), F.col("vec_id") % 5 == 0, k=7, found_share=1.0))
    assert got == brute_force(rows, lambda i: i % 5 == 0, 7)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])]
    for some in (rows, rows[:1], []):
        got = V.nearest_vectors(table(spark, some, "float"), F.col("vec_id") == 0)
        assert collected(got) == brute_force(some, lambda i: i == 0, 20)
        assert got.columns == ["query_id", "rank", "vec_id", "score"]


def test_recall_over_lists_and_cells(spark, monkeypatch):
    monkeypatch.setattr(V, "SAMPLE_ROWS", 1500)
    monkeypatch.setattr(V, "CELL_ROWS", 100)
    monkeypatch.setattr(V, "CELL_QUERIES", 50)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 40))
    spots = np.vstack([centres[rng.integers(0, 30, 2000)] + 0.4 * rng.normal(size=(2000, 40)), rng.normal(size=(1000, 40))])
    rows = [(i, v.tolist()) for i, v in enumerate(spots * rng.uniform(0.5, 2, (3000, 1)))]
    got = collected(V.nearest_vectors(table(spark, rows), F.col("vec_id") % 20 == 0))
    want = brute_force(rows, lambda i: i % 20 == 0, 20)
    assert len(got) == len(want)
    assert len({(q, v) for q, _, v, _ in got} & {(q, v) for q, _, v, _ in want}) > 0.95 * len(want)


def test_scan_abandons_only_distant_rows():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 64))
    index = V.fit_index(vectors[:1000], np.linalg.norm(vectors, axis=1).max(), 8, 10)
    queries, rows = index.queries(vectors[:50]), index.rows(vectors)
    q, x = V.scan(queries, rows, np.full(50, np.inf), 10)
    best = np.argsort(-(vectors[:50] @ vectors.T), axis=1)[:, :10]
    kept = set(zip(q.tolist(), x.tolist()))
    assert sum((i, j) in kept for i, near in enumerate(best.tolist()) for j in near) > 0.97 * best.size
    assert len(kept) < 0.05 * 50 * 4000


def test_rows_found_grow_with_the_queries_only(spark, monkeypatch):
    found = {}
    original = V._searcher

    def counting(index, k):
        search, rows = original(index, k), found["rows"]

        def counted(asked, held):
            hits = search(asked, held)
            rows.add(hits.num_rows)
            return hits
        return counted

    monkeypatch.setattr(V, "_searcher", counting)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(12000, 16)).tolist()
    for size in (3000, 12000):
        found["rows"] = spark.sparkContext.accumulator(0)
        rows = V.nearest_vectors(table(spark, list(enumerate(vectors[:size]))), F.col("vec_id") % 20 == 0, k=5).count()
        assert rows == size // 20 * 5
        # Each query finds itself too.
        assert found["rows"].value == size // 20 * 6
