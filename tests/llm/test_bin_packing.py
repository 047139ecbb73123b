import random

from pyspark.sql import functions as F

from qualitas.llm import bin_packing as P


def test_pack_fills_permitted_lengths():
    rng = random.Random(1)
    lengths = P.Lengths((100, 200, 400))
    sizes = sorted((rng.randrange(1, 401) for _ in range(3000)), reverse=True)
    where, position, final = P.pack(sizes, lengths)
    used = [0] * len(final)
    for size, sequence, at in zip(sizes, where, position):
        assert at == used[sequence]
        used[sequence] += size
    assert all(c == min(x for x in lengths.permitted if x >= n) for n, c in zip(used, final))
    assert sum(used) > 0.97 * sum(final)
    assert P.pack([], lengths) == ([], [], [])


def test_documents_are_packed_whole(spark):
    rows = [(i, i % 50 + 1, "x") for i in range(500)] + [(500, 1001, "x"), (501, 1, None), (502, 200, "y"), (None, 5, "z"), (3, 4, "x"), (3, 4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, total long, TOKENS string")
    packed = P.pack_documents(docs, F.col("total"), P.Lengths((50, 100, 200)), group_tokens=4000)
    got = packed.collect()
    assert sum(r.tokens for r in got) == sum(r[1] for r in rows)
    assert sorted((r.first_token, r.tokens) for r in got if r.doc_id == 500) == [(0, 200), (200, 200), (400, 200), (600, 200), (800, 200), (1000, 1)]
    taken = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.position)):
        assert r.position == taken.get(r.sequence_id, 0)
        taken[r.sequence_id] = r.position + r.tokens
        assert taken[r.sequence_id] <= r.sequence_length
    assert P.pack_documents(docs.limit(0), F.col("total")).count() == 0


def test_word_tokens(spark):
    df = spark.createDataFrame([("Hi, été 42!",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(P.word_tokens(F.col("text"))).collect()] == [6, 1, 1]
