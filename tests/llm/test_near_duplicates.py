import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from qualitas.llm import near_duplicates as N
from qualitas.llm.words import blocks


def shingle_counts(text):
    words = text.lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    x, y = shingle_counts(a), shingle_counts(b)
    both = sum((x & y).values())
    return both / (sum(x.values()) + sum(y.values()) - both)


def test_signatures_estimate_weighted_similarity():
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words[60:]), " ".join(words + words), "only three words"]
    block = next(blocks(pa.array(texts)))
    row, units = N.weighted_shingles(block)
    sketch = N.signatures(row, units, len(texts), 8000)
    for i, text in enumerate(texts):
        assert abs((sketch[0] == sketch[i]).mean() - similarity(texts[0], text)) < 0.03


def test_classes_match_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: f"t{rng.randrange(3000)}"
    rows = []
    for group in range(12):
        text = [word() for _ in range(rng.randrange(30, 300))]
        rows.append(" ".join(text))
        for _ in range(rng.randrange(12)):
            near = list(text)
            for _ in range(rng.randrange(4)):
                near[rng.randrange(len(near))] = word()
            rows.append(" ".join(near))
    rows += ["", "", " ", None, None, "a b", "A b", "a b", "x " * 3000, "x " * 2900]
    ids = rng.sample(range(10_000), len(rows))
    root = {i: i for i in ids}
    for i, a in zip(ids, rows):
        for j, b in zip(ids, rows):
            if i < j and a is not None and b is not None and (a == b or a.split() and b.split() and similarity(a, b) >= 0.8):
                x, y = root[i], root[j]
                root = {k: min(x, y) if v in (x, y) else v for k, v in root.items()}
    docs = spark.createDataFrame(list(zip(ids, rows, ids)), "doc_id long, text string, ID long")
    assert {r.doc_id: r.class_id for r in N.near_duplicate_classes(docs).collect()} == root
    kept = N.one_per_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root.values())
    assert N.near_duplicate_classes(docs.limit(0)).count() == 0


def test_no_link_is_lost_in_a_crowded_bucket(spark, monkeypatch):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        text = [f"t{rng.randrange(3000)}" for _ in range(rng.randrange(40, 120))]
        texts += [" ".join(text), " ".join(text[2:]), " ".join(text[:len(text) // 2])]
    rows = list(enumerate(rng.sample(texts, len(texts))))

    def one_bucket(texts):
        sizes = {i: sum(shingle_counts(t).values()) for i, t in rows}
        return spark.createDataFrame([(1, i, n, len(rows)) for i, n in sizes.items()], "band long, id long, size int, members long")

    monkeypatch.setattr(N, "shared_buckets", one_bucket)
    monkeypatch.setattr(N, "CELL_TEXTS", 1)
    want = {i: min(j for j, b in rows if similarity(a, b) >= 0.8) for i, a in rows}
    assert len(set(want.values())) == 50
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in N.near_duplicate_classes(docs).collect()} == want
    assert {r.doc_id for r in N.one_per_class(docs).collect()} == set(want.values())


def test_long_chains_become_one_class(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.root for r in N.link_classes(links).collect()} == {0}


def test_every_coordinate_is_filled():
    sketch = N.signatures(np.array([0, 0, 2]), np.array([1, 2, 3], np.uint64), 3, 80)
    assert np.isfinite(sketch[[0, 2]]).all() and np.isinf(sketch[1]).all()
