import hashlib
import random

import pytest

from qualitas.llm import merkle as M


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(leaves):
    """The top of a tree and every leaf's siblings by level, as lists of (before, after)."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for leaf, i in enumerate(at):
            start = i - i % 8
            paths[leaf].append((level[start:i], level[i + 1:start + 8]))
        level = [sha(*level[i:i + 8]) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return (level or [None])[0], paths


def by_hand(rows):
    """Expected result per leaf digest."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for lang in langs]
    tops = [climb([r[2] for r in tree]) for tree in trees]
    root, above = climb([t[0] for t in tops])
    out = []
    for tree, (subroot, paths), rest in zip(trees, tops, above):
        for row, path in zip(tree, paths):
            folded, siblings = row[3], []
            for before, after in path + rest:
                folded = sha(*before, folded, *after)
                siblings += before + after
            out.append((row[0], row[2], subroot, root, sha(*siblings), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes, lane", [({"en": 700, "de": 9, None: 1, "é": 64}, 4), ({"en": 1}, 8192), ({"en": 65, "": 8}, 8192),
                                         ({f"l{i}": 1 + i % 3 for i in range(70)}, 1)])
def test_every_leaf_climbs_to_the_root(spark, monkeypatch, sizes, lane):
    monkeypatch.setattr(M, "LANE_RUNS", lane)
    rng, rows = random.Random(1), []
    for lang, n in sizes.items():
        for i in range(n):
            leaf = sha(str(lang), str(i))
            rows.append((rng.choice([i, i, i // 2]), lang, leaf, rng.choice([leaf, sha("altered")])))
    rows[0] = (None, *rows[0][1:])
    places = M.place_leaves(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, found string"))
    got = (M.check_leaves(M.build_manifest(places), places).join(places, ["tree", "position"])
           .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect())
    assert sorted([tuple(r) for r in got], key=str) == by_hand(rows)


def test_odd_rows(spark):
    empty = M.place_leaves(spark.createDataFrame([], "doc_id long, lang string, leaf string, found string"))
    manifest = M.build_manifest(empty)
    assert manifest.root.count() == 0 and M.check_leaves(manifest, empty).count() == 0
    lost = M.place_leaves(spark.createDataFrame([(1, "en", sha("a"), None), (1, "en", sha("a"), sha("a"))],
                                                "doc_id long, lang string, leaf string, found string"))
    assert sorted(r.verified for r in M.check_leaves(M.build_manifest(lost), lost).collect()) == [False, True]


def test_fields_cannot_run_together(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")], "a string, b string")
    from pyspark.sql import functions as F
    digests = [r[0] for r in rows.select(M.row_digest(F.col("a"), F.col("b"))).collect()]
    assert len(set(digests)) == 5 and digests[4] == sha("2:é", "0:") and digests[2] == sha("-", "1:-")
