import re
from collections import defaultdict

from qualitas.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words, runs, repeated = WORD.findall(text), defaultdict(list), set()
    for i in range(len(words) - 7):
        runs[tuple(words[i:i + 8])].append(i)
    for places in runs.values():
        if len(places) > 1:
            repeated.update(i + j for i in places for j in range(8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h i " * 3, "x " * 50, "é|ü & <b> #1\nsame\nsame\n \nother\x0bline",
    "no\u00a0break space", " ".join(str(i % 13) for i in range(400)), " ".join(str(i) for i in range(30_000)),
    "start " + "p q r s t u v w y " * 2 + " ".join(f"m{i}" for i in range(40)) + " p q r s t u v w",
]


def test_measurements_match_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in Q.measure(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_policies_reuse_the_ledger(spark):
    rules = (Q.Rule("few", "n_words < 3"), Q.Rule("symbols", "n_symbols > 0"))
    docs = spark.createDataFrame([(1, "a b c"), (2, "a #"), (3, "a b c #"), (4, "a"), (4, "a")], "doc_id long, text string")
    ledger = Q.ledger(Q.measure(docs), rules)
    assert sorted((r.doc_id, r.failed_rules) for r in ledger.collect()) == [(1, 0), (2, 3), (3, 2), (4, 1), (4, 1)]
    lenient, strict = Q.Policy("1", ("symbols",)), Q.Policy("2", ("few", "symbols"))
    assert sorted(r.doc_id for r in ledger.where(~Q.fails(lenient, rules)).collect()) == [1, 4, 4]
    assert {r.rule: (r.failed, r.only) for r in Q.ablation(ledger, strict, rules).collect()} == {"few": (3, 2), "symbols": (2, 1)}


def test_passing_keeps_whole_rows(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(1, good, "x", 7), (2, "short", "y", None), (3, None, None, None), (1, good, "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, n_words int")
    assert [tuple(r) for r in Q.passing(docs).collect()] == [rows[0], rows[3]]
    assert Q.passing(docs.limit(0)).columns == docs.columns
    assert Q.passing(docs.limit(0)).count() == 0
