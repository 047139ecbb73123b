import re

import numpy as np
import pyarrow as pa

from qualitas.llm import url_rules as U
from qualitas.llm.words import text_bytes


def as_regex(glob):
    parts = re.split(r"(\*\*|\*|\?)", glob)
    return re.compile("".join({"**": ".*", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in parts), re.S)


def test_automaton_equals_regular_expressions():
    globs = ["a*c", "*", "**", "?b", "", "*.com/**", "com/x", "a**z*", "long" * 30 + "*", "/", "***b"]
    texts = ["", "a", "abc", "ac", "a/c", "bb", "x.com/", ".com/y/z", "com/x", "a/b/zq", "long" * 30 + "er", "/", "b" * 3000, "a" + "/" * 70 + "z"]
    got = U.GlobAutomaton(globs).matches(*text_bytes(pa.array(texts)))
    assert np.array_equal(got, [[bool(as_regex(g).fullmatch(t)) for g in globs] for t in texts])


def test_verdicts(spark):
    cases = [
        ("http://a.org/", "a.org", "/", None, "allow"),
        ("HTTP://WWW.Example.COM/en/a?b#c", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("x://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("x://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("x://a.net/es/1", "a.net", "/es/1", "net/es/", "block"),
        ("x://a.net/ES/1", "a.net", "/ES/1", None, "allow"),
        ("x://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
        ("x://com?/", "com", "", None, "allow"),
        ("x://ÉA.com/é", "Éa.com", "/é", "com/", "allow"),
        ("x://a.com/\nu://b.net/es/", "a.com", "/\nu://b.net/es/", "com/", "allow"),
        ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("x://" + "a" * 50_000 + ".net/fr/", "a" * 50_000 + ".net", "/fr/", "net/fr/", "block"),
    ]
    pages = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)], "page_id long, url string, Rule string")
    got = U.judge_urls(pages).orderBy("page_id").collect()
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in got] == cases
    assert U.judge_urls(pages.limit(0)).count() == 0
