"""Correction lists and spelling suggestions."""

from collections import Counter

import pytest

from qualitas.functions.expressions import lookup_form
from qualitas.plans import corrections as C
from qualitas.plans import students as S
from tests.oracle import bag, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lists_match_sql(spark, data_root, folder):
    got = C.school_corrections(spark, f"{data_root}/{folder}")
    want = duck(f"{data_root}/{folder}", C.SCHOOL_CORRECTIONS_SQL)
    assert got.columns == want[0]
    assert bag(spark_rows(got)) == bag(duck_rows(want))
    assert got.count() > 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _suggestions(forms: Counter, known: list[tuple[str, str]]) -> set[tuple]:
    out = set()
    for form, rows in forms.items():
        distances = [(_edits(form, spelling), city) for spelling, city in known]
        best = min(distances)[0]
        if 0 < best <= 2:
            out |= {(form, city, best, rows) for d, city in distances if d == best}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    forms = Counter(r[0] for r in S.students(spark, data_dir).where("city is not null").select(lookup_form("city")).collect())
    known = [(r.spelling, r.canonical_city) for r in S.vocabulary(spark, data_dir).collect() if r.spelling is not None]
    got = spark_rows(C.city_suggestions(spark, data_dir))
    assert len(got) == len(set(got)) and set(got) == _suggestions(forms, known)


def test_suggestions_keep_ties_and_count_characters(spark):
    # Made-up spellings: one change from two cities, an accent of two bytes, the empty text, and one too far away.
    forms = spark.createDataFrame([("bana", 3), ("tulá", 1), ("", 2), ("xxxxxxxx", 1)], "lookup_form string, rows long")
    known = spark.createDataFrame([("bans", "Bans"), ("band", "Band"), ("bend", "Band"), ("tula", "Tula"), ("ab", "Ab")],
                                  "spelling string, canonical_city string")
    got = {(r.lookup_form, r.canonical_city, r.distance) for r in C.suggest_spellings(forms, known).collect()}
    assert got == {("bana", "Bans", 1), ("bana", "Band", 1), ("tulá", "Tula", 1), ("", "Ab", 2)}
