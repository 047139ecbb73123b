"""The school-results jobs stated in plain SQL, as an independent check.

Each constant is DuckDB SQL over views named ``student_records``,
``schools`` and ``city_vocabulary``, and states what the job of the same
purpose returns.  Tests run both and compare the results as bags.
"""

from __future__ import annotations

COLUMNS = ["student_id", "school_id", "term", "marks_math", "marks_science", "attendance_pct", "city",
           "teacher_notes", "recorded_at", "received_at"]
DOUBLES = {"marks_math", "marks_science", "attendance_pct"}
MEASURES = ["marks_math", "marks_science", "attendance_pct"]
ALL = ", ".join(COLUMNS)

# Characters Python's str.strip() removes, as an RE2 class.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10 + 0.0)"


def missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in DOUBLES else f"({c} IS NULL)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '[{_CASED}]+|[^{_CASED}]+'), "
            f"lambda p: CASE WHEN regexp_matches(p, '^[{_CASED}]') THEN upper(left(p, 1)) || lower(substr(p, 2)) "
            f"ELSE p END), '')")


def normalized(x: str) -> str:
    return title(strip(x))


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in DOUBLES else c


def _raw_select(replace: dict[str, str]) -> str:
    return ", ".join(f"{replace.get(c, c)} AS {c}" for c in COLUMNS)


def _clean_select(replace: dict[str, str] | None = None) -> str:
    replace = replace or {}
    return ", ".join(f"{replace.get(c, nan_null(c))} AS {c}" for c in COLUMNS)


def canonical(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE coalesce((SELECT v.canonical_city FROM city_vocabulary v "
            f"WHERE v.spelling = lower({strip(x)})), {normalized(x)}) END")


def _breaks(c: str) -> str:
    return f"(NOT {missing(c)} AND ({c} < 0 OR {c} > 100))"


def r1_tenths_mean(values: list[str]) -> str:
    """r1 of the mean of one-decimal values, summed exactly as whole tenths."""
    return "(round_even((" + " + ".join(f"round_even(({v}) * 10, 0)" for v in values) + f") / {len(values)}, 0) / 10 + 0.0)"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


COMPLETENESS_BY_COLUMN_SQL = _union([
    f"SELECT '{c}' AS column, {r1(f'(1 - count_if({missing(c)}) / count(*)) * 100')} AS completeness_pct "
    f"FROM student_records" for c in COLUMNS])

COMPLETENESS_SCORE_SQL = (
    "SELECT " + r1("(" + " + ".join(f"(1 - count_if({missing(c)}) / count(*)) * 100" for c in COLUMNS)
                   + f") / {len(COLUMNS)}") + " AS completeness_pct FROM student_records")


def _rule_score(c: str, where: str = "") -> str:
    return (f"CASE WHEN count_if(NOT {missing(c)}) = 0 THEN 100.0 "
            f"ELSE {r1(f'(1 - count_if({_breaks(c)}) / count_if(NOT {missing(c)})) * 100')} END")


VALIDITY_DETAIL_SQL = _union([
    f"SELECT '{c}' AS column, '0 <= value <= 100' AS rule, count_if(NOT {missing(c)}) AS checked, "
    f"count_if({_breaks(c)}) AS invalid, {_rule_score(c)} AS validity_pct FROM student_records"
    for c in MEASURES])

VALIDITY_SCORE_SQL = ("SELECT " + r1_tenths_mean([_rule_score(c) for c in MEASURES])
                      + " AS validity_pct FROM student_records")

DUPLICATE_COUNT_SQL = (f"SELECT rows, distinct_rows, rows - distinct_rows AS duplicates FROM (SELECT count(*) AS rows, "
                       f"(SELECT count(*) FROM (SELECT DISTINCT {ALL} FROM student_records)) AS distinct_rows "
                       f"FROM student_records)")

DUPLICATE_KEY_COUNT_SQL = ("SELECT rows, distinct_keys, rows - distinct_keys AS duplicate_keys FROM (SELECT count(*) "
                           "AS rows, (SELECT count(*) FROM (SELECT DISTINCT student_id, term FROM student_records)) "
                           "AS distinct_keys FROM student_records)")

UNIQUENESS_SCORE_SQL = (f"SELECT {r1('(1 - (rows - distinct_rows) / rows) * 100')} AS uniqueness_pct "
                        f"FROM ({DUPLICATE_COUNT_SQL})")

CONSISTENCY_SCORE_SQL = (
    f"SELECT count(*) AS distinct_raw, count(DISTINCT {normalized('city')}) AS distinct_normalised, "
    f"distinct_raw - distinct_normalised AS inconsistent, "
    f"CASE WHEN count(*) = 0 THEN 100.0 ELSE {r1('distinct_normalised / distinct_raw * 100')} END "
    f"AS consistency_pct FROM (SELECT DISTINCT city FROM student_records WHERE city IS NOT NULL)")

CONSISTENCY_MAP_SQL = (f"SELECT city AS raw, {normalized('city')} AS normalised "
                       f"FROM (SELECT DISTINCT city FROM student_records WHERE city IS NOT NULL)")


def _scores_from(source: str, group: str = "") -> str:
    """Per group (or whole table): rows and the four rounded scores."""
    gsel = f"{group}, " if group else ""
    gby = f"GROUP BY {group}" if group else ""
    comp = r1("(" + " + ".join(f"(1 - count_if({missing(c)}) / count(*)) * 100" for c in COLUMNS)
              + f") / {len(COLUMNS)}")
    val = r1_tenths_mean([_rule_score(c) for c in MEASURES])
    on_d = f"a.{group} IS NOT DISTINCT FROM d.{group}" if group else "TRUE"
    on_c = f"a.{group} IS NOT DISTINCT FROM c.{group}" if group else "TRUE"
    return f"""
WITH src AS ({source}),
base AS (SELECT {gsel}count(*) AS rows, {comp} AS completeness_pct, {val} AS validity_pct FROM src {gby}),
dist AS (SELECT {gsel}count(*) AS distinct_rows FROM (SELECT DISTINCT {gsel}{ALL} FROM src) {gby}),
cities AS (SELECT {gsel}count(*) AS distinct_raw, count(DISTINCT {normalized('city')}) AS distinct_norm
           FROM (SELECT DISTINCT {gsel}city FROM src WHERE city IS NOT NULL) {gby})
SELECT a.*, {r1('(1 - (a.rows - d.distinct_rows) / a.rows) * 100')} AS uniqueness_pct,
       CASE WHEN coalesce(c.distinct_raw, 0) = 0 THEN 100.0
            ELSE {r1('c.distinct_norm / c.distinct_raw * 100')} END AS consistency_pct
FROM base a JOIN dist d ON {on_d} LEFT JOIN cities c ON {on_c}"""


def _long(wide: str, keep: str = "") -> str:
    k = f"{keep}, " if keep else ""
    dims = [("Completeness", "completeness_pct", 0), ("Validity", "validity_pct", 1),
            ("Uniqueness", "uniqueness_pct", 2), ("Consistency", "consistency_pct", 3)]
    return _union([f"SELECT {k}'{d}' AS dimension, {c} AS score_pct FROM ({wide})" for d, c, _ in dims])


SCORES_WIDE_SQL = _scores_from("SELECT * FROM student_records")
SCORECARD_SQL = _long(SCORES_WIDE_SQL)
_FOUR = ["completeness_pct", "validity_pct", "uniqueness_pct", "consistency_pct"]
OVERALL_SCORE_SQL = (f"SELECT {r1_tenths_mean(_FOUR)} "
                     f"AS overall_pct FROM ({SCORES_WIDE_SQL})")
SCORECARD_BY_SCHOOL_SQL = _long(_scores_from("SELECT * FROM student_records", "school_id"),
                                "school_id, rows")
SCORECARD_BY_TERM_SQL = _long(_scores_from("SELECT * FROM student_records", "term"),
                              "term, rows")
DAILY_ARRIVAL_SCORECARD_SQL = (
    "SELECT arrival_date, rows, completeness_pct, validity_pct, uniqueness_pct, consistency_pct FROM ("
    + _scores_from("SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS arrival_date "
                   "FROM student_records", "arrival_date") + ")")
WORST_SCHOOLS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY overall_pct, school_id) AS INTEGER) AS rank, school_id, "
    "school_name, rows, overall_pct FROM (SELECT w.school_id, s.school_name, w.rows, "
    + r1_tenths_mean(_FOUR) + " AS overall_pct FROM ("
    + _scores_from("SELECT * FROM student_records", "school_id")
    + ") w JOIN schools s ON s.school_id = w.school_id WHERE w.rows >= 100) "
    "ORDER BY overall_pct, school_id LIMIT 10")


def _compare(before: str, after: str) -> str:
    return f"""
WITH b AS ({_long(before)}), a AS ({_long(after)}),
j AS (SELECT b.dimension, b.score_pct AS before_pct, a.score_pct AS after_pct FROM b JOIN a USING (dimension)),
o AS (SELECT 'OVERALL' AS dimension, round_even(sum(round_even(before_pct * 10, 0)) / 4, 0) / 10 AS before_pct,
      round_even(sum(round_even(after_pct * 10, 0)) / 4, 0) / 10 AS after_pct FROM j)
SELECT dimension, before_pct, after_pct, {r1('after_pct - before_pct')} AS change,
       CASE WHEN {r1('after_pct - before_pct')} > 0 THEN '+' ELSE '' END
       || printf('%.1f', {r1('after_pct - before_pct')}) AS change_str
FROM (SELECT * FROM j UNION ALL SELECT * FROM o)"""


COMPARE_TERM_SCORES_SQL = _compare(_scores_from("SELECT * FROM student_records WHERE term = '2025-T2'"),
                                   _scores_from("SELECT * FROM student_records WHERE term = '2025-T3'"))

RANGE_VIOLATIONS_SQL = _union([
    f"SELECT student_id, term, recorded_at, '{c}' AS column, {c} AS value, '0 <= value <= 100' AS rule, "
    f"CASE WHEN {c} < 0 THEN 'below' ELSE 'above' END AS side FROM student_records WHERE {_breaks(c)}"
    for c in MEASURES])

DUPLICATE_ROWS_SQL = (f"SELECT * FROM (SELECT {ALL}, count(*) OVER (PARTITION BY {ALL}) AS copies "
                      f"FROM student_records) WHERE copies > 1")

FLAG_REPEATS_SQL = (f"SELECT {ALL}, row_number() OVER (PARTITION BY {ALL}) > 1 AS is_repeat "
                    f"FROM student_records")

MISSING_REPORT_SQL = (
    "SELECT \"column\", missing_count, " + r1("missing_count / rows * 100") + " AS missing_pct FROM ("
    + _union([f"SELECT '{c}' AS column, count_if({missing(c)}) AS missing_count, count(*) AS rows "
              f"FROM student_records" for c in COLUMNS]) + ") WHERE missing_count > 0")

_TYPES = {"student_id": "bigint", "school_id": "bigint", "term": "string", "marks_math": "double",
          "marks_science": "double", "attendance_pct": "double", "city": "string", "teacher_notes": "string",
          "recorded_at": "timestamp", "received_at": "timestamp"}

TABLE_INFO_SQL = _union([
    f"SELECT '{c}' AS column, {i + 1} AS position, '{_TYPES[c]}' AS dtype, count_if(NOT {missing(c)}) AS non_null, "
    f"count(*) AS row_count, 10 AS column_count FROM student_records" for i, c in enumerate(COLUMNS)])

DESCRIBE_NUMERIC_SQL = _union([
    f"SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT CAST({nan_null(c)} AS DOUBLE) AS v FROM student_records)"
    for c in ["student_id", "school_id", *MEASURES]])

DISTINCT_VALUES_SQL = _union([f"SELECT DISTINCT '{c}' AS column, {c} AS value FROM student_records "
                              f"WHERE {c} IS NOT NULL" for c in ["term", "city", "teacher_notes"]])


def _kurt(v: str) -> str:
    return f"CASE WHEN count({v}) < 4 THEN NULL WHEN min({v}) = max({v}) THEN 0.0 ELSE kurtosis({v}) END"


DISTRIBUTION_STATS_SQL = _union([
    f"SELECT '{c}' AS column, count(v) AS n, {_kurt('v')} AS kurtosis, avg(v) AS mean, median(v) AS median, "
    f"abs(avg(v) - median(v)) AS gap FROM (SELECT {nan_null(c)} AS v FROM student_records)" for c in MEASURES])

KURTOSIS_GATE_SQL = (
    "SELECT \"column\", kurtosis, 3.0 AS threshold, coalesce(abs(kurtosis) > 3, false) AS triggered, "
    "CASE WHEN coalesce(abs(kurtosis) > 3, false) THEN 'median' ELSE 'mean' END AS strategy FROM ("
    + _union([f"SELECT '{c}' AS column, {_kurt('v')} AS kurtosis FROM (SELECT {nan_null(c)} AS v "
              f"FROM student_records)" for c in MEASURES]) + ")")

_SCHOOL_TYPES = [("school_id", "bigint"), ("school_name", "string"), ("city", "string"), ("board", "string"),
                 ("opened_year", "int")]
PROFILE_SQL = _union([
    f"SELECT '{c}' AS column, '{t}' AS dtype, count_if({c} IS NULL) AS missing_count, "
    f"{r1(f'count_if({c} IS NULL) / count(*) * 100')} AS missing_pct, count(DISTINCT {c}) AS unique_values "
    f"FROM schools" for c, t in _SCHOOL_TYPES])

PROFILE_STAGE_SQL = _union([
    f"SELECT '{c}' AS column, '{_TYPES[c]}' AS dtype, count_if({missing(c)}) AS missing_count, "
    f"{r1(f'count_if({missing(c)}) / count(*) * 100')} AS missing_pct, "
    f"count(DISTINCT CASE WHEN NOT {missing(c)} THEN {c} END) AS unique_values FROM student_records"
    for c in COLUMNS])

QUALITY_STAGE_SQL = (
    "SELECT dimension, score_pct, CASE dimension WHEN 'Completeness' THEN 'Fraction of non-missing values' "
    "WHEN 'Validity' THEN 'Values within allowed ranges' WHEN 'Uniqueness' THEN 'No unwarranted duplicate rows' "
    f"ELSE 'Uniform representation of same entity' END AS description FROM ({SCORECARD_SQL})")

DEFECT_SUMMARY_SQL = (
    f"SELECT count_if({missing('marks_math')}) AS missing_math, count_if({missing('attendance_pct')}) "
    f"AS missing_attendance, count_if(marks_science < 0) AS science_below_0, "
    f"count_if(attendance_pct > 100) AS attendance_above_100, "
    f"(SELECT duplicates FROM ({DUPLICATE_COUNT_SQL})) AS duplicate_rows, "
    f"count(DISTINCT city) AS city_spellings FROM student_records")

PREVIEW_SQL = (f"SELECT {ALL} FROM student_records ORDER BY received_at NULLS FIRST, student_id NULLS FIRST, "
               f"term NULLS FIRST, recorded_at NULLS FIRST, school_id NULLS FIRST, marks_math NULLS FIRST, "
               f"marks_science NULLS FIRST, attendance_pct NULLS FIRST, city NULLS FIRST, "
               f"teacher_notes NULLS FIRST LIMIT 10")

NORMALIZE_TEXT_SQL = f"SELECT school_id, {normalized('school_name')} AS school_name FROM schools"

CANONICALIZE_SQL = f"SELECT {_raw_select({'city': canonical('city')})} FROM student_records"

CITY_SPELLING_COUNTS_SQL = (
    f"SELECT city AS raw, count(*) AS rows, {canonical('city')} AS canonical, "
    f"coalesce(lower({strip('city')}) IN (SELECT spelling FROM city_vocabulary), false) AS in_vocabulary "
    f"FROM student_records GROUP BY city")

UNMAPPED_CITY_SPELLINGS_SQL = (
    f"SELECT lower({strip('city')}) AS lookup_form, count(DISTINCT city) AS raw_spellings, count(*) AS rows, "
    f"{title('lower(' + strip('city') + ')')} AS fallback FROM student_records WHERE city IS NOT NULL "
    f"AND lower({strip('city')}) NOT IN (SELECT spelling FROM city_vocabulary) GROUP BY lookup_form")

ORPHAN_SCHOOL_RECORDS_SQL = ("SELECT school_id, count(*) AS rows, count(DISTINCT student_id) AS students "
                             "FROM student_records WHERE school_id IS NOT NULL AND school_id NOT IN "
                             "(SELECT school_id FROM schools) GROUP BY school_id")

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {_clean_select()} FROM student_records"

CAP_VALUES_SQL = ("SELECT " + _clean_select({
    "marks_science": f"CASE WHEN {nan_null('marks_science')} < 0 THEN 0.0 ELSE {nan_null('marks_science')} END",
    "attendance_pct": f"CASE WHEN {nan_null('attendance_pct')} > 100 THEN 100.0 "
                      f"ELSE {nan_null('attendance_pct')} END"}) + " FROM student_records")

ROUND_TO_INT_SQL = ("SELECT student_id, term, recorded_at, CAST(round_even(" + nan_null("marks_math")
                    + ", 0) AS BIGINT) AS marks_math FROM student_records")

IMPUTE_MEDIAN_SQL = ("SELECT " + _raw_select({"attendance_pct": "CASE WHEN " + missing("attendance_pct")
                     + " THEN (SELECT median(" + nan_null("attendance_pct") + ") FROM student_records) "
                     "ELSE attendance_pct END"}) + " FROM student_records")

IMPUTE_MODE_SQL = ("SELECT " + _raw_select({"city": "coalesce(city, (SELECT city FROM student_records "
                   "WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1))"})
                   + " FROM student_records")


def _gated(c: str) -> str:
    v = nan_null(c)
    return (f"CASE WHEN {missing(c)} THEN (SELECT CASE WHEN coalesce(abs({_kurt('x')}) > 3, false) THEN median(x) "
            f"ELSE avg(x) END FROM (SELECT {v.replace(c, 'q.' + c)} AS x FROM student_records q)) ELSE {c} END")


IMPUTE_MEAN_OR_MEDIAN_SQL = ("SELECT " + _raw_select({c: _gated(c) for c in MEASURES})
                             + " FROM student_records")

DEDUP_REPORT_SQL = (f"SELECT rows_before, rows_after, rows_before - rows_after AS rows_dropped FROM (SELECT count(*) "
                    f"AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT "
                    f"{_clean_select({'city': canonical('city')})} FROM student_records)) AS rows_after "
                    f"FROM student_records)")

CAP_REPORT_SQL = (
    "SELECT 'marks_science' AS column, 0.0 AS lower, CAST(NULL AS DOUBLE) AS upper, count_if(v < 0) AS capped, "
    "min(CASE WHEN v < 0 THEN 0.0 ELSE v END) AS min_after, max(CASE WHEN v < 0 THEN 0.0 ELSE v END) AS max_after "
    f"FROM (SELECT {nan_null('marks_science')} AS v FROM student_records) UNION ALL "
    "SELECT 'attendance_pct', CAST(NULL AS DOUBLE), 100.0, count_if(v > 100), "
    "min(CASE WHEN v > 100 THEN 100.0 ELSE v END), max(CASE WHEN v > 100 THEN 100.0 ELSE v END) "
    f"FROM (SELECT {nan_null('attendance_pct')} AS v FROM student_records)")

COMPLETENESS_BY_SCHOOL_SQL = _union([
    f"SELECT school_id, '{c}' AS column, count(*) AS rows, count_if({missing(c)}) AS missing, "
    f"{r1(f'(1 - count_if({missing(c)}) / count(*)) * 100')} AS completeness_pct FROM student_records "
    f"GROUP BY school_id" for c in COLUMNS if c != "school_id"])

VALIDITY_BY_TERM_SQL = _union([
    f"SELECT term, '{c}' AS column, count_if(NOT {missing(c)}) AS checked, count_if({_breaks(c)}) AS invalid, "
    f"{_rule_score(c)} AS validity_pct FROM student_records GROUP BY term" for c in MEASURES])

CONFLICTING_KEY_ROWS_SQL = (f"SELECT *, count(*) OVER (PARTITION BY student_id, term) AS versions FROM "
                            f"(SELECT DISTINCT {ALL} FROM student_records) QUALIFY versions >= 2")

HIDDEN_DUPLICATE_ROWS_SQL = (
    f"WITH d AS (SELECT {ALL}, count(*) AS copies FROM student_records GROUP BY ALL), "
    f"c AS (SELECT *, {canonical('city')} AS canonical_city FROM d), "
    f"g AS (SELECT *, count(*) OVER (PARTITION BY student_id, school_id, term, marks_math, marks_science, "
    f"attendance_pct, teacher_notes, recorded_at, received_at, canonical_city) AS group_size FROM c) "
    f"SELECT student_id, term, recorded_at, received_at, city, canonical_city, copies, group_size FROM g "
    f"WHERE group_size >= 2")

INJECT_VALUES_SQL = ("SELECT student_id, school_id, term, marks_math, "
                     "CASE WHEN student_id % 997 = 6 THEN -10.0 ELSE marks_science END AS marks_science, "
                     "CASE WHEN student_id % 997 = 3 THEN 141.0 ELSE attendance_pct END AS attendance_pct, "
                     "city, teacher_notes, recorded_at, received_at FROM student_records")

INJECT_DUPLICATES_SQL = (f"SELECT {ALL} FROM student_records UNION ALL SELECT {ALL} FROM student_records "
                         f"WHERE student_id % 500 IN (8, 24)")

SPLIT_BY_RANGE_RULES_SQL = (
    "SELECT student_id, term, recorded_at, len(f) = 0 AS accepted, f AS failed_rules FROM ("
    "SELECT *, list_filter([" + ", ".join(f"CASE WHEN {_breaks(c)} THEN '{c}: 0 <= value <= 100' END"
                                          for c in MEASURES) + "], lambda x: x IS NOT NULL) AS f FROM student_records)")

INGEST_STUDENT_RECORDS_SQL = (f"SELECT {_clean_select()} FROM student_records WHERE student_id IS NOT NULL AND "
                              f"recorded_at IS NOT NULL AND received_at IS NOT NULL AND "
                              f"regexp_full_match(term, '[0-9]{{4}}-T[0-9]')")

STREAM_RANGE_VIOLATIONS_SQL = _union([
    f"SELECT student_id, term, recorded_at, '{c}' AS column, {c} AS value, '0 <= value <= 100' AS rule "
    f"FROM student_records WHERE {_breaks(c)}" for c in MEASURES])

DISTINCT_ROWS_SQL = f"SELECT DISTINCT {ALL} FROM student_records"

SCHOOL_CITY_MISMATCH_SQL = (
    f"SELECT r.student_id, r.term, r.school_id, r.city, {canonical('r.city')} AS canonical_city, "
    f"s.city AS school_city FROM student_records r JOIN schools s ON s.school_id = r.school_id "
    f"WHERE r.city IS NOT NULL AND {canonical('r.city')} <> s.city")

SCORE_DRIFT_ALERTS_SQL = f"""
WITH daily AS ({DAILY_ARRIVAL_SCORECARD_SQL}),
based AS (
  SELECT d.arrival_date, d.rows, d.completeness_pct, d.validity_pct,
         (SELECT median(p.completeness_pct) FROM daily p
           WHERE p.arrival_date >= d.arrival_date - INTERVAL 30 DAY AND p.arrival_date < d.arrival_date)
           AS completeness_baseline,
         (SELECT median(p.validity_pct) FROM daily p
           WHERE p.arrival_date >= d.arrival_date - INTERVAL 30 DAY AND p.arrival_date < d.arrival_date)
           AS validity_baseline
  FROM daily d)
SELECT arrival_date, rows, completeness_pct, completeness_baseline, validity_pct, validity_baseline,
       coalesce(completeness_pct < completeness_baseline - 2.0, false) AS completeness_drop,
       coalesce(validity_pct < validity_baseline - 2.0, false) AS validity_drop
FROM based
WHERE coalesce(completeness_pct < completeness_baseline - 2.0, false)
   OR coalesce(validity_pct < validity_baseline - 2.0, false)"""

SCHOOL_TERM_COMPLETENESS_SQL = (
    "WITH t AS (SELECT school_id, term, count(*) AS rows, "
    + r1("(" + " + ".join(f"(1 - count_if({missing(c)}) / count(*)) * 100" for c in COLUMNS) + f") / {len(COLUMNS)}")
    + " AS completeness_pct FROM student_records GROUP BY school_id, term) "
    "SELECT school_id, term, rows, completeness_pct, "
    "lag(term) OVER (PARTITION BY school_id ORDER BY term) AS previous_term, "
    + r1("completeness_pct - lag(completeness_pct) OVER (PARTITION BY school_id ORDER BY term)")
    + " AS change FROM t")

SCHOOL_RULE_BREAKERS_SQL = (
    "SELECT \"column\", school_id, checked, invalid, invalid_pct, CAST(row_number() OVER (PARTITION BY \"column\" "
    "ORDER BY invalid_pct DESC NULLS LAST, school_id ASC NULLS LAST) AS INTEGER) AS rank FROM ("
    + _union([f"SELECT '{c}' AS column, school_id, count_if(NOT {missing(c)}) AS checked, "
              f"count_if({_breaks(c)}) AS invalid, coalesce("
              + r1(f"count_if({_breaks(c)}) / nullif(count_if(NOT {missing(c)}), 0) * 100")
              + f", 0.0) AS invalid_pct FROM student_records GROUP BY school_id" for c in MEASURES]) + ")")

LATE_ARRIVAL_REPORT_SQL = (
    "SELECT school_id, term, count(*) AS rows, "
    "count_if((epoch_us(received_at) - epoch_us(recorded_at)) / 86400000000.0 > 20) AS late_rows, "
    "max((epoch_us(received_at) - epoch_us(recorded_at)) / 86400000000.0) AS max_delay_days "
    "FROM student_records GROUP BY school_id, term")

NOTE_QUALITY_FLAGS_SQL = (
    "SELECT school_id, count(*) AS rows, count_if(teacher_notes IS NULL) AS missing_notes, "
    "count_if(teacher_notes = '') AS empty_notes, "
    f"count_if(teacher_notes <> '' AND {strip('teacher_notes')} = '') AS blank_notes, "
    "count_if(length(teacher_notes) > 2000) AS long_notes, max(length(teacher_notes)) AS max_note_chars "
    "FROM student_records GROUP BY school_id")

REPEATED_NOTE_LINES_SQL = (
    "SELECT school_id, teacher_notes, count(DISTINCT student_id) AS pupils, count(*) AS rows "
    f"FROM student_records WHERE teacher_notes IS NOT NULL AND {strip('teacher_notes')} <> '' "
    "GROUP BY school_id, teacher_notes HAVING count(DISTINCT student_id) >= 3")
