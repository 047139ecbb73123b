"""Every job with a SQL statement of its result gives the same bag of rows as DuckDB."""

import pytest

from qualitas.plans import student_sql as Q
from qualitas.plans import students as S
from qualitas.plans import term_changes as T
from tests.oracle import bag, duck, duck_rows, spark_rows

CASES = [
    (S.completeness_per_column, Q.COMPLETENESS_BY_COLUMN_SQL),
    (S.completeness_overall, Q.COMPLETENESS_SCORE_SQL),
    (S.validity_per_rule, Q.VALIDITY_DETAIL_SQL),
    (S.validity_overall, Q.VALIDITY_SCORE_SQL),
    (S.duplicate_row_count, Q.DUPLICATE_COUNT_SQL),
    (S.duplicate_student_term_count, Q.DUPLICATE_KEY_COUNT_SQL),
    (S.uniqueness, Q.UNIQUENESS_SCORE_SQL),
    (S.city_consistency, Q.CONSISTENCY_SCORE_SQL),
    (S.city_spelling_map, Q.CONSISTENCY_MAP_SQL),
    (S.scorecard_table, Q.SCORECARD_SQL),
    (S.overall_quality, Q.OVERALL_SCORE_SQL),
    (S.scorecard_per_school, Q.SCORECARD_BY_SCHOOL_SQL),
    (S.scorecard_per_term, Q.SCORECARD_BY_TERM_SQL),
    (S.scorecard_per_arrival_day, Q.DAILY_ARRIVAL_SCORECARD_SQL),
    (S.worst_scoring_schools, Q.WORST_SCHOOLS_SQL),
    (S.term_over_term, Q.COMPARE_TERM_SCORES_SQL),
    (S.out_of_range_values, Q.RANGE_VIOLATIONS_SQL),
    (S.repeated_rows, Q.DUPLICATE_ROWS_SQL),
    (S.repeat_flags, Q.FLAG_REPEATS_SQL),
    (S.student_missing_report, Q.MISSING_REPORT_SQL),
    (S.student_table_info, Q.TABLE_INFO_SQL),
    (S.student_numeric_summary, Q.DESCRIBE_NUMERIC_SQL),
    (S.student_text_values, Q.DISTINCT_VALUES_SQL),
    (S.measure_distributions, Q.DISTRIBUTION_STATS_SQL),
    (S.measure_kurtosis_gate, Q.KURTOSIS_GATE_SQL),
    (S.school_profile, Q.PROFILE_SQL),
    (S.profiling_stage, Q.PROFILE_STAGE_SQL),
    (S.scoring_stage, Q.QUALITY_STAGE_SQL),
    (S.student_defects, Q.DEFECT_SUMMARY_SQL),
    (S.first_arrivals, Q.PREVIEW_SQL),
    (S.tidy_school_names, Q.NORMALIZE_TEXT_SQL),
    (S.canonical_cities, Q.CANONICALIZE_SQL),
    (S.city_spelling_usage, Q.CITY_SPELLING_COUNTS_SQL),
    (S.unknown_city_spellings, Q.UNMAPPED_CITY_SPELLINGS_SQL),
    (S.orphan_school_codes, Q.ORPHAN_SCHOOL_RECORDS_SQL),
    (S.distinct_student_rows, Q.DROP_DUPLICATE_ROWS_SQL),
    (S.capped_measures, Q.CAP_VALUES_SQL),
    (S.whole_math_marks, Q.ROUND_TO_INT_SQL),
    (S.attendance_median_fill, Q.IMPUTE_MEDIAN_SQL),
    (S.city_mode_fill, Q.IMPUTE_MODE_SQL),
    (S.measures_gated_fill, Q.IMPUTE_MEAN_OR_MEDIAN_SQL),
    (S.dedup_counts, Q.DEDUP_REPORT_SQL),
    (S.cap_counts, Q.CAP_REPORT_SQL),
    (S.completeness_per_school, Q.COMPLETENESS_BY_SCHOOL_SQL),
    (S.validity_per_term, Q.VALIDITY_BY_TERM_SQL),
    (S.conflicting_versions, Q.CONFLICTING_KEY_ROWS_SQL),
    (S.hidden_duplicates, Q.HIDDEN_DUPLICATE_ROWS_SQL),
    (S.planted_bad_values, Q.INJECT_VALUES_SQL),
    (S.planted_copies, Q.INJECT_DUPLICATES_SQL),
    (S.range_gate, Q.SPLIT_BY_RANGE_RULES_SQL),
    (S.ingest_records, Q.INGEST_STUDENT_RECORDS_SQL),
    (S.school_city_mismatches, Q.SCHOOL_CITY_MISMATCH_SQL),
    (S.score_drift_days, Q.SCORE_DRIFT_ALERTS_SQL),
    (S.school_term_completeness, Q.SCHOOL_TERM_COMPLETENESS_SQL),
    (S.school_rule_breakers, Q.SCHOOL_RULE_BREAKERS_SQL),
    (S.late_arrivals, Q.LATE_ARRIVAL_REPORT_SQL),
    (S.note_quality, Q.NOTE_QUALITY_FLAGS_SQL),
    (S.repeated_notes, Q.REPEATED_NOTE_LINES_SQL),
    (T.mark_jumps, T.CROSS_TERM_MARK_JUMPS_SQL),
    (T.missing_pupils, T.MISSING_PUPILS_BY_SCHOOL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir)
    want = duck(data_dir, sql)
    assert list(got.columns) == list(want[0])
    g, w = bag(spark_rows(got)), bag(duck_rows(want))
    assert len(g) == len(w)
    mismatched = [(a, b) for a, b in zip(g, w) if a != b]
    assert not mismatched, mismatched[:3]
