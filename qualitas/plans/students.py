"""Jobs over the school-results tables.

``student_records`` holds one row per pupil, school and term as delivered,
unchecked; ``schools`` is the school master table and ``city_vocabulary``
the list of known city spellings.  Every job here takes the Spark session
and the folder holding those Parquet tables and returns a lazy DataFrame;
jobs that save tables write them under the session's work folder.

The settings below are the data team's rules for these tables: marks and
attendance must lie in 0..100, science marks are floored at 0 and
attendance capped at 100, missing attendance takes the median, a missing
city the most frequent city, and remaining gaps in the three measures come
from the five most similar pupils' rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitas.functions.expressions import is_missing, nans_to_nulls, normalize_text, r1, title_case
from qualitas.operators import cleaning, imputation, knn, profiling, quality, synthetic
from qualitas.operators.rules import CapBound, CleaningConfig, QualityConfig, RangeRule
from qualitas.plans import stages
from qualitas.plans.latest import read_latest, save_delivery
from qualitas.session import cut_lineage, input_digest, job_dir
from qualitas.sources.tables import ingest

STUDENT_SCHEMA = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("school_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("marks_math", T.DoubleType()),
    T.StructField("marks_science", T.DoubleType()),
    T.StructField("attendance_pct", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("teacher_notes", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

MEASURES = ["marks_math", "marks_science", "attendance_pct"]
RULES = tuple(RangeRule(c, 0.0, 100.0) for c in MEASURES)
QUALITY = QualityConfig(rules=RULES, text_column="city")
CAPS = (CapBound("marks_science", lower=0.0), CapBound("attendance_pct", upper=100.0))
CLEANING = CleaningConfig(
    canonical_column="city",
    caps=CAPS,
    median_columns=("attendance_pct",),
    mode_columns=("city",),
    knn_columns=("marks_science", "attendance_pct", "marks_math"),
    knn_k=5,
    knn_tiebreak="student_id",
    round_columns=("marks_math",),
)
KEY = ["student_id", "term"]
ROW_REF = ["student_id", "term", "recorded_at"]
LATEST_ORDER = ["recorded_at", "received_at"]
ARRIVAL_ORDER = ["received_at", "student_id", "term", "recorded_at", "school_id", "marks_math",
                 "marks_science", "attendance_pct", "city", "teacher_notes"]
# Labels for the repeatable category draw.
DRAW_POOL = ["Amber", "Cobalt", "Jade", "Ruby"]
SEED = 42


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/student_records.parquet")


def schools(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/schools.parquet")


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/city_vocabulary.parquet")


def _arrival_date(c: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(c)) / F.lit(86_400_000_000)).cast("int"))


# ---- scoring ---------------------------------------------------------------

def scorecard_table(spark, data_dir):
    """The four quality scores of the student table, in fixed order."""
    return quality.scorecard(students(spark, data_dir), QUALITY)


def overall_quality(spark, data_dir):
    """The mean of the four rounded scores, rounded."""
    return quality.overall_score(quality.scorecard(students(spark, data_dir), QUALITY))


def completeness_per_column(spark, data_dir):
    """Per column, the percentage of values present (NaN counts as missing)."""
    return quality.completeness_by_column(students(spark, data_dir))


def completeness_overall(spark, data_dir):
    """Mean over all columns of the share of present values, rounded."""
    return quality.completeness_score(students(spark, data_dir))


def validity_per_rule(spark, data_dir):
    """Per range rule: values checked, values breaking it and the validity percentage."""
    return quality.validity_detail(students(spark, data_dir), RULES)


def validity_overall(spark, data_dir):
    """Mean of the rounded per-rule validity percentages, rounded."""
    return quality.validity_score(students(spark, data_dir), RULES)


def duplicate_row_count(spark, data_dir):
    """Rows, distinct full rows and surplus exact copies."""
    return quality.duplicate_count(students(spark, data_dir))


def duplicate_student_term_count(spark, data_dir):
    """Rows, distinct (student, term) keys and surplus rows sharing a key."""
    return quality.duplicate_key_count(students(spark, data_dir), KEY)


def uniqueness(spark, data_dir):
    """Share of rows that are not surplus exact copies, rounded."""
    return quality.uniqueness_score(students(spark, data_dir))


def city_consistency(spark, data_dir):
    """Distinct raw and tidied city spellings and the consistency percentage."""
    return quality.consistency_score(students(spark, data_dir), "city")


def city_spelling_map(spark, data_dir):
    """Each distinct raw city spelling with its trimmed, title-cased form."""
    return quality.consistency_map(students(spark, data_dir), "city")


def out_of_range_values(spark, data_dir):
    """Every value breaking its 0..100 rule, with the row it came from and the side."""
    return quality.range_violations(students(spark, data_dir), RULES, ROW_REF)


def repeated_rows(spark, data_dir):
    """All copies of every row that occurs more than once, with its number of copies."""
    return quality.duplicate_rows(students(spark, data_dir))


def repeat_flags(spark, data_dir):
    """Every row with a flag marking all but one copy of each set of equal rows."""
    return quality.flag_repeats(students(spark, data_dir))


def scorecard_per_school(spark, data_dir):
    """The four quality scores of each school's rows (unknown school as its own group)."""
    df = students(spark, data_dir)
    return quality.grouped_scorecard(df, QUALITY, {"school_id": F.col("school_id")})


def scorecard_per_term(spark, data_dir):
    """The four quality scores of each term's rows."""
    df = students(spark, data_dir)
    return quality.grouped_scorecard(df, QUALITY, {"term": F.col("term")})


def scorecard_per_arrival_day(spark, data_dir):
    """The four scores of each UTC day's arrivals, copies on other days not counted."""
    df = students(spark, data_dir)
    wide = quality.scores_wide(df, QUALITY, {"arrival_date": _arrival_date("received_at")})
    return wide.select("arrival_date", "rows", "completeness_pct", "validity_pct", "uniqueness_pct",
                       "consistency_pct")


def worst_scoring_schools(spark, data_dir, n: int = 10, min_rows: int = 100):
    """The known schools with at least ``min_rows`` rows and the lowest overall score."""
    df = students(spark, data_dir)
    wide = quality.scores_wide(df, QUALITY, {"school_id": F.col("school_id")})
    known = schools(spark, data_dir).select("school_id", "school_name")
    scored = (wide.where(F.col("rows") >= min_rows)
              .join(known, "school_id")
              .select("school_id", "school_name", "rows", quality.overall_from_wide(wide).alias("overall_pct")))
    top = scored.orderBy(F.col("overall_pct").asc_nulls_last(), "school_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("overall_pct").asc_nulls_last(), "school_id"))
                      .cast("int").alias("rank"), "school_id", "school_name", "rows",
                      F.col("overall_pct").cast("double"))


def completeness_per_school(spark, data_dir):
    """Per school (NULL its own group) and column: rows, missing and the present percentage."""
    df = students(spark, data_dir)
    cols = [c for c in df.columns if c != "school_id"]
    wide = df.groupBy("school_id").agg(F.count(F.lit(1)).alias("rows"),
                                       *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    items = [F.struct(F.lit(c).alias("column"), F.col(f"m{i}").cast("long").alias("missing"))
             for i, c in enumerate(cols)]
    return (wide.select("school_id", F.col("rows").cast("long"), F.inline(F.array(*items)))
            .select("school_id", "column", "rows", "missing",
                    r1((1 - F.col("missing") / F.col("rows")) * 100).cast("double").alias("completeness_pct")))


def validity_per_term(spark, data_dir):
    """Per term and range rule: values checked and values breaking it."""
    df = students(spark, data_dir)
    return quality.validity_by_group(df, RULES, {"term": F.col("term")})


def term_over_term(spark, data_dir, before_term: str = "2025-T2", after_term: str = "2025-T3"):
    """Scores of one term's rows against the next term's, per dimension and overall."""
    df = students(spark, data_dir)
    before = quality.scorecard(df.where(F.col("term") == before_term), QUALITY)
    after = quality.scorecard(df.where(F.col("term") == after_term), QUALITY)
    return stages.compare_scores(before, after)


# ---- profiling -------------------------------------------------------------

def student_table_info(spark, data_dir):
    """The table's shape: per column its position, type and non-missing count."""
    return profiling.table_info(students(spark, data_dir))


def student_numeric_summary(spark, data_dir):
    """Count, mean, std, min, exact quartiles and max of every numeric column."""
    df = students(spark, data_dir)
    return profiling.describe_numeric(df, ["student_id", "school_id", *MEASURES])


def student_missing_report(spark, data_dir):
    """Columns with missing values, with their count and percentage."""
    return profiling.missing_report(students(spark, data_dir))


def student_text_values(spark, data_dir):
    """Every distinct value of the text columns, to reveal spelling variants."""
    return profiling.distinct_values(students(spark, data_dir), ["term", "city", "teacher_notes"])


def measure_distributions(spark, data_dir):
    """Excess kurtosis, mean, exact median and their gap for the three measures."""
    return profiling.distribution_stats(students(spark, data_dir), MEASURES)


def measure_kurtosis_gate(spark, data_dir):
    """Per measure, whether heavy tails advise median rather than mean imputation."""
    return profiling.kurtosis_gate(students(spark, data_dir), MEASURES, 3.0)


def school_profile(spark, data_dir):
    """Per column of the school table: type, missing values and distinct values."""
    return profiling.profile(schools(spark, data_dir))


def student_defects(spark, data_dir):
    """Counts of gaps, impossible values, exact duplicate rows and city spellings."""
    df = students(spark, data_dir)
    return profiling.defect_summary(
        df, {"missing_math": "marks_math", "missing_attendance": "attendance_pct"},
        {"science_below_0": ("marks_science", 0.0)}, {"attendance_above_100": ("attendance_pct", 100.0)},
        "city")


def first_arrivals(spark, data_dir, n: int = 10):
    """The first rows in arrival order (received_at, then the key and the other columns)."""
    return profiling.preview(students(spark, data_dir), n, ARRIVAL_ORDER)


# ---- cities ----------------------------------------------------------------

def tidy_school_names(spark, data_dir):
    """School names with surrounding white space removed and title-cased."""
    return schools(spark, data_dir).select("school_id", normalize_text("school_name").alias("school_name"))


def canonical_cities(spark, data_dir):
    """Every row with its city replaced by the vocabulary's canonical label (unknown spellings tidied)."""
    return cleaning.canonicalize(students(spark, data_dir), "city", vocabulary(spark, data_dir))


def city_spelling_usage(spark, data_dir):
    """Rows per raw city value (NULL included) with its canonical form and whether the vocabulary knew it."""
    df = students(spark, data_dir)
    counts = df.groupBy(F.col("city").alias("raw")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    mapping = cut_lineage(cleaning.spelling_map(df, "city", vocabulary(spark, data_dir)))
    joined = counts.join(mapping, counts["raw"].eqNullSafe(mapping["raw"]), "left")
    return joined.select(counts["raw"], "rows", mapping["canonical"],
                         F.coalesce(mapping["in_vocabulary"], F.lit(False)).alias("in_vocabulary"))


def unknown_city_spellings(spark, data_dir):
    """Lookup forms the vocabulary does not know, with their raw variants and rows."""
    df = students(spark, data_dir)
    counts = df.where(F.col("city").isNotNull()).groupBy(F.col("city").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows"))
    mapping = cut_lineage(cleaning.spelling_map(df, "city", vocabulary(spark, data_dir)))
    joined = counts.join(mapping, "raw").where(~F.col("in_vocabulary"))
    return (joined.groupBy("lookup_form").agg(F.count(F.lit(1)).cast("long").alias("raw_spellings"),
                                              F.sum("rows").cast("long").alias("rows"))
            .select("lookup_form", "raw_spellings", "rows", title_case("lookup_form").alias("fallback")))


def hidden_duplicates(spark, data_dir):
    """Distinct rows that differ only in city spelling and match once cities are canonical."""
    df = students(spark, data_dir)
    cols = df.columns
    dist = df.groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("copies"))
    mapping = cut_lineage(cleaning.spelling_map(df, "city", vocabulary(spark, data_dir))
                          .select("raw", "canonical"))
    canon = dist.join(mapping, dist["city"] == mapping["raw"], "left").select(
        dist["*"], mapping["canonical"].alias("canonical_city"))
    group_cols = [c for c in cols if c != "city"] + ["canonical_city"]
    sizes = (canon.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("long").alias("group_size"))
             .where(F.col("group_size") >= 2)
             .select(*[F.col(c).alias(f"_s_{c}") for c in group_cols], "group_size"))
    cond = [canon[c].eqNullSafe(sizes[f"_s_{c}"]) for c in group_cols]
    return canon.join(sizes, cond).select("student_id", "term", "recorded_at", "received_at", "city",
                                          "canonical_city", "copies", "group_size")


def conflicting_versions(spark, data_dir):
    """Distinct rows whose student and term carry more than one distinct row, with the count."""
    df = students(spark, data_dir)
    dist = df.distinct()
    versions = dist.groupBy(*KEY).agg(F.count(F.lit(1)).cast("long").alias("versions")) \
        .where(F.col("versions") >= 2)
    return dist.join(versions, KEY).select(*df.columns, "versions")


def orphan_school_codes(spark, data_dir):
    """School codes in student rows that the school table does not know."""
    df = students(spark, data_dir).where(F.col("school_id").isNotNull())
    known = schools(spark, data_dir).select("school_id")
    return (df.join(known, "school_id", "left_anti")
            .groupBy("school_id").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                      F.count_distinct("student_id").cast("long").alias("students")))


# ---- repair ----------------------------------------------------------------

def distinct_student_rows(spark, data_dir):
    """One copy of each distinct row (NaN read as null)."""
    return cleaning.drop_duplicate_rows(nans_to_nulls(students(spark, data_dir)))


def capped_measures(spark, data_dir):
    """Science marks floored at 0 and attendance capped at 100; gaps stay gaps."""
    return cleaning.cap_values(nans_to_nulls(students(spark, data_dir)), CAPS)


def whole_math_marks(spark, data_dir):
    """Maths marks rounded to whole numbers, halves to even."""
    df = nans_to_nulls(students(spark, data_dir))
    return cleaning.round_to_int(df, ["marks_math"]).select("student_id", "term", "recorded_at", "marks_math")


def attendance_median_fill(spark, data_dir):
    """Missing attendance filled with the exact median attendance; other values unchanged."""
    return imputation.impute_median(students(spark, data_dir), ["attendance_pct"])


def city_mode_fill(spark, data_dir):
    """Missing cities filled with the most frequent city value (ties to the smallest)."""
    return imputation.impute_mode(students(spark, data_dir), ["city"])


def measures_gated_fill(spark, data_dir):
    """Each measure's gaps filled with its median if its tails are heavy, else its mean."""
    return imputation.impute_mean_or_median(students(spark, data_dir), MEASURES, 3.0)


def measures_knn_fill(spark, data_dir):
    """Gaps in marks and attendance filled from the five most similar rows (exact search)."""
    df = students(spark, data_dir)
    return knn.knn_impute(df, ["marks_science", "attendance_pct", "marks_math"], k=5,
                          tiebreak="student_id").filled


def measures_approx_knn_fill(spark, data_dir, step: float = 5.0):
    """Like the k-NN fill, but neighbours are sought on measures rounded to multiples of ``step``."""
    df = students(spark, data_dir)
    return knn.knn_impute(df, ["marks_science", "attendance_pct", "marks_math"], k=5,
                          tiebreak="student_id", step=step).filled


def dedup_counts(spark, data_dir):
    """Rows before and after canonicalising cities and dropping exact duplicates."""
    df = nans_to_nulls(students(spark, data_dir))
    canon = cleaning.canonicalize(df, "city", vocabulary(spark, data_dir))
    return cleaning.dedup_report(df, cleaning.drop_duplicate_rows(canon))


def cap_counts(spark, data_dir):
    """Per capped column: the bounds, the values capping changes and the range left afterwards."""
    return cleaning.cap_report(students(spark, data_dir), CAPS)


def _clean_bundle(spark, data_dir) -> str:
    out = job_dir(spark, "clean_records", data_dir)
    df = students(spark, data_dir)
    stages.clean_stage(df, vocabulary(spark, data_dir), CLEANING, out)
    return out


def cleaned_records(spark, data_dir):
    """The repaired table; the run also saves the dedup, cap and imputation reports."""
    out = _clean_bundle(spark, data_dir)
    return spark.read.parquet(f"{out}/clean_data")


def fill_report(spark, data_dir):
    """Per column: gaps before and after the median, mode and k-NN fills, and the fill values."""
    out = _clean_bundle(spark, data_dir)
    return spark.read.parquet(f"{out}/imputation_report")


def before_after_scores(spark, data_dir):
    """Scores of the raw table and of the repaired table per dimension and overall, with the change."""
    out = job_dir(spark, "clean_records", data_dir)
    return stages.clean_and_compare(students(spark, data_dir), vocabulary(spark, data_dir), QUALITY, CLEANING, out)


def full_quality_run(spark, data_dir):
    """Profile, score, clean and compare, each stage saved as its own restartable bundle."""
    out = job_dir(spark, "quality_run", data_dir)
    return stages.end_to_end(students(spark, data_dir), vocabulary(spark, data_dir), QUALITY, CLEANING,
                             ROW_REF, out, gate_column="attendance_pct")


def profiling_stage(spark, data_dir):
    """The profile stage: profile the raw table and save it with the data; returns the profile."""
    out = job_dir(spark, "profile_stage", data_dir)
    return stages.profile_stage(students(spark, data_dir), out, gate_column="attendance_pct")


def scoring_stage(spark, data_dir):
    """The quality stage: score the raw table and save the scorecard bundle; returns the scorecard."""
    out = job_dir(spark, "quality_stage", data_dir)
    card = stages.quality_stage(students(spark, data_dir), QUALITY, ROW_REF, out)
    return card.select("dimension", "score_pct", "description")


# ---- gates and ingestion ---------------------------------------------------

def range_gate(spark, data_dir):
    """Split rows by the range rules: accepted rows and rejected rows with the rules they break."""
    df = students(spark, data_dir)
    out = job_dir(spark, "split_by_range_rules", data_dir)
    labels = [F.when(quality._breaks(df, r), F.lit(f"{r.column}: {r.text}")) for r in RULES]
    failed = F.array_compact(F.array(*labels))
    tagged = df.withColumn("failed_rules", failed)
    tagged.where(F.size("failed_rules") == 0).drop("failed_rules").write.mode("overwrite").parquet(f"{out}/accepted")
    tagged.where(F.size("failed_rules") > 0).write.mode("overwrite").parquet(f"{out}/rejected")
    acc = spark.read.parquet(f"{out}/accepted").select(
        *ROW_REF, F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("failed_rules"))
    rej = spark.read.parquet(f"{out}/rejected").select(*ROW_REF, F.lit(False).alias("accepted"), "failed_rules")
    return acc.unionByName(rej)


TERM_PATTERN = r"\A[0-9]{4}-T[0-9]\z"


def ingest_records(spark, data_dir):
    """Read the delivered student files with the declared schema, quarantine bad rows, write the raw table."""
    out = job_dir(spark, "ingest_student_records", data_dir, track_changes=False)
    checks = {
        "student_id is null": F.col("student_id").isNotNull(),
        "term is null or malformed": F.col("term").rlike(TERM_PATTERN),
        "recorded_at is null": F.col("recorded_at").isNotNull(),
        "received_at is null": F.col("received_at").isNotNull(),
    }
    good, _bad = ingest(spark, f"{data_dir}/student_records.parquet", STUDENT_SCHEMA, checks,
                        f"{out}/raw", f"{out}/quarantine")
    return good


def latest_per_student_term(spark, data_dir):
    """Add the student rows to those delivered before and return the latest per student and term."""
    out = job_dir(spark, "latest_record_per_key", data_dir, track_changes=False)
    delivery = input_digest(spark, f"{data_dir}/student_records.parquet")
    save_delivery(nans_to_nulls(students(spark, data_dir)), out, delivery)
    return read_latest(spark, out, STUDENT_SCHEMA, KEY, LATEST_ORDER)


# ---- test-data operators ---------------------------------------------------

def drawn_labels(spark, data_dir):
    """A label drawn per row key from a fixed pool, repeatable for the same seed."""
    df = students(spark, data_dir)
    return synthetic.draw_category(df.select(*ROW_REF), ROW_REF, "drawn", DRAW_POOL, SEED)


def planted_gaps(spark, data_dir):
    """Six random cells blanked on disjoint rows (three per column), for testing gap filling."""
    return synthetic.inject_nulls(students(spark, data_dir), {"marks_math": 3, "attendance_pct": 3}, SEED)


def planted_bad_values(spark, data_dir):
    """Impossible values planted in selected rows, for testing validity checks."""
    df = students(spark, data_dir)
    df = synthetic.inject_values(df, F.col("student_id") % 997 == 6, "marks_science", -10.0)
    return synthetic.inject_values(df, F.col("student_id") % 997 == 3, "attendance_pct", 141.0)


def planted_copies(spark, data_dir):
    """Exact copies of selected rows appended, for testing duplicate checks."""
    df = students(spark, data_dir)
    return synthetic.inject_duplicates(df, (F.col("student_id") % 500).isin(8, 24))


# ---- approximate figures and model-based flags ------------------------------

def quick_profile(spark, data_dir):
    """Profile with sketch-based distinct counts (exact below a few thousand)."""
    from qualitas.operators.approx import approx_profile
    return approx_profile(students(spark, data_dir))


def sketch_quartiles(spark, data_dir):
    """Quartiles of the three measures from a sketch, within a 1% rank error."""
    from qualitas.operators.approx import approx_quartiles
    return approx_quartiles(students(spark, data_dir), MEASURES)


def sketch_uniqueness(spark, data_dir):
    """Uniqueness score from a sketch estimate of distinct rows, within 1%."""
    from qualitas.operators.approx import approx_uniqueness
    return approx_uniqueness(students(spark, data_dir))


def cluster_outliers(spark, data_dir):
    """Rows whose measures sit far from every k-means centre."""
    from qualitas.operators.outliers import kmeans_outliers
    return kmeans_outliers(students(spark, data_dir), MEASURES, ROW_REF)


def density_outliers(spark, data_dir):
    """Rows whose measures sit in a sparsely populated region (grid neighbourhood count)."""
    from qualitas.operators.outliers import grid_density_outliers
    return grid_density_outliers(students(spark, data_dir), MEASURES, ROW_REF)


def isolation_scores(spark, data_dir):
    """Rows whose measures random splits isolate quickly (isolation forest scores)."""
    from qualitas.operators.outliers import isolation_forest_outliers
    return isolation_forest_outliers(students(spark, data_dir), MEASURES, ROW_REF)


def school_city_mismatches(spark, data_dir):
    """Student rows whose canonical city differs from the city of their (known) school.

    A cross-table consistency check: the pupil's city is canonicalised with
    the vocabulary and compared with the school master table's city.  Rows
    without a city or with an unknown school are not compared.
    """
    df = students(spark, data_dir).where(F.col("city").isNotNull() & F.col("school_id").isNotNull())
    mapping = cut_lineage(cleaning.spelling_map(df, "city", vocabulary(spark, data_dir))
                          .select("raw", "canonical"))
    known = schools(spark, data_dir).select("school_id", F.col("city").alias("school_city"))
    rows = (df.join(mapping, df["city"] == mapping["raw"])
            .join(known, "school_id")
            .where(F.col("canonical") != F.col("school_city")))
    return rows.select("student_id", "term", "school_id", "city", F.col("canonical").alias("canonical_city"),
                       "school_city")


def knn_fill_breakdown(spark, data_dir):
    """Per measure: gaps and whether their k-NN fills rest on five donors, fewer, or the column mean."""
    return knn.knn_fill_sources(students(spark, data_dir), ["marks_science", "attendance_pct", "marks_math"],
                                k=5, tiebreak="student_id")


def score_drift_days(spark, data_dir, margin: float = 2.0, lookback_days: int = 30):
    """Arrival days whose completeness or validity drops below the recent median by more than ``margin``.

    The baseline of a day is the median score of the arrival days in the
    ``lookback_days`` before it (the day itself excluded); days without
    history get no baseline and no alert.  It works on the daily scorecard,
    one row per calendar day, so it stays small at any table size.
    """
    daily = scorecard_per_arrival_day(spark, data_dir)
    day = F.unix_date("arrival_date")
    # Each day's scores are dealt to the days that count it as history:
    # ``lookback_days`` rows per day, then a grouped median per day.
    history = daily.select(
        F.explode(F.sequence(day + 1, day + lookback_days)).alias("_target"),
        F.col("completeness_pct").alias("_c"), F.col("validity_pct").alias("_v"))
    baseline = history.groupBy("_target").agg(F.median("_c").alias("completeness_baseline"),
                                              F.median("_v").alias("validity_baseline"))
    with_base = daily.join(baseline, day == F.col("_target"), "left").select(
        "arrival_date", "rows", "completeness_pct", "validity_pct", "completeness_baseline", "validity_baseline")
    drop_c = F.col("completeness_pct") < F.col("completeness_baseline") - F.lit(margin)
    drop_v = F.col("validity_pct") < F.col("validity_baseline") - F.lit(margin)
    return (with_base.where(F.coalesce(drop_c, F.lit(False)) | F.coalesce(drop_v, F.lit(False)))
            .select("arrival_date", "rows", "completeness_pct", "completeness_baseline", "validity_pct",
                    "validity_baseline", F.coalesce(drop_c, F.lit(False)).alias("completeness_drop"),
                    F.coalesce(drop_v, F.lit(False)).alias("validity_drop")))


def school_term_completeness(spark, data_dir):
    """Per school and term: rows, completeness, and the change since the school's previous term.

    Rows are first reduced to one aggregate row per (school, term); the
    previous-term lookup is a window over those few rows per school.
    """
    df = students(spark, data_dir)
    present = [(1 - F.try_divide(F.count_if(is_missing(df, c)), F.count(F.lit(1)))) * 100 for c in df.columns]
    per_term = df.groupBy("school_id", "term").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        r1(sum(present[1:], present[0]) / len(present)).cast("double").alias("completeness_pct"))
    w = Window.partitionBy("school_id").orderBy("term")
    return per_term.select(
        "school_id", "term", "rows", "completeness_pct",
        F.lag("term").over(w).alias("previous_term"),
        r1(F.col("completeness_pct") - F.lag("completeness_pct").over(w)).cast("double").alias("change"))


def school_rule_breakers(spark, data_dir):
    """Per range rule, schools ranked by the share of their checked values that break it.

    Counts come from one grouped aggregate per school; the ranking window
    runs over one row per school and rule, a table bounded by the number of
    schools.
    """
    df = students(spark, data_dir)
    per = quality.validity_by_group(df, RULES, {"school_id": F.col("school_id")})
    share = r1(F.try_divide(F.col("invalid"), F.col("checked")) * 100)
    w = Window.partitionBy("column").orderBy(F.col("invalid_pct").desc_nulls_last(), F.col("school_id").asc_nulls_last())
    return (per.select("column", "school_id", "checked", "invalid",
                       F.coalesce(share, F.lit(0.0)).cast("double").alias("invalid_pct"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def late_arrivals(spark, data_dir, late_days: int = 20):
    """Per school and term: rows, rows that reached us more than ``late_days`` after being recorded, worst delay.

    Delays are measured in days between recorded_at and received_at; one
    grouped aggregate, pre-combined per task.
    """
    df = students(spark, data_dir)
    delay = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) / F.lit(86_400_000_000.0)
    return df.groupBy("school_id", "term").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(delay > F.lit(float(late_days))).cast("long").alias("late_rows"),
        F.max(delay).cast("double").alias("max_delay_days"))


def note_quality(spark, data_dir, long_chars: int = 2000):
    """Per school: rows, and teacher notes that are missing, empty, blank, or pasted texts over ``long_chars``.

    Blank means only white space (any Unicode white space); lengths are in
    characters.  One grouped aggregate, pre-combined per task.
    """
    from qualitas.functions.expressions import strip
    df = students(spark, data_dir)
    note = F.col("teacher_notes")
    return df.groupBy("school_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(note.isNull()).cast("long").alias("missing_notes"),
        F.count_if(note == "").cast("long").alias("empty_notes"),
        F.count_if((note != "") & (strip(note) == "")).cast("long").alias("blank_notes"),
        F.count_if(F.length(note) > long_chars).cast("long").alias("long_notes"),
        F.max(F.length(note)).cast("long").alias("max_note_chars"))


def repeated_notes(spark, data_dir, min_pupils: int = 3):
    """Per school: non-blank teacher notes written word for word for at least ``min_pupils`` different pupils.

    Template text pasted into many rows shows up here.  Notes are compared
    exactly; the count of distinct pupils per (school, note) is a grouped
    distinct count, pre-combined per task, so one note repeated across a
    third of the table is cheap.
    """
    from qualitas.functions.expressions import strip
    df = students(spark, data_dir).where(F.col("teacher_notes").isNotNull() & (strip("teacher_notes") != ""))
    return (df.groupBy("school_id", "teacher_notes")
            .agg(F.count_distinct("student_id").cast("long").alias("pupils"),
                 F.count(F.lit(1)).cast("long").alias("rows"))
            .where(F.col("pupils") >= min_pupils))
