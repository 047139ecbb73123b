"""Quality scoring: completeness, validity, uniqueness and consistency.

All four scores of a table (or of every group of a table) come from the rows
grouped by their full value with a count.  Only rows that may have a copy are
shuffled whole for it, pre-aggregated on the map side, so a row copied a
million times costs one row per task.  Every other figure is a sum over that
grouped table, and the consistency figures read only the distinct text values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitas.functions.expressions import (
    is_missing,
    is_present,
    normalize_text,
    r1,
    r1_mean_of_tenths,
)
from qualitas.operators.rules import QualityConfig, RangeRule
from qualitas.session import cut_lineage

# Up to so many hashes are sent to every executor to tell possible copies from other rows.
SHARED_HASHES = 4_000_000

DIMENSIONS = ("Completeness", "Validity", "Uniqueness", "Consistency")
DESCRIPTIONS = {
    "Completeness": "Fraction of non-missing values",
    "Validity": "Values within allowed ranges",
    "Uniqueness": "No unwarranted duplicate rows",
    "Consistency": "Uniform representation of same entity",
}


def _safe_pct(num: Column, den: Column) -> Column:
    return F.try_divide(num, den) * 100


def _breaks(df: DataFrame, rule: RangeRule) -> Column:
    c = F.col(rule.column)
    conds = []
    if rule.lower is not None:
        conds.append(c < F.lit(float(rule.lower)))
    if rule.upper is not None:
        conds.append(c > F.lit(float(rule.upper)))
    broken = reduce(lambda a, b: a | b, conds) if conds else F.lit(False)
    return is_present(df, rule.column) & broken


def _group_key_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(k).alias(f"_r{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r{k}"]) for k in keys]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r{k}" for k in keys])


def split_copies(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that have no copy, and the rows that may have one.

    Equal rows have equal hashes, so a row with a hash of its own is unique
    and needs no comparison.  Only the narrow hashes of all rows are shuffled
    to find this out.  If too many hashes are shared, every row may have a copy.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*[df[c] for c in df.columns]))
    shared = cut_lineage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    if shared.count() > SHARED_HASHES:
        return df.where(F.lit(False)), df
    shared = F.broadcast(shared)
    return tuple(hashed.join(shared, "_hash", how).select(*df.columns) for how in ("left_anti", "left_semi"))


def quality_stats(df: DataFrame, config: QualityConfig,
                  group_by: dict[str, Column] | None = None) -> DataFrame:
    """Raw counts behind the scorecard, one row per group (one row without groups).

    Columns: the group keys, ``rows``, ``distinct_rows``, ``miss_<i>`` per
    column, ``checked_<j>`` / ``invalid_<j>`` per rule, ``distinct_raw`` and
    ``distinct_norm`` of the text column.  Group keys must be functions of
    the row, so grouping never splits a set of equal rows.
    """
    group_by = group_by or {}
    cols = df.columns
    # Internal names keep a group key apart from a column of the same name.
    gnames = [f"_g{i}" for i in range(len(group_by))]
    keyed = df.select(*[e.alias(g) for g, e in zip(gnames, group_by.values())], *cols) if group_by else df
    unique, others = split_copies(keyed)
    counted = unique.withColumn("_n", F.lit(1).cast("long")).unionByName(
        others.groupBy(*gnames, *cols).agg(F.count(F.lit(1)).alias("_n")))
    n = F.col("_n")
    aggs = [F.sum(n).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.sum(F.when(is_missing(df, c), n).otherwise(0)).alias(f"miss_{i}"))
    for j, rule in enumerate(config.rules):
        aggs.append(F.sum(F.when(is_present(df, rule.column), n).otherwise(0)).alias(f"checked_{j}"))
        aggs.append(F.sum(F.when(_breaks(df, rule), n).otherwise(0)).alias(f"invalid_{j}"))
    stats = counted.groupBy(*gnames).agg(*aggs)
    if config.text_column:
        t = config.text_column
        spellings = counted.where(F.col(t).isNotNull()).select(*gnames, t).distinct()
        text_stats = spellings.groupBy(*gnames).agg(
            F.count(F.lit(1)).alias("distinct_raw"),
            F.count_distinct(normalize_text(t)).alias("distinct_norm"))
        stats = _group_key_join(stats, text_stats, gnames)
    return stats.select(*[F.col(g).alias(n) for g, n in zip(gnames, group_by)],
                        *[c for c in stats.columns if c not in gnames])


def score_columns(config: QualityConfig, ncols: int) -> dict[str, Column]:
    """The four rounded scores as expressions over a ``quality_stats`` row."""
    rows = F.col("rows")
    present = [(1 - F.try_divide(F.col(f"miss_{i}"), rows)) * 100 for i in range(ncols)]
    completeness = r1(reduce(lambda a, b: a + b, present) / ncols) if ncols else F.lit(None)
    rule_scores = [rule_score(F.col(f"checked_{j}"), F.col(f"invalid_{j}")) for j in range(len(config.rules))]
    validity = r1_mean_of_tenths(rule_scores) if rule_scores else F.lit(100.0)
    uniqueness = r1((1 - F.try_divide(rows - F.col("distinct_rows"), rows)) * 100)
    if config.text_column:
        consistency = F.when(F.coalesce(F.col("distinct_raw"), F.lit(0)) == 0, F.lit(100.0)).otherwise(
            r1(_safe_pct(F.col("distinct_norm"), F.col("distinct_raw"))))
    else:
        consistency = F.lit(100.0)
    return {
        "completeness_pct": completeness.cast("double"),
        "validity_pct": validity.cast("double"),
        "uniqueness_pct": uniqueness.cast("double"),
        "consistency_pct": consistency.cast("double"),
    }


def rule_score(checked: Column, invalid: Column) -> Column:
    """``r1((1 - invalid / checked) * 100)``, 100.0 when nothing was checked."""
    return F.when(F.coalesce(checked, F.lit(0)) == 0, F.lit(100.0)).otherwise(
        r1((1 - F.try_divide(invalid, checked)) * 100))


def scores_wide(df: DataFrame, config: QualityConfig,
                group_by: dict[str, Column] | None = None) -> DataFrame:
    """One row per group with ``rows`` and the four scores as columns."""
    group_by = group_by or {}
    stats = quality_stats(df, config, group_by)
    scores = score_columns(config, len(df.columns))
    return stats.select(*group_by, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                        *[e.alias(n) for n, e in scores.items()])


def _to_long(wide: DataFrame, keep: list[str], with_description: bool) -> DataFrame:
    fields = []
    for d, name in zip(DIMENSIONS, ("completeness_pct", "validity_pct", "uniqueness_pct", "consistency_pct")):
        parts = [F.lit(d).alias("dimension"), F.col(name).alias("score_pct")]
        if with_description:
            parts.append(F.lit(DESCRIPTIONS[d]).alias("description"))
        fields.append(F.struct(*parts))
    return wide.select(*keep, F.inline(F.array(*fields)))


def scorecard(df: DataFrame, config: QualityConfig, with_description: bool = False) -> DataFrame:
    """Four rows in fixed order: Completeness, Validity, Uniqueness, Consistency."""
    return _to_long(scores_wide(df, config), [], with_description)


def grouped_scorecard(df: DataFrame, config: QualityConfig, group_by: dict[str, Column]) -> DataFrame:
    """The scorecard of every group: group keys, rows, dimension, score_pct."""
    wide = scores_wide(df, config, group_by)
    return _to_long(wide, [*group_by, "rows"], False)


def overall_score(card: DataFrame) -> DataFrame:
    """``r1`` of the sum of the four rounded scores divided by four; NULL if any is NULL."""
    return card.agg(
        F.when(F.count_if(F.col("score_pct").isNull()) > 0, F.lit(None).cast("double"))
        .otherwise(F.rint(F.sum(F.rint(F.col("score_pct") * 10)) / 4) / 10 + F.lit(0.0)).alias("overall_pct"))


def overall_from_wide(wide: DataFrame) -> Column:
    return r1_mean_of_tenths([F.col("completeness_pct"), F.col("validity_pct"), F.col("uniqueness_pct"),
                              F.col("consistency_pct")])


def completeness_by_column(df: DataFrame) -> DataFrame:
    """Per column ``r1((1 - missing / rows) * 100)``; NULL for an empty table."""
    missing = missing_counts(df)
    return missing.select(
        "column",
        r1((1 - F.try_divide(F.col("missing_count"), F.col("rows"))) * 100).cast("double").alias("completeness_pct"))


def missing_counts(df: DataFrame) -> DataFrame:
    """One scan: ``position``, ``column``, ``missing_count`` and the table's ``rows``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                      F.col(f"m{i}").cast("long").alias("missing_count"))
             for i, c in enumerate(df.columns)]
    return wide.select(F.col("rows").cast("long").alias("rows"), F.inline(F.array(*items)))


def completeness_score(df: DataFrame) -> DataFrame:
    """``r1`` of the mean over all columns of the unrounded present share times 100."""
    return missing_counts(df).groupBy("rows").agg(
        F.sum((1 - F.try_divide(F.col("missing_count"), F.col("rows"))) * 100).alias("s"),
        F.count(F.lit(1)).alias("k"),
    ).select(r1(F.col("s") / F.col("k")).cast("double").alias("completeness_pct"))


def validity_detail(df: DataFrame, rules: tuple[RangeRule, ...] | list[RangeRule]) -> DataFrame:
    """Per rule, in rule order: column, rule, checked, invalid, validity_pct."""
    aggs = []
    for j, rule in enumerate(rules):
        aggs.append(F.count_if(is_present(df, rule.column)).alias(f"c{j}"))
        aggs.append(F.count_if(_breaks(df, rule)).alias(f"i{j}"))
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(rule.column).alias("column"), F.lit(rule.text).alias("rule"),
                      F.col(f"c{j}").cast("long").alias("checked"), F.col(f"i{j}").cast("long").alias("invalid"))
             for j, rule in enumerate(rules)]
    return (wide.select(F.inline(F.array(*items)))
            .withColumn("validity_pct", rule_score(F.col("checked"), F.col("invalid")).cast("double")))


def validity_by_group(df: DataFrame, rules, group_by: dict[str, Column]) -> DataFrame:
    """``validity_detail`` for every group of rows."""
    aggs = []
    for j, rule in enumerate(rules):
        aggs.append(F.count_if(is_present(df, rule.column)).alias(f"c{j}"))
        aggs.append(F.count_if(_breaks(df, rule)).alias(f"i{j}"))
    wide = df.groupBy(*[e.alias(n) for n, e in group_by.items()]).agg(*aggs)
    items = [F.struct(F.lit(rule.column).alias("column"), F.col(f"c{j}").cast("long").alias("checked"),
                      F.col(f"i{j}").cast("long").alias("invalid"))
             for j, rule in enumerate(rules)]
    return (wide.select(*group_by, F.inline(F.array(*items)))
            .withColumn("validity_pct", rule_score(F.col("checked"), F.col("invalid")).cast("double")))


def validity_score(df: DataFrame, rules) -> DataFrame:
    """``r1`` of the unweighted mean of the already rounded rule scores."""
    detail = validity_detail(df, rules)
    tenths = F.sum(F.rint(F.col("validity_pct") * 10))
    return detail.agg((F.rint(tenths / F.count(F.lit(1))) / 10 + F.lit(0.0)).cast("double").alias("validity_pct"))


def duplicate_count(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """rows, distinct_rows and the surplus copies, nulls (and NaNs) comparing equal."""
    cols = subset or df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))


def duplicate_key_count(df: DataFrame, key: list[str]) -> DataFrame:
    """rows, distinct_keys and duplicate_keys on the key columns alone."""
    return (duplicate_count(df, key)
            .select("rows", F.col("distinct_rows").alias("distinct_keys"),
                    F.col("duplicates").alias("duplicate_keys")))


def uniqueness_score(df: DataFrame) -> DataFrame:
    """``r1((1 - surplus / rows) * 100)``; NULL for an empty table."""
    return duplicate_count(df).select(
        r1((1 - F.try_divide(F.col("duplicates"), F.col("rows"))) * 100).cast("double").alias("uniqueness_pct"))


def consistency_score(df: DataFrame, column: str) -> DataFrame:
    """Distinct raw and normalised non-null values, their gap and the ratio."""
    raw = df.where(F.col(column).isNotNull()).select(column).distinct()
    return raw.agg(
        F.count(F.lit(1)).alias("distinct_raw"),
        F.count_distinct(normalize_text(column)).alias("distinct_normalised"),
    ).select(
        F.col("distinct_raw").cast("long"),
        F.col("distinct_normalised").cast("long"),
        (F.col("distinct_raw") - F.col("distinct_normalised")).cast("long").alias("inconsistent"),
        F.when(F.col("distinct_raw") == 0, F.lit(100.0))
        .otherwise(r1(_safe_pct(F.col("distinct_normalised"), F.col("distinct_raw")))).cast("double")
        .alias("consistency_pct"),
    )


def consistency_map(df: DataFrame, column: str) -> DataFrame:
    """Each distinct non-null raw value with its normalised form."""
    raw = df.where(F.col(column).isNotNull()).select(F.col(column).alias("raw")).distinct()
    return raw.select("raw", normalize_text("raw").alias("normalised"))


def range_violations(df: DataFrame, rules, key: list[str]) -> DataFrame:
    """One row per input row and broken rule: key, column, value, rule, side.

    The OR of all rules filters rows first, so only offending rows are
    reshaped; missing values break no rule.
    """
    any_broken = reduce(lambda a, b: a | b, [_breaks(df, r) for r in rules])
    items = []
    for rule in rules:
        v = F.col(rule.column).cast("double")
        side = F.when(v < F.lit(rule.lower if rule.lower is not None else float("-inf")), F.lit("below")) \
            .otherwise(F.lit("above"))
        items.append(F.when(_breaks(df, rule), F.struct(
            F.lit(rule.column).alias("column"), v.alias("value"),
            F.lit(rule.text).alias("rule"), side.alias("side"))))
    return (df.where(any_broken)
            .select(*key, F.explode(F.array(*items)).alias("_v"))
            .where(F.col("_v").isNotNull())
            .select(*key, "_v.column", "_v.value", "_v.rule", "_v.side"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every copy of every full row that occurs more than once, with ``copies``.

    The repeated rows are found by an aggregate (pre-combined per task, so
    a hot row is cheap) and joined back on the whole row to the rows that
    may have a copy.
    """
    cols, df = df.columns, split_copies(df)[1]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    cond = [df[c].eqNullSafe(counted[c]) for c in cols]
    return df.join(counted, cond, "inner").select(df["*"], counted["copies"].cast("long"))


def flag_repeats(df: DataFrame, row_id: str | None = None) -> DataFrame:
    """Every row, plus ``is_repeat``: false for exactly one row of each set of equal rows.

    The kept row is the one with the smallest row identity (``row_id``, or
    the file and position of the row for a file scan).  The smallest
    identity per distinct row is a pre-aggregated ``min``, and the rows are
    joined back to it, so a row copied millions of times is split across
    tasks by the adaptive skew join instead of landing in one task.
    """
    from qualitas.operators.synthetic import ROW_ID, with_row_identity
    cols = df.columns
    rid = row_id or ROW_ID
    ided = df if row_id else with_row_identity(df)
    firsts = ided.groupBy(*cols).agg(F.min(rid).alias("_first"))
    firsts = firsts.select(*[F.col(c).alias(f"_k_{c}") for c in cols], "_first")
    cond = reduce(lambda a, b: a & b, [ided[c].eqNullSafe(firsts[f"_k_{c}"]) for c in cols])
    joined = ided.join(firsts, cond)
    return joined.select(*[ided[c] for c in cols], (ided[rid] != F.col("_first")).alias("is_repeat"))
