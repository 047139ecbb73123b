"""Column expressions shared by every operator.

Each helper returns a plain ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.  Several of them
exist because the obvious Spark function gives a different answer from the
one a data-quality report needs:

* ``r1`` rounds half to even (``F.round`` rounds half up).
* ``strip`` removes every Unicode white-space character (``F.trim`` only
  removes ASCII spaces).
* ``title_case`` starts a word after any non-cased character, as Python's
  ``str.title`` does (``F.initcap`` only starts words after a space).
* ``cap`` keeps nulls (``F.least(NULL, 100)`` is 100).
* ``excess_kurtosis`` is the bias-corrected sample statistic (``F.kurtosis``
  is the population value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.strip() removes: Unicode white space plus the
# information separators U+001C..U+001F.
_STRIP_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
# A word starts after every character that has no case.
_WORD_BREAK = r"(?<=[^\p{IsUppercase}\p{IsLowercase}\p{Lt}])"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r1(x: str | Column) -> Column:
    """Round to one decimal, ties to even (on the value scaled by ten)."""
    return F.rint(col_of(x) * 10) / 10 + F.lit(0.0)


def r1_mean_of_tenths(values: list[Column]) -> Column:
    """``r1`` of the mean of values that are already rounded to one decimal.

    The values are summed as whole tenths, which is exact, so a mean that
    lies exactly halfway (common with four scores) rounds to even instead
    of going whichever way floating-point summation order pushes it.
    """
    total = F.rint(values[0] * 10)
    for v in values[1:]:
        total = total + F.rint(v * 10)
    return F.rint(total / len(values)) / 10 + F.lit(0.0)


def nan_to_null(x: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(col_of(x), F.lit(None).cast("double"))


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN in a floating-point column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(df: DataFrame, name: str) -> Column:
    return ~is_missing(df, name)


def nans_to_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the floating-point columns (all of them by default)."""
    targets = [f.name for f in df.schema.fields
               if isinstance(f.dataType, FLOAT_TYPES) and (cols is None or f.name in cols)]
    if not targets:
        return df
    return df.withColumns({c: nan_to_null(c).cast(df.schema[c].dataType) for c in targets})


def strip(x: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(col_of(x), _STRIP_PATTERN, "")


def title_case(x: str | Column) -> Column:
    """Upper-case each cased letter that follows a non-cased character, lower-case the rest."""
    pieces = F.split(col_of(x), _WORD_BREAK)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def normalize_text(x: str | Column) -> Column:
    """Strip surrounding white space, then title-case."""
    return title_case(strip(x))


def lookup_form(x: str | Column) -> Column:
    """The key used to look a label up in a vocabulary: stripped and lower-cased."""
    return F.lower(strip(x))


def cap(x: str | Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Clamp to optional bounds; NULL stays NULL."""
    c = col_of(x)
    out = c
    if lower is not None and upper is not None:
        out = F.when(c < lower, F.lit(lower)).when(c > upper, F.lit(upper)).otherwise(c)
    elif lower is not None:
        out = F.when(c < lower, F.lit(lower)).otherwise(c)
    elif upper is not None:
        out = F.when(c > upper, F.lit(upper)).otherwise(c)
    return out


def round_half_even_int(x: str | Column) -> Column:
    """Round to the nearest whole number, halves to even, as a BIGINT."""
    return F.rint(col_of(x)).cast("long")


def excess_kurtosis(x: str | Column) -> Column:
    """Bias-corrected sample excess kurtosis G2 of the non-null values.

    NULL for fewer than four values, 0 when all values are equal.  Build it
    from the population value g2 that ``F.kurtosis`` returns.
    """
    c = col_of(x)
    n = F.count(c).cast("double")
    g2 = F.kurtosis(c)
    corrected = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(F.min(c) == F.max(c), F.lit(0.0))
            .otherwise(corrected))


def signed_label(x: str | Column) -> Column:
    """'+2.4' for a positive change, otherwise '0.0' or '-1.5' (never '-0.0')."""
    c = col_of(x) + F.lit(0.0)
    text = F.format_string("%.1f", c)
    return F.when(c.isNull(), F.lit(None)).when(c > 0, F.concat(F.lit("+"), text)).otherwise(text)


def seeded_hash(seed: int, tag: str, *keys: str | Column) -> Column:
    """A repeatable non-negative 63-bit hash of a seed, a tag and key columns.

    It depends only on the values, never on partitioning or row order.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *[col_of(k) for k in keys]).bitwiseAND(
        F.lit(0x7FFFFFFFFFFFFFFF))


def type_name(dt: T.DataType) -> str:
    """Short SQL-style name of a column type: bigint, int, double, string, timestamp..."""
    return dt.simpleString()
