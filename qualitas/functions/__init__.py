"""Column expressions: rounding, missing values, text tidying, statistics."""

from qualitas.functions.expressions import (
    cap,
    excess_kurtosis,
    is_missing,
    is_present,
    lookup_form,
    nan_to_null,
    nans_to_nulls,
    normalize_text,
    r1,
    round_half_even_int,
    seeded_hash,
    signed_label,
    strip,
    title_case,
    type_name,
)

__all__ = [
    "cap", "excess_kurtosis", "is_missing", "is_present", "lookup_form", "nan_to_null",
    "nans_to_nulls", "normalize_text", "r1", "round_half_even_int", "seeded_hash",
    "signed_label", "strip", "title_case", "type_name",
]
