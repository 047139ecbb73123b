"""Plain configuration objects: range rules, cap bounds and quality settings."""

from __future__ import annotations

from dataclasses import dataclass, field


def _fmt(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else repr(float(v))


@dataclass(frozen=True)
class RangeRule:
    """``lower <= value <= upper`` on one numeric column; a bound may be absent."""

    column: str
    lower: float | None = 0.0
    upper: float | None = 100.0

    @property
    def text(self) -> str:
        if self.lower is not None and self.upper is not None:
            return f"{_fmt(self.lower)} <= value <= {_fmt(self.upper)}"
        if self.lower is not None:
            return f"value >= {_fmt(self.lower)}"
        return f"value <= {_fmt(self.upper)}"


@dataclass(frozen=True)
class CapBound:
    """Clamp a column to a floor, a ceiling or both; nulls are kept."""

    column: str
    lower: float | None = None
    upper: float | None = None


@dataclass(frozen=True)
class QualityConfig:
    """What the four-dimension scorecard measures.

    ``rules`` drive validity, ``text_column`` drives consistency.  Completeness
    and uniqueness always cover every column of the table.
    """

    rules: tuple[RangeRule, ...] = field(default_factory=tuple)
    text_column: str | None = None


@dataclass(frozen=True)
class CleaningConfig:
    """The repair steps, in the order they run.

    ``canonical_column`` is looked up in the vocabulary, duplicates are
    dropped, ``caps`` are applied, ``median_columns`` and ``mode_columns`` are
    filled, then ``knn_columns`` are filled from their ``knn_k`` nearest rows
    (tie-broken by ``knn_tiebreak``), and ``round_columns`` become whole numbers.
    """

    canonical_column: str | None = None
    caps: tuple[CapBound, ...] = field(default_factory=tuple)
    median_columns: tuple[str, ...] = field(default_factory=tuple)
    mode_columns: tuple[str, ...] = field(default_factory=tuple)
    knn_columns: tuple[str, ...] = field(default_factory=tuple)
    knn_k: int = 5
    knn_tiebreak: str | None = None
    round_columns: tuple[str, ...] = field(default_factory=tuple)
