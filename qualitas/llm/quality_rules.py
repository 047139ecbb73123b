"""Document quality rules kept as a ledger of failure bits, so that policies can change without another scan.

``measure`` computes each measurement of a text once, ``ledger`` turns them
into one bit per failed rule, ``judge`` applies a policy (a named set of
rules that reject) to the bits, and ``ablation`` tells from grouped bits what
each rule of a policy adds.  Everything is a Spark expression; nothing is
shuffled but the grouped bits.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.llm.columns import let, unused_name

WINDOW = 8
_SPACES = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A test that a document fails when ``condition`` (SQL over the measurements) is true."""

    name: str
    condition: str


@dataclass(frozen=True)
class Policy:
    """A version of the filter: a document is rejected when it fails any of these rules."""

    version: str
    rules: tuple[str, ...]


# The position of a rule is its bit in stored ledgers: append new rules, never reorder them.
RULES = (
    Rule("too_short", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols_for_words", "10 * n_symbols > n_words"),
    Rule("shouting", "10 * n_upper > 6 * n_letters"),
    Rule("repeated_lines", "10 * n_dup_lines > 6 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("few_letters", "2 * n_letters < word_chars"),
)
BASE = Policy("base", ("too_short", "repeated_passages"))
STRICT = Policy("2", tuple(r.name for r in RULES))


def _repeat_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that occurs at least twice."""
    def covered(hashes: Column) -> Column:
        at = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def marked(s: Column) -> Column:
            same = F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: a["h"] == b["h"])
            hit = F.filter(
                F.zip_with(s, F.zip_with(same, F.concat(F.array(F.lit(False)), same), lambda n, p:
                                         F.coalesce(n, F.lit(False)) | F.coalesce(p, F.lit(False))),
                           lambda a, twice: F.when(twice, a["i"])), lambda i: i.isNotNull())
            return let(F.array_sort(hit), lambda p: F.aggregate(
                F.zip_with(p, F.slice(p, 2, F.size(p)),
                           lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
                F.lit(0), lambda total, n: total + n))
        return let(at, marked)

    def pairs(hashes: Column, apart: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, apart + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    # Hashes of runs of 2, 4 and 8 words; the last seven have no full run.
    runs = pairs(pairs(pairs(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    whole = F.when(F.size(words) > WINDOW, F.slice(runs, 1, F.size(words) - (WINDOW - 1)))
    return let(whole, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def _measurements(text: Column) -> Column:
    words = F.array_remove(F.split(text, _SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(words, lambda w: let(lines, lambda ls: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_upper"))))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its key and measurements, each a long and never null.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (with a word), ``n_dup_lines`` (equal to an
    earlier one), ``n_repeat_words`` (in eight-word runs found twice or more,
    the first included), ``n_letters`` and ``n_upper`` (all letters, and
    those in upper case).
    """
    # A generator, so that later filters and projections don't repeat the work.
    return docs.select(F.col(key), F.inline(F.transform(F.array(F.coalesce(F.col(text), F.lit(""))), _measurements)))


def ledger(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed_rules``: bit ``i`` is set when the row fails rule ``i`` (63 rules at most)."""
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.condition), F.lit(1 << i)).otherwise(0).cast("long"))
    return measured.withColumn("failed_rules", bits)


def policy_mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules a policy uses."""
    place = {r.name: i for i, r in enumerate(rules)}
    return sum(1 << place[name] for name in set(policy.rules))


def fails(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row is rejected under a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) != 0


def ablation(rows: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those it alone rejects.

    ``only`` is what the filter would let through if the rule were removed.
    The ledger is first grouped by its bits, so a single small row per
    combination of failures leaves each task.
    """
    mask = F.lit(policy_mask(policy, rules)).cast("long")
    grouped = rows.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).count()
    names = [(1 << i, r.name) for i, r in enumerate(rules) if r.name in policy.rules]
    each = F.explode(F.array(*[F.struct(F.lit(b).cast("long").alias("bit"), F.lit(n).alias("rule")) for b, n in names]))
    return (grouped.select("bits", "count", each.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only")))


def passing(docs: DataFrame, policy: Policy = STRICT, text: str = "text") -> DataFrame:
    """The documents a policy accepts, with all their columns and nothing shuffled."""
    row, verdict = unused_name(docs, "row"), unused_name(docs, "verdict")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(row), F.col(text).alias("text"))
    judged = ledger(measure(whole, row, "text")).withColumn(verdict, fails(policy))
    return judged.where(~F.col(verdict)).select(f"{row}.*")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Every document with its measurements, failed rules and whether the strict policy keeps it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return ledger(measure(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE).alias("base_failed"), (~fails(STRICT)).alias("kept"),
        "n_lines", "n_letters", "n_upper", "failed_rules")
