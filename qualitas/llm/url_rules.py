"""URL allow and block lists as one bit-parallel automaton over all glob rules.

Every glob is a chain of states, one bit each, packed side by side into
64-bit words.  Reading a byte moves all chains of a URL at once with a shift
and a mask (Shift-And); a ``*`` is a state that may also keep its bit.  The
URLs of an Arrow batch advance together, so the work per byte does not depend
on the number of rules beyond the number of words they fill.

In a glob, ``*`` stands for any run of bytes without ``/``, ``**`` for any
run at all and ``?`` for one byte other than ``/``; a glob covers the whole
URL.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.llm.words import text_bytes

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """``site`` is a host and the start of a path, such as ``example.com/en/``; subdomains are included."""

    site: str
    verdict: str

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.site}**", f"*.{self.site}**"


SITE_RULES = (
    SiteRule("com/", ALLOW),
    SiteRule("example.com/en/", BLOCK),
    SiteRule("www.example.com/en/", ALLOW),
    SiteRule("net/es/", BLOCK),
    SiteRule("net/fr/", BLOCK),
)


class GlobAutomaton:
    """The masks of a list of globs."""

    def __init__(self, globs: list[str]):
        chains = [self._states(g) for g in globs]
        sizes = [len(c) for c in chains]
        self.words = max(1, -(-sum(sizes) // 64))
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.first = np.zeros(self.words, np.uint64)
        self.last: list[tuple[int, np.uint64]] = []
        at = 0
        for chain in chains:
            self.first[at // 64] |= np.uint64(1 << at % 64)
            for moves, keeps in chain:
                bit = np.uint64(1 << at % 64)
                self.step[moves, at // 64] |= bit
                self.stay[keeps, at // 64] |= bit
                at += 1
            self.last.append(((at - 1) // 64, np.uint64(1 << (at - 1) % 64)))

    @staticmethod
    def _states(glob: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per state, the bytes that lead on and those that keep it."""
        every, inner = np.ones(256, bool), np.arange(256) != ord("/")
        nothing = np.zeros(256, bool)
        states, keeps, data, i = [], nothing, glob.encode(), 0
        while i < len(data):
            if data[i:i + 1] == b"*":
                far = data[i:i + 2] == b"**"
                keeps = keeps | (every if far else inner)
                i += 1 + far
                continue
            states.append((inner if data[i:i + 1] == b"?" else np.arange(256) == data[i], keeps))
            keeps, i = nothing, i + 1
        return [*states, (nothing, keeps)]

    def matches(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Whether each text (row) matches each glob (column)."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self.first, (len(lengths), 1))
        starts, falling = offsets[:-1][order], -lengths[order]
        for j in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(falling, -j, "left"))
            c, now = data[starts[:n] + j], state[:n]
            moved = now & self.step[c]
            carry = moved[:, :-1] >> np.uint64(63)
            moved = moved << np.uint64(1)
            moved[:, 1:] |= carry
            state[:n] = moved | (now & self.stay[c])
        out = np.zeros((len(lengths), len(self.last)), bool)
        out[order] = np.stack([(state[:, w] & bit) != 0 for w, bit in self.last], 1)
        return out


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: tuple[SiteRule, ...]):
    """A function of a canonical URL (host and path) giving the number of the longest rule that fits, or null.

    Of rules equally long, the one with the longer host wins.
    """
    best = sorted(range(len(rules)), key=lambda i: (-len(rules[i].site), -rules[i].site.find("/")))
    automaton = GlobAutomaton([g for i in best for g in rules[i].globs])
    number = np.array(best, np.int32)

    @F.arrow_udf("int")
    def rule_number(urls: pa.Array) -> pa.Array:
        fits = automaton.matches(*text_bytes(urls)).reshape(len(urls), len(best), 2).any(2)
        return pa.array(number[fits.argmax(1)], mask=~fits.any(1))

    return rule_number


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES, url: str = "url",
               otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides (null if none) and the ``verdict``.

    A null URL, or one without ``://``, has an empty host and path and gets
    the verdict ``otherwise``, as does every URL that no rule fits.  Columns
    of ``pages`` with one of these names are replaced.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    names = F.array(*[F.lit(r.site) for r in rules])
    verdicts = F.array(*[F.lit(r.verdict) for r in rules])
    kept = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"} or c == url]
    split = pages.select(*[F.col(f"`{c}`") for c in kept], host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    number = longest_rule(rules)(F.concat("host", "path"))
    return (split.withColumn("rule", number)
            .withColumn("verdict", F.coalesce(F.get(verdicts, F.col("rule")), F.lit(otherwise)))
            .withColumn("rule", F.get(names, F.col("rule"))))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Every crawled page with its host, path, deciding rule and verdict."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
