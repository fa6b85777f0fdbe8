"""Rules, suites and findings.

A rule is a key, a severity and a Boolean column that is true for a violating row; a
NULL result is not a violation.  A rule may need helper columns (a lookup against a
parent sheet, a group statistic); a suite adds the helpers its selected rules need.

Findings come in three shapes:

* long: one row per (row, rule) that fires, via ``inline`` of a compacted array;
* annotated: every row kept, with ``errors`` and ``warnings`` joined in rule order;
* per row: only offending rows, with their keys joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARNING = "warning"
SEPARATOR = " || "

Helper = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Rule:
    """One check of a sheet row."""

    key: str
    severity: str
    condition: Column
    needs: tuple[str, ...] = ()


@dataclass
class Suite:
    """The rules of one sheet and the helper steps they depend on."""

    sheet: str
    rules: list[Rule]
    helpers: dict[str, Helper] = field(default_factory=dict)

    def select(self, keys: Iterable[str] | None) -> list[Rule]:
        if keys is None:
            return list(self.rules)
        wanted = list(keys)
        by_key = {r.key: r for r in self.rules}
        missing = [k for k in wanted if k not in by_key]
        if missing:
            raise KeyError(f"unknown rules for {self.sheet}: {missing}")
        return [by_key[k] for k in wanted]

    def prepare(self, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Add, once each and in declaration order, the helpers the rules need.

        Each helper gets the frame built so far and the sheet's own rows; group
        statistics are computed from the latter, so no helper aggregates the joins of
        the ones before it."""
        needed = {n for r in rules for n in r.needs}
        base = df
        for name, helper in self.helpers.items():
            if name in needed:
                df = helper(df, base)
        return df

    def flags(self, df: DataFrame, keys: Iterable[str] | None = None) -> tuple[DataFrame, list[Rule]]:
        rules = self.select(keys)
        return self.prepare(df, rules), rules

    def branches(self, rules: Sequence[Rule]) -> list[list[Rule]]:
        """The rules in groups: those that need no helper, and one group for each set of
        helpers that no other rule's set contains."""
        groups: dict[frozenset[str], list[Rule]] = {}
        for r in sorted(rules, key=lambda r: -len(r.needs)):
            needs = frozenset(r.needs)
            groups.setdefault(next((g for g in groups if needs and needs <= g), needs), []).append(r)
        return list(groups.values())

    def findings(
        self,
        df: DataFrame,
        keys: Iterable[str] | None = None,
        keep: Sequence[str] = ("submission_id", "file_id", "row_no"),
        severity: bool = True,
    ) -> DataFrame:
        """One output row per row and rule that fires.

        Each group of rules reads the sheet by itself, so a helper's join moves only the
        columns that its own rules compare, not those of the whole sheet."""
        return reduce(DataFrame.unionByName, (findings(self.prepare(df, group), group, keep, severity) for group in self.branches(self.select(keys))))

    def fired(self, df: DataFrame) -> DataFrame:
        """``fired``: the keys of the rules that fire, for each row (file_id, row_no) with any."""
        return self.findings(df, keep=("file_id", "row_no"), severity=False).groupBy("file_id", "row_no").agg(F.collect_set("rule").alias("fired"))


def findings(
    df: DataFrame,
    rules: Sequence[Rule],
    keep: Sequence[str] = ("submission_id", "file_id", "row_no"),
    severity: bool = True,
    rule_column: str = "rule",
) -> DataFrame:
    """One output row per input row and rule that fires, in a single projection."""
    def fields(r: Rule) -> list[Column]:
        out = [F.lit(r.key).alias(rule_column)]
        if severity:
            out.append(F.lit(r.severity).alias("severity"))
        return out

    fired = F.array_compact(
        F.array(*[F.when(r.condition, F.struct(*fields(r))) for r in rules])
    )
    return df.select(*[F.col(c) for c in keep], F.inline(fired))


def joined_keys(rules: Sequence[Rule], severity: str) -> Column:
    """The fired keys of one severity, in rule order, joined by the separator; an
    empty string when none fired."""
    parts = [F.when(r.condition, F.lit(r.key)) for r in rules if r.severity == severity]
    if not parts:
        return F.lit("")
    return F.concat_ws(SEPARATOR, *parts)


def annotate(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """Every row kept, with ``errors`` and ``warnings`` columns added."""
    return df.select(
        *[F.col(c) for c in keep],
        joined_keys(rules, ERROR).alias("errors"),
        joined_keys(rules, WARNING).alias("warnings"),
    )


def any_fired(rules: Sequence[Rule]) -> Column:
    """True when at least one of the rules fires."""
    flags = [F.coalesce(r.condition, F.lit(False)) for r in rules]
    return flags[0] if len(flags) == 1 else F.greatest(*flags)
