"""The kinds of rule that a check can declare. Each knows its failing rows and how they are scored."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.text import is_blank
from lorehouse.quality import findings

Tables = Callable[[str], DataFrame]

# Every rule class by the `kind` that it declares, for checks that are read from JSON.
RULE_TYPES: dict[str, type[Rule]] = {}


class Rule(ABC):
    """A property that a table should have. `tables` looks up any other table that a rule names."""

    kind: ClassVar[str]

    def __init_subclass__(cls, kind: str | None = None) -> None:
        if kind:
            cls.kind = kind
            RULE_TYPES[kind] = cls

    @abstractmethod
    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        """What is wrong with the rows; empty if they meet the rule."""

    def other_tables(self) -> list[str]:
        """The tables that the rule reads besides the one that it is applied to."""
        return []

    def score(self) -> Column:
        """The aggregate over the failures that is reported as their number."""
        return F.count("*")


class RowRule(Rule):
    """A rule that each row meets or breaks on its own. A row for which it is null passes."""

    column: str | None

    @abstractmethod
    def broken(self) -> Column:
        """True for a row that fails."""

    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        return rows.filter(self.broken())


@dataclass(frozen=True)
class NotNull(RowRule, kind="not_null"):
    """The column is filled."""

    column: str

    def broken(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class NotEmpty(RowRule, kind="not_empty"):
    """The text is not empty and, with `trim`, not only spaces."""

    column: str
    trim: bool = True

    def broken(self) -> Column:
        return is_blank(self.column) if self.trim else F.col(self.column) == ""


@dataclass(frozen=True)
class AcceptedValues(RowRule, kind="accepted_values"):
    """The column holds only the given values."""

    column: str
    values: Sequence[Any]

    def broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class ForbiddenValues(RowRule, kind="not_accepted_values"):
    """The column holds none of the given values."""

    column: str
    values: Sequence[Any]

    def broken(self) -> Column:
        return F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class InRange(RowRule, kind="accepted_range"):
    """The value lies within the bounds that are given."""

    column: str
    lowest: Any = None
    highest: Any = None
    inclusive: bool = True

    def broken(self) -> Column:
        value = F.col(self.column)
        if self.inclusive:
            return (value < F.lit(self.lowest)) | (value > F.lit(self.highest))
        return (value <= F.lit(self.lowest)) | (value >= F.lit(self.highest))


@dataclass(frozen=True)
class Holds(RowRule, kind="expression"):
    """A SQL condition that must not be false. `column` is the one to show for a failing row."""

    condition: str
    column: str | None = None

    def broken(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class IsEmpty(RowRule, kind="is_empty"):
    """For tables of findings, where every row is a failure."""

    column: str | None = None

    def broken(self) -> Column:
        return F.lit(True)


@dataclass(frozen=True)
class GroupRule(Rule):
    """A rule about one aggregate of a column, over the whole table or per group."""

    column: str
    by: Sequence[str] = ()

    @abstractmethod
    def observed(self) -> Column:
        """The aggregate that the rule looks at."""

    @abstractmethod
    def broken(self, observed: Column) -> Column:
        """True for a group that fails."""

    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        return (
            rows.groupBy(*self.by)
            .agg(self.observed().alias("observed"))
            .filter(self.broken(F.col("observed")))
        )


class AtLeastOne(GroupRule, kind="at_least_one"):
    """Each group has a value in the column."""

    def observed(self) -> Column:
        return F.count(self.column)

    def broken(self, observed: Column) -> Column:
        return observed == 0


class NotConstant(GroupRule, kind="not_constant"):
    """No group has exactly one distinct value in the column."""

    def observed(self) -> Column:
        """The number of distinct values, capped at 2; the extremes tell without a distinct count."""
        lowest = F.min(self.column)
        highest = F.max(self.column)
        return F.when(lowest == highest, 1).when(lowest < highest, 2).otherwise(0)

    def broken(self, observed: Column) -> Column:
        return observed == 1


@dataclass(frozen=True)
class FilledShare(GroupRule, kind="not_null_proportion"):
    """The share of a group's rows that have a value lies within the bounds."""

    at_least: float = 0.0
    at_most: float = 1.0

    def observed(self) -> Column:
        return F.try_divide(F.count(self.column), F.count("*"))

    def broken(self, observed: Column) -> Column:
        return ~observed.between(self.at_least, self.at_most)


@dataclass(frozen=True)
class Unique(Rule, kind="unique"):
    """No two rows agree in all of the columns. Each repeated value is one failure."""

    columns: Sequence[str]

    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        return findings.repeated_values(rows, *self.columns)


@dataclass(frozen=True)
class Relationship(Rule, kind="relationships"):
    """Every value is found among the rows of the parent table that meet `parent_where`."""

    column: str
    parent: str
    parent_column: str
    parent_where: str = "true"

    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        return findings.orphans(
            rows,
            self.column,
            tables(self.parent).filter(self.parent_where),
            self.parent_column,
        )

    def other_tables(self) -> list[str]:
        return [self.parent]


class Comparison(Rule):
    """A rule that compares a table with an `other` one."""

    other: str

    def other_tables(self) -> list[str]:
        return [self.other]


@dataclass(frozen=True)
class EqualRowCount(Comparison, kind="equal_row_count"):
    """Both tables have equally many rows, in all or per group. The score sums the differences."""

    other: str
    by: Sequence[str] = ()
    measure: ClassVar[str] = "diff_count"

    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        return findings.row_count_comparison(rows, tables(self.other), self.by).filter(
            F.col(self.measure) > 0
        )

    def score(self) -> Column:
        return F.coalesce(F.sum(self.measure), F.lit(0))


class FewerRowsThan(EqualRowCount, kind="fewer_rows_than"):
    """The table has fewer rows than the other, in all or per group."""

    measure = "row_count_delta"


@dataclass(frozen=True)
class SameCardinality(Comparison, kind="cardinality_equality"):
    """Each value occurs in both tables equally often."""

    column: str
    other: str
    other_column: str

    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        other = tables(self.other).select(F.col(self.other_column).alias(self.column))
        return findings.row_count_comparison(rows, other, [self.column]).filter(
            ~F.col("same_cardinality")
        )


@dataclass(frozen=True)
class SameRows(Comparison, kind="equality"):
    """Both tables hold the same distinct rows, with fractions compared to `places`."""

    other: str
    columns: Sequence[str] = ()
    exclude: Sequence[str] = ()
    places: int | None = None

    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        return findings.table_differences(
            rows, tables(self.other), self.columns, self.exclude, self.places
        )

    def score(self) -> Column:
        """The differing rows, plus the surplus of one side's over the other's."""
        return F.count("*") + F.abs(
            2 * F.count_if(F.col("which_diff") == "a_minus_b") - F.count("*")
        )


@dataclass(frozen=True)
class ExclusiveRanges(Rule, kind="exclusive_ranges"):
    """The ranges of a group do not overlap; `gaps` between them are allowed, not allowed or required."""

    lower: str
    upper: str
    by: Sequence[str] = ()
    gaps: str = "allowed"
    allow_zero_length: bool = False

    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        return findings.range_conflicts(
            rows, self.lower, self.upper, self.by, self.gaps, self.allow_zero_length
        )


@dataclass(frozen=True)
class Sequential(Rule, kind="sequential_values"):
    """The values of a group rise by exactly `step`, which with a `unit` is a step in time."""

    column: str
    by: Sequence[str] = ()
    step: int = 1
    unit: str | None = None

    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        return findings.sequence_breaks(
            rows, self.column, self.by, self.step, self.unit
        )


@dataclass(frozen=True)
class Recent(Rule, kind="recency"):
    """The newest value is at most `age` units older than `as_of`, an ISO time that defaults to now."""

    column: str
    age: int
    unit: str
    by: Sequence[str] = ()
    whole_days: bool = False
    as_of: str | None = None

    def failures(self, rows: DataFrame, tables: Tables) -> DataFrame:
        as_of = datetime.fromisoformat(self.as_of) if self.as_of else datetime.now(UTC)
        return findings.stale_groups(
            rows, self.column, as_of, self.age, self.unit, self.by, self.whole_days
        )
