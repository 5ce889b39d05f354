"""Rule-based classification. The first matching rule applies, and comparisons with null never match.

Rules are plain Python values, so they can be defined before a SparkSession exists and overridden by callers.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.values import as_column

_COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
}

Band = tuple[str, float, Any]


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, result) pairs."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def contains_any(text: Column | str, *keywords: str) -> Column:
    """Return whether the text contains any keyword as a literal substring, or null for null text."""
    return reduce(
        operator.or_, [F.contains(text, F.lit(keyword)) for keyword in keywords]
    )


def classify_by_band(
    value: Column | str, bands: Sequence[Band], default: Any = None
) -> Column:
    """Classify a number using threshold bands such as `(">", 200, "Tall")`."""
    value = as_column(value)
    return first_match(
        [(_COMPARISONS[op](value, threshold), label) for op, threshold, label in bands],
        default,
    )


def classify_by_value(
    value: Column | str,
    values_by_label: Mapping[Any, Sequence[Any]],
    default: Any = None,
) -> Column:
    """Return the first label whose list contains the value, or `default`."""
    value = as_column(value)
    return first_match(
        [(value.isin(*members), label) for label, members in values_by_label.items()],
        default,
    )


def translate(
    value: Column | str, labels: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map a value to its label, falling back to `default`."""
    value = as_column(value)
    return first_match(
        [(value == key, label) for key, label in labels.items()], default
    )


def classify_by_keyword(
    text: Column | str,
    keywords_by_label: Mapping[Any, Sequence[str]],
    default: Any = None,
) -> Column:
    """Return the first label with a keyword that occurs in the text, or `default`."""
    return first_match(
        [
            (contains_any(text, *keywords), label)
            for label, keywords in keywords_by_label.items()
        ],
        default,
    )


@dataclass(frozen=True)
class OneOf:
    """Case-insensitive predicate that checks whether a column equals any of `values`."""

    column: str
    values: Sequence[str]

    def holds(self) -> Column:
        return F.lower(F.col(self.column).cast("string")).isin(
            [value.lower() for value in self.values]
        )


@dataclass(frozen=True)
class Contains:
    """Case-insensitive predicate that checks whether a column contains any of `words`."""

    column: str
    words: Sequence[str]

    def holds(self) -> Column:
        return contains_any(
            F.lower(self.column), *[word.lower() for word in self.words]
        )


@dataclass(frozen=True)
class Compare:
    """Predicate that compares a column with `bound` using the operator in `sign`."""

    column: str
    sign: str
    bound: float

    def holds(self) -> Column:
        return _COMPARISONS[self.sign](F.col(self.column), self.bound)


@dataclass(frozen=True)
class RuleList:
    """Ordered multi-column rules. Each rule is a label followed by predicates that must all be true."""

    rules: Sequence[tuple]
    default: Any = None

    def classify(self) -> Column:
        """Return the label of the first matching rule, or the default."""
        cases = [
            (
                reduce(operator.and_, [predicate.holds() for predicate in predicates]),
                label,
            )
            for label, *predicates in self.rules
        ]
        return first_match(cases, self.default)
