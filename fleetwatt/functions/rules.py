"""Data-driven business rules: code mappings, ordered regex patterns and labelled buckets."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from fleetwatt.functions import ColumnLike, as_column

# (regex, label) pairs, highest priority first.
Rules = Sequence[tuple[str, str]]


def _build_case_when(cases: Iterable[tuple[Column, object]], default) -> Column:
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def decode(code: ColumnLike, labels: Mapping, default=None) -> Column:
    """Map codes to labels by exact match. Pass the column itself as ``default`` to keep unmapped codes."""
    code = as_column(code)
    return _build_case_when(
        ((code == key, label) for key, label in labels.items()), default
    )


def yes_no(answer: ColumnLike) -> Column:
    """Map ``SI`` to true, ``NO`` to false and anything else to null."""
    return decode(answer, {"SI": True, "NO": False})


def classify_by_rules(text: ColumnLike, rules: Rules, default=None) -> Column:
    """Return the label of the first rule whose pattern matches anywhere in the text.

    Raises ``ValueError`` if a pattern matches the empty string, usually because of a stray ``|``,
    since it would match every row and shadow all later rules.
    """
    for pattern, label in rules:
        if re.search(pattern, ""):
            raise ValueError(
                f"The pattern {pattern!r} for {label!r} matches empty text"
            )
    text = as_column(text)
    return _build_case_when(
        ((text.rlike(pattern), label) for pattern, label in rules), default
    )


def bucketize(
    value: ColumnLike, upper_bounds: Sequence[tuple[float, str]], top_label: str
) -> Column:
    """Return the label of the first bound greater than the value, otherwise ``top_label``. Nulls are preserved."""
    value = as_column(value)
    return _build_case_when(
        ((value < bound, label) for bound, label in upper_bounds),
        when(value.isNotNull(), top_label),
    )
