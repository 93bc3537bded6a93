"""Text comparison and standardization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, rtrim, translate, when

from starwright.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    first_matching_value,
)
from starwright.model import rules
from starwright.model.rules import SpellingRule


def text_key(column: ColumnOrName) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces.

    Accents and leading spaces remain significant.
    """
    return lower(rtrim(column))


def filled_key(column: ColumnOrName) -> Column:
    """Like ``text_key``, but return null for blank text so that it never matches."""
    return when(rtrim(column) != "", text_key(column))


def text_equals(column: ColumnOrName, label: str) -> Column:
    """Check whether the normalized text equals ``label``. Null-safe: null text returns false."""
    return text_key(column).eqNullSafe(label.lower())


def map_lookup(
    column: ColumnOrName, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up the normalized text in a small mapping, returning ``default`` for unmapped or null text."""
    key = text_key(column)
    return first_matching_value(
        ((key == label.lower(), value) for label, value in mapping.items()), default
    )


def standardize(column: ColumnOrName, spelling_rules: Sequence[SpellingRule]) -> Column:
    """Return the standard spelling from the first matching rule, or the original text if none match."""
    key = text_key(column)

    def matches(rule: SpellingRule) -> Column:
        return any_of(
            [*map(key.contains, rule.contains), *(key == text for text in rule.equals)]
        )

    return first_matching_value(
        ((matches(rule), rule.standard) for rule in spelling_rules), as_column(column)
    )


def standard_category(column: ColumnOrName) -> Column:
    """Standardize the spelling of a product category. Unmatched values are unchanged."""
    return standardize(column, rules.CATEGORY_SPELLING_RULES)


def standard_city(column: ColumnOrName) -> Column:
    """Standardize the spelling of a city. Unmatched values are unchanged."""
    return standardize(column, rules.CITY_SPELLING_RULES)


def normalize_email(column: ColumnOrName) -> Column:
    """Lowercase an email address without trimming or validating it."""
    return lower(column)


def normalize_phone(column: ColumnOrName) -> Column:
    """Strip formatting punctuation. All other characters, including plus signs and letters, are preserved."""
    return translate(column, rules.PHONE_PUNCTUATION, "")


def assign_region(city: ColumnOrName) -> Column:
    """Map a city to its region. Apply ``standard_city`` first to handle misspellings."""
    return map_lookup(city, rules.REGIONS, rules.OTHER_REGION)


def add_prefix(prefix: str, column: ColumnOrName) -> Column:
    """Cast the value to string and prepend ``prefix``. Nulls are preserved."""
    return concat(lit(prefix), as_column(column).cast("string"))
