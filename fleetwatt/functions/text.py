"""Normalization and extraction functions for free text."""

import re
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    substr,
    substring,
    translate,
    trim,
    upper,
    when,
)

from fleetwatt.functions import ColumnLike, as_column

# Maps each precomposed letter in the Latin Unicode blocks to its base letter without diacritics.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def squish(text: ColumnLike) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into one space, then trim."""
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))


def title_case(text: ColumnLike) -> Column:
    """Convert to title case, treating any non-letter as a word boundary: ``Operador/A``."""
    # initcap only splits on spaces, so insert a temporary space before each word and remove it afterwards.
    padded = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(padded), r" (?=\p{L})", "")


def sentence_case(text: ColumnLike) -> Column:
    """Upper-case the first character and lower-case the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def strip_accents(text: ColumnLike) -> Column:
    """Remove precomposed and combining diacritics from Latin letters: ``ñ`` becomes ``n``."""
    translated = translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(translated, r"(?<=[A-Za-z])[\u0300-\u036f]+", "")


def pascal_case(text: ColumnLike) -> Column:
    """Convert to an ASCII alphanumeric PascalCase identifier: ``NÍQUEL (NI)`` becomes ``NiquelNi``."""
    return regexp_replace(title_case(strip_accents(text)), "[^A-Za-z0-9]", "")


def null_if(value: ColumnLike, *placeholders) -> Column:
    """Replace a source's missing-value placeholders with null."""
    value = as_column(value)
    return when(~value.isin(*placeholders), value)


def digits(text: ColumnLike) -> Column:
    """Remove all non-digit characters. Return null if there are no digits."""
    return null_if(regexp_replace(text, "[^0-9]+", ""), "")


def first_match(text: ColumnLike, pattern: str) -> Column:
    """Extract the first regex match, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def first_digits(text: ColumnLike) -> Column:
    """Extract the first sequence of digits, or null if there is none."""
    return first_match(text, "[0-9]+")


def nth_word(text: ColumnLike, position: int) -> Column:
    """Return the word at the 1-based ``position``, splitting on one or more spaces."""
    return get(regexp_extract_all(text, lit("[^ ]+"), 0), position - 1)


def replace_words(text: ColumnLike, replacements: Mapping[str, str]) -> Column:
    """Replace whole space-separated words without matching substrings of longer words."""
    text = as_column(text)
    for old, new in replacements.items():
        text = regexp_replace(
            text,
            rf"(?<![^ ]){re.escape(old)}(?![^ ])",
            re.sub(r"[\\$]", r"\\\g<0>", new),
        )
    return text
