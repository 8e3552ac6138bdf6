"""URL canonicalization: extract the host and path."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _part(url: Column, group: int) -> Column:
    return coalesce(
        regexp_extract(url.cast("string"), _HOST_AND_PATH_PATTERN, group), lit("")
    )


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty without ``://``."""
    return _part(url, 2)
