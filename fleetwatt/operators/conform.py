"""Helpers for handling schema drift by conforming source data to a target schema."""

import re
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, when
from pyspark.sql.types import StructType


@cache
def column_types(columns: str) -> Mapping[str, str]:
    """Parse a DDL string such as ``"day date, km double"`` into an ordered mapping of names to types."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(columns)
    }


def snake_case(header: str) -> str:
    """Convert a header to ASCII snake_case, stripping accents and splitting camelCase: ``F. Inicio DP`` -> ``f_inicio_dp``."""
    ascii_header = (
        unicodedata.normalize("NFD", header).encode("ascii", "ignore").decode()
    )
    return "_".join(
        re.findall(
            "[a-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", ascii_header).lower()
        )
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`snake_case`."""
    return df.toDF(*map(snake_case, df.columns))


def cast_to_schema(df: DataFrame, columns: str) -> DataFrame:
    """Select and cast the declared columns in schema order. A missing column raises an error."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in column_types(columns).items()
        )
    )


def conform_to_schema(
    df: DataFrame, columns: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename source columns, then reorder and cast them to match the target schema.

    Missing columns are added as nulls, extra columns are dropped, and values that fail to cast become null.
    """
    target_to_source = {name: name for name in df.columns}
    target_to_source |= {
        new: old for old, new in (renames or {}).items() if old in target_to_source
    }
    return df.selectExpr(
        *(
            f"try_cast({f'`{target_to_source[name]}`' if name in target_to_source else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in column_types(columns).items()
        )
    )


def filled_columns(df: DataFrame) -> Column:
    """Return an aggregate expression for the sorted names of columns with any value other than null or ``""``."""
    name_exprs = [
        when(
            expr(
                f"bool_or(`{name}` <> '')"
                if data_type == "string"
                else f"count(`{name}`) > 0"
            ),
            name,
        )
        for name, data_type in sorted(df.dtypes)
    ]
    return array_compact(array(*name_exprs))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain only nulls or empty strings."""
    non_empty_cols = df.agg(filled_columns(df)).first()[0]
    return df.drop(*(name for name in df.columns if name not in non_empty_cols))
