"""Column expressions for strings, numbers and timestamps from the source systems.

All use only built-in Spark functions. They accept a Column or column name, return null for
unparseable input, and are independent of the session time zone and ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value
