"""FIFO allocation of supply to demand that scales to skewed keys.

Instead of simulating a queue, cumulative sums map each key's supplies and demands to intervals on a
shared axis. The interval endpoints split that axis into segments, and each segment is assigned to the
next supply and the next demand to end. Both steps are parallel scans, avoiding a supply-demand cross join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.scan import NearestNonNull, OrderedScan, Total

# Spark only guarantees a scale of six when decimal sums reach maximum precision.
_AMOUNT_TYPE = "decimal(24,6)"


def allocate_fifo(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Match each key's n-th unit of demand to its n-th unit of supply, sorted ascending by ``order_by``.

    Positive ``amount_col`` values are supply and negative values are demand; zeros and nulls are ignored.
    Returns the keys, ``supply`` and ``demand`` structs of the non-key columns, and the allocated
    ``quantity``, exact to six decimal places. Surplus supply has a null demand and unmet demand has a null
    supply, so the output never has more rows than the input. A demand may be matched to a later supply.
    Null keys form their own group. Amounts of 1e18 or more cannot be summed exactly and are left unmatched.
    """
    payload = struct(*(f"`{name}`" for name in df.columns if name not in keys))
    amount = col(amount_col)
    side_cols = {
        "supply": when(amount > 0, payload),
        "demand": when(amount < 0, payload),
    }
    nonzero_df = df.filter(amount != 0).withColumns(
        {"_size": F.abs(amount).try_cast(_AMOUNT_TYPE), "_is_supply": amount > 0}
    )
    scan = OrderedScan.over(nonzero_df, [*keys, "_is_supply"], order_by)
    overflow_df = (
        scan.rows()
        .filter("_size IS NULL")
        .withColumns(side_cols | {"quantity": F.abs(amount)})
    )

    endpoints_df = (
        scan.running({"_end": Total("_size")})
        .rows()
        .filter("_size > 0")
        .withColumns(side_cols)
    )
    segment_aggs = {name: NearestNonNull(name, backward=True) for name in side_cols} | {
        "_start": NearestNonNull("_end", exclusive=True)
    }
    segments_df = (
        OrderedScan.over(endpoints_df.select(*keys, *side_cols, "_end"), keys, ["_end"])
        .running(segment_aggs)
        .rows()
    )
    allocated_df = segments_df.withColumn(
        "quantity", expr("double(_end - coalesce(_start, 0))")
    ).filter("quantity > 0")
    return union_by_name(
        part_df.select(*keys, *side_cols, "quantity")
        for part_df in (allocated_df, overflow_df)
    )
