"""Distributed four-point rainflow cycle counting (Amzallag et al., 1994) that scales to skewed keys.

When the middle two of four consecutive turning points lie between the outer two, they form a closed
cycle and are removed. This is independent of the surrounding points, so a large group is split into
ordered chunks that are processed in parallel. Only their *residues* (unclosed points) are then merged.
A residue's ranges diverge and then converge, so its length is at most twice the number of distinct levels.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from fleetwatt.operators.apply import stream_groups
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.scan import OrderedScan
from fleetwatt.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_OUTPUT_SCHEMA = "low double, high double, cycles double, residue array<double>"


def _find_turning_points(levels: np.ndarray) -> list[float]:
    """Return the first and last levels and the local extrema between them."""
    deduplicated = levels[np.append(True, levels[1:] != levels[:-1])]
    is_rising = deduplicated[1:] > deduplicated[:-1]
    return np.delete(
        deduplicated, 1 + np.flatnonzero(is_rising[1:] == is_rising[:-1])
    ).tolist()


def _close_cycles(
    residue: list[float], levels: Iterable[float]
) -> Iterator[tuple[float, float]]:
    for level in levels:
        if len(residue) > 1 and min(residue[-2], level) <= residue[-1] <= max(
            residue[-2], level
        ):
            residue.pop()
        if residue[-1:] != [level]:
            residue.append(level)
        while len(residue) > 3:
            low, high = sorted(residue[-3:-1])
            if low < min(residue[-4], level) or high > max(residue[-4], level):
                break
            del residue[-3:-1]
            yield low, high


def _process_batch(
    residue: list[float] | None, batch: pa.RecordBatch
) -> tuple[list[float], dict]:
    residue = residue or []
    cycle_counts = Counter(
        _close_cycles(residue, _find_turning_points(batch["_level"].to_numpy()))
    )
    bounds = {
        "low": [low for low, _ in cycle_counts],
        "high": [high for _, high in cycle_counts],
    }
    return residue, bounds | {
        "cycles": list(cycle_counts.values()),
        "residue": [None] * len(cycle_counts),
    }


def _emit_residue(residue: list[float]) -> dict:
    return {"low": [None], "high": [None], "cycles": [None], "residue": [residue]}


def count_cycles(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], level_col: str
) -> DataFrame:
    """Count rainflow ``cycles`` of ``level_col`` per key, ``low`` and ``high``, sorted ascending by ``order_by``.

    Unclosed ranges count as half cycles. Null and NaN levels are skipped, and ties are broken by level,
    so duplicate rows do not affect the result. Null keys form their own group. Groups with a constant
    level produce no rows.
    """
    levels_df = df.select(
        *keys, *order_by, col(level_col).cast("double").alias("_level")
    ).dropna(subset="_level")
    order_by = [*order_by, "_level"]
    chunk_keys = [*keys, "_part"]
    chunked_df = OrderedScan.over(levels_df, keys, order_by).rows(piece="_part")
    per_chunk_df = materialize(
        stream_groups(
            chunked_df,
            chunk_keys,
            order_by,
            _process_batch,
            _OUTPUT_SCHEMA,
            _emit_residue,
        )
    )
    residue_df = per_chunk_df.select(
        *chunk_keys, posexplode("residue").alias("_place", "_level")
    )
    cross_chunk_df = materialize(
        stream_groups(
            residue_df,
            keys,
            ["_part", "_place"],
            _process_batch,
            _OUTPUT_SCHEMA,
            _emit_residue,
        )
    )

    half_cycles_sql = """inline(transform(slice(residue, 2, size(residue)),
        (level, n) -> struct(least(level, residue[n]) AS low, greatest(level, residue[n]) AS high, 0.5D AS cycles)))"""
    cycles_df = union_by_name(
        [
            per_chunk_df,
            cross_chunk_df,
            cross_chunk_df.select(*keys, expr(half_cycles_sql)),
        ]
    ).filter("cycles > 0")
    return cycles_df.groupBy(*keys, "low", "high").agg(F.sum("cycles").alias("cycles"))
