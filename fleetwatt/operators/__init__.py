"""DataFrame operators that Spark lacks, or whose naive implementation would stall on skewed keys.

The operators are domain-agnostic. A single key may account for a large share of the rows, so each
operator pre-aggregates before shuffling, runs window functions only over partitions bounded by date or
time, and joins the results back with an equi-join that splits hot keys.
"""
