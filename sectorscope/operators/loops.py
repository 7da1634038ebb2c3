"""Run a fixed number of iterations over a small parameter table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sectorscope.scratch import materialize

_STEPS_PER_PLAN = 10


def iterate(
    step: Callable[[DataFrame], DataFrame], initial_df: DataFrame, iterations: int
) -> DataFrame:
    """Apply `step` for the given number of iterations. `step` must reference its input only once.

    Steps in the same query plan reuse the shuffles of any large table that they all read. Lineage is
    truncated periodically to keep the plan small regardless of the iteration count.
    """
    df = initial_df
    for iteration in range(iterations):
        df = step(
            materialize(df) if iteration and iteration % _STEPS_PER_PLAN == 0 else df
        )
    return df
