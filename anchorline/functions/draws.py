"""Deterministic random values derived from a seed and row number, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from anchorline.schemas import Bounds

# The probability that a position is never swapped is 2 ** -_SHUFFLE_STEPS.
_SHUFFLE_STEPS = 48


def random_int(bounds: Bounds, seed: int, stream: str, *key_cols: Column) -> Column:
    """Sample an integer uniformly from the inclusive `bounds`. Streams are independent."""
    low, high = bounds
    if low > high:
        raise ValueError(f"The range {bounds} for {stream} is empty")
    stream_key = xxhash64(lit(f"{seed}/{stream}"))
    return pmod(xxhash64(stream_key, *key_cols), lit(high - low + 1)) + low


def random_unique_int(bounds: Bounds, seed: int, index: Column) -> Column:
    """Return the value at zero-based `index` in a random permutation of the inclusive `bounds`.

    Implements the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each step pairs up all
    positions and uses a random bit to decide whether each pair swaps. Every row tracks only its
    own position through the steps, so no coordination between rows is needed.
    """
    low, high = bounds
    size = high - low + 1

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(
            random_int((0, size - 1), seed, "pairing", step) - position, lit(size)
        )
        swap_bit = random_int((0, 1), seed, "coin", step, greatest(position, partner))
        return when(swap_bit == 1, partner).otherwise(position)

    steps = sequence(lit(1), lit(_SHUFFLE_STEPS))
    return aggregate(steps, index.cast("long"), swap_or_not) + low
