"""Let bindings for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it.

    A temporary column does not guarantee this: the optimizer may inline it, even into a loop.
    """
    return transform(array(value), lambda x: body(x))[0]
