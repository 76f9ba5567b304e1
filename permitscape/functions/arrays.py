"""Column expressions for array columns."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return an array's prefix sums, or its prefix scan with another ``combine`` of identity 0.

    The stride doubles on each pass, giving O(n log n) time. Appending to an accumulator would
    copy it for each element and take quadratic time.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), lit(0))),
        )

    def prefix_scan(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, prefix_scan)
