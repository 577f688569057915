"""Shared array expressions for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CombineFn = Callable[[Column, Column], Column]


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on each use in a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def sliding_reduce(values: Column, width: int, combine: CombineFn) -> Column:
    """Reduce each sliding window of ``width`` values, merging overlapping half-windows in log2(width) passes."""
    if width == 1:
        return values
    half_width = (width + 1) // 2
    shift = width - half_width

    def merge_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - shift, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, shift + 1, count),
            lambda a, b: combine(a, b),
        )

    return bind_once(sliding_reduce(values, half_width, combine), merge_halves)


def prefix_scan(values: Column, combine: CombineFn) -> Column:
    """Compute an inclusive prefix scan in log2(size) passes; appending one value at a time would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(bound_values: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.floor(F.log2(F.size(bound_values) + 1)).cast("int")
        )
        return F.aggregate(passes, bound_values, scan_step)

    return bind_once(values, scan)
