"""Column expressions that scale to very large arrays within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def cumulative_fold(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Fold a non-empty integer array starting from 0, returning the result after each element.

    Appending to an array copies it, so the fold works in blocks of sqrt(n) elements.
    """

    def append_result(acc: Column, x: Column) -> Column:
        return array_append(acc, combine(last_element(acc), x))

    def append_block(acc: Column, block: Column) -> Column:
        results = aggregate(
            block, array(last_element(last_element(acc))), append_result
        )
        return array_append(acc, F.slice(results, 2, size(block)))

    def fold_in_blocks(items: Column) -> Column:
        block_size = ceil(sqrt(size(items))).cast("int")
        starts = sequence(lit(1), size(items), block_size)
        blocks = transform(starts, lambda start: F.slice(items, start, block_size))
        block_results = aggregate(blocks, array(array(lit(0))), append_block)
        return F.slice(flatten(block_results), 2, size(items))

    return let(values, fold_in_blocks)


def last_element(values: Column) -> Column:
    """Return the last element of a non-empty array."""
    return element_at(values, -1)
