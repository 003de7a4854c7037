"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    element_at,
    flatten,
    get,
    least,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    try_element_at,
)

Combine = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), body)[0]


def _appending_scan(values: Column, combine: Combine) -> Column:
    def append_result(acc: Column, value: Column) -> Column:
        return array_append(
            acc, coalesce(combine(try_element_at(acc, lit(-1)), value), value)
        )

    return aggregate(values, array().cast("array<int>"), append_result)


def prefix_scan(values: Column, combine: Combine) -> Column:
    """Compute the inclusive prefix scan of a non-empty integer array with an associative function.

    Appending to an array copies it, so n values are scanned in blocks of about sqrt(n).
    """

    def scan_blocks(values: Column) -> Column:
        count = size(values)
        block_size = ceil(sqrt(count)).cast("int")

        def scan_block(start: Column) -> Column:
            indices = sequence(start, least(start + block_size, count) - 1)
            return _appending_scan(transform(indices, lambda i: values[i]), combine)

        return transform(sequence(lit(0), count - 1, block_size), scan_block)

    def merge_blocks(blocks: Column) -> Column:
        def propagate_totals(totals: Column) -> Column:
            def apply_prefix(block: Column, index: Column) -> Column:
                return transform(
                    block,
                    lambda value: coalesce(
                        combine(get(totals, index - 1), value), value
                    ),
                )

            return flatten(transform(blocks, apply_prefix))

        return let(
            _appending_scan(
                transform(blocks, lambda block: element_at(block, -1)), combine
            ),
            propagate_totals,
        )

    return let(let(values, scan_blocks), merge_blocks)
