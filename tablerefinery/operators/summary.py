"""Counts and previews for load summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, count, lit

from tablerefinery.functions.names import quoted

PREVIEW_ROWS = 20


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias(name))


def group_count(
    df: DataFrame, column: str, keep_null: bool, name: str = "count"
) -> DataFrame:
    """Count rows per value of a column, including the null group if `keep_null` is set."""
    filtered_df = df if keep_null else df.filter(f"{quoted(column)} IS NOT NULL")
    return filtered_df.groupBy(quoted(column)).agg(count("*").alias(name))


def distinct_count(
    df: DataFrame, column: str, keep_null: bool, name: str = "distinct_values"
) -> DataFrame:
    """Return a column's distinct count as a single-row DataFrame. Null counts as a value if `keep_null` is set."""
    return row_count(group_count(df, column, keep_null), name)


def sort_by_key(df: DataFrame, column: str) -> DataFrame:
    """Sort by a column in ascending order, nulls first."""
    return df.orderBy(asc_nulls_first(quoted(column)))


def preview(
    df: DataFrame, order_cols: Sequence[str], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows by `order_cols` as a reproducible preview, planned as a top-k instead of a full sort."""
    return df.orderBy(*map(quoted, order_cols)).limit(num_rows)


def with_totals(counts: DataFrame, **total_exprs: str) -> DataFrame:
    """Add table-level totals, given as SQL aggregates, to every row.

    The totals are collected as one row and added as literals, avoiding a join or an unpartitioned
    window. `counts` is read twice, so pass a stored or checkpointed table.
    """
    totals = counts.selectExpr(*total_exprs.values()).first()
    return counts.withColumns(
        {name: lit(value).cast("bigint") for name, value in zip(total_exprs, totals)}
    )
