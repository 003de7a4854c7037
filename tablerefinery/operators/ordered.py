"""Exact running totals, ranks and lag/lead values within groups of any size.

A plain window sends a whole group to one task. Here, oversized groups are first range partitioned
by their sort order into slices of roughly equal size. Window functions then run within each slice
and are corrected using aggregates of the group's other slices. Each partition boundary splits
at most one group, so the corrections have at most two rows per shuffle partition and are
safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tablerefinery.operators.joins import find_hot_keys, is_hot_key, null_safe_join
from tablerefinery.session import checkpoint

SLICE_COLUMN = "_slice"


def assign_ordered_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign slice ids within large groups, and null elsewhere. `order_by` must be unique within a group.

    Slice boundaries come from a random sample, so the slices are checkpointed: all downstream
    readers and retried tasks must see the same assignment.
    """
    df = checkpoint(df)
    hot_keys = find_hot_keys(df, group_by).toArrow()
    unsliced_df = df.withColumn(SLICE_COLUMN, expr("int(NULL)"))
    if not len(hot_keys):
        return unsliced_df
    hot_keys_df = df.sparkSession.createDataFrame(hot_keys)
    partitioned_df = df.join(
        broadcast(hot_keys_df), is_hot_key(group_by), "left_semi"
    ).repartitionByRange(*group_by, *order_by)
    sliced_df = checkpoint(
        partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id())
    )
    return unsliced_df.join(
        broadcast(hot_keys_df), is_hot_key(group_by), "left_anti"
    ).unionByName(sliced_df)


def _aggregate_slices(
    sliced_df: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute per-slice aggregates for groups that span multiple slices."""
    return (
        sliced_df.filter(f"{SLICE_COLUMN} IS NOT NULL")
        .groupBy(*group_by, SLICE_COLUMN)
        .agg(*aggregates)
        .withColumn("_slices", count("*").over(Window.partitionBy(*group_by)))
        .filter("_slices > 1")
    )


def with_running_total(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    running: str = "running",
    total: str = "total",
) -> DataFrame:
    """Add the running total and group total of `weight`, a non-null SQL expression."""
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    corrections = _aggregate_slices(
        sliced_df, group_by, expr(f"sum({weight}) AS _part")
    ).select(
        *group_by,
        SLICE_COLUMN,
        F.sum("_part").over(preceding_window).alias("_earlier"),
        F.sum("_part").over(group_window).alias("_whole"),
    )
    slice_window = Window.partitionBy(*group_by, SLICE_COLUMN).orderBy(*order_by)
    local_sum = expr(f"sum({weight})")
    slice_running_total = local_sum.over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slice_total = local_sum.over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        null_safe_join(
            sliced_df, broadcast(corrections), [*group_by, SLICE_COLUMN], "left"
        )
        .withColumns(
            {
                running: slice_running_total + zeroifnull("_earlier"),
                total: coalesce("_whole", slice_total),
            }
        )
        .drop("_earlier", "_whole")
    )


def with_lag_and_lead(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous` and `following`: structs of the adjacent rows' `columns`, null at group boundaries."""
    values = struct(*columns)
    sort_key = struct(*order_by)
    group_window = Window.partitionBy(*group_by).orderBy(SLICE_COLUMN)
    boundary_values = min_by(values, sort_key).alias("_head"), max_by(
        values, sort_key
    ).alias("_tail")
    corrections = _aggregate_slices(sliced_df, group_by, *boundary_values).select(
        *group_by,
        SLICE_COLUMN,
        lag("_tail").over(group_window).alias("_before"),
        lead("_head").over(group_window).alias("_after"),
    )
    slice_window = Window.partitionBy(*group_by, SLICE_COLUMN).orderBy(*order_by)
    lag_lead_columns = {
        "previous": coalesce(lag(values).over(slice_window), "_before"),
        "following": coalesce(lead(values).over(slice_window), "_after"),
    }
    return (
        null_safe_join(
            sliced_df, broadcast(corrections), [*group_by, SLICE_COLUMN], "left"
        )
        .withColumns(lag_lead_columns)
        .drop("_before", "_after")
    )


def cumulative_sum(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Slice `df` and add `running` and `total` as in `with_running_total`."""
    return with_running_total(
        assign_ordered_slices(df, group_by, order_by), group_by, order_by, weight
    ).drop(SLICE_COLUMN)


def compute_rank_counts(
    df: DataFrame, group_by: Sequence[str], column: str, *aggregates: Column
) -> DataFrame:
    """For each group and distinct value, count equal rows (`tied`), lower rows (`below`) and all rows (`peers`).

    Ranks can be derived from these three counts. Rows are aggregated before sorting, so even a very
    frequent value becomes a single row. Extra `aggregates` are computed per group and distinct value.
    """
    value_counts = df.groupBy(*group_by, column).agg(
        expr("count(*) AS tied"), *aggregates
    )
    return cumulative_sum(value_counts, group_by, [column], "tied").selectExpr(
        "* EXCEPT (running, total)", "running - tied AS below", "total AS peers"
    )
