"""Exact summary statistics of a numeric column within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tablerefinery.functions.numbers import is_finite
from tablerefinery.operators.ordered import assign_ordered_slices, with_running_total


def describe_values(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return row and null counts, and the min, max, mean, median and sample standard deviation of finite values.

    Spark's built-in `median` collects a group's values in one task. Here every statistic is derived
    from a count per distinct value, and the median from a running total over those counts.
    """
    histogram = (
        df.groupBy(*group_by, column)
        .agg(expr("count(*) AS uses"))
        .withColumn("finite", when(is_finite(column), col(column)))
    )
    sliced_df = assign_ordered_slices(histogram, group_by, [column])
    with_counts = with_running_total(
        sliced_df, group_by, [column], "if(finite IS NULL, 0, uses)", "seen", "n"
    )
    with_sums = with_running_total(
        with_counts, group_by, [column], "coalesce(finite * uses, 0)", total="value_sum"
    )
    lower_median_sql = "min(finite) FILTER (WHERE 2 * seen >= n)"
    upper_median_sql = "min(finite) FILTER (WHERE 2 * seen > n)"
    sum_of_squares_sql = "if(min(finite) = max(finite), 0, sum(uses * pow(finite - try_divide(value_sum, n), 2)))"
    return with_sums.groupBy(*group_by).agg(
        expr("sum(uses) AS row_count"),
        expr(f"sum(if({column} IS NULL, uses, 0)) AS null_count"),
        expr("min(finite) AS min_value"),
        expr("max(finite) AS max_value"),
        expr("try_divide(sum(finite * uses), max(n)) AS mean_value"),
        expr(f"{lower_median_sql} / 2 + {upper_median_sql} / 2 AS median_value"),
        expr(
            f"CASE WHEN max(n) > 1 THEN sqrt({sum_of_squares_sql} / (max(n) - 1)) END AS stddev_value"
        ),
    )
