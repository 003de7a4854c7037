"""Deduplicate rows by key using an explicit ordering, which `dropDuplicates` does not guarantee."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc, row_number

from tablerefinery.functions.names import quoted
from tablerefinery.operators.joins import find_hot_keys, is_hot_key
from tablerefinery.operators.quality import count_rows_per_key
from tablerefinery.session import checkpoint


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_column`. Null keys compare equal.

    Spark optimizes a filter on `row_number` into a window group limit that also runs before the
    shuffle. Each input partition therefore sends at most `n` rows per key, so even a heavily
    skewed key does not overload a single task.
    """
    window = Window.partitionBy(*map(quoted, key)).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).filter(
        f"{quoted(rank_column)} <= {n}"
    )


def keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key."""
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def keep_first_sorted(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `keep_first`, range partitioning by `key` so a subsequent sort can reuse the shuffle.

    Spark cannot drop duplicates before a range shuffle, so keys are counted eagerly and hot keys are
    deduplicated separately. Above an average of two rows per key, plain `keep_first` is cheaper.
    """
    key_counts = checkpoint(count_rows_per_key(df, key))
    hot_keys = broadcast(checkpoint(find_hot_keys(key_counts, key, "copies")))
    (has_many_duplicates,) = (
        key_counts.join(hot_keys, is_hot_key(key), "left_anti")
        .selectExpr("avg(copies) > 2")
        .first()
    )
    if has_many_duplicates:
        return keep_first(df, key, order_by)
    if not hot_keys.isEmpty():
        deduplicated_hot_df = keep_first(
            df.join(hot_keys, is_hot_key(key), "left_semi"), key, order_by
        )
        df = df.join(hot_keys, is_hot_key(key), "left_anti").unionByName(
            deduplicated_hot_df
        )
    return keep_first(df.repartitionByRange(*map(quoted, key)), key, order_by)


def keep_last(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest `order_by` values for each key."""
    return top_n_per_key(
        df, key, [desc(column) for column in order_by], 1, "_place"
    ).drop("_place")
