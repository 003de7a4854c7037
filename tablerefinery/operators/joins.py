"""Skew-resistant joins between a large DataFrame and a lookup table.

All joins are null-safe: null keys match each other, as they do in a `groupBy`.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit, substring

from tablerefinery.functions.names import quoted, quoted_list, text_literal
from tablerefinery.session import BROADCAST_BYTES, HOT_KEY_ROWS, checkpoint

MAX_HOT_KEYS = 100_000
MAX_LISTED_VALUES = 10_000
MAX_BITMAP_BYTES = 4 * 1024 * 1024

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], counted: str | None = None
) -> DataFrame:
    """Return the keys with too many rows for one task, as `_key_hash` and `_key_rows`; see `is_hot_key`.

    The result has at most MAX_HOT_KEYS rows of 16 bytes and is therefore safe to broadcast. Any key
    beyond that limit is too small a fraction of the table to cause skew. If `rows` is already
    aggregated by key, `counted` names the column with each key's row count.
    """
    key_hash = expr(f"xxhash64({quoted_list(key)}) AS _key_hash")
    if counted:
        counts = rows.select(key_hash, col(counted).alias("_key_rows"))
    else:
        counts = rows.groupBy(key_hash).agg(expr("count(*) AS _key_rows"))
    return (
        counts.filter(f"_key_rows > {HOT_KEY_ROWS.read(rows.sparkSession)}")
        .orderBy(desc("_key_rows"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def is_hot_key(key: Sequence[str]) -> Column:
    """Return the condition for joining rows to the result of `find_hot_keys`."""
    return expr(f"xxhash64({quoted_list(key)}) = _key_hash")


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping only the left side's copy of the join key."""
    right_aliases = {column: f"_right_{column}" for column in key}
    condition = " AND ".join(
        f"{quoted(column)} <=> {quoted(alias)}"
        for column, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to distribute their rows across several tasks.

    Only the lookup rows of hot keys are replicated. Adaptive query execution cannot do this when the
    lookup is itself aggregated by the key, which is the usual case here. The salt is a hash of the
    row and its partition id, so exact duplicates are distributed too and task retries are deterministic.
    If `lookup` has a column with each key's row count, pass it as `counted` to avoid a scan of `rows`.
    """
    hot_keys = broadcast(find_hot_keys(lookup if counted else rows, key, counted))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use several salts per task, because salts hash to partitions unevenly.
    num_salts_sql = f"int(4 * least(ceil(_key_rows / {HOT_KEY_ROWS.read(rows.sparkSession)}), {num_partitions}))"

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.join(hot_keys, is_hot_key(key), "left").withColumn(
            "_salts", expr(f"nvl2(_key_rows, {num_salts_sql}, 1)")
        )
        return with_salt_counts.selectExpr(
            *map(quoted, df.columns), f"{salt_sql} AS _salt"
        )

    # Hashing binary file contents would be slow, and maps and variants are not hashable.
    hash_columns = [
        name
        for name, sql_type in rows.dtypes
        if name in key or not re.search("binary|map<|variant", sql_type)
    ]
    salted_rows = add_salt(
        rows, f"pmod(hash(spark_partition_id(), {quoted_list(hash_columns)}), _salts)"
    )
    replicated_lookup = add_salt(lookup, "explode(sequence(0, _salts - 1))")
    return null_safe_join(salted_rows, replicated_lookup, [*key, "_salt"], how).drop(
        "_salt"
    )


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    return null_safe_join(rows, broadcast(lookup), key, how)


def _fits_broadcast(rows: DataFrame) -> bool:
    size_exprs = [
        f"coalesce(octet_length(string({quoted(name)})), 0)"
        for name, sql_type in rows.dtypes
        if sql_type.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_bytes_sql = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *size_exprs])
    (estimated_bytes,) = rows.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()
    return estimated_bytes <= BROADCAST_BYTES.read(rows.sparkSession)


def choose_join_strategy(lookup: DataFrame, otherwise: Join = salted_join) -> Join:
    """Estimate the size of `lookup` and return a broadcast join if it is small enough, or else `otherwise`.

    If the join key cannot be skewed, pass `null_safe_join` as `otherwise` to skip hot key detection.
    """
    return _broadcast_join if _fits_broadcast(lookup) else otherwise


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join `lookup` to avoid shuffling `rows`, falling back to a salted join if it is too large."""
    lookup = checkpoint(lookup)
    return choose_join_strategy(lookup)(rows, lookup, key, how)


def _build_isin_predicate(values_df: DataFrame, column: str) -> Column | None:
    """Build a null-safe IN predicate from a column's distinct values, or return None above MAX_LISTED_VALUES."""
    name = quoted(column)
    distinct_df = values_df.select(name).distinct()
    values = [
        value
        for (value,) in distinct_df.selectExpr(f"string({name})")
        .limit(MAX_LISTED_VALUES + 1)
        .collect()
    ]
    if len(values) > MAX_LISTED_VALUES:
        return None
    ((_, sql_type),) = distinct_df.dtypes
    literals = ", ".join(
        f"CAST({text_literal(value)} AS {sql_type})"
        for value in values
        if value is not None
    )
    return expr(
        f"{name} IN ({literals or 'NULL'}) OR {None in values} AND {name} IS NULL"
    )


def where_in(rows: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Return the rows whose `column` value occurs in the same column of `values_df`.

    Up to MAX_LISTED_VALUES values become an IN predicate, which is pushed down to the scan to
    prune partitions and row groups. Larger sets use a semi join.
    """
    predicate = _build_isin_predicate(values_df, column)
    if predicate is None:
        return lookup_join(
            rows, values_df.select(quoted(column)).distinct(), [column], "left_semi"
        )
    return rows.filter(predicate)


def where_not_in(rows: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Return the rows that `where_in` would filter out."""
    predicate = _build_isin_predicate(values_df, column)
    if predicate is None:
        return lookup_join(
            rows, values_df.select(quoted(column)).distinct(), [column], "left_anti"
        )
    return rows.filter(~coalesce(predicate, lit(False)))


def prefilter_by_hash(rows: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Approximate `where_in` without a join, using a size-bounded bitmap (a single-hash Bloom filter).

    Use this for rows too large to shuffle, then match exactly to remove false positives. Beyond a few million
    values the bitmap saturates and the false positive rate rises. The column type must match in both tables.
    """
    num_bytes = min(4 * values_df.count() + 1, MAX_BITMAP_BYTES)
    # Use seven bits per byte so the inexpensive `ascii` function can read each byte.
    slot_sql = f"pmod(xxhash64({quoted(column)}), {7 * num_bytes})"
    byte_index_sql = f"int({slot_sql} DIV 7)"
    bit_mask_sql = f"shiftleft(1, int({slot_sql} % 7))"
    nonzero_bytes = (
        values_df.groupBy(expr(byte_index_sql))
        .agg(expr(f"bit_or({bit_mask_sql})"))
        .toArrow()
    )
    bitmap = np.zeros(num_bytes, np.uint8)
    bitmap[nonzero_bytes[0].to_numpy()] = nonzero_bytes[1].to_numpy()
    # Use a scalar subquery, because a literal would be printed in full in every query plan description.
    bitmap_subquery = rows.sparkSession.createDataFrame(
        pa.table({"bitmap": [bitmap.tobytes()]})
    ).scalar()
    bits = F.ascii(
        substring(bitmap_subquery, expr(byte_index_sql) + 1, 1).cast("string")
    )
    return rows.filter(bits.bitwiseAND(expr(bit_mask_sql)) != 0)


def prefilter_by_values(
    rows: DataFrame, column: str, values_df: DataFrame
) -> DataFrame:
    """Filter with a pushed-down IN predicate, falling back to `prefilter_by_hash` if there are too many values."""
    predicate = _build_isin_predicate(values_df, column)
    return (
        prefilter_by_hash(rows, column, values_df)
        if predicate is None
        else rows.filter(predicate)
    )
