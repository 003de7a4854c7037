"""Fuzzy-match names within an edit distance of 1 without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_NUM_SEGMENTS = 8


def _signatures(
    df: DataFrame, column: str, lengths_sql: str, segment_column: str
) -> DataFrame:
    """For each candidate length and segment, hash the prefix and suffix and put the rest in `segment_column`."""
    prefix_suffix_sql = f"left({column}, _head), right({column}, _tail)"
    return (
        df.selectExpr("*", f"explode({lengths_sql}) AS _length")
        .selectExpr("*", f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS _segment")
        .selectExpr(
            "*",
            f"int(_length * _segment DIV {_NUM_SEGMENTS}) AS _head",
            f"int(_length - _length * (_segment + 1) DIV {_NUM_SEGMENTS}) AS _tail",
        )
        .filter(f"_length >= 0 AND _head + _tail <= length({column})")
        .selectExpr(
            *df.columns,
            f"unhex(sha2(concat_ws(' ', _length, _segment, {prefix_suffix_sql}), 256)) AS _signature",
            f"substring({column}, _head + 1, length({column}) - _head - _tail) AS {segment_column}",
        )
    )


def join_within_one_edit(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_column: str,
    right_column: str,
) -> DataFrame:
    """Return the distinct row pairs that match on `on` and whose names have an edit `distance` of 0 or 1.

    Each name is split into eight segments. A single edit affects only one of them, so matching names
    share the prefix and suffix around it, and an equi-join on that blocking key finds every match.
    Only names that share seven of the eight segments become candidates, and only the remaining
    segment is compared. Deduplicate the names on both sides first.
    """
    left_signatures = _signatures(
        left,
        left_column,
        f"sequence(length({left_column}) - 1, length({left_column}) + 1)",
        "_probe",
    )
    right_signatures = _signatures(
        right, right_column, f"array(length({right_column}))", "_entry"
    )
    return (
        left_signatures.join(right_signatures, [*on, "_signature"])
        .withColumn(
            "distance", expr("if(_probe = _entry, 0, levenshtein(_probe, _entry, 1))")
        )
        .filter("distance >= 0")
        .drop("_signature", "_probe", "_entry")
        .distinct()
    )
