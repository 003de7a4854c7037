"""Conform raw tables to a common schema: clean column names, coerce types, union inputs and add lineage."""

import operator
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
)

from tablerefinery.errors import InputError
from tablerefinery.functions.names import quoted, quoted_list
from tablerefinery.functions.numbers import (
    is_invalid_integer,
    to_integer,
    to_integer_or_fail,
    to_number,
)
from tablerefinery.functions.text import stripped


def _cast_to_string_sql(column: str) -> str:
    return f"CAST({quoted(column)} AS STRING)"


def _convert_columns(
    rows: DataFrame, columns: Iterable[str], convert: Callable[[str], Column]
) -> DataFrame:
    return rows.withColumns(
        {column: convert(_cast_to_string_sql(column)) for column in columns}
    )


def _require_unique_names(names: Iterable[str]) -> None:
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise InputError(
            f"Column names differ only in case or padding: {', '.join(duplicates)}"
        )


def _common_type(types: set[DataType]) -> DataType:
    types = types - {NullType()}
    if len(types) == 1:
        return next(iter(types))
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if types and all(isinstance(data_type, base_type) for data_type in types):
            return widest_type
    return StringType()


def trim_column_names(rows: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    names = [name.strip() for name in rows.columns]
    _require_unique_names(names)
    return rows.toDF(*names)


def union_by_name(
    inputs: Sequence[DataFrame], index_column: str = "input_no"
) -> DataFrame:
    """Union DataFrames with schema drift, recording each input's 1-based index in `index_column`.

    Columns keep their first-seen order and are null where an input lacks them. Numeric types are
    widened; any other conflict resolves to string, whereas Spark would cast strings to numbers.
    """
    column_types: dict[str, set[DataType]] = {}
    for df in inputs:
        for field in df.schema:
            column_types.setdefault(field.name, set()).add(field.dataType)
    _require_unique_names([*column_types, index_column])
    widened_dfs = [
        df.select(
            *(
                col(quoted(name)).cast(_common_type(column_types[name])).alias(name)
                for name in df.columns
            ),
            lit(index).alias(index_column),
        )
        for index, df in enumerate(inputs, start=1)
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        widened_dfs,
    )
    return union_df.select(*map(quoted, column_types), index_column)


def coerce_integers(
    rows: DataFrame, columns: Iterable[str], strict: bool = True
) -> DataFrame:
    """Cast columns to nullable 64-bit integers. Non-numeric values become null; fractions fail the job if `strict`."""
    return _convert_columns(rows, columns, to_integer_or_fail if strict else to_integer)


def coerce_measures(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to double, skipping any that are missing. Non-numeric values become null."""
    existing_columns = set(rows.columns)
    return _convert_columns(
        rows, [column for column in columns if column in existing_columns], to_number
    )


def normalize_text(
    rows: DataFrame, columns: Iterable[str], null_text: str | None = None
) -> DataFrame:
    """Cast columns to trimmed strings, replacing nulls with `null_text` if it is given."""
    if null_text is None:
        return _convert_columns(rows, columns, stripped)
    return _convert_columns(
        rows, columns, lambda text: coalesce(stripped(text), lit(null_text))
    )


def has_invalid_integer(columns: Iterable[str]) -> Column:
    """Return a predicate matching the rows on which a strict `coerce_integers` would fail."""
    return reduce(
        operator.or_,
        (is_invalid_integer(_cast_to_string_sql(column)) for column in columns),
        lit(False),
    )


def require_integers(
    rows: DataFrame, columns: Sequence[str], lineage: Sequence[str]
) -> None:
    """Fail fast if `coerce_integers` would fail later, reporting the first invalid row's `lineage`."""
    if not columns:
        return
    invalid_df = rows.filter(has_invalid_integer(columns))
    invalid_count, first_invalid = invalid_df.selectExpr(
        "count(*)", f"to_json(min(struct({quoted_list([*lineage, *columns])})))"
    ).first()
    if invalid_count:
        raise InputError(
            f"{invalid_count} row(s) hold a number that is not a 64-bit integer, first: {first_invalid}"
        )


def tag_source_file(scan: DataFrame) -> DataFrame:
    """Add `_source_file`, the base name of each row's input file, to a file scan."""
    return scan.withColumn(
        "_source_file", expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    )


def add_audit_columns(
    rows: DataFrame, source: str, version: str, ingested_at: datetime
) -> DataFrame:
    """Add the ingestion timestamp, source and layout version to every row."""
    audit_values = {"ingested_at": ingested_at, "source": source, "version": version}
    return rows.withColumns({name: lit(value) for name, value in audit_values.items()})
