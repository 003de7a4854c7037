"""Infer and apply types for the undeclared pass-through columns of the municipal results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tablerefinery.functions.text import stripped
from tablerefinery.operators.cell_types import cast_cell, profile_cell_types
from tablerefinery.operators.dedup import keep_first
from tablerefinery.operators.joins import lookup_join
from tablerefinery.plans.specs import SHEET_ORDER
from tablerefinery.sources.tables import read_table

VALUE_COLUMNS = {
    "bigint": "long_value",
    "double": "double_value",
    "boolean": "bool_value",
    "timestamp": "time_value",
    "string": "text_value",
}


def explode_extras(df: DataFrame) -> DataFrame:
    """Explode `extras`, drop entries with a null header, kind or cell, and strip whitespace from headers."""
    return (
        df.selectExpr(*SHEET_ORDER, "posexplode(extras) AS (position, entry)")
        .select(*SHEET_ORDER, "position", "entry.*")
        .dropna()
        .withColumn("header", stripped("header"))
    )


def mixed_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the pass-through columns, flagging mixed types and inferring a storage type for each."""
    return profile_cell_types(
        explode_extras(read_table(spark, data_dir, "municipal_results"))
    ).selectExpr(
        "header", "cells", "array_join(kinds, ',') AS kinds", "is_mixed", "stored_type"
    )


def mixed_columns_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each pass-through cell to its column's inferred type, using string for mixed-type columns.

    Each cell populates only the value column for that type. If a row has duplicate headers,
    the first cell is kept.
    """
    cells = explode_extras(read_table(spark, data_dir, "municipal_results"))
    column_types = profile_cell_types(cells).select("header", "stored_type")
    cells_with_types = lookup_join(
        keep_first(cells, [*SHEET_ORDER, "header"], ["position"]),
        column_types,
        ["header"],
    )
    value_exprs = (
        when(
            expr(f"stored_type = '{stored_type}'"), cast_cell("cell", stored_type)
        ).alias(column)
        for stored_type, column in VALUE_COLUMNS.items()
    )
    return cells_with_types.select(*SHEET_ORDER, "header", "stored_type", *value_exprs)
